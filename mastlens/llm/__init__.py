"""Operators that prepare a text corpus for training language models. The rest of the library doesn't depend on them.

Unless its docstring says otherwise, an operator takes a DataFrame and returns the same rows with added columns.
Null text is treated as empty, duplicate rows each get a result, empty input gives empty output, and an added
column overwrites an input column of the same name. Texts are never truncated.
"""
