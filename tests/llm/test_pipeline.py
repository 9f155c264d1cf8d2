"""End-to-end tests of the five-stage pipeline, on a corpus with one test case per stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mastlens.llm.tables import read_corpus
from mastlens.runtime import create_local_df
from tests.llm.plain import column, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_hit string"
QUESTION = random_text(15, 1)
ORIGINAL = random_text(300, 2)
LONG = random_text(50_000, 3)
# The email address is made up for the test.
TEXT_WITH_EMAIL = random_text(40, 4) + " ann@mail.example.com"


def write_corpus(spark, data_dir, texts):
    rows = [
        (key, text, lang, None, None if text is None else len(text), "kept", "kept")
        for key, text, lang in texts
    ]
    create_local_df(spark, rows, SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, [(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_handles_its_case_and_passes_other_rows_through(
    spark, tmp_path, vocabulary, monkeypatch
):
    texts = [
        None,
        "",
        "12 345",
        ORIGINAL,
        ORIGINAL + " more",
        f"{random_text(50, 5)} {QUESTION}",
        TEXT_WITH_EMAIL,
    ]
    rows = [
        *((n, text, "xx") for n, text in enumerate(texts)),
        (3, ORIGINAL, "xx"),
        (7, LONG, None),
    ]
    data_dir = write_corpus(spark, tmp_path, [*rows, (None, random_text(30, 6), "xx")])
    result = corpus_pipeline.run(spark, data_dir, f"{data_dir}/stages").toArrow()

    stage_outputs = [
        pq.read_table(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    expected_doc_ids = [
        [3, 3, 4, 5, 6, 7, None],
        [3, 5, 6, 7, None],
        [3, 6, 7, None],
        [3, 6, 7, None],
    ]
    assert [column(output, "doc_id") for output in stage_outputs] == expected_doc_ids
    for output in stage_outputs:
        assert output.column_names == [field.split()[0] for field in SCHEMA.split(", ")]
        assert set(column(output, "score") + column(output, "n_hit")) == {"kept"}
    redacted = [ORIGINAL, random_text(40, 4) + " [EMAIL]", LONG, random_text(30, 6)]
    assert column(stage_outputs[-1], "text") == redacted and column(
        stage_outputs[-1], "n_chars"
    ) == list(map(len, redacted))
    assert (
        column(result, "ids")
        == vocabulary.encode([text.encode() for text in redacted]).to_pylist()
    )
    assert all(column(result, "round_trip"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert column(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/stages"), "ids"
    ) == column(result, "ids")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_later_stages_keep_null_and_empty_texts(spark, tmp_path, name, stage):
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(0, None, None), (1, "", "xx"), (2, "", "xx"), (None, None, None)],
    )
    assert column(stage(spark, read_corpus(spark, data_dir), data_dir), "doc_id") == [
        0,
        1,
        2,
        None,
    ]


def test_corpus_without_usable_language_labels_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="No language"):
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, [(0, ORIGINAL, None), (1, "12", "xx")])
        )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and result.count() == 0
    )
