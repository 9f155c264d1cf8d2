"""Validation and normalisation of identifiers and labels from the source systems."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, regexp_replace, substring_index, when

# Sentinel values that the network inventory uses for a missing id.
PLACEHOLDER_IDS = ("null", "UNKNOWN")
COUNTRY_CODE = "62"


def is_valid_id(id_col: str) -> Column:
    """Build a filter that keeps ids which are neither null nor a placeholder."""
    return ~col(id_col).isin(*PLACEHOLDER_IDS)


def cell_key(area_code_col: str = "lac", cell_code_col: str = "ci") -> Column:
    """Build the cell join key shared by all feeds: both codes concatenated with no separator, null if either is null."""
    return concat(area_code_col, cell_code_col)


def international_number(number: str) -> Column:
    """Add the country code to a phone number, replacing the trunk prefix 0 or preceding a leading mobile prefix 8."""
    return regexp_replace(number, "^(?:0|(?=8))", COUNTRY_CODE)


def label_title(label: str) -> Column:
    """Extract the title from a numbered label: ``Core`` for ``01. Core``, null if the label has no number."""
    text, separator = col(label), ". "
    # Unlike split_part, substring_index doesn't compile a regex for each row.
    return when(
        text.contains(separator),
        substring_index(substring_index(text, separator, 2), separator, -1),
    )
