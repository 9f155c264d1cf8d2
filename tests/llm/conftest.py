"""Fixtures for the sample corpus and tokenizer files."""

import duckdb
import pytest

from mastlens.llm.byte_pairs import Vocabulary, read_ranks
from mastlens.llm.queries import MULTILINGUAL_RANKS
from mastlens.llm.tables import get_tokenizer_path
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary(read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS)))


@pytest.fixture
def assert_states(sample_dir):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query over the sample corpus."""

    def assert_matches_sql(sql, actual_df):
        with duckdb.connect() as connection:
            for name in ("documents", "benchmark"):
                connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(
                    name
                )
            expected = connection.sql(sql).to_arrow_table()
        assert actual_df.columns == expected.column_names
        assert_rows_equal(actual_df, collect_rows(expected))

    return assert_matches_sql
