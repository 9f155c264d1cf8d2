"""Shared fixtures for the Spark session and test data directories."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from mastlens.sources.schemas import DATE_COLUMNS, SCHEMAS
from tests.support import EDGE_CASE_STRINGS, get_sample_dir, start_session, write_tables

UNIQUE_KEYS = {"sites": "site_id", "subscriber_panel": "row_no"}
NON_NULL_COLUMNS = {
    "presence": "feed",
    "outlet_sales": "sale_kind",
    "control_lists": "list_name",
    "outlets": "outlet_id",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def messy_dir(sample_dir, tmp_path_factory):
    """Copy the sample tables, injecting nulls, edge-case strings and duplicate rows."""
    output_dir = tmp_path_factory.mktemp("messy")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        protected_columns = {
            UNIQUE_KEYS.get(name),
            NON_NULL_COLUMNS.get(name),
            DATE_COLUMNS.get(name),
        }
        columns = {}
        for column, values in zip(table.column_names, table.columns):
            if column not in protected_columns:
                values = pc.if_else(
                    rng.random(len(table)) < 0.02, pa.scalar(None, values.type), values
                )
                if pa.types.is_string(values.type):
                    edge_cases = pa.array(rng.choice(EDGE_CASE_STRINGS, len(table)))
                    values = pc.if_else(
                        rng.random(len(table)) < 0.02, edge_cases, values
                    )
            columns[column] = values
        duplicate_indices = (
            []
            if name in UNIQUE_KEYS
            else rng.integers(len(table), size=len(table) // 20)
        )
        pq.write_table(
            pa.table(columns).take([*range(len(table)), *duplicate_indices]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
