"""Shared test helpers: Spark session setup, sample data paths, input table builders and assertions."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastlens.runtime import build_session
from mastlens.sources.schemas import SCHEMAS

# Synthetic strings that exercise null handling, quoting, escaping and Unicode.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "null",
    "UNKNOWN",
    "0",
    'a "quoted", text',
    "two\nlines",
    "back\\slash",
    "é漢",
]


def start_session(folder: Path) -> SparkSession:
    """Return the active session, or start a local one that stores its files under ``folder``."""
    spark_conf = {
        "spark.driver.memory": "8g",
        # Jobs on tiny datasets finish before the JVM's optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = SparkSession.getActiveSession() or build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def submit_selected_cases(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Run the module's selected ``name`` cases concurrently, since tiny jobs spend most of their time waiting."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in names}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_schema(table: str) -> pa.Schema:
    """Return an input table's declared schema in Arrow format. Requires an active Spark session."""
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using an input table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_cell_row(
    cell_id: str, site_id: str, day: date = date(2021, 11, 1), city: str | None = None
) -> dict:
    """Build a snapshot row that maps a cell to a site."""
    return {
        "lac": "7",
        "ci": cell_id,
        "lacci": "known",
        "site_id": site_id,
        "kabupaten": city,
        "event_date": day,
    }


def make_presence_row(
    msisdn: str | None, day: date, cell_id: str, feed: str = "prepaid"
) -> dict:
    """Build a presence row for a cell created by ``make_cell_row``."""
    return {
        "msisdn": msisdn,
        "event_date": day,
        "lac": "7",
        "ci": cell_id,
        "feed": feed,
    }


def make_control_list_rows(**values_by_list: str) -> list[dict]:
    """Build one row for each named control list."""
    return [
        {"list_name": name, "list_value": value}
        for name, value in values_by_list.items()
    ]


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows are equal ignoring order, with a relative and absolute float tolerance of 1e-9."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that a result has the same columns, types and rows as a DuckDB reference query."""
    expected = run_duckdb_sql(query, data_dir)
    assert len(expected), "the tables give the statement nothing to work on"
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def get_final_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive query execution (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_shuffle_read_counts(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the number of shuffle records read by each of its tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_lists = [status_store.taskList(stage, 0, 1_000) for stage in stages]
    metrics = [
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    return [task.shuffleReadMetrics().recordsRead() for task in metrics]


def capture_query_plans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run an action and return the physical plans of only the queries it triggered."""
    sc = spark.sparkContext
    description = uuid.uuid4().hex
    sc.setJobDescription(description)
    try:
        action()
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    java_executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = (java_executions.apply(i) for i in range(java_executions.size()))
    return [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == description
    ]


def track_calls(monkeypatch: pytest.MonkeyPatch, cls: type, method_name: str) -> list:
    """Spy on a method and return a list that records the positional arguments of each call."""
    calls, original = [], getattr(cls, method_name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(cls, method_name, spy)
    return calls


def read_export(folder: Path, **options) -> pd.DataFrame:
    """Read the part files of a CSV export without Spark."""
    return pd.concat(pd.read_csv(part, **options) for part in folder.glob("part-*"))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark DataFrame into a pandas DataFrame."""
    return df.toArrow().to_pandas()


def read_pandas_table(data_dir: str, table: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame without Spark."""
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
