"""Arrow UDF helpers that process text in slices of similar byte size, keeping task memory independent of batch size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastlens.llm.arrays import run_start_mask, lengths_of, offsets_of

SLICE_BYTES = 1 << 19
# Fixed overhead added to each row's size, so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64


def limit_arrow_batches(spark: SparkSession, size: str = "4m") -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures a limit.

    Several copies of each batch are held off-heap, so Spark's 64 MB default can exhaust a small executor's memory.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, size)


def utf8(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def decode_utf8(texts: Sequence[bytes]) -> list[str]:
    """Decode texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode("utf-8", "replace") for text in texts]


def slice_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Group consecutive items into slices that exceed ``budget`` by at most one item."""
    offsets = offsets_of(sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES)[:-1]
    slice_starts = np.flatnonzero(run_start_mask(offsets // budget)).tolist()
    return [slice(*bounds) for bounds in pairwise([*slice_starts, len(sizes)])]


def split_batches(
    batches: Iterator[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the total byte size of their binary columns."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(column).to_numpy()
            for column in batch.columns
            if "binary" in str(column.type)
        )
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, budget))
        # Python workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of numpy arrays to an Arrow list array with one list per input array."""
    return pa.ListArray.from_arrays(
        offsets_of(lengths_of(arrays)), np.concatenate(arrays)
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def apply_text_udf(
    func: Callable[..., Sequence],
    schema_ddl: str,
    *texts: str | Column,
    budget: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to text columns as an Arrow UDF and return a struct column with schema ``schema_ddl``.

    ``func`` receives one list of bytes per text column and returns one sequence of values per output field.
    """
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, batches), budget
        ):
            results = func(*(column.to_pylist() for column in batch.columns))
            yield pa.record_batch(list(results), schema=arrow_schema).to_struct_array()

    inputs = F.struct(
        *(utf8(text).alias(f"text{index}") for index, text in enumerate(texts))
    )
    # The UDF is deterministic, but marking it otherwise stops Catalyst from re-evaluating it for filters on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(inputs)
