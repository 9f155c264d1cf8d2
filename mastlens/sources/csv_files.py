"""CSV readers and writers for a dialect with a header row that round-trips losslessly.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling, and whitespace is
preserved. An export is a directory of part files, each with a header, so it can be written and read in parallel.
"""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from mastlens.sources.publishing import publish

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Empty fields are always read as null. Using a Unicode noncharacter as the null marker stops Spark
# from also reading quoted empty strings as null.
_NULL_MARKER = "\uffff"
_DEFAULT_MAX_COLUMNS = 20_480


def csv_writer(df: DataFrame, gzip: bool = False) -> DataFrameWriter:
    """Return a writer configured for this CSV dialect."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS, compression="gzip" if gzip else "none"
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader configured for this CSV dialect; gzip is detected from the file extension."""
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_MARKER
    )


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write ``df`` as CSV to the directory ``path``, overwriting any previous export."""
    publish(df.sparkSession, path, csv_writer(df, gzip).save)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV with an explicit schema. A mismatched header or malformed record fails the job."""
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "maxColumns": max(len(schema), _DEFAULT_MAX_COLUMNS),
    }
    return csv_reader(spark).schema(schema).options(**strict_options).load(path)


def read_indexed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV whose first column is an unnamed row index, as written by tools such as pandas."""
    declared_schema = StructType.fromDDL(schema)
    # Depending on whether it is quoted, the blank column name is read as an empty string or as the null marker.
    header = (
        csv_reader(spark)
        .schema("first string")
        .option("header", False)
        .load(path)
        .first()
    )
    index_column_name = "" if header and header.first == "" else _NULL_MARKER
    file_schema = StructType(
        [
            StructField(index_column_name, declared_schema[0].dataType),
            *declared_schema.fields[1:],
        ]
    )
    return read_csv(spark, path, file_schema).toDF(*declared_schema.names)


def publish_csv(df: DataFrame, path: str, gzip: bool = False) -> DataFrame:
    """Write ``df`` as CSV and read it back, so that downstream steps don't recompute it."""
    write_csv(df, path, gzip)
    return read_csv(df.sparkSession, path, df.schema)
