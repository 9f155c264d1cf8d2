"""Access to the corpus tables, stored as ``<data_dir>/<table>.parquet``, and to the tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``benchmark``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
