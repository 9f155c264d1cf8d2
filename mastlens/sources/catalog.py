"""Managed tables in the session's catalog."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal, for clauses that do not accept parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace of managed tables, where dropping a table also deletes its data."""

    spark: SparkSession
    name: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, parent_dir: str) -> Self:
        """Create the namespace at ``<parent_dir>/<name>``; fail if it already exists."""
        location = quote_sql_string(f"{parent_dir}/{name}")
        spark.sql(
            f"CREATE NAMESPACE IDENTIFIER(:name) LOCATION {location}", {"name": name}
        )
        return cls(spark, name)

    def create_table(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as a Parquet table; fail if the table already exists."""
        df.write.format("parquet").saveAsTable(f"{self.name}.{name}")

    def drop_table(self, name: str) -> None:
        """Drop a table and its data if it exists."""
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": f"{self.name}.{name}"}
        )

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        return self.spark.table(f"{self.name}.{name}")

    def table_names(self, pattern: str = "*") -> list[str]:
        """Return the sorted table names that match a pattern such as ``purchases_*``."""
        tables = self.spark.catalog.listTables(self.name, pattern)
        return sorted(table.name for table in tables if not table.isTemporary)
