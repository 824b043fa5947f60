"""Access to the source tables, validated against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ratedbooks.sources.footers import check_location
from ratedbooks.sources.schemas import SCHEMAS, check_schema


def table_path(folder: str, table: str) -> str:
    """Return a table's path within a warehouse folder. The path may be a file or a folder."""
    return f"{folder}/{table}.parquet"


class Warehouse:
    """Lazily loaded source tables, accessed by name as in ``warehouse["balance_line"]``.

    ``folder`` is set only if the tables correspond exactly to the files in that folder.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], folder: str | None = None
    ) -> None:
        self._open_table = cache(open_table)
        self.folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Create a warehouse from tables stored as ``<folder>/<table>.parquet``."""

        def open_table(table: str) -> DataFrame:
            path = table_path(folder, table)
            check_location(spark, table, path)
            return spark.read.schema(SCHEMAS[table]).parquet(path).to(SCHEMAS[table])

        return cls(open_table, folder)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Warehouse:
        """Create a warehouse from a catalog namespace, e.g. a metastore database or JDBC schema."""

        def open_table(table: str) -> DataFrame:
            df = spark.table(f"{namespace}.{table}")
            check_schema(table, df.schema)
            metadata_rows = spark.sql(
                f"DESCRIBE TABLE EXTENDED {namespace}.{table}"
            ).collect()
            metadata = {row.col_name: row.data_type for row in metadata_rows}
            if metadata.get("Provider", "").lower() == "parquet":
                check_location(spark, table, unquote(metadata["Location"]))
            return df.to(SCHEMAS[table])

        return cls(open_table)

    def with_tables(self, **overrides: DataFrame) -> Warehouse:
        """Return a new warehouse in which the given DataFrames override the named tables."""
        return Warehouse(
            lambda table: overrides[table] if table in overrides else self[table]
        )


Source = str | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Open a folder path as a :class:`Warehouse`, or return an existing instance unchanged."""
    return (
        source
        if isinstance(source, Warehouse)
        else Warehouse.from_folder(spark, source)
    )
