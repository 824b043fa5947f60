"""Output sinks: schema-preserving table reloads, temporary views and sorted file exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64
from pyspark.sql.types import StructType

from ratedbooks.sources.schemas import SchemaError
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.tables import ROWS_DATASET, StoredTable


def create_empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema string, for initializing a typed table."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


def sort_ascending(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort in export order: ascending, strings by code point, nulls last.

    A row hash breaks ties, which lets Spark split a skewed key across partitions.
    """
    sort_exprs = [asc_nulls_last(name) for name in columns]
    return (
        df.withColumn("_tie", xxhash64("*")).orderBy(*sort_exprs, "_tie").drop("_tie")
    )


def reload_table(table: StoredTable, df: DataFrame, **side_tables: DataFrame) -> None:
    """Overwrite an existing table with ``df``, keeping its schema. Columns match by position."""

    def conform_to_schema(part: str, new_df: DataFrame) -> DataFrame:
        schema = table.read(part).schema
        if len(new_df.columns) != len(schema):
            raise SchemaError(
                f"{table.path} takes {len(schema)} columns, not {len(new_df.columns)}"
            )
        return new_df.toDF(*schema.names).to(schema)

    conformed_dfs = {
        part: conform_to_schema(part, new_df) for part, new_df in side_tables.items()
    }
    table.replace(conform_to_schema(ROWS_DATASET, df), **conformed_dfs)


def persist_for_session(df: DataFrame, view_name: str) -> DataFrame:
    """Materialize ``df`` and register it as a session-scoped temporary view."""
    materialized_df = materialize(df)
    materialized_df.createOrReplaceTempView(view_name)
    return materialized_df


def export_files(
    df: DataFrame, target: str, sort_cols: Sequence[str], file_format: str = "parquet"
) -> StoredTable:
    """Write files that are globally sorted by ``sort_cols`` when read in file name order.

    Each export goes to a new folder, given by ``location()`` on the returned table, so it never
    mixes with files from an earlier or incomplete export.
    """
    output_table = StoredTable(df.sparkSession, target, file_format=file_format)
    output_table.replace(sort_ascending(df, sort_cols))
    return output_table
