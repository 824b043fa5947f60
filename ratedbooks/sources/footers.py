"""Validate every Parquet file of a table against the declared schema.

Spark infers a table's schema from one file and fills in nulls where other files lack a column. To
catch this, a job reads all footers, groups the files by schema and validates one file per group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratedbooks.sources import files
from ratedbooks.sources.schemas import SCHEMAS, SchemaError, check_schema


def check_location(spark: SparkSession, table: str, path: str) -> None:
    """Raise :class:`SchemaError` unless all files at or under ``path`` match the table schema."""
    if files.is_file(spark, path):
        _check_file(spark, table, path)
    else:
        check_files(table, files.list_data_files(spark, [path]))


def check_files(table: str, files_df: DataFrame) -> None:
    """Raise :class:`SchemaError` unless all files in the ``path`` column match the table schema."""

    def fingerprint_schema(path: str) -> str:
        uri = re.sub("^s3[an]:", "s3:", quote(path, safe="/:@"))
        try:
            file_system, file_path = FileSystem.from_uri(uri)
            schema = pq.read_schema(file_path, filesystem=file_system)
        except (pa.ArrowException, OSError):
            # Fall back to the path, so files that only Spark can read are validated individually.
            return path
        return sha256(schema.remove_metadata().serialize()).hexdigest()

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint_schema(path) for path in batch["path"].to_pylist()
            ]
            yield batch.append_column("kind", pa.array(fingerprints, pa.string()))

    schemas_df = files_df.select("path").mapInArrow(
        add_fingerprints, "path string, kind string"
    )
    for sample in (
        schemas_df.groupBy("kind").agg(F.min("path").alias("path")).toLocalIterator()
    ):
        _check_file(files_df.sparkSession, table, sample.path)


def _check_file(spark: SparkSession, table: str, path: str) -> None:
    partition_cols = {name.lower() for name in re.findall(r"([^/=]+)=[^/]*/", path)}
    partition_fields = [
        field for field in SCHEMAS[table] if field.name in partition_cols
    ]
    try:
        check_schema(
            table, StructType([*partition_fields, *spark.read.parquet(path).schema])
        )
    except SchemaError as error:
        raise SchemaError(f"{error}, in {path}") from None
