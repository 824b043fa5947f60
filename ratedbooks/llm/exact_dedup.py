"""Exact deduplication against a persistent index of digests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from ratedbooks.llm.columns import (
    WHITESPACE_CHARS,
    doc_id,
    select_rows_by_id_and_digest,
    sha256,
    text_or_empty,
)
from ratedbooks.operators.joins import lookup_join
from ratedbooks.session import shuffle_partitions
from ratedbooks.sources import files
from ratedbooks.sources.scratch import materialize


def text_digest() -> Column:
    """Return the SHA-256 of ``text`` with ASCII whitespace collapsed and null treated as empty."""
    whitespace_pattern = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"
    return sha256(regexp_replace(text_or_empty(), whitespace_pattern, " "))


class DigestIndex:
    """A persistent index mapping each text ``digest`` to the ``keep_id`` of its retained document.

    The index is stored at ``path`` as append-only Parquet, bucketed and sorted by digest, so a
    batch of documents can be joined against it without shuffling the index. ``buckets`` applies
    only when the index is created and defaults to the session's number of shuffle partitions. The
    index supports one writer at a time and needs no metastore.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        if "buckets" not in files.list_names(spark, self.path):
            n_buckets = buckets or shuffle_partitions(spark)
            files.create_text(spark, f"{self.path}/buckets", str(n_buckets))
        self.buckets = int(files.read_text(spark, f"{self.path}/buckets"))

    def admit(self, docs: DataFrame) -> DataFrame:
        """Insert a batch's new digests into the index and return each row's deduplication result.

        Returns ``doc_id``, ``digest``, ``keep_id``, ``kept`` and ``group_size`` (the number of rows
        in this batch with that digest); other columns are ignored. A digest that is already indexed
        keeps its ``keep_id``. For a new digest the smallest id is kept, with nulls last, and only
        one copy of a duplicated row is kept. Null and empty texts are treated as equal.

        The operation is idempotent: retrying a batch, for example after a crash, inserts only the
        missing digests and returns the same result. Empty input produces empty output.
        """
        digests = docs.select(doc_id(), text_digest().alias("digest"))
        rows = materialize(digests.withColumn("row", monotonically_increasing_id()))
        first = F.min(struct(isnull("doc_id"), "doc_id", "row"))
        groups = materialize(
            rows.groupBy("digest").agg(
                first["doc_id"].alias("first_id"),
                first["row"].alias("first_row"),
                count("*").alias("group_size"),
            )
        ).repartition(self.buckets, "digest")

        with self._table() as table:
            self._unseen(groups, table).select("digest", "first_id").write.insertInto(
                table
            )
            keep_ids = materialize(
                groups.join(self.spark.table(table).hint("merge"), "digest")
            )

        is_kept = (col("row") == col("first_row")) & col("doc_id").eqNullSafe(
            col("keep_id")
        )
        return lookup_join(rows, keep_ids, ["digest"]).select(
            "doc_id", "digest", "keep_id", is_kept.alias("kept"), "group_size"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and return its retained rows with all their columns."""
        return select_rows_by_id_and_digest(
            docs, text_digest(), self.admit(docs).where("kept")
        )

    def _unseen(self, digests: DataFrame, table: str) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return digests.join(
            self.spark.table(table).hint("merge"), "digest", "left_anti"
        )

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the index as an external table, since bucketing requires a table."""
        table_name = f"digest_index_{uuid4().hex}"
        location = f"{self.path}/entries".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
