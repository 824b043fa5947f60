"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    split,
    struct,
    unhex,
    xxhash64,
)

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def split_keeping_whitespace(text: Column) -> Column:
    """Split into words with their leading whitespace, so concatenating them restores the text."""
    return split(
        text,
        f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}]++[^{WHITESPACE_CHARS}])",
    )


def sha256(text: Column) -> Column:
    """Return the 32-byte binary SHA-256 digest of ``text``."""
    return unhex(sha2(text, 256))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a deterministic 64-bit hash of each row, skipping columns with maps or variants."""
    cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(lit(seed), *(f"`{name.replace('`', '``')}`" for name in cols))


def wrap_in_struct(input_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return input_df.select(struct("*").alias("row"), *aliased_cols)


def select_rows_by_id_and_digest(
    docs: DataFrame, digest: Column, selected: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` for each ``doc_id`` and ``digest`` in ``selected``.

    Rows with the same key are pruned before the shuffle, with the row hash as the tiebreaker.
    """
    join_key = struct(doc_id(), digest.alias("digest"))
    wrapped = wrap_in_struct(docs, key=join_key, tie=row_hash(docs))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie"))
    deduped = wrapped.withColumn("place", row_number).where(col("place") == 1)
    selected_keys = selected.select(struct("doc_id", "digest").alias("key"))
    return deduped.join(selected_keys, "key", "left_semi").select("row.*")
