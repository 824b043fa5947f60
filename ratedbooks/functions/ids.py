"""Parse and validate the warehouse's string ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, when

# These ids are formatted inconsistently across tables, so they are compared as integers.
INTEGER_IDS = ("entityid", "financialid")

# ASCII digits with an optional sign and surrounding ASCII whitespace.
INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def parse_integer(text: Column | str) -> Column:
    """Parse ``text`` as a 64-bit integer, or null if invalid. '0123' and '123 ' both parse as 123.

    A cast alone would also accept control characters, and is slow on invalid input.
    """
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def has_invalid_id(columns: list[str]) -> Column:
    """Return whether any borrower or financial set id in ``columns`` is not a valid integer."""
    is_invalid = lit(False)
    for name in INTEGER_IDS:
        if name in columns:
            is_invalid |= parse_integer(name).isNull()
    return is_invalid


def build_versioned_key(entityid: Column | str, version: Column | str) -> Column:
    """Build the composite key that report consumers use for a customer version, such as '71|2'."""
    return concat_ws("|", entityid, version)
