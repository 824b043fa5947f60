"""Parse the delimited context string that records a rating's inputs.

The format is ``set:_#_;customerversion#_:#statement:_;statement:_``, where ``_`` is ignored.
For example, ``7001:1#71;2#0:#1:1;3:1`` references financial set 7001, customer version 2 and
statements 1 and 3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

from ratedbooks.functions.ids import parse_integer

# A rating without financials has this context, or one of at most PLACEHOLDER_LENGTH characters.
PLACEHOLDER_CONTEXT = "0:0#0;0#0:#0:0;0:0"
PLACEHOLDER_LENGTH = 16


def is_valid_context(context: Column) -> Column:
    """Return whether the context references financials rather than being a placeholder."""
    return (length(context) > PLACEHOLDER_LENGTH) & (context != PLACEHOLDER_CONTEXT)


def financial_set(context: Column) -> Column:
    """Extract the integer financial set id before the first colon, or null if invalid."""
    return parse_integer(substring_index(context, ":", 1))


def customer_version(context: Column) -> Column:
    """Extract the integer version from the first field between ';' and '#', or null if invalid."""
    return parse_integer(regexp_extract(context, ";([^;#]*)#", 1))


def statement_list(context: Column) -> Column:
    """Return the text after the last '#' not followed by ':' or '*', or the full text if none."""
    return regexp_replace(context, r"(?s)\A.*#(?=[^:*])", "")


def extract_statement_ids(context: Column) -> Column:
    """Extract the leading digits of each statement list item into an array.

    Duplicates are kept, and items with no leading digits are skipped. The ids remain strings:
    '4*:1' references statement '4', and '05' does not match statement '5'.
    """
    return regexp_extract_all(statement_list(context), lit(r"(?:\A|;)([0-9]+)"), 1)
