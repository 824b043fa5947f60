"""Exact decimal arithmetic. All rounding is half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error, try_divide, try_mod, when

# MONEY_TYPE is for published values; WIDE_MONEY_TYPE is for ledger amounts and totals.
MONEY_TYPE = "decimal(19,2)"
WIDE_MONEY_TYPE = "decimal(38,2)"

# The ledger's unit codes: ones, thousands and hundred thousands.
UNIT_MULTIPLIERS = {"0": 1, "1": 1_000, "2": 100_000}


def to_money(value: Column) -> Column:
    """Round to cents, preserving nulls. Fail the job if a value overflows ``MONEY_TYPE``.

    The check is explicit because outside ANSI mode an overflow would become null, and then 0.00.
    """
    overflow = when(
        value.isNotNull(), raise_error(f"Overflow: a figure exceeds {MONEY_TYPE}")
    )
    return coalesce(value.try_cast(MONEY_TYPE), overflow)


def money_or_zero(value: Column) -> Column:
    """Round to cents, replacing null with 0.00."""
    return coalesce(to_money(value), lit(0))


def has_known_unit(unit_code: Column) -> Column:
    """Return whether a ledger line's unit code is recognized. The result is never null."""
    return unit_code.isNotNull() & unit_code.isin(*UNIT_MULTIPLIERS)


def scale_amount(balance: Column, unit_code: Column) -> Column:
    """Scale a ledger balance to currency units, returning 0 for a null balance or unknown unit.

    The balance is rounded to cents before it is scaled, so 1.005 in thousands becomes 1010.00.
    """
    multiplier = coalesce(
        *(when(unit_code == code, factor) for code, factor in UNIT_MULTIPLIERS.items())
    )
    return coalesce(F.round(balance, 2) * multiplier, lit(0)).cast(WIDE_MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts, rounding once to two decimal places; return null for a zero denominator.

    Decimal division rounds its own result, and double rounding can be off by 0.01. To avoid this,
    the quotient is truncated to whole thousandths, which determine the rounding and divide exactly.
    """
    scaled = numerator.cast("decimal(32,2)") * 1000
    thousandths = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return to_money(thousandths / 1000)
