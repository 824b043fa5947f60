"""The report's credit ratios. Inputs are amounts rounded to cents, or null if missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from ratedbooks.functions.money import safe_divide


def ratio(numerator: Column, denominator: Column, null_on_zero: bool = False) -> Column:
    """Divide to two decimal places. A zero denominator yields 0.00, or null if ``null_on_zero``."""
    quotient = safe_divide(numerator, denominator)
    return quotient if null_on_zero else when(denominator == 0, 0).otherwise(quotient)


def gross_leverage(debt: Column, ebitda: Column, null_on_zero: bool = False) -> Column:
    """Compute bank debt / EBITDA. Null debt (no debt lines) is treated as unknown, not zero."""
    return ratio(debt, ebitda, null_on_zero)


def net_leverage(
    debt: Column, cash: Column, ebitda: Column, null_on_zero: bool = False
) -> Column:
    """Compute (bank debt - cash) / EBITDA. Null debt is treated as zero; null cash is not."""
    return ratio(coalesce(debt, lit(0)) - cash, ebitda, null_on_zero)


def interest_cover(
    ebitda: Column, interest: Column, null_on_zero: bool = False
) -> Column:
    """Compute EBITDA / interest expense. Null interest is treated as zero."""
    return ratio(ebitda, coalesce(interest, lit(0)), null_on_zero)
