"""Tests for column expressions against hand-computed values and exact arithmetic."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from ratedbooks.functions import context, ratios
from ratedbooks.functions.dates import date_key_to_string, format_date_key
from ratedbooks.functions.ids import parse_integer
from ratedbooks.functions.money import (
    money_or_zero,
    safe_divide,
    scale_amount,
    to_money,
)
from ratedbooks.session import changed_settings
from tests.support import make_frame


def evaluate(spark, ddl, inputs, *expressions):
    rows = make_frame(spark, ddl, inputs).select(*expressions).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in rows]


def as_text(expression):
    return expression.cast("string")


def test_parse_integer_accepts_only_ascii_digits_within_64_bits(spark):
    valid_cases = {
        "0123": 123,
        "123 ": 123,
        "\t+7\n": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "n/a",
        "1.0",
        "1e3",
        "1 2",
        "+",
        "--1",
        "\x001",
        "١٢",
        str(2**63),
    ]
    cases = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    actual = evaluate(
        spark, "text string", [(text,) for text in cases], parse_integer("text")
    )
    assert dict(zip(cases, actual, strict=True)) == cases


def test_parses_context_into_financial_set_version_and_statement_ids(spark):
    many_ids = [str(number) for number in range(50_000)]
    cases = {
        "7001:1#71;2#0:#1:1;3:1": (7001, 2, ["1", "3"]),
        "7001:1#71;2#0:#4*:1;x:1;;05:1; 6:1": (7001, 2, ["4", "05"]),
        "7001:1#71;2#0:#3:1;3:2": (7001, 2, ["3", "3"]),
        "7001:1#71#0:#1:1;2:1": (7001, None, ["1", "2"]),
        "7001:1#71;#2;3#0:#1:1": (7001, None, ["1"]),
        "7001:1#7100;2#9:#": (7001, 2, ["9"]),
        "7001:1#71;2#0:#1:3#*": (7001, 2, ["1"]),
        "7001:1#71;2#\n0:#1:1;\n2:1;3\n": (7001, 2, ["1", "3"]),
        "7001:3/71,1/0:/1:3;2:3": (7001, None, ["7001", "2"]),
        "abcd:1#71;v2#0:#1:1": (None, None, ["1"]),
        "7001:1#71;2#0:#" + ";".join(many_ids): (7001, 2, many_ids),
    }
    context_col = col("packed")
    parsed_cols = [
        parse(context_col)
        for parse in (context.financial_set, context.customer_version)
    ]
    inputs = [(text,) for text in cases]
    actual = evaluate(
        spark,
        "packed string",
        inputs,
        *parsed_cols,
        context.extract_statement_ids(context_col),
    )
    assert actual == list(cases.values())


def test_placeholder_contexts_are_invalid(spark):
    texts = ["", "0", "###", "0:0#0;0#0:#0:0;0:0", "x" * 16, "x" * 17, None]
    is_valid = context.is_valid_context(col("packed"))
    actual = evaluate(spark, "packed string", [(text,) for text in texts], is_valid)
    assert actual == [False, False, False, False, False, True, None]


def test_date_key_to_string_accepts_only_valid_eight_digit_dates(spark):
    keys = [
        20200229,
        15821010,
        20210229,
        20201301,
        20200100,
        201912,
        9991231,
        202012310,
        -1,
        None,
    ]
    actual = evaluate(
        spark, "key int", [(key,) for key in keys], date_key_to_string(col("key"))
    )
    assert actual == ["20200229", "15821010", *[None] * 8]


def test_format_date_key_ignores_session_time_zone(spark):
    timestamps = [
        ("2022-08-05 23:59:59.999999",),
        ("2022-08-06",),
        ("2021-09-26 02:30",),
    ]
    actual = evaluate(
        spark, "moment timestamp_ntz", timestamps, format_date_key(col("moment"))
    )
    assert actual == ["20220805", "20220806", "20210926"]


def test_money_is_rounded_half_away_from_zero(spark):
    inputs = [("1.005",), ("-1.005",), ("0.0049",), (None,)]
    rounded_cols = [
        as_text(round_fn(col("value"))) for round_fn in (to_money, money_or_zero)
    ]
    actual = evaluate(spark, "value decimal(23,4)", inputs, *rounded_cols)
    assert actual == [
        ("1.01", "1.01"),
        ("-1.01", "-1.01"),
        ("0.00", "0.00"),
        (None, "0.00"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_instead_of_returning_zero(spark, ansi):
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="Overflow"):
            evaluate(
                spark, "value decimal(23,4)", [(10**17,)], money_or_zero(col("value"))
            )


def test_balances_are_rounded_before_scaling(spark):
    cases = {
        ("1.005", "0"): "1.01",
        ("1.005", "1"): "1010.00",
        ("-0.03", "2"): "-3000.00",
        ("9" * 19 + ".9999", "2"): "1" + "0" * 24 + ".00",
        ("5", "01"): "0.00",
        ("5", None): "0.00",
        (None, "1"): "0.00",
    }
    amount = as_text(scale_amount(col("balance"), col("unit")))
    assert evaluate(spark, "balance decimal(23,4), unit string", cases, amount) == [
        *cases.values()
    ]


def test_safe_divide_avoids_double_rounding(spark):
    rng = Random(5)
    cents = [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10**6)) for _ in range(300)
    ]
    # Quotients just below, at and just above the 0.005 rounding boundary, with near-maximum denominators.
    cents += [
        (sign * (4 * 10**16 + offset), 8 * 10**18)
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    cents += [(4 * 10**16, 8 * 10**18 + 1), (201, -200), (10**17 - 1, 1)]

    def compute_expected(numerator, denominator):
        quotient = Fraction(numerator, denominator)
        hundredths = math.floor(abs(quotient) * 100 + Fraction(1, 2))
        return Decimal(-hundredths if quotient < 0 else hundredths).scaleb(-2)

    inputs = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in cents]
    for precision in (19, 38):
        ddl = f"n decimal({precision},2), d decimal({precision},2)"
        actual = evaluate(spark, ddl, inputs, safe_divide(col("n"), col("d")))
        assert actual == [compute_expected(*pair) for pair in cents]


def test_ratios_distinguish_zero_from_null(spark):
    cases = {
        ("2.01", 0, 2, 3): ("1.01", "1.01", "0.67"),
        ("2.01", 0, -2, 0): ("-1.01", "-1.01", "0.00"),
        (None, None, 0, 5): ("0.00", "0.00", "0.00"),
        (None, 10, 4, None): (None, "-2.50", "0.00"),
        (10, None, 4, 2): ("2.50", None, "2.00"),
        (10, 1, None, 2): (None, None, None),
        ("49999.99", 0, 10_000_000, 1): ("0.00", "0.00", "10000000.00"),
    }
    column_names = ["debt", "cash", "ebitda", "interest"]
    debt, cash, ebitda, interest = map(col, column_names)
    actual = evaluate(
        spark,
        ", ".join(f"{name} decimal(19,2)" for name in column_names),
        cases,
        as_text(ratios.gross_leverage(debt, ebitda)),
        as_text(ratios.net_leverage(debt, cash, ebitda)),
        as_text(ratios.interest_cover(ebitda, interest)),
    )
    assert actual == list(cases.values())
