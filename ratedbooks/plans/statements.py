"""Point-in-time reconstruction of statements and customers for each rating.

Functions that take ``by`` produce one report per value of those columns, such as run dates.
A perimeter row lists the values that it applies to in ``reports``, so it is joined only once.
With ``by`` set to :data:`SHARED_REPORT_KEYS`, results are not exploded: one row covers all the
reports that contain it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    map_from_entries,
    size,
    struct,
    try_element_at,
)

from ratedbooks.functions.ids import parse_integer
from ratedbooks.functions.money import to_money
from ratedbooks.operators.joins import join_null_safe
from ratedbooks.operators.ordered import with_previous
from ratedbooks.operators.ranking import (
    get_latest_per_key,
    ordering_struct,
    get_top_per_key,
)
from ratedbooks.plans.ratings import RATED_STATEMENT_KEYS
from ratedbooks.sources.schemas import LOAD_TIME, MEASURES

ANNUAL_MONTHS = 12

# Sort keys for selecting a statement's latest version. The remaining columns break ties.
VERSION_ORDER = [LOAD_TIME, "versionid_"]

SHARED_REPORT_KEYS = ("reports",)

CAPITAL_COLUMNS = ("commonsharecapital", "sharepremium")
CAPITAL_CHANGE = "chgcommonsharecapital_chgsharepremium"

# Downstream consumers identify a customer by customer code and tax number.
CUSTOMER_ID_COLUMNS = ["cdicode", "gc18"]


def prune_measures(statements: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Drop the measure columns after the last required one, so that they are never read.

    Ties between versions are broken in column order. The dropped columns could only break ties
    between rows that are identical in all retained columns.
    """
    prefix_length = max((MEASURES.index(name) + 1 for name in measures), default=0)
    return statements.drop(*MEASURES[prefix_length:])


def filter_annual(statements: DataFrame) -> DataFrame:
    """Keep the statements that cover twelve months."""
    return statements.where(col("statementmonths") == ANNUAL_MONTHS)


def get_latest_versions(statements: DataFrame) -> DataFrame:
    """Return the latest version per non-null ``pkid_``, without applying a cutoff."""
    return get_latest_per_key(
        statements.where(col("pkid_").isNotNull()), ["pkid_"], VERSION_ORDER
    )


def deduplicate_customer_versions(customers: DataFrame) -> DataFrame:
    """Return one row per ``borrower`` (the id parsed as an integer) and ``entityversion``.

    Among duplicates, keep the greatest customer code, then tax number, then raw id string.
    """
    keys = ["borrower", "entityversion"]
    parsed_customers = customers.select(
        parse_integer("entityid").alias("borrower"),
        col("versionid_").alias("entityversion"),
        col("entityid").alias("customer_entityid"),
        *CUSTOMER_ID_COLUMNS,
    )
    return get_latest_per_key(
        parsed_customers.dropna(subset=keys), keys, CUSTOMER_ID_COLUMNS
    )


def with_customer(
    perimeter: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the identifiers of the customer version that each rating references."""
    return perimeter.withColumn("borrower", parse_integer("entityid")).join(
        deduplicate_customer_versions(customers), ["borrower", "entityversion"], how
    )


def get_visible_versions(statements: DataFrame, perimeter: DataFrame) -> DataFrame:
    """Return each rated statement's versions that were loaded at or before its cutoff.

    Borrower ids are joined as strings. A borrower has one rating per report, so a version matches
    at most one perimeter row per report. The statement's columns come first, in table order.
    """
    parsed_statements = statements.withColumn(
        "set_number", parse_integer("financialid")
    )
    rated_statements = perimeter.withColumnRenamed("financialid", "set_number")
    joined = parsed_statements.join(
        rated_statements, ["entityid", "set_number", "statementid"]
    )
    extra_columns = [
        name for name in rated_statements.columns if name not in statements.columns
    ]
    return joined.where(col(LOAD_TIME) <= col("cutoff")).select(
        *statements.columns, *extra_columns
    )


def get_rated_versions(
    statements: DataFrame,
    perimeter: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest visible version per ``pkid_`` whose rating has a known customer version."""
    visible_versions = get_visible_versions(
        statements, with_customer(perimeter, customers)
    )
    latest = _latest_per_report(visible_versions, by)
    return latest.withColumn("financialid", col("set_number")).drop("set_number")


def get_versions_as_of(
    statements: DataFrame, perimeter: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version per ``pkid_`` as of the cutoff, with the perimeter's ids.

    Unlike :func:`get_rated_versions`, this joins borrower ids as integers and requires no customer.
    """
    parsed_ids = {
        "borrower": parse_integer("entityid"),
        "set_number": parse_integer("financialid"),
    }
    report_columns = ["reports"] if by else []
    rated_statements = perimeter.select(
        *report_columns,
        parse_integer("entityid").alias("borrower"),
        col("financialid").alias("set_number"),
        "statementid",
        col("entityid").alias("rated_entityid"),
        "cutoff",
    )
    visible_versions = (
        statements.withColumns(parsed_ids)
        .join(rated_statements, [*parsed_ids, "statementid"])
        .where(col(LOAD_TIME) <= col("cutoff"))
        .select(
            *statements.columns,
            "rated_entityid",
            "set_number",
            "cutoff",
            *report_columns,
        )
    )
    return (
        _latest_per_report(visible_versions, by)
        .withColumns(
            {"entityid": col("rated_entityid"), "financialid": col("set_number")}
        )
        .drop("rated_entityid", "set_number")
    )


def _latest_per_report(versions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest visible version per record and report."""
    if by == SHARED_REPORT_KEYS:
        return _latest_shared_versions(versions)
    candidates = explode_reports(versions) if by else versions.drop("reports")
    return get_latest_per_key(candidates, ["pkid_", *by], VERSION_ORDER)


def _latest_shared_versions(versions: DataFrame) -> DataFrame:
    """Return each record's versions with only the ``reports`` in which they are the latest.

    Report arrays overlap when borrowers share a record id, in which case the later version takes
    precedence. Versions are first deduplicated to one row per record and distinct array.
    """
    keys = ["pkid_", "reports"]
    packed = versions.select(
        *keys, ordering_struct(versions, keys, VERSION_ORDER).alias("_row")
    )
    latest = get_top_per_key(packed, keys, [desc("_row")], 1, "_rank")
    version_window = Window.partitionBy("pkid_").orderBy(desc("_row"))
    newer_versions_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_reports = array_except(
        "reports", flatten(collect_list("reports").over(newer_versions_window))
    )
    deduplicated = latest.withColumn("reports", remaining_reports).where(
        size("reports") > 0
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in versions.columns)
    )


def explode_reports(df: DataFrame) -> DataFrame:
    """Explode ``reports`` into one row per report."""
    return df.select("*", inline("reports")).drop("reports")


def with_previous_capital(statements: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the share capital and premium of the borrower's previous statement in the financial set.

    This is the preceding statement in year order, even if it is interim or several years older.
    """
    sort_columns = [col("statementyear"), parse_integer("statementid"), col("pkid_")]
    lagged = with_previous(
        statements,
        ["financialid", "entityid", *by],
        [column.asc_nulls_last() for column in sort_columns],
        slice_by=None,
        columns=CAPITAL_COLUMNS,
    )
    previous_columns = [
        col(f"previous.{name}").alias(f"prev_{name}") for name in CAPITAL_COLUMNS
    ]
    return lagged.select(*statements.columns, *previous_columns)


def capital_changes(statements: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute share capital and premium changes since the previous statement, and their sum."""
    header_columns = [
        *by,
        "pkid_",
        *RATED_STATEMENT_KEYS,
        "statementyear",
        "statementmonths",
    ]
    capital_delta, premium_delta = (
        F.round(name, 2) - F.round(f"prev_{name}", 2) for name in CAPITAL_COLUMNS
    )
    return with_previous_capital(
        statements.select(*header_columns, *CAPITAL_COLUMNS), by
    ).select(
        *header_columns,
        "commonsharecapital",
        "prev_commonsharecapital",
        to_money(capital_delta).alias("chg_commonsharecapital"),
        "sharepremium",
        "prev_sharepremium",
        to_money(premium_delta).alias("chg_sharepremium"),
        to_money(capital_delta + premium_delta).alias(CAPITAL_CHANGE),
    )


def with_capital_change(
    df: DataFrame, changes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join the total capital change for the same record and rating."""
    join_keys = ["pkid_", *RATED_STATEMENT_KEYS, *by]
    return join_null_safe(
        df, changes.select(*join_keys, CAPITAL_CHANGE), join_keys, "left"
    )


def explode_reports_with_capital_change(
    df: DataFrame, changes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Like :func:`with_capital_change` for shared rows, exploding ``reports`` after the join."""
    join_keys = ["pkid_", *RATED_STATEMENT_KEYS]
    entries = collect_list(struct(struct(*by), CAPITAL_CHANGE))
    change_maps = changes.groupBy(*join_keys).agg(
        map_from_entries(entries).alias("changes")
    )
    exploded = explode_reports(join_null_safe(df, change_maps, join_keys, "left"))
    change = try_element_at("changes", struct(*by))
    return exploded.withColumn(CAPITAL_CHANGE, change).drop("changes")
