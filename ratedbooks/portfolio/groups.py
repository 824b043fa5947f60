"""Groups of connected borrowers and their debt exposure."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    translate,
    trim,
)

from ratedbooks.functions.ids import parse_integer
from ratedbooks.functions.money import WIDE_MONEY_TYPE
from ratedbooks.operators.components import connected_components
from ratedbooks.operators.joins import lookup_join
from ratedbooks.parameters import STANDARD_RUN, RunParameters
from ratedbooks.plans.report import Report
from ratedbooks.portfolio.years import borrower_years
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, Warehouse, open_warehouse


def borrower_links(warehouse: Warehouse) -> DataFrame:
    """Return one row per borrower and ``link``: any tax number or financial set that it has had.

    A blank tax number or malformed set id yields a null link, which keeps the borrower in the
    result without connecting it to others.
    """
    tax_number = nullif(
        translate(trim("gc18"), ascii_lowercase, ascii_uppercase), lit("")
    )
    financial_set = parse_integer("financialid").cast("string")
    borrower = parse_integer("entityid").alias("entityid")
    tax_links = warehouse["entity_version"].select(
        borrower, concat(lit("tax "), tax_number).alias("link")
    )
    set_links = warehouse["statement_version"].select(
        borrower, concat(lit("set "), financial_set)
    )
    return tax_links.union(set_links).dropna(subset=["entityid"]).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """Return each borrower's connected component: ``group_id`` (its lowest id) and ``group_size``."""
    links = materialize(links)
    # Connect borrowers that share a link to a single hub, to avoid generating all pairwise edges.
    valid_links = links.dropna(subset=["link"])
    hubs = valid_links.groupBy("link").agg(
        F.min("entityid").alias("b"), count("*").alias("holders")
    )
    edges = lookup_join(valid_links, hubs.where(col("holders") > 1), ["link"])
    components = connected_components(edges.select(col("entityid").alias("a"), "b"))

    members = materialize(components.withColumnRenamed("node", "entityid"))
    groups = members.groupBy("component").agg(
        F.min("entityid").alias("group_id"), count("*").alias("group_size")
    )
    linked_borrowers = lookup_join(members, groups, ["component"])
    return (
        links.select("entityid")
        .distinct()
        .join(linked_borrowers, "entityid", "left")
        .select(
            "entityid",
            coalesce("group_id", "entityid").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def borrower_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group borrowers that share a tax number or financial set, directly or transitively."""
    return connected_groups(borrower_links(open_warehouse(spark, source)))


def group_debt_exposure(
    spark: SparkSession, source: Source, params: RunParameters = STANDARD_RUN
) -> DataFrame:
    """Compute bank debt per group and fiscal year, counting each shared financial set once."""
    report = Report.open(spark, source, params)
    members = borrower_years(report).join(
        borrower_groups(spark, report.warehouse), "entityid"
    )
    debt_by_set = members.groupBy("group_id", "fiscal_year", "financialid").agg(
        count("*").alias("borrowers"),
        F.max("totalbankingdebt").alias("greatest"),
        F.sum("totalbankingdebt").alias("reported"),
    )
    return debt_by_set.groupBy("group_id", "fiscal_year").agg(
        F.sum("borrowers").alias("borrowers"),
        count("*").alias("financial_sets"),
        F.sum("greatest").cast(WIDE_MONEY_TYPE).alias("group_debt"),
        F.sum(col("reported") - col("greatest"))
        .cast(WIDE_MONEY_TYPE)
        .alias("double_counted"),
    )
