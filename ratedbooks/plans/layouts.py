"""Published column definitions and the three output layouts: detail, compact and export."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ratedbooks.functions.dates import date_key_to_string, format_date_key
from ratedbooks.functions.ids import parse_integer, build_versioned_key
from ratedbooks.functions.money import MONEY_TYPE, money_or_zero, to_money
from ratedbooks.functions.ratios import gross_leverage, interest_cover, net_leverage
from ratedbooks.parameters import RunParameters
from ratedbooks.plans.statements import CAPITAL_CHANGE

# Maps output column to source column for the measures copied from the statement.
PUBLISHED_MEASURES = {
    "netfixedassets": "netfixedassets",
    "csh": "cashandequivalents",
    "totalassets": "totalassets",
    "eqty": "totequityreserves",
    "commonsharecapital": "commonsharecapital",
    "sharepremium": "sharepremium",
    "totalliabilities": "totalliabilities",
    "sales_revenue": "salesrevenues",
    "grossprofit": "grossprofit",
    "ebitda": "ebitda",
    "profitbeforetax": "profitbeforetax",
    "nt_incm": "netprofit",
    "workingcapital": "workingcapital",
    "flowsoperationalactivity": "dcfcffrmoperact",
    "flowsinvestmentactivity": "dcfcffrominvestact",
    "flowsfinancingactivity": "dcfcffromfinact",
    "grossprofitmargin": "grossprofitmargin",
    "netprofitmargin": "netprofitmargin",
    "ebitdamargin": "ebitdamargin",
    "totalliabilitiestototalequity": "debttoequity",
    "returnonassets": "returnonassets",
    "returnonequity": "returnontoteqres",
    "currentratio": "currentratio",
    "quickratio": "quickratio",
    "gdwill": "goodwill",
    "ebit": "ebit",
}

# Maps output column to metric name for the ledger metrics in the detail layout.
PUBLISHED_METRICS = {
    "inventory": "inventory_per_load",
    "nettradereceivables": "nettradereceivables",
    "tradepayables": "tradepayables",
    "totalbankingdebt": "totalbankingdebt",
    "shorttermbankingdebt": "shorttermbankingdebt",
    "longtermbankingdebt": "longtermbankingdebt",
    "balancedividendspayable": "balancedividendspayable",
}

RATIOS = ("totalbankingdebttoebitda", "netbankingdebttoebitda", "interestcoverage")

# The column order that downstream consumers expect for each layout.
DETAIL_COLUMNS = """
    cdi afm entityid entityid2 financialid statementid analyst fnc_year publish_date approveddate
    reference_date netfixedassets inventory nettradereceivables csh totalassets eqty
    commonsharecapital sharepremium tradepayables totalbankingdebt shorttermbankingdebt
    longtermbankingdebt totalliabilities sales_revenue grossprofit ebitda profitbeforetax nt_incm
    workingcapital flowsoperationalactivity flowsinvestmentactivity flowsfinancingactivity
    chgcommonsharecapital_chgsharepremium balancedividendspayable grossprofitmargin netprofitmargin
    ebitdamargin totalbankingdebttoebitda netbankingdebttoebitda totalliabilitiestototalequity
    returnonassets returnonequity interestcoverage currentratio quickratio gdwill ebit
""".split()
EXPORT_COLUMNS = """
    cdi afm csh ebitda eqty gdwill nt_incm sales_revenue netfixedassets inventory
    nettradereceivables totalassets commonsharecapital tradepayables totalbankingdebt
    shorttermbankingdebt longtermbankingdebt totalliabilities grossprofit ebit profitbeforetax
    workingcapital flowsoperationalactivity flowsinvestmentactivity flowsfinancingactivity
    chgcommonsharecapital_chgsharepremium balancedividendspayable grossprofitmargin netprofitmargin
    ebitdamargin totalbankingdebttoebitda netbankingdebttoebitda totalliabilitiestototalequity
    returnonassets returnonequity interestcoverage currentratio quickratio fnc_year publish_date
    approveddate reference_date entityid2
""".split()
COMPACT_COLUMNS = [*EXPORT_COLUMNS[:-1], "entityid", "financialid", "statementid"]

_TEXT_COLUMNS = {
    "cdi",
    "afm",
    "fnc_year",
    "publish_date",
    "approveddate",
    "reference_date",
    "entityid2",
}
EXPORT_SCHEMA = ", ".join(
    f"{name} {'string' if name in _TEXT_COLUMNS else MONEY_TYPE}"
    for name in EXPORT_COLUMNS
)

# Output is sorted by versioned key, then closing date.
EXPORT_ORDER = ["entityid2", "publish_date"]
COMPACT_ORDER = ["entityid", "publish_date"]


def ratio_column(name: str, null_on_zero: bool = False) -> Column:
    """Build one of :data:`RATIOS` from the source columns, before nulls are filled with zero."""
    ebitda = F.round("ebitda", 2)
    debt = col("totalbankingdebt")
    match name:
        case "totalbankingdebttoebitda":
            return gross_leverage(debt, ebitda, null_on_zero)
        case "netbankingdebttoebitda":
            return net_leverage(
                debt, F.round("cashandequivalents", 2), ebitda, null_on_zero
            )
        case "interestcoverage":
            return interest_cover(ebitda, col("interestexpense"), null_on_zero)
    raise KeyError(name)


def detail_column(name: str, params: RunParameters) -> Column:
    """Build the expression for a detail layout column from the report's fact columns."""
    match name:
        case "cdi":
            return coalesce("cdicode", lit(""))
        case "afm":
            return col("gc18")
        case "entityid":
            return col("customer_entityid")
        case "entityid2":
            return build_versioned_key("customer_entityid", "entityversion")
        case "statementid":
            return parse_integer("statementid")
        case "fnc_year":
            return col("statementyear").cast("string")
        case "publish_date":
            return date_key_to_string(col("statementdatekey_"))
        case "approveddate":
            return format_date_key(col("approveddate"))
        case "reference_date":
            return (
                format_date_key(col("run_date"))
                if params.stamp is None
                else lit(params.stamp)
            )
        case "profitbeforetax":
            # The only source measure that is published as null when missing.
            return to_money(col(name))
        case _ if name in ("financialid", "analyst", CAPITAL_CHANGE):
            return col(name)
        case _ if name in RATIOS:
            return ratio_column(name, params.null_on_zero)
        case _:
            return money_or_zero(col((PUBLISHED_MEASURES | PUBLISHED_METRICS)[name]))


def compact_column(name: str, params: RunParameters) -> Column:
    """Build a compact layout column. Three columns differ from the detail layout."""
    match name:
        case "cdi":
            return col("cdicode")
        case "inventory":
            return money_or_zero(col("inventory"))
        case "entityid":
            return detail_column("entityid2", params)
        case _:
            return detail_column(name, params)


def published(
    params: RunParameters, names: Iterable[str] = DETAIL_COLUMNS
) -> list[Column]:
    """Return aliased expressions for the given detail layout columns, or all of them by default."""
    return [_named_detail_column(name, params) for name in names]


# Cached because Columns are immutable and building these takes thousands of JVM calls.
@lru_cache(maxsize=512)
def _named_detail_column(name: str, params: RunParameters) -> Column:
    return detail_column(name, params).alias(name)


def to_export_layout(detail_df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Select the export columns, filling null gross leverage with zero as consumers require."""
    leverage_column = "totalbankingdebttoebitda"
    filled_df = detail_df.withColumn(leverage_column, coalesce(leverage_column, lit(0)))
    return filled_df.select(*keep, *EXPORT_COLUMNS)
