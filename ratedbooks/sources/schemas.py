"""Declared schemas of the warehouse tables. All columns are nullable and rows may be duplicated."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The warehouse load timestamp, used in all point-in-time comparisons.
LOAD_TIME = "sourcepopulateddate_"

# The incrementally loaded tables, and the full set of report inputs.
HISTORY_FEEDS = ("rating_scenario", "balance_line", "statement_version")
REPORT_SOURCES = (*HISTORY_FEEDS, "entity_version")

# The financial measures stored with each statement version, in column order.
MEASURES = (
    "netfixedassets",
    "cashandequivalents",
    "totalassets",
    "totequityreserves",
    "commonsharecapital",
    "sharepremium",
    "totalliabilities",
    "salesrevenues",
    "grossprofit",
    "ebitda",
    "profitbeforetax",
    "netprofit",
    "workingcapital",
    "dcfcffrmoperact",
    "dcfcffrominvestact",
    "dcfcffromfinact",
    "grossprofitmargin",
    "netprofitmargin",
    "ebitdamargin",
    "debttoequity",
    "returnonassets",
    "returnontoteqres",
    "currentratio",
    "quickratio",
    "goodwill",
    "ebit",
    "longtermdebt",
    "dividendspayable",
    "interestcoverage",
)

_MEASURE_TYPE = DecimalType(23, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LEDGER_SCHEMA = _build_schema(
    financialid=StringType(),
    statementid=StringType(),
    versionid_=IntegerType(),
    accountid=StringType(),
    originrounding=StringType(),
    originbalance=_MEASURE_TYPE,
    sourcepopulateddate_=TimestampNTZType(),
)

_CUSTOMER_SCHEMA = _build_schema(
    entityid=StringType(),
    versionid_=IntegerType(),
    cdicode=StringType(),
    gc18=StringType(),
)

SCHEMAS = {
    "rating_scenario": _build_schema(
        entityid=StringType(),
        financialcontext=StringType(),
        approveddate=TimestampNTZType(),
        updateddate_=TimestampNTZType(),
        sourcepopulateddate_=TimestampNTZType(),
        isdeleted_=BooleanType(),
        islatestapprovedscenario=BooleanType(),
        isprimary=BooleanType(),
        modelid=StringType(),
    ),
    "balance_line": _LEDGER_SCHEMA,
    "balance_latest": _LEDGER_SCHEMA,
    "statement_version": _build_schema(
        pkid_=StringType(),
        entityid=StringType(),
        financialid=StringType(),
        statementid=StringType(),
        versionid_=IntegerType(),
        statementyear=IntegerType(),
        statementmonths=IntegerType(),
        statementdatekey_=IntegerType(),
        analyst=StringType(),
        sourcepopulateddate_=TimestampNTZType(),
        **dict.fromkeys(MEASURES, _MEASURE_TYPE),
    ),
    "entity_version": _CUSTOMER_SCHEMA,
    "entity_mirror": _CUSTOMER_SCHEMA,
    "metric_request": _build_schema(
        request_id=LongType(),
        entityid=StringType(),
        statementid=StringType(),
        metric=StringType(),
    ),
    "review_request": _build_schema(
        review_id=LongType(),
        entityid=StringType(),
        entityversion=IntegerType(),
        publish_date=StringType(),
    ),
    "account_map": _build_schema(
        metric=StringType(), accountid=StringType(), factor=IntegerType()
    ),
    "run_calendar": _build_schema(run_id=LongType(), ref_date=DateType()),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` if a declared column of ``table`` is missing or mistyped.

    Spark would otherwise fill a missing column with nulls, which the report would publish as zeros.
    Extra columns and timestamps written with a time zone are allowed.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual != expected and (actual, expected) != (
            TimestampType(),
            TimestampNTZType(),
        ):
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
