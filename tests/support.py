"""Helpers for building small synthetic DataFrames and warehouses, and for comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from ratedbooks.crosscheck import build_sql
from ratedbooks.plans.metrics import METRICS
from ratedbooks.sources.schemas import SCHEMAS

Tables = dict[str, list[dict]]

ACCOUNT_MAP = [
    {"metric": metric.name, "accountid": account, "factor": factor}
    for metric in METRICS
    for factor, accounts in ((1, metric.added), (-1, metric.subtracted))
    for account in accounts
]


def arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Decimals and timestamps may be strings; missing columns are null."""

    def cast_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
            return datetime.fromisoformat(value)
        return value

    records = [
        {name: cast_value(row[name], schema[name].dataType) for name in row}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_frame(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(arrow_table(schema, records), schema)


def write_table(
    path: Path, table: str, rows: Iterable[Mapping], without: Sequence[str] = ()
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(SCHEMAS[table], rows).drop_columns(without), path)


def write_warehouse(directory: Path, tables: Tables) -> str:
    """Write all source tables. Omitted tables are empty, except for the default account map."""
    tables = {"account_map": ACCOUNT_MAP, **tables}
    for table in SCHEMAS:
        write_table(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def read_warehouse(directory: Path) -> Tables:
    return {
        table: pq.read_table(directory / f"{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


def merge_tables(*parts: Tables) -> Tables:
    names = {name for part in parts for name in part}
    return {
        name: [row for part in parts for row in part.get(name, [])] for name in names
    }


def rating(
    entityid, context, approved="2022-03-01", loaded="2022-03-02", **overrides
) -> dict:
    return {
        "entityid": entityid,
        "financialcontext": context,
        "approveddate": approved,
        "sourcepopulateddate_": loaded,
        "isdeleted_": False,
        "islatestapprovedscenario": True,
        "isprimary": True,
        "modelid": "FA_FIN",
        **overrides,
    }


def statement(
    pkid, entityid, financialid, statementid, year, loaded="2022-01-01", **overrides
) -> dict:
    return {
        "pkid_": pkid,
        "entityid": entityid,
        "financialid": financialid,
        "statementid": statementid,
        "versionid_": 1,
        "statementyear": year,
        "statementmonths": 12,
        "statementdatekey_": year and year * 10_000 + 1231,
        "sourcepopulateddate_": loaded,
        **overrides,
    }


def line(
    financialid, statementid, version, account, balance, unit="0", loaded="2022-01-01"
) -> dict:
    return {
        "financialid": financialid,
        "statementid": statementid,
        "versionid_": version,
        "accountid": account,
        "originrounding": unit,
        "originbalance": balance,
        "sourcepopulateddate_": loaded,
    }


def customer(entityid, version=1, code="C", tax_number="T") -> dict:
    return {
        "entityid": entityid,
        "versionid_": version,
        "cdicode": code,
        "gc18": tax_number,
    }


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset. Floats keep 10 significant digits, as sums depend on row order."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans this thread runs in the block. The list is populated on exit."""
    plans = []
    job_description = uuid4().hex
    sc = spark.sparkContext
    sc.setJobDescription(job_description)
    try:
        yield plans
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    for execution in map(executions.apply, range(executions.size())):
        if execution.description() == job_description:
            plans.append(execution.physicalPlanDescription())


def shuffled_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the Spark application so far."""
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    return jvm_sc.statusStore().executorList(True).head().totalShuffleWrite()


def run_sql(source_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql)


def dtypes(result: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    """Return the column names and types in the format of Spark's ``DataFrame.dtypes``."""
    spark_types = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
    types = [str(data_type).lower() for data_type in result.types]
    return [
        (name, spark_types.get(t, t))
        for name, t in zip(result.columns, types, strict=True)
    ]


def assert_matches_sql(df: DataFrame, source_dir: str | Path, query_name: str) -> None:
    expected = run_sql(source_dir, build_sql(query_name))
    assert df.dtypes == dtypes(expected)
    assert as_multiset(df) == as_multiset(expected.fetchall())
