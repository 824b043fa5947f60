"""Tests for reading the warehouse and writing tables, files and views."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from ratedbooks import Warehouse
from ratedbooks.sources import files, sinks, tables
from ratedbooks.sources.formats import FORMATS
from ratedbooks.sources.schemas import SCHEMAS, SchemaError
from ratedbooks.sources.scratch import materialize, materialized, get_checkpoint_folder
from ratedbooks.sources.tables import ROWS_DATASET, StoredTable
from tests.support import arrow_table, as_multiset, customer, make_frame, write_table


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"))


def make_key_value_frame(spark, *rows):
    return make_frame(spark, "key string, value int", rows)


def with_write_failure(df):
    return df.repartition(2).withColumn("value", raise_error("disk full").cast("int"))


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda data: data.drop_columns("gc18"), "gc18 is missing"),
        (
            lambda data: data.set_column(1, "versionid_", pa.array(["1"])),
            "is string, not int",
        ),
    ],
)
def test_rejects_missing_or_mistyped_column(spark, tmp_path, change, complaint):
    data = arrow_table(SCHEMAS["entity_version"], [customer("71")])
    pq.write_table(change(data), tmp_path / "entity_version.parquet")
    with pytest.raises(SchemaError, match=complaint):
        Warehouse.from_folder(spark, str(tmp_path))["entity_version"]


@pytest.mark.parametrize("bad_file", ["0.parquet", "9.parquet", "x=a b%20c/5.parquet"])
def test_rejects_table_if_any_file_is_missing_a_column(spark, tmp_path, bad_file):
    folder = tmp_path / "entity_version.parquet"
    for i in range(1, 4):
        write_table(folder / f"{i}.parquet", "entity_version", [customer("71")])
    database = f"files_{bad_file[0]}"
    spark.sql(f"CREATE DATABASE {database}")
    spark.catalog.createTable(f"{database}.entity_version", str(folder))
    assert Warehouse.from_catalog(spark, database)["entity_version"].count() == 3

    write_table(folder / bad_file, "entity_version", [customer("72")], without=["gc18"])
    for warehouse in (
        Warehouse.from_folder(spark, str(tmp_path)),
        Warehouse.from_catalog(spark, database),
    ):
        with pytest.raises(SchemaError, match=f"gc18 is missing, in .*{bad_file}"):
            warehouse["entity_version"]


def test_reads_partition_column_from_path(spark, tmp_path):
    file = tmp_path / "entity_version.parquet" / "entityid=071" / "1.parquet"
    write_table(file, "entity_version", [customer("071")], without=["entityid"])
    df = Warehouse.from_folder(spark, str(tmp_path))["entity_version"]
    assert df.first().asDict() == customer("071")


def test_folder_and_catalog_sources_return_declared_columns(spark, tmp_path):
    ddl = "gc18 string, extra int, cdicode string, versionid_ int, EntityId string"
    source_df = make_frame(spark, ddl, [("T", 0, "C", 1, "71")])
    source_df.write.saveAsTable(
        "default.entity_mirror", path=str(tmp_path / "entity_mirror.parquet")
    )
    folder_warehouse = Warehouse.from_folder(spark, str(tmp_path))
    for warehouse in (folder_warehouse, Warehouse.from_catalog(spark, "default")):
        assert [row.asDict() for row in warehouse["entity_mirror"].collect()] == [
            customer("71")
        ]


def test_replace_overwrites_all_existing_rows(spark, table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(
        make_key_value_frame(spark, ("a", 1)),
        rejected=make_key_value_frame(spark, ("x", 0)),
    )
    old_location = table.location()
    table.replace(
        make_key_value_frame(spark, ("b", 2)),
        {"run": 2},
        rejected=make_key_value_frame(spark),
    )

    assert (
        as_multiset(table.read())
        == as_multiset(spark.read.parquet(table.location()))
        == as_multiset([("b", 2)])
    )
    assert table.read("rejected").isEmpty()
    assert table.notes() == {"run": 2}
    assert table.obsolete_folders() == [
        old_location.replace("/rows/", "/rejected/"),
        old_location,
    ]


@pytest.mark.parametrize("change", ["replace", "append", "upsert"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, change):
    def apply_change(df):
        key_args = (
            [make_key_value_frame(spark, ("a", 0)).select("key")]
            if change == "upsert"
            else []
        )
        getattr(table, change)(df, *key_args)

    table.replace(make_key_value_frame(spark, ("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        apply_change(with_write_failure(make_key_value_frame(spark, ("a", 2))))
    assert as_multiset(table.read()) == as_multiset([("a", 1)])

    apply_change(make_key_value_frame(spark, ("a", 2)))
    assert as_multiset(table.read()) == as_multiset(
        [("a", 1), ("a", 2)] if change == "append" else [("a", 2)]
    )


def test_upserts_insert_update_and_delete_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_PER_COMPACTION", 2)
    expected = []
    changes = [
        (["a", None], [("a", 1), ("a", 1), (None, 1)]),
        (["b"], [("b", 2)]),
        ([None, "b"], [(None, 3)]),
        (["c"], [("c", 4)]),
        (["c", "b"], [("b", 5)]),
        ([], []),
    ]
    for keys, rows in changes:
        table.upsert(
            make_key_value_frame(spark, *rows),
            make_frame(spark, "key string", [(key,) for key in keys]),
        )
        expected = [row for row in expected if row[0] not in keys] + rows
        assert as_multiset(table.read()) == as_multiset(expected)
    assert any(folder.endswith("rows/layer=1") for folder in table.obsolete_folders())


def test_appends_are_compacted_even_after_failed_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 3)
    original_scan = table._scan
    for batch_id in range(20):
        if batch_id == 5:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="disk full"
            ):
                patch.setattr(
                    table,
                    "_scan",
                    lambda *args: with_write_failure(original_scan(*args)),
                )
                table.append(
                    make_key_value_frame(spark, ("a", batch_id)), {"batch": batch_id}
                )
        else:
            table.append(
                make_key_value_frame(spark, ("a", batch_id)), {"batch": batch_id}
            )
        assert table.notes() == {"batch": batch_id}
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 5
    assert as_multiset(table.read()) == as_multiset(
        ("a", batch_id) for batch_id in range(20)
    )


def test_served_view_reflects_changes_from_any_writer(spark, table):
    def make_reserved_word_frame(*rows):
        return make_key_value_frame(spark, *rows).toDF("key", "order by")

    table.replace(make_reserved_word_frame(("a", 1), (None, 2)))
    table.serve_as("select")
    other_writer = StoredTable(spark, table.path)
    other_writer.append(make_reserved_word_frame(("b", 3)))
    other_writer.upsert(
        make_reserved_word_frame((None, 4)),
        make_key_value_frame(spark, ("a", 0), (None, 0)).select("key"),
    )
    view_df = spark.newSession().sql("SELECT * FROM `select`")
    assert (
        as_multiset(view_df)
        == as_multiset(table.read())
        == as_multiset([("b", 3), (None, 4)])
    )


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(make_key_value_frame(spark, ("a", 1)))
    with pytest.raises(SchemaError):
        table.append(make_frame(spark, "key string, value string", [("b", "two")]))
    assert as_multiset(table.read()) == as_multiset([("a", 1)])


def test_restores_earlier_version(spark, table):
    table.replace(make_key_value_frame(spark, ("a", 1)), {"run": 1})
    first_version = table.version()
    table.replace(make_key_value_frame(spark, ("b", 2)), {"run": 2})
    table.restore(first_version)
    table.append(make_key_value_frame(spark, ("c", 3)), table.notes())
    assert (as_multiset(table.read()), table.notes()) == (
        as_multiset([("a", 1), ("c", 3)]),
        {"run": 1},
    )


def test_preserves_partition_column_type_and_position(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by={ROWS_DATASET: "key"})
    for rows in ([], [("007", 1)], [], [("8", 2)]):
        table.append(make_key_value_frame(spark, *rows))
    assert as_multiset(table.read()) == as_multiset([("007", 1), ("8", 2)])


def test_existing_commit_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "1.json")
    files.create_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


@pytest.mark.parametrize("file_format", FORMATS)
def test_exported_files_round_trip_edge_case_values(spark, tmp_path, file_format):
    texts = [
        "",
        None,
        " ",
        " 007 ",
        "null",
        "\\N",
        '"',
        '""',
        'a,"b"\nc',
        "a\r\nb",
        "#1",
        "Ω\\",
    ]
    amounts = ["99999999999999999.99", "-0.01", "0.00", None]
    rows = [(text, amount) for text in texts for amount in amounts]
    df = make_frame(spark, "text string, amount decimal(19,2)", rows)
    sinks.export_files(df, str(tmp_path), ["text"], file_format)
    assert as_multiset(StoredTable(spark, str(tmp_path)).read()) == as_multiset(df)


def test_reload_inserts_by_position_and_view_updates_when_recreated(spark, table):
    table.replace(sinks.create_empty_frame(spark, "name string, total bigint"))
    table.create_view("totals", ["total"])
    sinks.reload_table(table, make_key_value_frame(spark, ("a", 1)))
    assert table.read().dtypes == [("name", "string"), ("total", "bigint")]
    assert spark.table("totals").isEmpty()

    table.create_view("totals", ["total"])
    assert as_multiset(spark.newSession().table("totals")) == as_multiset([(1,)])
    with pytest.raises(SchemaError):
        sinks.reload_table(table, make_key_value_frame(spark, ("a", 1)).select("key"))


def test_scratch_tables_are_written_to_checkpoint_folder(spark):
    df = make_key_value_frame(spark, ("a", 1))
    checkpoint_path = urlparse(
        files.qualify_path(spark, get_checkpoint_folder(spark))
    ).path
    assert all(
        urlparse(uri).path.startswith(checkpoint_path)
        for uri in materialize(df).inputFiles()
    )

    with materialized(spark, df) as materialized_df:
        data_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert as_multiset(materialized_df) == as_multiset(df)
    assert not data_file.parent.exists()
