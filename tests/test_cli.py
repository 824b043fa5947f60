"""Test the CLI using the shared test SparkSession."""

from __future__ import annotations

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ratedbooks import cli
from ratedbooks.sources.tables import StoredTable
from tests.support import as_multiset, rating, write_table, write_warehouse
from tests.worked_example import WORKED_EXAMPLE


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    source = write_warehouse(tmp_path / "source", WORKED_EXAMPLE)

    def run_command(command: str) -> tuple[int, str]:
        status = cli.main(
            [*command.split(), "--source", source, "--target", str(tmp_path / "out")]
        )
        return status, capsys.readouterr().out.strip()

    return run_command


def test_export_prints_output_directory(run):
    status, output_dir = run("export --run-date 2022-08-05 --format csv")
    (csv_path,) = Path(urlparse(output_dir).path).glob("*.csv")
    rows = list(csv.DictReader(csv_path.read_text().splitlines()))
    assert status == 0
    assert [(row["fnc_year"], row["reference_date"]) for row in rows] == [
        (year, "20220805") for year in ("2017", "2019", "2020")
    ]


def test_failed_refresh_prints_false_and_exits_with_error(run, tmp_path):
    write_table(tmp_path / "source" / "rating_scenario.parquet", "entity_version", [])
    assert run("refresh --run-date 2022-08-05 --view commanded") == (1, "false")


def test_query_uses_run_date_argument(run, spark):
    _, output_dir = run(
        "query latest_approved_rating --run-date 2021-12-31 --migration-day 2020-12-31"
    )
    assert as_multiset(
        spark.read.parquet(output_dir).select("entityid")
    ) == as_multiset([("71",), ("72",)])


def test_stream_has_no_approval_date_cutoff_by_default(run, spark, tmp_path):
    future_rating = rating("71", "7001:1#71;1#0:#1:1", approved="2031-01-01")
    write_table(
        tmp_path / "rating_scenario" / "1.parquet", "rating_scenario", [future_rating]
    )
    assert run(f"stream latest-ratings --landing {tmp_path}") == (0, "")
    assert StoredTable(spark, str(tmp_path / "out" / "table")).read().count() == 1


def test_every_query_is_listed_with_a_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.all_queries().keys()
