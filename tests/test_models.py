"""Tests for the ML models on held-out data, injected anomalies and insufficient training data."""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from ratedbooks import Warehouse
from ratedbooks.crosscheck import build_sql
from ratedbooks.models.anomalies import build_signals, statement_anomaly_scores
from ratedbooks.models.ebitda import impute_missing_ebitda
from ratedbooks.models.losses import next_year_loss_model
from ratedbooks.models.peers import PEER_FEATURES, peer_clusters
from tests.support import as_multiset, line, run_sql, statement, write_warehouse
from tests.tangled import make_edge_case_tables


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def tangled(tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("tangled"), make_edge_case_tables(seed=5)
    )


def annual_statements(source: str) -> pd.DataFrame:
    snapshot = run_sql(source, build_sql("latest_statement_snapshot"))
    return (
        snapshot.filter("statementmonths = 12 AND totalassets > 0")
        .df()
        .set_index("pkid_")
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_peer_clusters_are_compact_and_assign_rows_to_nearest_centroid(spark, sample):
    clusters_pdf = (
        peer_clusters(spark, sample).toPandas().set_index("pkid_").sort_index()
    )
    statements_pdf = annual_statements(sample).query("salesrevenues > 0").sort_index()
    ratios = {
        name: statements_pdf[num] / statements_pdf[denom]
        for name, (num, denom) in PEER_FEATURES.items()
    }
    features_pdf = pd.DataFrame(ratios).dropna().clip(0, 1)
    pd.testing.assert_frame_equal(clusters_pdf[list(PEER_FEATURES)], features_pdf)

    centroids_pdf = features_pdf.groupby(clusters_pdf.peer_group).mean()
    sq_distances = (
        (features_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(features_pdf)), clusters_pdf.peer_group
    ]
    assert list(centroids_pdf.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((features_pdf - features_pdf.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 5])
def test_creates_one_cluster_per_distinct_point_up_to_k(
    spark, tmp_path, distinct_points
):
    figures = dict.fromkeys(["salesrevenues", "totalassets", "totalliabilities"], 100)
    figures["netfixedassets"] = 1
    profits = [0, 100, "0.0001", "0.0002", "99.9999"][:distinct_points]
    rows = [
        statement(f"p{n}", "1", "1", "1", 2020, grossprofit=profit, ebitda=1, **figures)
        for n, profit in enumerate(profits + profits[:2] * 100)
    ]
    actual = peer_clusters(
        spark, write_warehouse(tmp_path, {"statement_version": rows})
    ).collect()
    assert len(actual) == len(rows)
    assert {row.peer_group for row in actual} == set(range(distinct_points))


def test_loss_model_is_calibrated_and_meets_baseline_auc_on_test_set(spark, data_dir):
    source = str(data_dir / "sf0.1")
    predictions_pdf = next_year_loss_model(spark, source).toPandas().set_index("pkid_")
    train_pdf, test_pdf = (
        predictions_pdf[predictions_pdf.subset == name] for name in ("train", "test")
    )
    statements_pdf = annual_statements(source).loc[test_pdf.index]
    baseline_auc = area_under_curve(
        -statements_pdf.netprofit / statements_pdf.totalassets, test_pdf.next_loss
    )

    assert train_pdf.loss_probability.mean() == pytest.approx(
        train_pdf.next_loss.mean(), abs=0.01
    )
    assert (
        area_under_curve(test_pdf.loss_probability, test_pdf.next_loss)
        >= baseline_auc - 0.02
    )


def test_losses_are_labelled_from_the_following_year(spark, tangled):
    keys = ["entityid", "financialid", "statementyear"]
    statements_pdf = (
        annual_statements(tangled).dropna(subset=[*keys, "netprofit"]).sort_index()
    )
    rows_by_key = {
        (r.entityid, r.financialid, r.statementyear): r
        for r in statements_pdf.itertuples()
    }
    expected = []
    for (entityid, financialid, year), row in rows_by_key.items():
        next_year_row = rows_by_key.get((entityid, financialid, year + 1))
        subset = (
            "score" if next_year_row is None else "train" if year <= 2019 else "test"
        )
        expected.append(
            (row.Index, next_year_row and int(next_year_row.netprofit < 0), subset)
        )

    actual = next_year_loss_model(spark, tangled).collect()
    assert as_multiset(
        (row.pkid_, row.next_loss, row.subset) for row in actual
    ) == as_multiset(expected)
    assert all(0 <= row.loss_probability <= 1 for row in actual)


@pytest.mark.parametrize(("first_year", "probability"), [(2020, None), (2018, 0.0)])
def test_loss_model_handles_empty_or_single_class_training_set(
    spark, tmp_path, first_year, probability
):
    rows = [
        statement(f"p{year}", "1", "1", "1", year, totalassets=10, netprofit=1)
        for year in range(first_year, 2022)
    ]
    predictions_df = next_year_loss_model(
        spark, write_warehouse(tmp_path, {"statement_version": rows})
    )
    assert [row.loss_probability for row in predictions_df.collect()] == [
        probability
    ] * len(rows)


def test_ebitda_estimate_beats_ebit_baseline_on_held_out_years(spark, sample):
    imputed_df = impute_missing_ebitda(spark, sample)
    test_pdf = (
        imputed_df.where("subset = 'test'")
        .drop("pkid_", "subset")
        .toPandas()
        .astype(float)
    )
    errors_pdf = (
        test_pdf[["estimated_ebitda", "ebit"]].sub(test_pdf.ebitda, axis=0).abs()
    )
    model_error, ebit_error = errors_pdf.div(test_pdf.totalassets, axis=0).mean()
    assert len(test_pdf) >= 100
    assert model_error <= 0.6 * ebit_error

    warehouse = Warehouse.from_folder(spark, sample)
    training_ebitda = when(col("statementyear") <= 2020, col("ebitda"))
    masked_df = warehouse["statement_version"].withColumn("ebitda", training_ebitda)
    masked_imputed_df = impute_missing_ebitda(
        spark, warehouse.with_tables(statement_version=masked_df)
    )
    estimate_cols = ["pkid_", "estimated_ebitda"]
    assert as_multiset(masked_imputed_df.select(estimate_cols)) == as_multiset(
        imputed_df.select(estimate_cols)
    )


def test_ebitda_is_estimated_for_all_rows_unless_training_set_is_empty(spark, tangled):
    statements_pdf = annual_statements(tangled).dropna(
        subset=["statementyear", "ebit", "netfixedassets"]
    )
    imputed_pdf = impute_missing_ebitda(spark, tangled).toPandas()
    assert sorted(imputed_pdf.pkid_) == sorted(statements_pdf.index)
    assert np.isfinite(imputed_pdf.estimated_ebitda).all()
    untrained_pdf = impute_missing_ebitda(
        spark, tangled, last_training_year=0
    ).toPandas()
    assert untrained_pdf.estimated_ebitda.isna().all()


def test_injected_anomalies_rank_highest(spark, tmp_path):
    rng = Random(6)
    statements, lines = [], []
    for borrower in map(str, range(60)):
        for year in (2019, 2020):
            pkid = f"{borrower}-{year}"
            size = rng.randint(950, 1050) * (1000 if pkid == "1-2020" else 1)
            liabilities = size * rng.randint(58, 62)
            figures = {
                "totalassets": size * 100,
                "totalliabilities": liabilities,
                "totequityreserves": size * (900 if pkid == "2-2019" else 100)
                - liabilities,
                "salesrevenues": size * rng.randint(95, 105),
                **dict.fromkeys(
                    ["grossprofit", "netfixedassets", "longtermdebt"], size * 30
                ),
                **dict.fromkeys(["ebitda", "netprofit"], size * rng.randint(8, 12)),
            }
            statements.append(
                statement(pkid, borrower, borrower, str(year), year, **figures)
            )
            unit = "1" if pkid == "3-2020" else "0"
            lines.append(line(borrower, str(year), 1, "2100", size * 30, unit))
    source = write_warehouse(
        tmp_path, {"statement_version": statements, "balance_line": lines}
    )

    top_anomalies = (
        statement_anomaly_scores(spark, source).where("anomaly_rank <= 3").collect()
    )
    category_by_signal = {
        signal: category
        for category, signals in build_signals().items()
        for signal in signals
    }
    assert {
        row.pkid_: category_by_signal[row.main_signal] for row in top_anomalies
    } == {
        "1-2020": "history_score",
        "2-2019": "peer_score",
        "3-2020": "ledger_score",
    }


def test_every_statement_has_anomaly_score_and_rank(spark, tangled):
    scores_pdf = statement_anomaly_scores(spark, tangled).toPandas()
    snapshot_pdf = run_sql(tangled, build_sql("latest_statement_snapshot")).df()
    assert sorted(scores_pdf.pkid_) == sorted(snapshot_pdf.pkid_)
    assert np.isfinite(scores_pdf.anomaly_score).all()
    assert (
        scores_pdf.anomaly_rank
        == scores_pdf.anomaly_score.rank(method="min", ascending=False)
    ).all()
