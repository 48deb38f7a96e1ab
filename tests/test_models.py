"""Tests for model accuracy on held-out rows, data leakage and determinism."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from civiclake.catalog import DEFAULT_CATALOG
from civiclake.models import closure, forecast, gaps, sql, zones
from civiclake.schemas import SERVED_SCHEMA
from civiclake.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    run_sql,
    settings,
)


def held_out_accuracy(pdf, label):
    assert set(pdf[f"predicted_{label}"]) <= set(pdf[label][pdf.split == "train"])
    held_out = pdf[pdf.split == "test"]
    return (held_out[label] == held_out[f"predicted_{label}"]).mean()


def test_predict_category(spark, data_dir, sample_dir):
    predicted = gaps.predict_category(spark, data_dir)
    assert_matches_sql(
        predicted.select("record_id", "split", "category"),
        data_dir,
        sql.DESCRIBED_REQUESTS,
    )
    pdf = predicted.toPandas()
    assert pdf.confidence.between(0, 1).all()
    assert held_out_accuracy(pdf, "category") >= (0.9 if data_dir == sample_dir else 0)


def test_category_classifier_uses_full_text_and_fits_on_train_split_only(spark):
    def predict(rows):
        docs = [
            (record_id, json.dumps({"id": 1, "type": label, "description": text}))
            for record_id, label, text in rows
        ]
        result = gaps.classify_descriptions(
            make_df(spark, docs, "record_id bigint, doc string"), DEFAULT_CATALOG
        )
        return {row.record_id: row.predicted_category for row in result.collect()}

    held_out = [
        (5, "secret", "filler " * 5000 + "LAMP"),
        (10, "secret", "bin"),
        (15, "secret", "?!"),
        (20, "x", 12),
    ]
    assert predict(held_out) == {5: None, 10: None, 15: None}
    train = [
        (1, "waste", "bin"),
        (2, "waste", "bin"),
        (3, "light", "lamp"),
        (4, "light", "lamp"),
    ]
    predictions = predict(held_out + train)
    assert (predictions[5], predictions[10], predictions[15]) == (
        "light",
        "waste",
        "light",
    )


def test_predict_commune(spark, data_dir, sample_dir):
    predicted = gaps.predict_commune(spark, data_dir)
    assert_matches_sql(
        predicted.drop("predicted_commune"), data_dir, sql.LOCATED_REQUESTS
    )
    assert held_out_accuracy(predicted.toPandas(), "commune") >= (
        0.88 if data_dir == sample_dir else 0
    )


def test_predicts_commune_for_distant_point_if_training_data_exists(spark):
    outlier = {
        "id": 5,
        "request_id": "far",
        "commune": "secret",
        "latitude": -90.0,
        "longitude": 180.0,
    }
    train_row = {
        "id": 1,
        "request_id": "known",
        "commune": "Kara",
        "latitude": 9.5,
        "longitude": 1.2,
    }
    for rows, expected in (([outlier], {None}), ([outlier, train_row], {"Kara"})):
        assert {
            row.predicted_commune
            for row in gaps.predict_communes(
                make_df(spark, rows, SERVED_SCHEMA)
            ).collect()
        } == expected


def test_predict_slow_closure(spark, data_dir, sample_dir):
    scored = closure.predict_slow_closure(spark, data_dir)
    assert_matches_sql(scored.drop("risk"), data_dir, sql.FIRST_SEEN_UNCLOSED)
    assert scored.where("(risk BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    if data_dir == sample_dir:
        held_out = scored.where("split = 'test'")
        slow_risks, fast_risks = (
            held_out.where(condition).toPandas().risk
            for condition in ("is_slow", "NOT is_slow")
        )
        assert (
            np.sign(slow_risks.to_numpy()[:, None] - fast_risks.to_numpy()).mean() + 1
        ) / 2 >= 0.72


def test_closure_risk_does_not_leak_held_out_outcomes(spark, sample_dir):
    served = read_table(spark, sample_dir, "served_requests")
    dates = (date(2025, 9, 1), date(2025, 12, 1))
    scored = closure.score_slow_closure(served, *dates)
    first_ids = served.groupBy("request_id").agg(F.min("id").alias("first_id"))
    masked = (
        served.join(first_ids, "request_id")
        .join(scored, "request_id")
        .where("split = 'train' OR id = first_id")
    )
    assert collect_sorted_rows(
        closure.score_slow_closure(masked, *dates).drop("is_slow")
    ) == collect_sorted_rows(scored.drop("is_slow"))


def test_forecast_rows(spark, data_dir):
    result = forecast.forecast_daily_volume(spark, data_dir)
    assert_matches_sql(result.drop("forecast_requests"), data_dir, sql.ACTUAL_VOLUME)
    assert result.where("(forecast_requests BETWEEN 0 AND 1e9) IS NOT TRUE").isEmpty()


def test_forecast_beats_recent_mean_baseline_without_leakage(spark, large_dir):
    result = collect_sorted_rows(forecast.forecast_daily_volume(spark, large_dir))
    baseline = collect_sorted_rows(run_sql(large_dir, sql.VOLUME_WITH_RECENT_MEAN))
    errors = [
        sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
        for rows in (result, baseline)
    ]
    assert errors[0] < 0.97 * errors[1]

    masked_timestamp = expr(
        "if(request_timestamp < TIMESTAMP_NTZ '2025-12-01', request_timestamp, NULL)"
    )
    masked = read_table(spark, large_dir, "served_requests").withColumn(
        "request_timestamp", masked_timestamp
    )
    masked_result = collect_sorted_rows(
        forecast.forecast_volume(masked, date(2025, 1, 1), date(2025, 11, 30))
    )
    assert [row[3] for row in masked_result] == [row[3] for row in result]


def assert_valid_zones(result):
    for _, commune in result.toPandas().groupby("commune"):
        points = commune[["latitude", "longitude"]].to_numpy()
        centroids = (
            commune[["zone_no", "centre_latitude", "centre_longitude"]]
            .drop_duplicates()
            .sort_values("zone_no")
        )
        assert list(centroids.zone_no) == list(
            range(1, min(4, len(set(map(tuple, points)))) + 1)
        )
        centroids = centroids.to_numpy()[:, 1:]
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert (
            distances[np.arange(len(points)), commune.zone_no - 1]
            <= distances.min(axis=1) + 1e-12
        ).all()
        means = commune.groupby("zone_no")[["latitude", "longitude"]].mean().to_numpy()
        assert (np.linalg.norm(means - centroids, axis=1) <= 0.0005).all()
        assert (commune.groupby(["latitude", "longitude"]).zone_no.nunique() == 1).all()


def test_crew_zones(spark, data_dir):
    result = zones.crew_zones(spark, data_dir)
    assert_matches_sql(result.select(*result.columns[:4]), data_dir, sql.ZONED_REQUESTS)
    assert_valid_zones(result)


def test_commune_within_single_grid_cell_gets_four_zones(spark):
    base = {"commune": "Kara", "longitude": 1.2}
    rows = [
        base | {"id": n, "request_id": f"r{n}", "latitude": 9.5 + n * 1e-9}
        for n in range(6)
    ]
    assert_valid_zones(zones.assign_zones(make_df(spark, rows, SERVED_SCHEMA)))


@pytest.mark.parametrize(
    "model",
    [
        gaps.predict_category,
        gaps.predict_commune,
        closure.predict_slow_closure,
        forecast.forecast_daily_volume,
        zones.crew_zones,
    ],
)
def test_model_is_deterministic_across_partition_counts(spark, sample_dir, model):
    expected = collect_sorted_rows(model(spark, sample_dir))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_sorted_rows(model(spark, sample_dir)) == expected
