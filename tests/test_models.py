"""Learned queries meet their quality bars on the sf0.01 data: ranking
quality (area under the ROC curve) of the classifiers on the held-out year,
and absolute error of the regression against the training median."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flightdeck import jobs
from flightdeck.functions.columns import arrival_delay_minutes


def _auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    sorted_scores = scores[order]
    i = 0
    while i < len(scores):
        j = i
        while j + 1 < len(scores) and sorted_scores[j + 1] == sorted_scores[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_arrival_delay_classifier(spark, sf001):
    rows = jobs.arrival_delay_classifier(spark, sf001).collect()
    labels = [r.label for r in rows]
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    if min(labels.count(0), labels.count(1)) >= 200:
        assert _auc(labels, [r.score for r in rows]) >= 0.58


def test_cancellation_classifier(spark, sf001):
    df = jobs.cancellation_classifier(spark, sf001)
    rows = df.collect()
    expected = spark.read.parquet(f"{sf001}/flights.parquet").where("year = 2016").count()
    assert len(rows) == expected
    labels = [r.label for r in rows]
    if min(labels.count(0), labels.count(1)) >= 40:
        assert _auc(labels, [r.score for r in rows]) >= 0.56


def test_regression_beats_training_median(spark, sf001):
    out = jobs.arrival_delay_regression(spark, sf001)
    flights = spark.read.parquet(f"{sf001}/flights.parquet")
    median = (
        flights.where(F.col("year").isin(2014, 2015))
        .select(arrival_delay_minutes().alias("a"))
        .where("a IS NOT NULL")
        .agg(F.percentile("a", 0.5))
        .first()[0]
    )
    model_mae, baseline_mae = out.agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))), F.avg(F.abs(F.col("actual") - F.lit(median)))
    ).first()
    assert model_mae <= baseline_mae


def test_clusters_and_forecast(spark, sf001):
    clusters = jobs.airport_delay_clusters(spark, sf001).collect()
    assert {r.cluster for r in clusters} <= set(range(5))
    assert len({r.airport_code for r in clusters}) == len(clusters)
    forecast = jobs.departure_volume_forecast(spark, sf001).collect()
    assert all(r.year == 2016 and r.forecast_departures >= 0 for r in forecast)
