"""Learned models, sketches and the cross-tab: held-out accuracy, known patterns and places,
error bounds and pivot totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans import breakdowns, learning


def test_arrest_model_beats_majority_on_held_out_rows(spark, sf001):
    row = jobs.arrest_likelihood_model(spark, sf001).collect()[0]
    assert row["train_rows"] > 4 * row["test_rows"] * 0.8
    assert row["area_under_roc"] > 0.6
    assert row["accuracy"] >= row["majority_accuracy"]


def test_forecast_repeats_an_exact_weekly_pattern(spark):
    # Made-up staged rows: district 'A' has (weekday + 1) incidents every day for 8 weeks.
    start = dt.date(2026, 1, 4)
    rows = []
    for d in range(56):
        day = start + dt.timedelta(days=d)
        for _ in range((day.isoweekday() % 7) + 1):
            rows.append(("A", day))
    staged = spark.createDataFrame(rows, "police_district string, crime_date date")
    out = learning.daily_count_forecast(staged, horizon=14).collect()
    assert len(out) == 14
    for r in out:
        assert r["forecast_incidents"] == (r["day"].isoweekday() % 7) + 1


def test_forecast_keeps_silent_districts_and_the_season(spark):
    # Made-up staged rows: two incidents a day in July, one on other days, for two years.
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(days=d) for d in range(731 + 181)]
    rows = [("A", day) for day in days for _ in range(2 if day.month == 7 else 1)]
    staged = spark.createDataFrame(rows + [("B", first)], "police_district string, crime_date date")
    out = learning.daily_count_forecast(staged, horizon=31).collect()
    means = {d: [r["forecast_incidents"] for r in out if r["police_district"] == d] for d in "AB"}
    assert days[-1] == dt.date(2026, 6, 30) and len(means["A"]) == len(means["B"]) == 31
    assert abs(sum(means["A"]) / 31 - 2) < 0.05
    assert set(means["B"]) == {0.0}


def test_hotspots_are_the_dense_places(spark):
    # Made-up staged rows: a thin lattice over the city and two crowded places.
    lattice = [(41.7 + i * 0.005, -87.8 + j * 0.005, False) for i in range(40) for j in range(40)]
    crowds = [(41.7512, -87.7013, True)] * 60 + [(41.8534, -87.6521, False)] * 30
    staged = spark.createDataFrame(
        lattice + crowds + [(None, -87.7, True)], "latitude double, longitude double, is_arrest boolean")
    first, second = learning.spatial_hotspot_clusters(staged).collect()
    assert first["incidents"] in range(60, 65) and first["arrests"] == 60
    assert second["incidents"] in range(30, 35) and second["arrests"] == 0
    assert abs(first["center_latitude"] - 41.7512) < 0.001 and abs(first["center_longitude"] + 87.7013) < 0.001


def test_scores_beat_the_overall_share(spark, sf001):
    scores = jobs.arrest_model_scores(spark, sf001).persist()
    assert scores.count() == jobs.staged_view(spark, sf001).count()
    label = F.col("is_arrest").cast("double")
    row = scores.agg(
        F.avg((F.col("arrest_probability") - label) ** 2).alias("error"), F.avg(label).alias("share"),
        F.avg("arrest_probability").alias("mean")).first()
    assert row["error"] <= 0.75 * row["share"] * (1 - row["share"])
    assert abs(row["mean"] - row["share"]) < 0.05


def test_pivot_rows_add_up_to_district_totals(spark, sf001):
    pivot = jobs.district_type_pivot(spark, sf001)
    type_cols = [c for c in pivot.columns if c != "police_district"]
    totals = {r["police_district"]: sum(r[c] for c in type_cols) for r in pivot.collect()}
    staged = jobs.staged_view(spark, sf001)
    expected = {r["police_district"]: r["count"] for r in staged.groupBy("police_district").count().collect()}
    assert totals == expected


def test_pivot_takes_any_type_text(spark):
    # Made-up types: differing in case only, with a dot, named like the key or like the missing type.
    types = ["THEFT", "Theft", "a.b", "police_district", "unknown", None, None]
    staged = spark.createDataFrame([("1", t) for t in types], "police_district string, crime_type string")
    pivot = breakdowns.district_type_pivot(staged)
    assert pivot.columns == ["police_district", "THEFT", "Theft_2", "a.b", "police_district_2", "unknown", "unknown_2"]
    assert [tuple(r) for r in pivot.collect()] == [("1", 1, 1, 1, 1, 1, 2)]


def test_block_sketches_keep_their_bounds(spark):
    # Made-up blocks: one holds a tenth, one 1.5 %, one 0.8 %, and the rest hold one incident each.
    block = F.when(F.col("id") < 20_000, "hot").when(F.col("id") < 23_000, " Warm  st").when(
        F.col("id") < 24_600, "cool").otherwise(F.concat(F.lit("b"), F.col("id")))
    staged = spark.range(200_000).select(
        F.when(F.col("id") % 4000 == 3999, "small").otherwise("large").alias("police_district"),
        block.alias("incident_occured_block"))
    heavy = {r["block"]: r["estimated_count"] for r in breakdowns.heavy_hitter_blocks_approx(staged).collect()}
    assert set(heavy) == {"HOT", "WARM ST"}
    assert abs(heavy["HOT"] - 20_000) <= 200 and abs(heavy["WARM ST"] - 3_000) <= 200
    exact = {r[0]: r[1] for r in staged.groupBy("police_district").agg(
        F.countDistinct("incident_occured_block")).collect()}
    got = {r["police_district"]: r["distinct_blocks"] for r in breakdowns.distinct_blocks_approx(staged).collect()}
    assert got["small"] == exact["small"] < 100
    assert abs(got["large"] - exact["large"]) <= 0.02 * exact["large"]
