"""Sketch-based queries against their exact counterparts on the real tables."""

import math

import pytest
from pyspark.sql import functions as F

from lakeloom.plans import rentals, reviews, rides
from lakeloom.functions import parse_review_time
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_renters_estimate_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = {r.month: r.renters for r in rentals.run_monthly_active_renters(spark, root).collect()}
    approx = rentals.run_monthly_active_renters_approx(spark, root).collect()
    assert approx and {r.month for r in approx} == set(exact)
    for r in approx:
        assert abs(r.renters_estimate - exact[r.month]) <= 0.05 * exact[r.month]
    again = rentals.run_monthly_active_renters_approx(spark, root).collect()
    assert sorted(map(tuple, approx), key=str) == sorted(map(tuple, again), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reviewers_estimate_within_five_percent(spark, scale):
    root = data_dir(scale)
    raw = spark.read.parquet(f"{root}/app_reviews.parquet").withColumn("at", parse_review_time("at"))
    exact = {r.d: (r.n, r.u) for r in raw.filter(F.col("at").isNotNull()).groupBy(F.to_date("at").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_name").alias("u")).collect()}
    for r in reviews.run_reviews_daily_reviewers_approx(spark, root).collect():
        n, u = exact[r.review_date]
        assert r.reviews == n and abs(r.reviewers_estimate - u) <= 0.05 * u


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_routes_estimate_within_five_percent(spark, scale):
    root = data_dir(scale)
    r = rides.split_by_month(rides._raw(spark, root))
    exact = {x.month: x.u for x in r.filter(F.col("departure_id").isNotNull() & F.col("return_id").isNotNull())
             .groupBy("month").agg(F.count_distinct("departure_id", "return_id").alias("u")).collect()}
    for x in rides.run_rides_distinct_routes_approx(spark, root).collect():
        assert abs(x.routes_estimate - exact.get(x.month, 0)) <= 0.05 * exact.get(x.month, 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_hold_a_close_rank(spark, scale):
    root = data_dir(scale)
    r = rides.split_by_month(rides._raw(spark, root))
    values = {}
    for x in r.select("month", "duration_sec").collect():
        if x.duration_sec is not None and not math.isnan(x.duration_sec):
            values.setdefault(x.month, []).append(x.duration_sec)
    got = rides.run_rides_duration_quantiles_approx(spark, root).collect()
    assert {x.month for x in got} == set(values)
    for x in got:
        v = sorted(values[x.month])
        n = len(v)
        assert x.rides == n
        for q, est in ((0.5, x.p50_duration), (0.9, x.p90_duration)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, val in enumerate(v) if val == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
