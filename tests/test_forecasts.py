"""Forecasts: complete rows, no use of later rows, and errors well below those of plain averages."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeloom.plans import forecasts
from lakeloom.plans.rides import split_by_month
from tests.compare import data_dir

CUTOFF, LAST = dt.date(2024, 9, 1), dt.date(2024, 10, 31)
RIDES = "departure timestamp_ntz, departure_id string"


def rides_of(spark, scale):
    return split_by_month(spark.read.parquet(f"{data_dir(scale)}/bike_rides.parquet"))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_station_demand_rows_and_error(spark, scale):
    rides = [(r[0], r[1].date()) for r in rides_of(spark, scale).select("departure_id", "departure").collect() if r[0] is not None]
    actual, last_year = Counter(rides), Counter(s for s, d in rides if dt.date(2023, 9, 1) <= d <= dt.date(2023, 10, 31))
    days = [CUTOFF + dt.timedelta(days=i) for i in range(61)]
    got = forecasts.run_station_demand_forecast(spark, data_dir(scale)).collect()
    assert {(r.station_id, r.day): r.rides for r in got} == {(s, d): actual[s, d] for s in {s for s, d in rides if d < CUTOFF} for d in days}
    assert len(got) == len({(r.station_id, r.day) for r in got}) and all(0 <= r.expected < math.inf for r in got)
    error = sum((r.expected - r.rides) ** 2 for r in got)
    assert error < sum((last_year[r.station_id] / 61 - r.rides) ** 2 for r in got)


def test_later_rides_change_no_demand_forecast(spark):
    rides = rides_of(spark, "sf0.01")
    forecast = lambda df: sorted((r.station_id, r.day, r.expected) for r in forecasts.station_demand(df, CUTOFF, LAST).collect())
    assert forecast(rides) == forecast(rides.where("departure < '2024-09-01'").repartition(5))


def test_demand_follows_season_growth_and_new_stations(spark):
    """Two rides a day in summer and one in autumn, twice as many in the last year; B opened in August and takes half."""
    rows = []
    for year, times in ((2022, 1), (2023, 1), (2024, 2)):
        day = dt.datetime(year, 5, 1)
        while day < dt.datetime(year, 11, 1) and day < dt.datetime(2024, 9, 1):
            n = times * (4 if day.month < 9 else 2)
            new = n // 2 if day >= dt.datetime(2024, 8, 1) else 0
            rows += [(day, "A")] * (n - new) + [(day, "B")] * new
            day += dt.timedelta(days=1)
    got = {(r.station_id, r.day): r.expected for r in forecasts.station_demand(spark.createDataFrame(rows, RIDES), CUTOFF, dt.date(2024, 12, 31)).collect()}
    october, winter = dt.date(2024, 10, 10), dt.date(2024, 12, 20)
    assert 1.2 < got["B", october] < 2.5 and got["A", october] > got["B", october]
    assert got["A", october] < got["A", CUTOFF] and got["A", winter] == got["B", winter] == 0


def test_demand_of_few_or_no_rides(spark):
    one = [(dt.datetime(2024, 8, 31, 23), "A"), (dt.datetime(2024, 8, 31), None), (dt.datetime(2024, 9, 1), "B")]
    got = forecasts.station_demand(spark.createDataFrame(one, RIDES), CUTOFF, CUTOFF).collect()
    assert [tuple(r) for r in got] == [("A", CUTOFF, 1.0, 0)]
    assert forecasts.station_demand(spark.createDataFrame([], RIDES), CUTOFF, LAST).count() == 0


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_churn_rows_and_error(spark, scale):
    cutoff, end = dt.datetime(2025, 7, 1), dt.datetime(2025, 9, 29)
    visits = [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/rental.parquet").select("customer_id", "rental_date").collect() if None not in tuple(r)]
    stayed = {c for c, at in visits if cutoff <= at < end}
    got = forecasts.run_renter_churn_risk(spark, data_dir(scale)).collect()
    assert {r.customer_id: r.lost for r in got} == {c: c not in stayed for c, at in visits if at < cutoff}
    assert len(got) == len({r.customer_id for r in got}) and all(0 <= r.risk <= 1 for r in got)
    lost, kept = [r.risk for r in got if r.lost], [r.risk for r in got if not r.lost]
    s = len(lost) / len(got)
    assert (sum((1 - x) ** 2 for x in lost) + sum(x ** 2 for x in kept)) / len(got) < 0.9 * s * (1 - s)
    assert sum((a > b) + (a == b) / 2 for a in lost for b in kept) > 0.7 * len(lost) * len(kept)


def test_later_rentals_change_no_risk(spark):
    rental = spark.read.parquet(f"{data_dir('sf0.01')}/rental.parquet")
    risks = lambda df: {r.customer_id: r.risk for r in forecasts.churn_risk(df, dt.datetime(2025, 7, 1)).collect()}
    changed = rental.where("rental_date < '2025-07-01'").withColumn("return_date", F.lit(None).cast("timestamp_ntz"))
    assert risks(rental) == risks(changed)


def test_churn_without_history(spark):
    rows = [(1, dt.datetime(2025, 6, 30)), (2, dt.datetime(2025, 7, 1)), (None, dt.datetime(2025, 6, 1)), (3, None)]
    schema = "customer_id long, rental_date timestamp_ntz"
    assert [tuple(r) for r in forecasts.churn_risk(spark.createDataFrame(rows, schema), dt.datetime(2025, 7, 1)).collect()] == [(1, 0.5, True)]
    assert forecasts.churn_risk(spark.createDataFrame([], schema), dt.datetime(2025, 7, 1)).count() == 0
