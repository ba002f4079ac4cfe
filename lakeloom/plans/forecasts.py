"""Forecasts from counts of the past: rides per station and day, and customers who are about to leave.

Both learn from earlier dates at which the outcome is already known, with grouped integer counts only.
The same rows so give the same forecast on every run, and rows after the cutoff cannot change it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakeloom.functions import day_key, micros_between
from lakeloom.plans.rides import split_by_month
from lakeloom.session import materialize
from lakeloom.sources import load_table

_YEAR = 364  # days: whole weeks, so that a day is compared with the same weekday
_DAY = 24 * 3_600_000_000


# --- station_demand_forecast --------------------------------------------------------------

def _service_level(totals: DataFrame, days: int, reach: int = 10) -> DataFrame:
    """Rides of all stations expected on each of the ``days`` days from the cutoff on: (ahead, level).

    ``totals`` has one row per past day: ``age`` in days before the cutoff, and ``total`` rides. The level of a
    day is the mean of the days around it in each earlier year, scaled by how much the service has grown
    since. Days on which nobody rode are left out of that mean, so the end of a season keeps its level. A
    time of year at which nobody ever rode gets 0. Without an earlier year it is the mean of the past days.
    """
    years = totals.groupBy(F.floor((F.col("age") - 1) / _YEAR).alias("year")).agg(
        F.sum("total").alias("rides"), F.avg("total").alias("mean"), F.max("age").alias("oldest"))
    everything = Window.partitionBy(F.lit(0))  # one row per year
    years = years.select(
        "year", F.max("oldest").over(everything).alias("oldest"),
        F.min_by("mean", "year").over(everything).alias("mean"),
        F.max(F.when(F.col("year") == 0, F.col("rides"))).over(everything).alias("now"), "rides")
    # A year that the history covers only in part tells nothing about growth.
    growth = F.when(F.col("oldest") >= (F.col("year") + 1) * _YEAR, F.col("now") / F.col("rides"))
    grid = years.select("year", "oldest", "mean", F.coalesce(growth, F.lit(1.0)).alias("growth"),
                        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))

    near = totals.select("total", "age", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("shift"))
    place = F.col("shift") - F.col("age")
    near = near.select("total", F.pmod(place, F.lit(_YEAR)).alias("ahead"), F.ceil(-place / _YEAR).alias("year")).where(
        (F.col("year") >= 1) & (F.col("ahead") < days))
    around = near.groupBy("year", "ahead").agg(F.avg("total").alias("around"))

    known = F.col("oldest") >= F.col("year") * _YEAR + reach
    # Added up in a fixed order, so that the last digits are the same on every run.
    past = F.when(F.col("year") >= 1, F.coalesce("around", F.when(known, 0.0)) * F.col("growth"))
    return grid.join(around, ["year", "ahead"], "left").groupBy("ahead").agg(
        F.coalesce(F.sort_array(F.collect_list(past)), F.array()).alias("levels"), F.first("mean").alias("mean")).select(
        "ahead", F.when(F.size("levels") == 0, F.col("mean")).otherwise(
            F.aggregate("levels", F.lit(0.0), lambda a, b: a + b) / F.size("levels")).alias("level"))


def station_demand(rides: DataFrame, cutoff: dt.date, last_day: dt.date, half_life: int = _YEAR) -> DataFrame:
    """Per station with a ride before ``cutoff`` and day from then to ``last_day``: expected and actual rides.

    A station's forecast is its share of all rides times the level of the whole service on that day, as a
    single station has too few rides to show a season of its own. Rides lose half their weight for the share in
    ``half_life`` days, and only days since the station's first ride count. Rides without a station are left out.
    """
    start, days = F.lit(cutoff), (last_day - cutoff).days + 1
    daily = rides.where(F.col("departure_id").isNotNull()).groupBy("departure_id", day_key("departure").alias("day")).agg(F.count(F.lit(1)).alias("rides"))
    daily = materialize(daily.where(F.col("day") <= F.lit(last_day)), "station_days")
    weight = F.floor(F.pow(F.lit(2.0), 20 - F.col("age") / half_life)).cast("bigint")  # whole numbers add up exactly
    past = daily.where(F.col("day") < start).withColumn("age", F.datediff(start, "day"))

    totals = past.groupBy("age").agg(F.sum("rides").alias("total"))
    since = totals.select(F.col("age").alias("first"), F.sum(F.col("total") * weight).over(  # one row per day
        Window.partitionBy(F.lit(0)).orderBy("age")).alias("all_rides"))
    stations = past.groupBy("departure_id").agg(F.sum(F.col("rides") * weight).alias("own"), F.max("age").alias("first")).join(since, "first")
    stations = stations.select("departure_id", F.when(F.col("all_rides") > 0, F.col("own") / F.col("all_rides")).otherwise(0.0).alias("share"),
                               F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    forecast = stations.join(_service_level(totals, days), "ahead").select(
        "departure_id", F.date_add(start, F.col("ahead")).alias("day"), (F.col("share") * F.col("level")).alias("expected"))
    return forecast.join(daily, ["departure_id", "day"], "left").select(
        F.col("departure_id").alias("station_id"), "day", "expected", F.coalesce("rides", F.lit(0)).alias("rides"))


def run_station_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return station_demand(split_by_month(load_table(spark, root, "bike_rides")), dt.date(2024, 9, 1), dt.date(2024, 10, 31))


# --- renter_churn_risk --------------------------------------------------------------------

def _smoothed(lost: Column, seen: Column, towards: Column, weight: int = 10) -> Column:
    """The share of lost customers, drawn towards a broader group's share where few were seen."""
    return (lost + towards * weight) / (seen + weight)


def churn_risk(rental: DataFrame, cutoff: dt.datetime, days: int = 90, lookback: int = 4) -> DataFrame:
    """Per customer with a rental before ``cutoff``: the risk of no rental in the next ``days`` days, and whether it came so.

    The same question is asked at ``lookback`` earlier dates, each ``days`` days before the next, where the answer
    is known at the cutoff. A customer's risk is the share lost among past customers with about as many rentals
    and about as long since the last one.
    """
    at = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    length = F.lit(days * _DAY)
    visits = rental.where("customer_id is not null and rental_date is not null").select(
        "customer_id", micros_between(at, "rental_date").alias("after"))
    periods = visits.groupBy("customer_id", F.floor(F.col("after") / length).alias("period")).agg(
        F.count(F.lit(1)).alias("rentals"), F.max("after").alias("last")).where("period <= 0")
    # A period counts as history at every later date, and as the outcome at its own start.
    dated = periods.select("*", F.explode(F.sequence(F.lit(0), F.least(-F.col("period"), F.lit(lookback)))).alias("ago"))
    before = F.col("period") < -F.col("ago")
    customers = dated.groupBy("customer_id", "ago").agg(
        F.sum(F.when(before, F.col("rentals"))).alias("rentals"), F.max(F.when(before, F.col("last"))).alias("last"),
        (~F.bool_or(~before)).alias("lost")).where("rentals is not null")
    idle = -(F.col("last") + F.col("ago") * length) / _DAY
    customers = materialize(customers.select(
        "customer_id", "ago", "lost", F.floor(2 * F.log2("rentals")).alias("often"),
        F.least(F.floor(idle / 30), F.lit(6)).alias("idle")), "renter_history")

    counts = customers.where("ago > 0").groupBy("often", "idle").agg(F.count_if("lost").alias("lost"), F.count(F.lit(1)).alias("seen"))
    groups = customers.where("ago = 0").select("often", "idle").distinct().join(counts.withColumnRenamed("lost", "gone"), ["often", "idle"], "full")
    own, everyone = Window.partitionBy("often"), Window.partitionBy(F.lit(0))  # a few hundred groups at most
    total = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0))
    overall = _smoothed(total("gone", everyone), total("seen", everyone), F.lit(0.5), 2)
    risks = groups.select("often", "idle", _smoothed(
        F.coalesce("gone", F.lit(0)), F.coalesce("seen", F.lit(0)), _smoothed(total("gone", own), total("seen", own), overall)).alias("risk"))
    return customers.where("ago = 0").join(risks, ["often", "idle"]).select("customer_id", "risk", "lost")


def run_renter_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return churn_risk(load_table(spark, root, "rental"), dt.datetime(2025, 7, 1))
