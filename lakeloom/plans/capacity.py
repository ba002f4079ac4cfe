"""Where bikes or film copies run short: states counted over time.

Every job turns rows with a start and an end into changes at moments and sums these in order.
Changes are aggregated per moment first, and timelines are summed in parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeloom import schemas
from lakeloom.functions import day_key, day_start, micros_of, month_key, parse_ride_time
from lakeloom.operators import held_spans, running_totals
from lakeloom.sources import load_table

AS_OF = dt.datetime(2025, 10, 1)


def _moment(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# --- film_stockouts -----------------------------------------------------------------------

def copies_out(rental: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """(inventory_id, at, change): when each copy leaves (1) and is back (-1).

    Overlapping and touching rentals of a copy are one absence. Open rentals last until ``as_of``,
    and nothing after it counts.
    """
    end = F.least(F.coalesce("return_date", _moment(as_of)), _moment(as_of))
    out = rental.select("inventory_id", F.col("rental_date").alias("start"), end.alias("end")).where("start < end")
    events = out.select("inventory_id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("e"))
    totals = running_totals(events.select("inventory_id", "e.*"), ["inventory_id"], month_key("at"))
    return held_spans(totals, F.col("total") > 0, F.col("total") > F.col("change")).select("inventory_id", "at", F.col("step").alias("change"))


def film_stockouts(inventory: DataFrame, rental: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per film and store: copies, the spans of time in which all of them were out, and the hours in these."""
    held = inventory.where("film_id is not null").select("inventory_id", "film_id", "store_id")
    copies = held.groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("copies"))
    moves = copies_out(rental.where("inventory_id is not null"), as_of).join(held, "inventory_id")
    totals = running_totals(moves, ["film_id", "store_id"], month_key("at"))
    keys = copies.select(F.col("film_id").alias("_film"), F.col("store_id").alias("_store"), "copies")
    totals = totals.join(keys, (F.col("film_id") == F.col("_film")) & F.col("store_id").eqNullSafe(F.col("_store")))
    spans = held_spans(totals, F.col("total") == F.col("copies"), F.col("total") - F.col("change") == F.col("copies"))
    # Ends minus starts is the length of all spans together.
    found = spans.groupBy("_film", "_store").agg(
        F.count_if(F.col("step") == 1).alias("stockouts"), (-F.sum(F.col("step") * micros_of("at")) / F.lit(3.6e9)).alias("hours_out"))
    rows = copies.join(found, (F.col("film_id") == F.col("_film")) & F.col("store_id").eqNullSafe(F.col("_store")), "left")
    return rows.select("film_id", "store_id", "copies", F.coalesce("stockouts", F.lit(0)).alias("stockouts"), F.coalesce("hours_out", F.lit(0.0)).alias("hours_out"))


def run_film_stockouts(spark: SparkSession, root: str) -> DataFrame:
    return film_stockouts(load_table(spark, root, "inventory"), load_table(spark, root, "rental"))


# --- bikes --------------------------------------------------------------------------------

def distinct_rides(raw: DataFrame) -> DataFrame:
    """Exported rides with parsed times; rows that are equal in every column were exported twice and count once."""
    once = raw.select(*schemas.BIKE_RIDES.names).distinct()
    return once.withColumns({"departure": parse_ride_time("departure"), "return": parse_ride_time("return")})


def peak_in_use(rides: DataFrame) -> DataFrame:
    """Per day with departures: the most bikes under way at one moment, and the first such moment.

    Bikes that left on earlier days count from midnight on.
    """
    trips = rides.where(F.col("return") > F.col("departure")).select("departure", "return")
    days = trips.select(day_start("departure").alias("at")).distinct()
    events = trips.select(F.explode(F.array(
        F.struct(F.col("departure").alias("at"), F.lit(1).alias("change")), F.struct(F.col("return").alias("at"), F.lit(-1).alias("change")))).alias("e"))
    # A change of 0 at midnight shows how many are still under way then.
    totals = running_totals(events.select("e.*").union(days.select("at", F.lit(0))), [], day_key("at"))
    best = totals.groupBy(F.col("part").alias("day")).agg(F.min(F.struct((-F.col("total")).alias("low"), "at")).alias("best"))
    best = best.join(days.select(day_key("at").alias("day")), "day", "left_semi")
    return best.select("day", (-F.col("best.low")).alias("peak"), F.col("best.at").alias("peak_at"))


def run_rides_peak_in_use(spark: SparkSession, root: str) -> DataFrame:
    return peak_in_use(distinct_rides(load_table(spark, root, "bike_rides")))


def station_bikes_needed(rides: DataFrame) -> DataFrame:
    """Per station and day: bikes and free docks it needs at midnight so that it never runs empty or full."""
    sides = F.explode(F.array(
        F.struct(F.col("departure_id").alias("station_id"), F.col("departure").alias("at"), F.lit(1).alias("taken")),
        F.struct(F.col("return_id").alias("station_id"), F.col("return").alias("at"), F.lit(-1).alias("taken"))))
    moments = rides.select(sides.alias("s")).select("s.*").where("station_id is not null and at is not null").groupBy(
        "station_id", day_key("at").alias("day"), "at").agg(F.sum("taken").alias("taken"))
    # At most one row per second of the day, however busy the station is.
    upto = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    short = moments.select("station_id", "day", F.sum("taken").over(upto).alias("short"))
    return short.groupBy("station_id", "day").agg(
        F.greatest(F.max("short"), F.lit(0)).alias("bikes_needed"), F.greatest(-F.min("short"), F.lit(0)).alias("docks_needed"))


def run_station_bikes_needed(spark: SparkSession, root: str) -> DataFrame:
    return station_bikes_needed(distinct_rides(load_table(spark, root, "bike_rides")))
