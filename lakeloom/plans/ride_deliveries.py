"""Ride files that are delivered, and delivered again with corrections.

Stored rides lie in one folder per delivered file, so a corrected file replaces exactly the rides of
its earlier delivery. The daily, monthly and route tables lie in folders per month. Late rides make a
file touch several months; only those are computed again, from all files that have rides in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeloom import schemas
from lakeloom.functions import day_key
from lakeloom.plans.rides import METRICS, daily_metrics, monthly_metrics, route_counts, split_by_month
from lakeloom.session import materialize
from lakeloom.sources import replace_partitions
from lakeloom.sources.readers import read_written

_MEANS = [T.StructField(name, T.DoubleType()) for name, _ in METRICS]
DAILY = T.StructType([T.StructField("ride_date", T.DateType()), T.StructField("rides", T.LongType()), *_MEANS, T.StructField("month", T.StringType())])
MONTHLY = T.StructType([*_MEANS, T.StructField("month", T.StringType())])


def stored_rides(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, f"{root}/rides", schemas.RIDES)


def daily_table(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, f"{root}/daily", DAILY).drop("month")


def monthly_table(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, f"{root}/monthly", MONTHLY).select("month", *[name for name, _ in METRICS])


def route_table(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, f"{root}/routes", schemas.ROUTE_COUNTS).select("month", "departure_name", "return_name", "count")


def take_delivery(spark: SparkSession, raw: DataFrame, files: DataFrame, root: str) -> None:
    """Store the exported rides ``raw`` in place of all earlier rides of ``files`` (one text column of
    file names), and bring the tables below ``root`` up to date.

    A file without rides in ``raw`` ends up empty. Taking the same delivery again changes nothing, and
    mends one that broke off.
    """
    names = files.toDF("source_file").distinct()
    rides = split_by_month(raw).join(names, "source_file", "left_semi").select(*schemas.RIDES.names)
    before = stored_rides(spark, root).join(names, "source_file", "left_semi").select("month")
    months = materialize(before.union(rides.select("month")).distinct(), "months")
    replace_partitions(rides.repartition("source_file", "month"), f"{root}/rides", "source_file", names)

    touched = materialize(stored_rides(spark, root).join(months, "month", "left_semi"), "touched-rides")
    days = touched.groupBy(day_key("departure").alias("ride_date"), "month").agg(F.count(F.lit(1)).alias("rides"))
    tables = {"daily": daily_metrics(touched).join(days, "ride_date").select(*DAILY.names),
              "monthly": monthly_metrics(touched).select(*MONTHLY.names), "routes": route_counts(touched)}
    for name, table in tables.items():
        replace_partitions(table.repartition("month"), f"{root}/{name}", "month", months)
