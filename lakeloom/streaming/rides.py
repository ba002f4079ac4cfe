"""Ride streams: raw landing, rollups recomputed for touched keys, route counts, readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeloom import schemas
from lakeloom.functions import day_key, object_keys
from lakeloom.plans import rides
from lakeloom.streaming.changelog import read_current, write_changes
from lakeloom.streaming.sources import message_stream, ride_stream


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- raw landing with random keys ---------------------------------------------------------

def raw_landing(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Store each readable arriving ride once, keyed by a fresh version-4 UUID. Rides with a measure
    that doesn't fit the table go to ``rejected_rides`` with their reason. The file sink's commit
    log keeps a replayed batch from adding records."""
    parsed = rides.split_by_month(ride_stream(spark, landing, max_files))
    records, rejected = rides.stored_values(parsed)
    records = records.withColumn("ride_id", F.expr("uuid()")).select(*schemas.RIDE_RECORD.names)
    _run(records.writeStream.format("parquet").option("path", table), checkpoint)
    _run(rejected.writeStream.format("parquet").option("path", rejected_rides(table)), rejected_rides(checkpoint))


def rejected_rides(path: str) -> str:
    """Where the rides lie that ``raw_landing`` could not store in the table at ``path``."""
    return f"{path}_rejected"


def read_raw_landing(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(schemas.RIDE_RECORD).parquet(table)


# --- daily and monthly rollups ------------------------------------------------------------

LANDED = T.StructType(list(schemas.RIDES.fields) + [T.StructField("batch_id", T.LongType())])


def rollup_stream(
    spark: SparkSession, landing: str, work: str, checkpoint: str, level: str = "day", max_files: int | None = None
) -> None:
    """Land every arriving batch under (month, batch_id), replacing on replay; then recompute
    the days (or months) the batch touched from all rows landed so far, and upsert them.

    The batch's months (a short list) are read back by path, so the recompute reads and lists
    only those months' folders, however long the stream has run. The file source takes
    each file name once, so new or corrected data must arrive under a new file name.
    """
    landed_path, table = f"{work}/landed", f"{work}/{level}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = rides.split_by_month(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "batch_id").parquet(landed_path))
            months = [r.month for r in parsed.select("month").distinct().collect()]
            if not months:
                return
            landed = spark.read.schema(LANDED).option("basePath", landed_path).parquet(
                *[f"{landed_path}/month={m}" for m in months])
            if level == "day":
                days = parsed.select(day_key("departure").alias("ride_date")).distinct()
                rows = landed.withColumn("ride_date", day_key("departure")).join(days, "ride_date", "left_semi")
                changes = rides.daily_metrics(rows.drop("ride_date", "batch_id"))
            else:
                changes = rides.monthly_metrics(landed.drop("batch_id"))
            write_changes(rides.as_keyed(changes), batch_id, table, [changes.columns[0]])
        finally:
            parsed.unpersist()

    _run(ride_stream(spark, landing, max_files).writeStream.foreachBatch(handle), checkpoint)


def read_rollup(spark: SparkSession, work: str, level: str = "day") -> DataFrame:
    schema, key = (schemas.DAILY_RIDES, "ride_date") if level == "day" else (schemas.MONTHLY_RIDES, "month")
    return rides.as_double(read_current(spark, f"{work}/{level}", schema, [key]))


# --- running route counts -----------------------------------------------------------------

ROUTE = ["month", "departure_name", "return_name"]
ROUTE_COUNTS = T.StructType([T.StructField("month", T.StringType()), T.StructField("departure_name", T.StringType()),
                             T.StructField("return_name", T.StringType()), T.StructField("count", T.LongType())])


def route_counts_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Running ride counts per (departure month, departure_name, return_name), state in the
    checkpoint; a late ride counts in its departure month."""
    counts = rides.route_counts(rides.split_by_month(ride_stream(spark, landing, max_files)))
    _run(counts.writeStream.outputMode("update").foreachBatch(lambda b, i: write_changes(b, i, table, ROUTE)), checkpoint)


def read_route_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, ROUTE_COUNTS, ROUTE)


# --- readiness from notifications ---------------------------------------------------------

FLAGS = T.StructType([T.StructField("month", T.StringType()), T.StructField("has_raw", T.BooleanType()),
                      T.StructField("has_processed", T.BooleanType())])


def readiness_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Per-month flags from object-created notifications, in either order. The flags only ever
    turn true, so a month once ready stays ready; repeated messages change nothing."""
    messages = message_stream(spark, landing, max_files)
    keys = messages.select(F.explode(object_keys("message")).alias("o")).select(F.col("o.key").alias("key"))
    flags = rides.month_flags(rides.tag_keys(keys))
    _run(flags.writeStream.outputMode("update").foreachBatch(lambda b, i: write_changes(b, i, table, ["month"])), checkpoint)


def read_readiness(spark: SparkSession, table: str) -> DataFrame:
    return rides.readiness_status(read_current(spark, table, FLAGS, ["month"]))
