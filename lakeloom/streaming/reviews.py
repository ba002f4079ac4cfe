"""Review streams: cleaning on arrival, chained refresh of the served table, running reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeloom import schemas
from lakeloom.functions import clean_text, day_start
from lakeloom.operators import top_k
from lakeloom.plans import reviews
from lakeloom.streaming.changelog import read_current, write_changes
from lakeloom.streaming.sources import review_stream


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- cleaning as files arrive -------------------------------------------------------------

def clean_arrivals(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Clean every arriving review row and append it to ``table``. The file sink's commit log
    makes each file count once, across restarts and replays; empty files add nothing."""
    cleaned = reviews.clean_rows(review_stream(spark, landing))
    _run(cleaned.writeStream.format("parquet").option("path", table), checkpoint)


def read_cleaned(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(schemas.CLEAN_REVIEWS).parquet(table)


# --- chained refresh: cleaner writes snapshots, loader serves the newest ------------------

MARKER = T.StructType([T.StructField("version", T.LongType()), T.StructField("path", T.StringType())])


def snapshot_on_arrival(spark: SparkSession, landing: str, work: str, checkpoint: str) -> None:
    """The cleaner. Each micro-batch lands its raw rows under its batch id, writes a new
    cleaned snapshot over everything landed so far, and only then writes a marker naming
    that snapshot, so the marker never points at a half-written snapshot."""
    arrived, snapshots, markers = f"{work}/arrived", f"{work}/snapshots", f"{work}/markers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, arrived)
        landed = spark.read.schema(
            T.StructType(list(schemas.APP_REVIEWS.fields) + [T.StructField("batch_id", T.LongType())])
        ).parquet(arrived).drop("batch_id")
        path = f"{snapshots}/v={batch_id:012d}"
        if reviews.write_snapshot(reviews.clean_rows(landed), path):
            spark.createDataFrame([(batch_id, path)], MARKER).coalesce(1).write.mode("overwrite").json(
                f"{markers}/v={batch_id:012d}")

    _run(review_stream(spark, landing).writeStream.foreachBatch(handle), checkpoint)


def serve_newest(spark: SparkSession, work: str, served: str, checkpoint: str) -> None:
    """The loader. Driven by arriving snapshot markers: each micro-batch reloads the served
    table from the newest snapshot it saw and never goes back to an older one."""
    markers = spark.readStream.schema(MARKER).json(f"{work}/markers/*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = batch.orderBy(F.desc("version")).select("path").first()
        if newest is not None:
            reviews.reload_collection(spark, newest["path"], served)

    _run(markers.writeStream.foreachBatch(handle), checkpoint)


def refresh_on_update(spark: SparkSession, landing: str, work: str, served: str) -> None:
    """Run the cleaner, then the loader, each resuming from its own checkpoint."""
    snapshot_on_arrival(spark, landing, work, f"{work}/_checkpoints/cleaner")
    serve_newest(spark, work, served, f"{work}/_checkpoints/loader")


# --- running reports ----------------------------------------------------------------------

DAILY = T.StructType([T.StructField("date", T.TimestampNTZType()), T.StructField("avg_rating", T.DoubleType()),
                      T.StructField("reviews", T.LongType())])
COMMENT_COUNTS = T.StructType([T.StructField("content", T.StringType()), T.StructField("count", T.LongType())])


def daily_rating_stream(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Keep the mean score and row count of every day current as exports arrive. State lives
    in the checkpoint, with no watermark, so a late review still updates its old day."""
    cleaned = reviews.clean_rows(review_stream(spark, landing)).filter(F.col("at").isNotNull())
    daily = cleaned.groupBy(day_start("at").alias("date")).agg(
        F.avg("score").alias("avg_rating"), F.count(F.lit(1)).alias("reviews"))
    _run(daily.writeStream.outputMode("update").foreachBatch(lambda b, i: write_changes(b, i, table, ["date"])), checkpoint)


def read_daily_rating(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, DAILY, ["date"])


def comment_counts_stream(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Keep per-comment counts (cleaned content, empty as null) as exports arrive."""
    content = clean_text(F.coalesce(F.col("content"), F.lit("-")))
    rows = review_stream(spark, landing).select(F.when(content != "", content).alias("content"))
    counts = rows.groupBy("content").agg(F.count(F.lit(1)).alias("count"))
    _run(counts.writeStream.outputMode("update").foreachBatch(lambda b, i: write_changes(b, i, table, ["content"])), checkpoint)


def read_top_comments(spark: SparkSession, table: str, k: int = 5) -> DataFrame:
    counts = read_current(spark, table, COMMENT_COUNTS, ["content"])
    return top_k(counts, [F.desc("count"), F.asc_nulls_last("content")], k)
