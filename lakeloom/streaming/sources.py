"""File-source streams with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeloom import schemas
from lakeloom.sources.readers import CSV_OPTIONS

# Ride files carry the table's columns except source_file, which is the arriving file's name.
RIDE_FILE = T.StructType([f for f in schemas.BIKE_RIDES.fields if f.name != "source_file"])
MESSAGES = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("message", T.StringType())])


def csv_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).options(**CSV_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.csv(landing)


def review_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Review export files (CSV with header) as they land."""
    return csv_stream(spark, landing, schemas.APP_REVIEWS, max_files)


def ride_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Monthly ride files as they land, with ``source_file`` taken from the file name."""
    return csv_stream(spark, landing, RIDE_FILE, max_files).withColumn(
        "source_file", F.col("_metadata.file_name")).select(*schemas.BIKE_RIDES.names)


def message_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Notification messages (JSON lines of event_id, message) as they land."""
    reader = spark.readStream.schema(MESSAGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.json(landing)
