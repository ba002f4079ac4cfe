"""Copies of a source table that follow it by its changed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from lakeloom.operators import upsert
from lakeloom.session import materialize
from lakeloom.sources.sinks import replace_partitions


def write_copy(df: DataFrame, path: str, part: Column) -> None:
    """A new copy, laid out in folders by the text ``part``, for instance a month."""
    df.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(path)


def read_copy(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return _read(spark, path, schema).drop("part")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("part", T.StringType())])).parquet(path)


def merge_changes(changes: DataFrame, path: str, key: str, part: Column) -> DataFrame:
    """Merge ``changes``, one row per ``key``, into the copy at ``path``, which has the same columns.

    Rows with a known key are replaced whole and others added. Only folders that hold a changed key
    before or after are written, even where a row moves to another one. Returns the changed rows with
    ``change``, 'added' or 'updated'. A merge that broke off is mended by running it again.
    """
    spark, schema = changes.sparkSession, changes.schema
    copy = _read(spark, path, schema)
    changes = materialize(changes.withColumn("part", part), "changes")
    known = copy.join(changes.select(key), key, "left_semi").select(key, F.col("part").alias("old_part"), F.lit("updated").alias("change"))
    report = materialize(changes.join(known, key, "left").withColumn("change", F.coalesce("change", F.lit("added"))), "merge-reports")
    touched = materialize(report.select("part").union(report.where("change = 'updated'").select("old_part")).distinct(), "touched-parts")
    affected = copy.join(touched.withColumnRenamed("part", "_part"), F.col("part").eqNullSafe(F.col("_part")), "left_semi")
    replace_partitions(upsert(affected, changes, [key]), path, "part", touched)
    return report.drop("part", "old_part")
