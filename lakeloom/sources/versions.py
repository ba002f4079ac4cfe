"""Tables that are replaced as a whole while others read them.

Every load writes a folder of its own. Only when that is complete is one small marker file added
that names it, and readers follow the newest marker. A load that breaks off leaves no marker, so
readers keep what they had. A folder, once published, never changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeloom.session import fresh_path

MARKER = "version bigint, path string"


def current_version(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """(version, folder) that readers of ``table`` get; None before the first load."""
    try:
        markers = spark.read.schema(MARKER).json(f"{table}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = markers.where("path is not null").orderBy(F.desc("version"), F.desc("path")).first()
    return tuple(newest) if newest else None


def publish_version(df: DataFrame, table: str) -> bool:
    """Make ``df`` the content of ``table``. Returns whether it did: rows without any leave the table as it was.

    Loads of one table should run one after the other; of two at once, one is served. Folders of
    older versions stay, for readers that are still in them, and can be removed by age.
    """
    spark = df.sparkSession
    folder = fresh_path(spark, "versions")
    df.write.parquet(folder)
    if spark.read.schema(df.schema).parquet(folder).isEmpty():
        return False
    last = current_version(spark, table)
    marker = spark.createDataFrame([(last[0] + 1 if last else 1, folder)], MARKER)
    marker.coalesce(1).write.mode("append").json(f"{table}/published")
    return True


def read_version(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The complete newest version of ``table``; no rows before the first load."""
    current = current_version(spark, table)
    return spark.read.schema(schema).parquet(current[1]) if current else spark.createDataFrame([], schema)
