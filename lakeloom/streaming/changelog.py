"""A keyed table kept as a changelog partitioned by micro-batch id.

``foreachBatch`` is at-least-once, so every batch writes its changed rows into its own
``batch_id=<n>`` partition with dynamic overwrite: a replay rewrites the same partition.
Every few batches the log is folded into one row per key, so the current table is found
from the newest fold and the few batches after it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeloom.operators import latest_per_key

BATCH = "batch_id"
FOLD_EVERY = 10


def _store(rows: DataFrame, batch_id: int, path: str) -> None:
    (rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows at ``path`` with their batch id; none where nothing was written yet."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def write_changes(changes: DataFrame, batch_id: int, path: str, keys: Sequence[str] = ()) -> None:
    """Store the rows a micro-batch changed; rerunning the batch replaces them.

    With ``keys``, every ``FOLD_EVERY``-th batch also stores the whole table as of that batch
    below ``<path>_folded``. Folds before the newest one are no longer read and may be deleted.
    """
    _store(changes, batch_id, path)
    if keys and (batch_id + 1) % FOLD_EVERY == 0:
        # A replayed batch starts from the fold before its own.
        _store(_current(changes.sparkSession, path, changes.schema, keys, batch_id), batch_id, f"{path}_folded")


def _current(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], before: float) -> DataFrame:
    folds = _stored(spark, f"{path}_folded", schema)
    ids = {int(n) for file in folds.inputFiles() for n in re.findall(rf"/{BATCH}=(\d+)/", file)}
    newest = max((n for n in ids if n < before), default=-1)
    log = _stored(spark, path, schema).where(F.col(BATCH) > newest).unionByName(folds.where(F.col(BATCH) == newest))
    return latest_per_key(log, keys, [F.col(BATCH)]).select(*schema.names)


def read_current(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current table: for every key, its row from the latest batch that changed it."""
    return _current(spark, path, schema, keys, float("inf"))
