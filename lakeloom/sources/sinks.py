"""Writers. Those that replace a target overwrite it in place, so a job that fails half-way
leaves it incomplete until it is run again. ``versions`` replaces tables that are read meanwhile."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from lakeloom.session import fresh_path, materialize, ship_package
from lakeloom.sources.readers import CSV_OPTIONS

log = logging.getLogger(__name__)

_WRITE_CSV = {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode", "encoding")}


def write_csv(df: DataFrame, path: str, single_file: bool = False, partition_by: str | None = None) -> None:
    """CSV with header and no index column, replacing earlier output at ``path``."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").options(**_WRITE_CSV)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def write_sorted_partitions(
    df: DataFrame, by: str, order: Sequence[Column], path: str, fmt: str = "csv"
) -> None:
    """One sorted file per ``by`` value under ``path/<by>=<value>/``; earlier results are
    cleared first (static overwrite). Rows of one value meet in one task by hash
    partitioning, so use this on aggregated results whose groups are bounded."""
    writer = df.repartition(by).sortWithinPartitions(by, *order).write.mode("overwrite").partitionBy(by)
    if fmt == "csv":
        writer.options(**_WRITE_CSV).csv(path)
    else:
        writer.format(fmt).save(path)


def publish_partitions(df: DataFrame, path: str, by: str | Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; every other partition stays.

    Dynamic partition overwrite makes a rerun of the same result idempotent.
    """
    cols = [by] if isinstance(by, str) else list(by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols)
    if fmt == "csv":
        writer.options(**_WRITE_CSV).csv(path)
    else:
        writer.format(fmt).save(path)


def replace_partitions(df: DataFrame, path: str, by: str, touched: DataFrame) -> None:
    """Make ``df`` the content of the partitions named in the one text column of ``touched``; others stay.

    Those without rows in ``df`` end up empty. ``df`` is stored first, so it may come from ``path``.
    """
    spark, rows = df.sparkSession, materialize(df, "partitions")
    publish_partitions(rows, path, by)
    schema = T.StructType([f for f in df.schema.fields if f.name != by])
    names = touched.toDF("_part")
    for row in names.join(rows.select(by).distinct(), F.col("_part").eqNullSafe(F.col(by)), "left_anti").distinct().collect():
        folder = "__HIVE_DEFAULT_PARTITION__" if row[0] is None else quote(row[0], safe=" -_.")
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{by}={folder}")


def replace_all(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Full refresh: the target afterwards holds exactly ``df``. An input without rows leaves
    the target untouched. Returns whether the target was replaced."""
    if df.isEmpty():
        log.info("no data rows; %s left as it was", path)
        return False
    df.write.mode("overwrite").format(fmt).save(path)
    return True


def save_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` and register it in the catalog as external table ``name``."""
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)


class BatchWriter(Protocol):
    """Receives Arrow record batches of one partition; ``close`` is called once at the end.

    ``write`` returns the rows that the target refused, as (row number, reason), and stores all
    others. Any exception means that the target itself failed, and fails the task.
    """

    def write(self, batch: pa.RecordBatch) -> Sequence[tuple[int, str]]: ...
    def close(self) -> None: ...


REPORT_SCHEMA = "partition int, written bigint, rejected_row string, reason string, label string"


def write_batches(df: DataFrame, open_writer: Callable[[int], BatchWriter], batch_size: int = 1000, label: str | None = None) -> DataFrame:
    """Send every row to a caller-supplied writer, one writer per partition, ``batch_size``
    rows per Arrow batch. Rows cross to Python as Arrow batches, never one by one.

    The report has one row per partition with the number of rows written, and one row for every
    refused row, with the row and the reason. With ``label``, a text column, the numbers are given
    for each of its values. Executors write the report to the shared folder, so no row is left out
    however many there are, and a task that is run again counts once. It begins with its first row
    again, so the target must accept a row twice, for instance by key.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        writer = open_writer(part)
        written = Counter() if label else Counter({None: 0})
        try:
            for big in batches:
                for start in range(0, big.num_rows, batch_size):
                    batch = big.slice(start, batch_size)
                    labels = batch.column(label).to_pylist() if label else [None] * batch.num_rows
                    refused = list(writer.write(batch) or ())
                    written.update(labels)
                    written.subtract(labels[i] for i, _ in refused)
                    if refused:
                        rows = [str(batch.slice(i, 1).to_pylist()[0]) for i, _ in refused]
                        yield report([None] * len(rows), rows, [reason for _, reason in refused], [labels[i] for i, _ in refused], part)
        finally:
            writer.close()
        none = [None] * len(written)
        yield report(list(written.values()), none, none, list(written), part)

    def report(written: list, rows: list, reasons: list, labels: list, part: int) -> pa.RecordBatch:
        text = lambda values: pa.array(values, pa.string())
        return pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int32()), pa.array(written, pa.int64()), text(rows), text(reasons), text(labels)],
                                          ["partition", "written", "rejected_row", "reason", "label"])

    spark = df.sparkSession
    ship_package(spark)
    path = fresh_path(spark, "write-reports")
    df.mapInArrow(send, REPORT_SCHEMA).write.parquet(path)
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


class FolderWriter:
    """A ``BatchWriter`` that stores a partition as one Parquet file of a folder in any store that Arrow knows.

    The file is named by the partition, so a task that is run again replaces it. ``refuse`` names
    the rows of a batch that the target doesn't take, as (row number, reason).
    """

    def __init__(self, folder: str, partition: int, refuse: Callable[[pa.RecordBatch], Sequence[tuple[int, str]]] | None = None) -> None:
        if folder.startswith("file:/") and not folder.startswith("file://"):
            folder = "file://" + folder[len("file:"):]
        self.store, root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(root, recursive=True)
        self.path, self.refuse, self.file = f"{root}/part-{partition:05d}.parquet", refuse, None

    def write(self, batch: pa.RecordBatch) -> Sequence[tuple[int, str]]:
        if self.file is None:
            self.file = pq.ParquetWriter(self.path, batch.schema, filesystem=self.store)
        refused = list(self.refuse(batch)) if self.refuse else []
        taken = np.ones(batch.num_rows, bool)
        taken[[i for i, _ in refused]] = False
        self.file.write_batch(batch.filter(pa.array(taken)))
        return refused

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


def export(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a result in ``fmt`` ('csv' with header, 'json' lines or 'parquet'), replacing
    earlier output in ``path``."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**_WRITE_CSV).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", "false").option("timestampNTZFormat", CSV_OPTIONS["timestampNTZFormat"]).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_export(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read back what ``export`` wrote, with the result's schema."""
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    if fmt == "json":
        return spark.read.schema(schema).option("timestampNTZFormat", CSV_OPTIONS["timestampNTZFormat"]).json(path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
    batch_size: int = 1000, mode: str = "append",
) -> None:
    """Load ``df`` into a relational table over JDBC, rows sent in batches of ``batch_size``."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=props)
