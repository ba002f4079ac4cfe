"""Readers with declared schemas. Nothing here infers types."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeloom import schemas

# CSV settings shared by readers and writers so free text round-trips exactly: quotes are
# escaped by doubling, values spanning lines are one record, and spaces at the edges of a
# value are kept. Null is written as \N so that it stays apart from the empty string
# (only the literal text \N would read back as null). Zone-less timestamps keep their
# microseconds.
CSV_OPTIONS = {
    "nullValue": "\\N",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``. Parquet carries its schema, so columns the
    query never touches are pruned at the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What writers stored in a folder; no rows if none of them had any and made the folder."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_source_table(
    spark: SparkSession,
    source: str,
    table: str,
    schema: T.StructType,
    key: str | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one source table with its declared schema.

    ``source`` is either a JDBC URL, which is read in parallel key ranges of ``key``, or a
    folder of ``<table>.parquet`` files.
    """
    if source.startswith("jdbc:"):
        df = read_jdbc(spark, source, table, key=key, num_partitions=num_partitions, properties=properties)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(f"{source.rstrip('/')}/{table}.parquet")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table over JDBC. With ``key`` and ``num_partitions`` the read is split into
    key ranges between the key's min and max, one connection per range."""
    props = dict(properties or {})
    if key and num_partitions and num_partitions > 1:
        bounds = (
            spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props)
            .first()
        )
        if bounds is not None and bounds["lo"] is not None:
            return spark.read.jdbc(
                url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                numPartitions=num_partitions, properties=props,
            )
    return spark.read.jdbc(url, table, properties=props)


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, **options: str) -> DataFrame:
    """CSV with a header row and a declared schema; a byte-order mark before the header is dropped.

    With ``multiLine`` (the default, so quoted line breaks stay inside their value) a file is
    read by one task; pass ``multiLine="false"`` for line-oriented exports to split large files.
    """
    opts = {**CSV_OPTIONS, **options}
    return spark.read.schema(schema).options(**opts).csv(path if isinstance(path, str) else list(path))


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.csv") -> DataFrame:
    """Every file matching ``glob`` in ``folder`` (other files ignored), as one bag of rows,
    with the origin file name in ``file_name``."""
    return read_csv(spark, folder, schema, pathGlobFilter=glob).withColumn(
        "file_name", F.col("_metadata.file_name")
    )


def read_ride_export(spark: SparkSession, path: str | Sequence[str], null_value: str = "") -> DataFrame:
    """Monthly ride export files (header as the bike-share system writes it) with clean names.

    The file's header names contain spaces and dots, so the file is read by position with a
    declared schema and the columns come out under their clean names. ``source_file`` is
    the base name of the file each row came from. ``null_value`` is the file's text for a
    missing value (empty by default). A quoted line break stays inside its value, so one task
    reads each file; large exports should arrive as many files.
    """
    types = {f.name: f.dataType for f in schemas.BIKE_RIDES.fields}
    file_schema = T.StructType([T.StructField(clean, types[clean], True) for _, clean in schemas.RIDE_EXPORT_HEADER])
    df = read_csv(spark, path, file_schema, nullValue=null_value)
    return df.withColumn("source_file", F.col("_metadata.file_name")).select(*schemas.BIKE_RIDES.names)


def read_json(
    spark: SparkSession,
    line_paths: Sequence[str],
    schema: T.StructType,
    array_paths: Sequence[str] = (),
) -> DataFrame:
    """JSON files with a declared schema: files of one object per line, plus files holding one
    top-level array of objects. An omitted member reads as null."""
    parts: list[DataFrame] = []
    if line_paths:
        parts.append(spark.read.schema(schema).option("mode", "PERMISSIVE").json(list(line_paths)))
    if array_paths:
        parts.append(spark.read.schema(schema).option("multiLine", "true").json(list(array_paths)))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_status(
    spark: SparkSession, folder: str, expected: Iterable[str], schema: T.StructType, glob: str = "*.csv"
) -> DataFrame:
    """One row per expected file: (file_name, data_rows, status).

    A file counts its data rows (a quoted value spanning lines is one row). A missing,
    zero-byte or header-only file has 0 rows and status 'empty'; the others are 'process'.
    Files present but not expected are ignored.
    """
    names = spark.createDataFrame([(n,) for n in expected], "file_name string")
    counts = read_csv_folder(spark, folder, schema, glob).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    return (
        names.join(counts, "file_name", "left")
        .select("file_name", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"))
        .withColumn("status", F.when(F.col("data_rows") > 0, "process").otherwise("empty"))
    )
