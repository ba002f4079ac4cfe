"""Warehouse-style jobs: lake snapshots, namespace clones, backfills and staged loads."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeloom import schemas
from lakeloom.operators import drop_leading
from lakeloom.plans import rentals
from lakeloom.sources import (
    FolderWriter, export, read_csv, read_export, read_json, read_source_table, write_batches, write_csv,
    write_jdbc,
)
from lakeloom.sources.readers import load_table
from lakeloom.session import fresh_path

log = logging.getLogger(__name__)

COUNT_SCHEMA = "table_name string, row_count bigint"


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quote(identifier: str) -> str:
    """A quoted SQL identifier (backticks doubled inside)."""
    return "`" + identifier.replace("`", "``") + "`"


# --- lake snapshot of the rental database -------------------------------------------------

def snapshot_tables(
    spark: SparkSession,
    source: str,
    dest_root: str,
    tables: Mapping[str, tuple[T.StructType, str]] = schemas.RENTAL_TABLES,
    namespace: str | None = None,
    num_partitions: int | None = None,
    large_tables: tuple[str, ...] = ("rental", "payment"),
) -> DataFrame:
    """Copy every source table into the lake with its declared schema.

    ``source`` is a JDBC URL, read in ``num_partitions`` parallel ranges of each table's
    key (default: the context's default parallelism), or a folder of Parquet tables.
    Large tables are written range-partitioned on their key (``num_partitions`` ranges,
    default ``spark.sql.shuffle.partitions``), so each file covers one key range and its
    statistics let later reads skip files by key. Each copy is written to
    ``dest_root/<table>.parquet``, replacing an earlier copy, so the lake folder can be
    read like the source. Copies are registered in ``namespace`` when one is given.
    Returns (table_name, row_count) counted on the written copies.
    """
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)} LOCATION '{dest_root}/_namespace'")
    counts = []
    for name, (schema, key) in tables.items():
        path = f"{dest_root}/{name}.parquet"
        ranges = num_partitions or spark.sparkContext.defaultParallelism
        copy = read_source_table(spark, source, name, schema, key=key, num_partitions=ranges)
        if name in large_tables:
            copy = copy.repartitionByRange(num_partitions, key) if num_partitions else copy.repartitionByRange(key)
        copy.write.mode("overwrite").parquet(path)
        if namespace:
            spark.sql(f"DROP TABLE IF EXISTS {quote(namespace)}.{quote(name)}")
            spark.catalog.createTable(f"{quote(namespace)}.{quote(name)}", path=path, source="parquet", schema=schema)
        counts.append(_count(spark.read.schema(schema).parquet(path), name.lower()))
    return _union(counts)


def run_rental_tables_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_tables(spark, root, fresh_path(spark, "lake", "rentals"))


# --- namespace clone ----------------------------------------------------------------------

def clone_database(
    spark: SparkSession, source: str, target: str, location_root: str, replace: bool = False
) -> DataFrame:
    """Copy every table of namespace ``source`` into ``target``.

    Names compare case-insensitively. The request is refused, with nothing dropped or
    written, when target equals source or when target exists and ``replace`` is false.
    All copies are written under ``location_root`` first; only then are the target's
    table entries replaced. That swap touches metadata only: the copies are external
    tables, so no files are deleted. Returns (table_name, row_count) per table of the
    target, or no rows when refused.
    """
    empty = spark.createDataFrame([], COUNT_SCHEMA)
    names = {d.name.lower(): d.name for d in spark.catalog.listDatabases()}
    if target.lower() == source.lower():
        log.warning("refused: clone of %s onto itself", source)
        return empty
    if source.lower() not in names:
        raise ValueError(f"no namespace {source!r}")
    existing = names.get(target.lower())
    if existing is not None and not replace:
        log.warning("refused: %s exists and replace is false", existing)
        return empty
    src = names[source.lower()]
    tables = [t.name for t in spark.catalog.listTables(src) if not t.isTemporary]
    # Copy first: until every copy is written, the target is left as it was.
    for t in tables:
        spark.table(f"{quote(src)}.{quote(t)}").write.parquet(f"{location_root}/{t}")
    # Then swap the catalog entries, which touches metadata only.
    if existing is None:
        spark.sql(f"CREATE DATABASE {quote(target)} LOCATION '{location_root}/_namespace'")
        existing = target
    else:
        for t in spark.catalog.listTables(existing):
            if not t.isTemporary:
                spark.sql(f"DROP TABLE {quote(existing)}.{quote(t.name)}")
    counts = []
    for t in tables:
        schema = spark.table(f"{quote(src)}.{quote(t)}").schema
        spark.catalog.createTable(f"{quote(existing)}.{quote(t)}", path=f"{location_root}/{t}", source="parquet",
                                  schema=schema)
        counts.append(_count(spark.table(f"{quote(existing)}.{quote(t)}"), t.lower()))
    return _union(counts) if counts else empty


def run_clone_database(spark: SparkSession, root: str) -> DataFrame:
    suffix = uuid.uuid4().hex[:8]
    source = f"rentals_{suffix}"
    snapshot_tables(spark, root, fresh_path(spark, "lake", "rentals"), namespace=source).collect()
    return clone_database(spark, source, f"{source}_clone", fresh_path(spark, "lake", "clone"))


# --- backfill by parameters ---------------------------------------------------------------

# Backfill runs as (run_date, loaded_at) for 2025; each run covers the days after the
# previous run_date up to its own run_date, and the first run follows 2025-01-28.
BACKFILL_FIRST_PREVIOUS_RUN = "2025-01-28"
BACKFILL_RUNS = [
    ("2025-02-06", "2025-02-12 09:38:25.999982"),
    ("2025-02-14", "2025-02-14 16:17:14.095384"),
    ("2025-02-20", "2025-02-21 08:41:53.643244"),
    ("2025-02-25", "2025-03-11 15:52:28.575590"),
    ("2025-03-06", "2025-03-13 15:35:21.729785"),
    ("2025-03-13", "2025-03-13 16:32:27.178218"),
    ("2025-03-20", "2025-03-26 08:35:19.585812"),
    ("2025-03-27", "2025-03-28 07:23:03.611707"),
    ("2025-04-07", "2025-04-08 18:57:03.804270"),
    ("2025-04-10", "2025-04-15 11:19:51.275211"),
    ("2025-04-14", "2025-04-15 14:34:32.097939"),
    ("2025-04-24", "2025-04-24 14:41:48.705573"),
    ("2025-05-02", "2025-05-08 11:05:44.640510"),
    ("2025-05-15", "2025-05-21 10:00:08.361011"),
    ("2025-05-22", "2025-05-28 08:07:06.096731"),
    ("2025-05-29", "2025-05-30 10:01:45.906511"),
    ("2025-06-05", "2025-06-09 09:22:04.668390"),
    ("2025-06-19", "2025-07-03 08:27:40.115104"),
    ("2025-06-26", "2025-07-03 09:15:38.292950"),
    ("2025-07-03", "2025-07-07 10:53:30.915895"),
]


def backfill_values_sql(runs=BACKFILL_RUNS, first_previous: str = BACKFILL_FIRST_PREVIOUS_RUN) -> str:
    """The parameter tuples as an inline typed relation (run_date, loaded_at, previous_run_date)."""
    rows, prev = [], first_previous
    for run_date, loaded_at in runs:
        rows.append(f"(DATE'{run_date}', TIMESTAMP_NTZ'{loaded_at}', DATE'{prev}')")
        prev = run_date
    return "SELECT * FROM VALUES " + ", ".join(rows) + " AS p(run_date, loaded_at, previous_run_date)"


def backfill(payment: DataFrame, params: DataFrame) -> DataFrame:
    """One payment computation per parameter tuple, all runs in one set-based pass.

    Each run is expanded to the days it covers, (previous_run_date, run_date]. Payments
    then join that day table on an equality, instead of a range condition tested against
    every run. Runs without payments, and those whose window is empty, keep a row with 0
    payments and a null amount.
    """
    days = params.where("previous_run_date < run_date").select(
        "run_date", F.explode(F.sequence(F.date_add("previous_run_date", 1), F.col("run_date"))).alias("day"))
    per_run = (
        payment.select(F.to_date("payment_date").alias("day"), "amount")
        .join(days, "day")
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    )
    return (
        params.join(per_run, "run_date", "left")
        .select("run_date", "loaded_at", "previous_run_date",
                F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                F.col("amount").cast(rentals.MONEY).alias("amount"))
        .orderBy("run_date")
    )


def run_backfill_by_parameters(spark: SparkSession, root: str) -> DataFrame:
    return backfill(load_table(spark, root, "payment"), spark.sql(backfill_values_sql()))


BACKFILL_BY_PARAMETERS_SQL = f"""
WITH p AS ({backfill_values_sql().replace("SELECT * FROM VALUES", "SELECT * FROM (VALUES").replace(
    "TIMESTAMP_NTZ'", "TIMESTAMP '").replace(" AS p(", ") AS p(")})
SELECT p.run_date, p.loaded_at, p.previous_run_date, count(x.payment_id) AS payments,
       CAST(sum(x.amount) AS DECIMAL(15,2)) AS amount
FROM p LEFT JOIN payment x
  ON CAST(x.payment_date AS DATE) > p.previous_run_date AND CAST(x.payment_date AS DATE) <= p.run_date
GROUP BY p.run_date, p.loaded_at, p.previous_run_date
"""


# --- staged transform and load ------------------------------------------------------------

def rental_revenue(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Default transform: one row per rental with its number of payments and amount paid."""
    paid = payment.filter(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(rentals.MONEY).alias("amount"))
    return rental.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date").join(
        paid, "rental_id", "left").withColumn("payments", F.coalesce("payments", F.lit(0)).cast("bigint"))


def staged_load(
    spark: SparkSession, transform: Callable[[], DataFrame], stage_path: str, target_path: str
) -> DataFrame:
    """Two-stage load. The transformed rows are committed to ``stage_path`` first. The target
    is then loaded from the stage, so it changes only after the stage succeeded: a failed
    transform or stage write leaves the target as it was."""
    transform().write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    staged.write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)


def run_staged_transform_load(spark: SparkSession, root: str) -> DataFrame:
    rental, payment = load_table(spark, root, "rental"), load_table(spark, root, "payment")
    return staged_load(spark, lambda: rental_revenue(rental, payment),
                       fresh_path(spark, "stage", "rental_revenue"), fresh_path(spark, "target", "rental_revenue"))


# --- exports and loads --------------------------------------------------------------------

def export_result(spark: SparkSession, df: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Write ``df`` in ``fmt`` to ``path`` (replacing earlier output) and read it back with its
    own schema."""
    export(df, path, fmt)
    return read_export(spark, path, df.schema, fmt)


def run_export_query_results(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    result = rentals.run_films_per_category(spark, root)
    return export_result(spark, result, fresh_path(spark, "export", "films_per_category"), fmt)


EXPORT_QUERY_RESULTS_SQL = rentals.FILMS_PER_CATEGORY_SQL


def drop_index_column(spark: SparkSession, src: str, dest: str, schema: T.StructType, n: int = 1) -> DataFrame:
    """Remove ``n`` saved index columns written in front of an export's columns.

    The file is read with a declared schema: ``n`` leading text columns, then ``schema``.
    The cleaned rows are written back as CSV with header and no index, and returned as
    read back with ``schema``.
    """
    lead = [T.StructField(f"_c{i}", T.StringType(), True) for i in range(n)]
    rows = drop_leading(read_csv(spark, src, T.StructType(lead + list(schema.fields))), n)
    write_csv(rows, dest)
    return read_csv(spark, dest, schema)


def load_json_files(
    spark: SparkSession, line_paths, array_paths, schema: T.StructType, target: str,
    jdbc_properties: dict[str, str] | None = None, batch_size: int = 1000,
) -> DataFrame:
    """Parse JSON files with a declared schema and load them into a relational table.

    ``target`` is a table of the catalog or ``jdbc:<url>#<table>``. Rows are sent in batches of
    ``batch_size``. A catalog table is created on the first load; later loads fill a new folder
    and then point the table to it, so it changes only once all rows are there. Returns the table.
    """
    rows = read_json(spark, line_paths, schema, array_paths)
    if target.startswith("jdbc:"):
        url, table = target.rsplit("#", 1)
        write_jdbc(rows, url, table, jdbc_properties, batch_size=batch_size, mode="overwrite")
        return spark.read.jdbc(url, table, properties=jdbc_properties or {})
    folder = fresh_path(spark, "tables")
    write_batches(rows, lambda part: FolderWriter(folder, part), batch_size)
    if spark.catalog.tableExists(target):
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(target)
    else:
        spark.catalog.createTable(target, path=folder, source="parquet", schema=schema)
    return spark.table(target)


def json_reports(spark: SparkSession, files: Mapping[str, list[str]], namespace: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Load rental tables from JSON ``files`` (table name to paths) into ``namespace``, run the stored
    reports on the loaded tables, and export each whole in ``fmt``. Returns (report, row_count)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)} LOCATION '{out_root}/_namespace'")
    table = {name: load_json_files(spark, paths, [], schemas.RENTAL_TABLES[name][0], f"{quote(namespace)}.{quote(name)}")
             for name, paths in files.items()}
    reports = {
        "customer_activity_by_city": rentals.customer_activity_by_city(table["renter"], table["address"]),
        "monthly_revenue_by_staff": rentals.monthly_revenue_by_staff(table["payment"]),
        "renter_lifetime_value": rentals.renter_lifetime_value(table["renter"], table["rental"], table["payment"]),
    }
    counts = [_count(export_result(spark, result, f"{out_root}/{name}", fmt), name) for name, result in reports.items()]
    return _union(counts).withColumnRenamed("table_name", "report")


# --- all rental questions on one snapshot -------------------------------------------------

RENTAL_REPORT = {
    "films_per_category": rentals.run_films_per_category,
    "top_actors_by_rentals": rentals.run_top_actors_by_rentals,
    "top_category_by_revenue": rentals.run_top_category_by_revenue,
    "films_not_in_inventory": rentals.run_films_not_in_inventory,
    "top_actors_in_category": rentals.run_top_actors_in_category,
    "customer_activity_by_city": rentals.run_customer_activity_by_city,
    "top_category_by_city_hours": rentals.run_top_category_by_city_hours,
}


def rental_report(spark: SparkSession, snapshot_root: str, out_root: str) -> DataFrame:
    """Run the seven rental questions on one snapshot and write each answer as its own result
    table under ``out_root``. Returns (table_name, row_count) per written table."""
    counts = []
    for name, job in RENTAL_REPORT.items():
        path = f"{out_root}/{name}"
        job(spark, snapshot_root).write.mode("overwrite").parquet(path)
        counts.append(_count(spark.read.parquet(path), name))
    return _union(counts)


def run_rental_report_all(spark: SparkSession, root: str) -> DataFrame:
    lake = fresh_path(spark, "lake", "rentals")
    snapshot_tables(spark, root, lake).collect()
    return rental_report(spark, lake, fresh_path(spark, "reports", "rentals"))


RENTAL_TABLES_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in schemas.RENTAL_TABLES)
CLONE_DATABASE_SQL = RENTAL_TABLES_SNAPSHOT_SQL


STAGED_TRANSFORM_LOAD_SQL = """
SELECT r.rental_id, r.customer_id, r.inventory_id, r.rental_date, r.return_date,
       coalesce(p.payments, 0) AS payments, p.amount
FROM rental r LEFT JOIN (
  SELECT rental_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(15,2)) AS amount
  FROM payment WHERE rental_id IS NOT NULL GROUP BY rental_id
) p ON p.rental_id = r.rental_id
"""
