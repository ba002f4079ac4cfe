"""Bike-ride exports: parsing, monthly folders, route counts, keyed metric tables and reports.

Every report is one aggregation over the parsed rides, keyed by month or day. The keyed
tables store decimal(38,18) values; their upserts replace whole rows by key.

Skew: one station may start a large share of all rides. All per-station and per-route
counts are partially aggregated ``groupBy``s, so a hot key is reduced map-side before
the shuffle. Rankings go through ``rank_within``, which sorts only the histogram of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeloom import schemas
from lakeloom.functions import day_key, is_blank, month_key, parse_ride_time, path_month, ride_key, to_decimal18, zero_if_missing
from lakeloom.operators import latest_per_key, mean_of, rank_within, share, split_valid, upsert
from lakeloom.sources import FolderWriter, export, publish_partitions, read_export, write_batches, write_sorted_partitions
from lakeloom.sources.readers import load_table, read_ride_export, read_written
from lakeloom.session import fresh_path

RAW_COLUMNS = schemas.BIKE_RIDES.names
RIDE_COLUMNS = schemas.RIDES.names
MEASURES = schemas.RIDE_MEASURES


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "bike_rides").select(*RAW_COLUMNS)


# --- parsing, split and quarantine --------------------------------------------------------

def _parsed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_dep", parse_ride_time("departure"))


def split_by_month(raw: DataFrame) -> DataFrame:
    """Rides with a readable departure: times parsed (unreadable return -> null) and the
    departure month added as 'yyyy-MM' text. Repeated rows stay."""
    return (
        _parsed(raw)
        .filter(F.col("_dep").isNotNull())
        .select(
            *[
                F.col("_dep").alias("departure") if c == "departure"
                else parse_ride_time("return").alias("return") if c == "return"
                else F.col(c)
                for c in RAW_COLUMNS
            ],
            month_key("_dep").alias("month"),
        )
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that cannot be loaded, columns unchanged, with the reason: 'departure_missing'
    (null or only whitespace) or 'departure_unreadable'."""
    return (
        _parsed(raw)
        .filter(F.col("_dep").isNull())
        .select(
            *RAW_COLUMNS,
            F.when(is_blank("departure"), "departure_missing").otherwise("departure_unreadable").alias("reason"),
        )
    )


def write_month_folders(rides: DataFrame, path: str) -> None:
    """One folder per month (``month=yyyy-MM``); months present are replaced, others kept.

    Rows are range-partitioned on (month, departure) first. Each task then writes one
    contiguous slice, so a month gets a few large files instead of one per scan task,
    and a month holding a large share of the rides is split across many tasks.
    """
    publish_partitions(rides.repartitionByRange("month", "departure"), path, "month")


def read_month_folders(spark: SparkSession, path: str) -> DataFrame:
    """Rides back from their month folders, with ``month`` read as text."""
    return spark.read.schema(schemas.RIDES).parquet(path).select(*RIDE_COLUMNS)


def split_export(spark: SparkSession, export_paths, months_path: str, quarantine_path: str,
                 null_value: str = "") -> DataFrame:
    """Read monthly ride export files with the declared schema, publish the readable rides
    as month folders (months present replaced, others kept), and store the unreadable
    rows with their reason. Returns the rides read back from the month folders."""
    raw = read_ride_export(spark, export_paths, null_value)
    write_month_folders(split_by_month(raw), months_path)
    quarantine(raw).write.mode("overwrite").parquet(quarantine_path)
    return read_month_folders(spark, months_path)


def run_rides_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(_raw(spark, root))


def _rides(spark: SparkSession, root: str) -> DataFrame:
    return split_by_month(_raw(spark, root))


_WS = r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def _parse_sql(c: str) -> str:
    return (
        f"coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d %H:%M'), "
        f"try_strptime({c}, '%d/%m/%Y %H:%M:%S'), try_strptime({c}, '%d/%m/%Y %H:%M'))"
    )


_RIDES_SQL = f"""
SELECT {_parse_sql('departure')} AS departure, {_parse_sql('"return"')} AS "return",
       departure_id, departure_name, return_id, return_name, distance_m, duration_sec, avg_speed_kmh,
       departure_latitude, departure_longitude, return_latitude, return_longitude, air_temperature_c,
       source_file, strftime({_parse_sql('departure')}, '%Y-%m') AS month
FROM bike_rides WHERE {_parse_sql('departure')} IS NOT NULL
"""
RIDES_SPLIT_BY_MONTH_SQL = _RIDES_SQL
RIDES_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN departure IS NULL OR regexp_matches(departure, '^[{_WS}]*$') THEN 'departure_missing'
               ELSE 'departure_unreadable' END AS reason
FROM bike_rides WHERE {_parse_sql('departure')} IS NULL
"""


# --- route and station counts -------------------------------------------------------------

def route_counts(rides: DataFrame) -> DataFrame:
    """Rides per month and (departure_name, return_name); names exact, null a value."""
    return rides.groupBy("month", "departure_name", "return_name").agg(F.count(F.lit(1)).alias("count"))


def route_order() -> list:
    """Order of rows within a month: departure name, then return name, nulls last."""
    return [F.asc_nulls_last("departure_name"), F.asc_nulls_last("return_name")]


def write_route_files(counts: DataFrame, path: str) -> None:
    """One CSV with header per month, sorted by departure then return name; earlier results
    cleared first."""
    write_sorted_partitions(counts, "month", route_order(), path, fmt="csv")


def run_rides_route_counts(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_path(spark, "rides", "route_counts")
    write_route_files(route_counts(_rides(spark, root)), path)
    return read_export(spark, path, schemas.ROUTE_COUNTS).select(
        "month", "departure_name", "return_name", "count").orderBy("month", *route_order())


RIDES_ROUTE_COUNTS_SQL = f"""
SELECT month, departure_name, return_name, count(*) AS count FROM ({_RIDES_SQL}) r GROUP BY 1, 2, 3
"""


def publish_route_counts(counts: DataFrame, path: str) -> None:
    """Publish route counts: months present in ``counts`` replace their earlier rows, other
    months stay; publishing the same result twice changes nothing. The rows of a month are
    brought together first, so it gets few files; adaptive execution splits a month that is
    too large for one task."""
    publish_partitions(counts.hint("rebalance", F.col("month")), path, "month")


def read_route_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ROUTE_COUNTS).parquet(path).select("month", "departure_name", "return_name", "count")


def station_counts(rides: DataFrame) -> DataFrame:
    """Per month, rides by departure station and, separately, by return station.
    One scan: each ride becomes two (role, station) sightings before a single groupBy."""
    sides = F.explode(F.array(
        F.struct(F.lit("departure").alias("role"), F.col("departure_name").alias("station")),
        F.struct(F.lit("return").alias("role"), F.col("return_name").alias("station")),
    ))
    return (
        rides.select("month", sides.alias("s"))
        .groupBy("month", F.col("s.role").alias("role"), F.col("s.station").alias("station"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def run_rides_station_counts(spark: SparkSession, root: str) -> DataFrame:
    return station_counts(_rides(spark, root))


RIDES_STATION_COUNTS_SQL = f"""
SELECT month, 'departure' AS role, departure_name AS station, count(*) AS count FROM ({_RIDES_SQL}) r GROUP BY 1, 3
UNION ALL
SELECT month, 'return' AS role, return_name AS station, count(*) AS count FROM ({_RIDES_SQL}) r GROUP BY 1, 3
"""


# --- keyed ride records -------------------------------------------------------------------

# decimal(38,18) holds 20 integer digits. Doubles near 1e20 lie thousands apart, so a
# double fits exactly when its absolute value is below 1e20.
DECIMAL18_LIMIT = 1e20


def _fits(c: str):
    raw = F.col(c)
    return raw.isNull() | F.isnan(raw) | (F.abs(raw) < F.lit(DECIMAL18_LIMIT))


def stored_values(rides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected): rides with measures as decimal(38,18), null or NaN as 0, and the rides with
    a measure too large for that type, each with its reason. Rides that are repeated stay so."""
    good, rejected = split_valid(rides, {f"{m}_out_of_range": _fits(m) for m in MEASURES})
    return good.withColumns({m: zero_if_missing(m) for m in MEASURES}), rejected


def ride_records(rides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected): one keyed record per ride_id and the rows that cannot be stored.

    The ride_id is the composite of speed, return station and departure. Values are those of
    ``stored_values``. Rows sharing a ride_id keep the latest source_file, then the greater
    duration, then the greater distance (null lowest).
    """
    present = lambda c: F.when(~F.isnan(c), F.col(c))
    good, rejected = stored_values(rides.withColumns({"_dur": present("duration_sec"), "_dist": present("distance_m")}))
    keyed = good.withColumn("ride_id", ride_key("avg_speed_kmh", "return_id", "departure"))
    best = latest_per_key(keyed.select(*schemas.RIDE_RECORD.names, F.col("source_file").alias("_src"), "_dur", "_dist"),
                          ["ride_id"], [F.col("_src"), F.col("_dur"), F.col("_dist")])
    return best.drop("_src", "_dur", "_dist"), rejected.drop("_dur", "_dist")


def empty_like(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def load_raw_records(spark: SparkSession, rides: DataFrame, current_path: str | None, out_path: str, rejected_path: str) -> DataFrame:
    """Load rides into the keyed raw table at ``current_path`` (None: empty) and return the result.

    Records go in batches to a writer that stores them, and are then merged by ride_id into
    ``out_path``, another folder, whose earlier content they replace. Rides that cannot be stored are
    skipped and written to ``rejected_path`` with their reason.
    """
    records, rejected = ride_records(rides)
    rejected.write.mode("overwrite").parquet(rejected_path)
    arrived = fresh_path(spark, "rides", "arrived")
    write_batches(records, lambda part: FolderWriter(arrived, part))
    new = read_written(spark, arrived, schemas.RIDE_RECORD)
    current = spark.read.schema(schemas.RIDE_RECORD).parquet(current_path) if current_path else empty_like(spark, schemas.RIDE_RECORD)
    upsert(current, new, ["ride_id"]).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(schemas.RIDE_RECORD).parquet(out_path)


def run_rides_raw_records(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_path(spark, "rides", "raw")
    return load_raw_records(spark, _rides(spark, root), None, f"{out}/records", f"{out}/rejected")


def refuse_negative(column: str):
    """A rule for ``FolderWriter``: rows whose ``column`` is below 0 are refused."""
    return lambda batch: [(i, f"{column} below 0") for i, v in enumerate(batch.column(column).to_pylist()) if v is not None and v < 0]


def load_report(spark: SparkSession, raw: DataFrame, open_writer, refused_path: str) -> DataFrame:
    """Load every readable ride through the writer that ``open_writer`` gives for a partition, and
    count per source_file what was read, unreadable, refused and loaded.

    Refused records are stored at ``refused_path`` with their reason, whether they don't fit the
    table's types or the writer turned them down; the others of their batch are loaded.
    """
    records, rejected = stored_values(split_by_month(raw))
    report = write_batches(records, open_writer, label="source_file")
    refused = rejected.select("source_file", F.to_json(F.struct(*RIDE_COLUMNS)).alias("record"), "reason").union(
        report.where("reason is not null").select("label", "rejected_row", "reason"))
    refused.write.mode("overwrite").parquet(refused_path)
    kinds = ["unreadable", "refused", "loaded"]
    parts = [quarantine(raw).select("source_file", F.lit("unreadable").alias("kind"), F.lit(1).alias("n")),
             spark.read.schema(refused.schema).parquet(refused_path).select("source_file", F.lit("refused"), F.lit(1)),
             report.where("written is not null").select("label", F.lit("loaded"), "written")]
    counted = parts[0].union(parts[1]).union(parts[2]).groupBy("source_file").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(k) for k in kinds])
    return counted.select("source_file", sum(F.col(k) for k in kinds).alias("input_rows"), *kinds)


def run_rides_load_report(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_path(spark, "rides", "loads")
    writer = lambda part: FolderWriter(f"{out}/records", part, refuse_negative("distance_m"))
    return load_report(spark, _raw(spark, root), writer, f"{out}/refused")


def _dec_sql(c: str) -> str:
    return f"coalesce(CAST(CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS VARCHAR) AS DECIMAL(38,18)), 0)"


_MEASURE_SQL = ", ".join(f"{_dec_sql(m)} AS {m}" for m in MEASURES)
# Remaining ties resolve to the greatest whole record, as ``latest_per_key`` does.
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "departure", '"return"', "departure_id", "departure_name", "return_id", "return_name", *MEASURES, "month"])
RIDES_RAW_RECORDS_SQL = f"""
SELECT ride_id, departure, "return", departure_id, departure_name, return_id, return_name,
       {", ".join(MEASURES)}, month FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY source_file DESC, dur DESC NULLS LAST,
                                dist DESC NULLS LAST, {_TIE_BREAK}) AS rn
  FROM (SELECT concat_ws('_', CAST({_dec_sql('avg_speed_kmh')} AS VARCHAR), coalesce(return_id, ''),
                         strftime(departure, '%Y-%m-%d %H:%M:%S')) AS ride_id,
               departure, "return", departure_id, departure_name, return_id, return_name, {_MEASURE_SQL},
               month, source_file,
               CASE WHEN isnan(duration_sec) THEN NULL ELSE duration_sec END AS dur,
               CASE WHEN isnan(distance_m) THEN NULL ELSE distance_m END AS dist
        FROM ({_RIDES_SQL}) r) k
) t WHERE rn = 1
"""


_TOO_LARGE_SQL = " OR ".join(f"abs({m}) >= 1e20 AND NOT isnan({m})" for m in MEASURES)
RIDES_LOAD_REPORT_SQL = f"""
SELECT source_file, count(*) AS input_rows, count(*) FILTER (WHERE kind = 'unreadable') AS unreadable,
       count(*) FILTER (WHERE kind = 'refused') AS refused, count(*) FILTER (WHERE kind = 'loaded') AS loaded
FROM (SELECT source_file, CASE WHEN {_parse_sql('departure')} IS NULL THEN 'unreadable'
                               WHEN {_TOO_LARGE_SQL} OR distance_m < 0 THEN 'refused' ELSE 'loaded' END AS kind FROM bike_rides) k
GROUP BY source_file
"""


# --- daily and monthly metrics ------------------------------------------------------------

METRICS = [("avg_distance", "distance_m"), ("avg_duration", "duration_sec"),
            ("avg_speed_kmh", "avg_speed_kmh"), ("avg_temp", "air_temperature_c")]


def daily_metrics(rides: DataFrame) -> DataFrame:
    """Mean distance, duration, speed and temperature per departure day."""
    means = rides.groupBy(day_key("departure").alias("ride_date")).agg(
        *[mean_of(src).alias(name) for name, src in METRICS])
    return means.select("ride_date", *[F.coalesce(name, F.lit(0.0)).alias(name) for name, _ in METRICS])


def monthly_metrics(rides: DataFrame) -> DataFrame:
    """The same means per departure month, over rides (not over daily means)."""
    means = rides.groupBy("month").agg(*[mean_of(src).alias(name) for name, src in METRICS])
    return means.select("month", *[F.coalesce(name, F.lit(0.0)).alias(name) for name, _ in METRICS])


def as_keyed(metrics: DataFrame) -> DataFrame:
    """Metric values as stored in the keyed tables: decimal(38,18)."""
    key = metrics.columns[0]
    return metrics.select(key, *[to_decimal18(name).alias(name) for name, _ in METRICS])


def as_double(keyed: DataFrame) -> DataFrame:
    key = keyed.columns[0]
    return keyed.select(key, *[F.col(name).cast("double").alias(name) for name, _ in METRICS])


def upsert_keyed(spark: SparkSession, current_path: str | None, updates: DataFrame, key: str, schema, out_path: str) -> DataFrame:
    """Upsert ``updates`` into the keyed table at ``current_path`` (None: empty) and write the
    result to ``out_path``; returns the new table."""
    current = spark.read.schema(schema).parquet(current_path) if current_path else empty_like(spark, schema)
    upsert(current, as_keyed(updates), [key]).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(schema).parquet(out_path)


def run_rides_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    table = upsert_keyed(spark, None, daily_metrics(_rides(spark, root)), "ride_date", schemas.DAILY_RIDES,
                         fresh_path(spark, "rides", "daily"))
    return as_double(table)


def run_rides_monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    table = upsert_keyed(spark, None, monthly_metrics(_rides(spark, root)), "month", schemas.MONTHLY_RIDES,
                         fresh_path(spark, "rides", "monthly"))
    return as_double(table)


def _means_sql(key: str, alias: str) -> str:
    cols = ", ".join(
        f"coalesce(avg(CASE WHEN isnan({src}) THEN NULL ELSE {src} END), 0) AS {name}" for name, src in METRICS)
    return f"SELECT {key} AS {alias}, {cols} FROM ({_RIDES_SQL}) r GROUP BY 1"


RIDES_DAILY_METRICS_SQL = _means_sql("CAST(departure AS DATE)", "ride_date")
RIDES_MONTHLY_METRICS_SQL = _means_sql("month", "month")


# --- batch load and exports ---------------------------------------------------------------

def batch_load(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """The whole ride batch in one application.

    1. split by month and publish the month folders;
    2. count routes from the month folders, write one sorted file per month, and publish the
       counts by month;
    3. load the raw, daily and monthly keyed tables with upserts.

    Later steps read the written month folders instead of re-parsing the export, which also
    cuts the lineage. Returns (table, rows) for every written output.
    """
    months, quarantined = f"{out_root}/by_month", f"{out_root}/quarantine"
    write_month_folders(split_by_month(raw), months)
    quarantine(raw).write.mode("overwrite").parquet(quarantined)
    rides = read_month_folders(spark, months)

    counts = route_counts(rides)
    write_route_files(counts, f"{out_root}/processed")
    publish_route_counts(counts, f"{out_root}/route_counts")

    load_keyed_tables(spark, rides, out_root)

    out = None
    for name in ["by_month", "quarantine", "route_counts", "raw", "rejected", "daily", "monthly"]:
        counted = spark.read.parquet(f"{out_root}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def run_rides_batch_load(spark: SparkSession, root: str) -> DataFrame:
    return batch_load(spark, _raw(spark, root), fresh_path(spark, "rides", "batch"))


def export_tables(spark: SparkSession, tables: dict[str, tuple[str, object]], out_root: str) -> DataFrame:
    """Export keyed tables ({name: (path, schema)}) to CSV extracts with header, every row, columns
    in schema order. Returns (table_name, row_count) counted from the extracts read back."""
    out = None
    for name, (path, schema) in tables.items():
        target = f"{out_root}/{name}"
        export(spark.read.schema(schema).parquet(path), target, "csv")
        counted = read_export(spark, target, schema, "csv").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out


def load_keyed_tables(spark: SparkSession, rides_df: DataFrame, out_root: str) -> None:
    """Load the raw, daily and monthly keyed tables under ``out_root`` from parsed rides. Rides that
    cannot be stored are in ``rejected`` beside them."""
    load_raw_records(spark, rides_df, None, f"{out_root}/raw", f"{out_root}/rejected")
    upsert_keyed(spark, None, daily_metrics(rides_df), "ride_date", schemas.DAILY_RIDES, f"{out_root}/daily")
    upsert_keyed(spark, None, monthly_metrics(rides_df), "month", schemas.MONTHLY_RIDES, f"{out_root}/monthly")


def run_rides_export_tables(spark: SparkSession, root: str) -> DataFrame:
    loaded = fresh_path(spark, "rides", "keyed")
    load_keyed_tables(spark, _rides(spark, root), loaded)
    return export_tables(spark, {
        "raw": (f"{loaded}/raw", schemas.RIDE_RECORD),
        "daily": (f"{loaded}/daily", schemas.DAILY_RIDES),
        "monthly": (f"{loaded}/monthly", schemas.MONTHLY_RIDES),
    }, fresh_path(spark, "rides", "export"))


# --- reports ------------------------------------------------------------------------------

def hourly_profile(rides: DataFrame) -> DataFrame:
    """Rides and mean duration by weekday (1 = Monday) and hour of departure."""
    return rides.groupBy(
        (F.weekday("departure") + 1).cast("int").alias("weekday"), F.hour("departure").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("rides"), mean_of("duration_sec").alias("avg_duration"))


def run_rides_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_profile(_rides(spark, root))


RIDES_HOURLY_PROFILE_SQL = f"""
SELECT CAST(isodow(departure) AS INTEGER) AS weekday, CAST(hour(departure) AS INTEGER) AS hour, count(*) AS rides,
       avg(CASE WHEN isnan(duration_sec) THEN NULL ELSE duration_sec END) AS avg_duration
FROM ({_RIDES_SQL}) r GROUP BY 1, 2
"""


def station_daily_balance(raw: DataFrame) -> DataFrame:
    """Per station id and day: departures, returns and net (returns - departures).
    Each ride gives up to two (station, day, side) sightings; one groupBy counts them."""
    sides = F.explode(F.array(
        F.struct(F.col("departure_id").alias("station_id"), day_key(parse_ride_time("departure")).alias("day"),
                 F.lit(1).alias("d"), F.lit(0).alias("r")),
        F.struct(F.col("return_id").alias("station_id"), day_key(parse_ride_time("return")).alias("day"),
                 F.lit(0).alias("d"), F.lit(1).alias("r")),
    ))
    return (
        raw.select(sides.alias("s"))
        .select("s.*")
        .filter(F.col("station_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("station_id", "day")
        .agg(F.sum("d").cast("bigint").alias("departures"), F.sum("r").cast("bigint").alias("returns"))
        .withColumn("net", F.col("returns") - F.col("departures"))
    )


def run_station_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    return station_daily_balance(_raw(spark, root))


STATION_DAILY_BALANCE_SQL = f"""
SELECT station_id, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(r) AS BIGINT) AS returns,
       CAST(sum(r) - sum(d) AS BIGINT) AS net FROM (
  SELECT departure_id AS station_id, CAST({_parse_sql('departure')} AS DATE) AS day, 1 AS d, 0 AS r FROM bike_rides
  UNION ALL
  SELECT return_id, CAST({_parse_sql('"return"')} AS DATE), 0, 1 FROM bike_rides
) s WHERE station_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""


def top_routes_per_month(rides: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the station-id routes with most rides, top k with ties kept."""
    counts = rides.groupBy("month", "departure_id", "return_id").agg(F.count(F.lit(1)).alias("rides"))
    return rank_within(counts, ["month"], "rides", "route_rank", max_rank=k)


def run_rides_top_routes_per_month(spark: SparkSession, root: str) -> DataFrame:
    return top_routes_per_month(_rides(spark, root))


RIDES_TOP_ROUTES_PER_MONTH_SQL = f"""
SELECT * FROM (
  SELECT month, departure_id, return_id, count(*) AS rides,
         CAST(rank() OVER (PARTITION BY month ORDER BY count(*) DESC) AS INTEGER) AS route_rank
  FROM ({_RIDES_SQL}) r GROUP BY 1, 2, 3
) t WHERE route_rank <= 5
"""


def station_month_rank(rides: DataFrame) -> DataFrame:
    """Departure stations per month: rides, share of the month and rank (ties share). The
    windows run over one row per station of a month, not over rides."""
    counts = rides.groupBy("month", "departure_id").agg(F.count(F.lit(1)).alias("rides"))
    month = Window.partitionBy("month")
    return counts.select(
        "month", "departure_id", "rides", (F.col("rides") / F.sum("rides").over(month)).alias("share"),
        F.rank().over(month.orderBy(F.desc("rides"))).alias("station_rank"))


def run_rides_station_month_rank(spark: SparkSession, root: str) -> DataFrame:
    return station_month_rank(_rides(spark, root))


RIDES_STATION_MONTH_RANK_SQL = f"""
SELECT month, departure_id, count(*) AS rides, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
       CAST(rank() OVER (PARTITION BY month ORDER BY count(*) DESC) AS INTEGER) AS station_rank
FROM ({_RIDES_SQL}) r GROUP BY 1, 2
"""


def temperature_bands(rides: DataFrame) -> DataFrame:
    """Rides, mean distance and mean duration per five-degree band of air temperature."""
    t = F.col("air_temperature_c")
    band = F.when(~F.isnan(t), (F.floor(t / 5) * 5).cast("int"))
    return rides.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("rides"), mean_of("distance_m").alias("avg_distance"),
        mean_of("duration_sec").alias("avg_duration"))


def run_rides_temperature_bands(spark: SparkSession, root: str) -> DataFrame:
    return temperature_bands(_rides(spark, root))


RIDES_TEMPERATURE_BANDS_SQL = f"""
SELECT CAST(floor(CASE WHEN isnan(air_temperature_c) THEN NULL ELSE air_temperature_c END / 5) * 5 AS INTEGER) AS band_low,
       count(*) AS rides, avg(CASE WHEN isnan(distance_m) THEN NULL ELSE distance_m END) AS avg_distance,
       avg(CASE WHEN isnan(duration_sec) THEN NULL ELSE duration_sec END) AS avg_duration
FROM ({_RIDES_SQL}) r GROUP BY 1
"""


def round_trip_share(rides: DataFrame) -> DataFrame:
    """Per month: rides, rides ending at their departure station id, and their share."""
    same = F.col("departure_id").isNotNull() & F.col("return_id").isNotNull() & (F.col("departure_id") == F.col("return_id"))
    return (
        rides.groupBy("month")
        .agg(F.count(F.lit(1)).alias("rides"), F.count_if(same).alias("round_trips"))
        .withColumn("share", share(F.col("round_trips"), F.col("rides")))
    )


def run_rides_round_trip_share(spark: SparkSession, root: str) -> DataFrame:
    return round_trip_share(_rides(spark, root))


RIDES_ROUND_TRIP_SHARE_SQL = f"""
SELECT month, count(*) AS rides, count(*) FILTER (WHERE departure_id = return_id) AS round_trips,
       (count(*) FILTER (WHERE departure_id = return_id))::DOUBLE / count(*) AS share
FROM ({_RIDES_SQL}) r GROUP BY 1
"""


def station_directory(raw: DataFrame) -> DataFrame:
    """One row per station id: most used name (ties by name), most seen latitude and longitude
    (ties by the smaller value) and the number of sightings.

    Sightings are first collapsed to (id, name, lat, lon) counts. Each combination then counts
    for its name, its latitude and its longitude, so one scan of the rides gives all three.
    """
    sides = F.explode(F.array(
        F.struct(F.col("departure_id").alias("id"), F.col("departure_name").alias("name"),
                 F.col("departure_latitude").alias("lat"), F.col("departure_longitude").alias("lon")),
        F.struct(F.col("return_id").alias("id"), F.col("return_name").alias("name"),
                 F.col("return_latitude").alias("lat"), F.col("return_longitude").alias("lon")),
    ))
    seen = (
        raw.select(sides.alias("s")).select("s.*").filter(F.col("id").isNotNull())
        .groupBy("id", "name", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    )
    values = F.explode(F.array(
        F.struct(F.lit("name").alias("kind"), F.col("name").alias("text"), F.lit(None).cast("double").alias("number")),
        F.struct(F.lit("lat").alias("kind"), F.lit(None).cast("string").alias("text"), F.col("lat").alias("number")),
        F.struct(F.lit("lon").alias("kind"), F.lit(None).cast("string").alias("text"), F.col("lon").alias("number")),
    ))
    counted = seen.select("id", "n", values.alias("v")).groupBy("id", "v").agg(F.sum("n").alias("m"))

    def mode(kind: str, value: str):
        v = F.col(f"v.{value}")
        ranked = F.struct((-F.col("m")).alias("neg"), v.alias("v"))
        return F.min(F.when((F.col("v.kind") == kind) & v.isNotNull(), ranked))["v"]

    return counted.groupBy(F.col("id").alias("station_id")).agg(
        mode("name", "text").alias("name"), mode("lat", "number").alias("latitude"), mode("lon", "number").alias("longitude"),
        F.sum(F.when(F.col("v.kind") == "name", F.col("m"))).cast("bigint").alias("sightings"))


def run_rides_station_directory(spark: SparkSession, root: str) -> DataFrame:
    return station_directory(_raw(spark, root))


def _mode_sql(col: str, out: str) -> str:
    return f"""(SELECT id, {col} AS {out} FROM (
        SELECT id, {col}, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, {col}) AS rn
        FROM s WHERE {col} IS NOT NULL GROUP BY id, {col}) x WHERE rn = 1)"""


RIDES_STATION_DIRECTORY_SQL = f"""
WITH s AS (
  SELECT departure_id AS id, departure_name AS name, departure_latitude AS lat, departure_longitude AS lon FROM bike_rides
  UNION ALL
  SELECT return_id, return_name, return_latitude, return_longitude FROM bike_rides
)
SELECT t.id AS station_id, n.name, la.latitude, lo.longitude, t.sightings
FROM (SELECT id, count(*) AS sightings FROM s WHERE id IS NOT NULL GROUP BY id) t
LEFT JOIN {_mode_sql('name', 'name')} n ON n.id = t.id
LEFT JOIN {_mode_sql('lat', 'latitude')} la ON la.id = t.id
LEFT JOIN {_mode_sql('lon', 'longitude')} lo ON lo.id = t.id
"""


def duration_quantiles_approx(rides: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: number of durations and approximate p50 and p90 (rank error below
    1/accuracy of the month's count; the estimate is always an input value)."""
    d = F.col("duration_sec")
    durations = rides.select("month", F.when(~F.isnan(d), d).alias("d")).filter(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return durations.groupBy("month").agg(F.count(F.lit(1)).alias("rides"), q.alias("q")).select(
        "month", "rides", F.col("q")[0].alias("p50_duration"), F.col("q")[1].alias("p90_duration"))


def run_rides_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return duration_quantiles_approx(_rides(spark, root))


def distinct_routes_approx(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact rides and a HyperLogLog++ estimate of distinct (departure_id, return_id)."""
    route = F.when(F.col("departure_id").isNotNull() & F.col("return_id").isNotNull(),
                   F.struct("departure_id", "return_id"))
    return rides.groupBy("month").agg(
        F.count(F.lit(1)).alias("rides"), F.approx_count_distinct(route, rsd).cast("double").alias("routes_estimate"))


def run_rides_distinct_routes_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_routes_approx(_rides(spark, root))


def late_arrivals(rides: DataFrame) -> DataFrame:
    """Rides per (file month, departure month) with the lag in calendar months."""
    fm = path_month("source_file")

    def month_index(m):
        return F.substring(m, 1, 4).try_cast("int") * 12 + F.substring(m, 6, 2).try_cast("int")

    return (
        rides.groupBy(fm.alias("file_month"), F.col("month").alias("departure_month"))
        .agg(F.count(F.lit(1)).alias("rides"))
        .select("file_month", "departure_month",
                (month_index(F.col("file_month")) - month_index(F.col("departure_month"))).cast("int").alias("lag_months"),
                "rides")
    )


def run_rides_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(_rides(spark, root))


RIDES_LATE_ARRIVALS_SQL = f"""
SELECT split_part(source_file, '_', 1) AS file_month, month AS departure_month,
       CAST((TRY_CAST(substr(split_part(source_file, '_', 1), 1, 4) AS INTEGER) * 12
             + TRY_CAST(substr(split_part(source_file, '_', 1), 6, 2) AS INTEGER))
            - (CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER)) AS INTEGER) AS lag_months,
       count(*) AS rides
FROM ({_RIDES_SQL}) r GROUP BY 1, 2
"""


# --- object keys and month readiness ------------------------------------------------------

RAW_KEY_PATTERN = r"^by_months/([^/_]+)_date\.csv$"
PROCESSED_KEY_PATTERN = r"^processed_by_spark/([^/_]+)_modified\.csv$"


def tag_keys(keys: DataFrame, key_col: str = "key") -> DataFrame:
    """(month, is_raw, is_processed) for every key directly under one of the two folders with
    its name pattern; other keys are dropped."""
    k = F.col(key_col)
    raw_m = F.regexp_extract(k, RAW_KEY_PATTERN, 1)
    proc_m = F.regexp_extract(k, PROCESSED_KEY_PATTERN, 1)
    return keys.select(
        F.when(raw_m != "", raw_m).otherwise(F.when(proc_m != "", proc_m)).alias("month"),
        (raw_m != "").alias("is_raw"), (proc_m != "").alias("is_processed"),
    ).filter(F.col("month").isNotNull())


def month_flags(tagged: DataFrame) -> DataFrame:
    """Per month, whether a raw and a processed key were seen. Flags only turn true."""
    return tagged.groupBy("month").agg(F.max("is_raw").alias("has_raw"), F.max("is_processed").alias("has_processed"))


def month_readiness(keys: DataFrame, key_col: str = "key") -> DataFrame:
    """Per month with a counted key: whether the raw and the processed file exist, and
    'ready' when both do. Keys outside the two folders or patterns are ignored."""
    return readiness_status(month_flags(tag_keys(keys, key_col)))


def readiness_status(flags: DataFrame) -> DataFrame:
    return flags.select(
        "month", "has_raw", "has_processed",
        F.when(F.col("has_raw") & F.col("has_processed"), "ready").otherwise("waiting").alias("status"))


def object_event_keys(messages: DataFrame) -> DataFrame:
    """One row per object record of every notification: (event_id, bucket, key)."""
    from lakeloom.functions import object_keys

    return messages.select("event_id", F.explode(object_keys("message")).alias("o")).select(
        "event_id", F.col("o.bucket").alias("bucket"), F.col("o.key").alias("key"))


# --- station pair flows -------------------------------------------------------------------

def station_pair_flows(rides_df: DataFrame) -> DataFrame:
    """Per month and unordered pair of distinct station ids (station_a < station_b): rides
    from a to b, rides from b to a, and the net flow toward b. One groupBy on the ordered
    pair key; each ride lands on exactly one side."""
    d, r = F.col("departure_id"), F.col("return_id")
    keyed = rides_df.filter(d.isNotNull() & r.isNotNull() & (d != r)).select(
        "month", F.least(d, r).alias("station_a"), F.greatest(d, r).alias("station_b"), (d < r).alias("a_to_b"))
    return (
        keyed.groupBy("month", "station_a", "station_b")
        .agg(F.count_if("a_to_b").alias("a_to_b"), F.count_if(~F.col("a_to_b")).alias("b_to_a"))
        .withColumn("net_to_b", F.col("a_to_b") - F.col("b_to_a"))
    )


def run_rides_station_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    return station_pair_flows(_rides(spark, root))


RIDES_STATION_PAIR_FLOWS_SQL = f"""
SELECT month, least(departure_id, return_id) AS station_a, greatest(departure_id, return_id) AS station_b,
       count(*) FILTER (WHERE departure_id < return_id) AS a_to_b,
       count(*) FILTER (WHERE departure_id > return_id) AS b_to_a,
       count(*) FILTER (WHERE departure_id < return_id) - count(*) FILTER (WHERE departure_id > return_id) AS net_to_b
FROM ({_RIDES_SQL}) r
WHERE departure_id IS NOT NULL AND return_id IS NOT NULL AND departure_id <> return_id
GROUP BY 1, 2, 3
"""


RIDES_EXPORT_TABLES_SQL = f"""
SELECT 'raw' AS table_name, count(*) AS row_count FROM ({RIDES_RAW_RECORDS_SQL}) r
UNION ALL SELECT 'daily', count(*) FROM ({RIDES_DAILY_METRICS_SQL}) d
UNION ALL SELECT 'monthly', count(*) FROM ({RIDES_MONTHLY_METRICS_SQL}) m
"""
RIDES_BATCH_LOAD_SQL = f"""
SELECT 'by_month' AS "table", count(*) AS rows FROM ({_RIDES_SQL}) a
UNION ALL SELECT 'quarantine', count(*) FROM ({RIDES_QUARANTINE_SQL}) q
UNION ALL SELECT 'route_counts', count(*) FROM ({RIDES_ROUTE_COUNTS_SQL}) c
UNION ALL SELECT 'raw', count(*) FROM ({RIDES_RAW_RECORDS_SQL}) r
UNION ALL SELECT 'rejected', count(*) FROM ({_RIDES_SQL}) x
    WHERE abs(distance_m) >= 1e20 OR abs(duration_sec) >= 1e20 OR abs(avg_speed_kmh) >= 1e20
       OR abs(departure_latitude) >= 1e20 OR abs(departure_longitude) >= 1e20 OR abs(return_latitude) >= 1e20
       OR abs(return_longitude) >= 1e20 OR abs(air_temperature_c) >= 1e20
UNION ALL SELECT 'daily', count(*) FROM ({RIDES_DAILY_METRICS_SQL}) d
UNION ALL SELECT 'monthly', count(*) FROM ({RIDES_MONTHLY_METRICS_SQL}) m
"""
