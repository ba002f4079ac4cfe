"""Readers and writers: round trips, reruns, empty inputs and batch writers."""

import codecs
import json
import os

import pytest
from pyspark.sql import functions as F, types as T

from lakeloom import schemas
from lakeloom.plans import warehouse
from lakeloom.plans import rides
from lakeloom.sources import (
    export, input_status, publish_partitions, read_export, read_json, read_ride_export, replace_all, write_batches,
    write_csv,
)


def test_export_round_trips_every_format(spark, scratch):
    rows = [('Say "hi", now', 3), ("Åland, ö", 2), ("plain", None), ("", 1)]
    df = spark.createDataFrame(rows, "category string, number bigint")
    for fmt in ("csv", "json", "parquet"):
        path = f"{scratch}/{fmt}"
        export(df, path, fmt)
        export(df, path, fmt)
        assert sorted(map(tuple, read_export(spark, path, df.schema, fmt).collect()), key=str) == sorted(rows, key=str)


def test_publish_replaces_only_present_partitions(spark, scratch):
    path = f"{scratch}/pub"
    first = spark.createDataFrame([("2021-04", 1), ("2021-05", 2)], "month string, v int")
    publish_partitions(first, path, "month")
    update = spark.createDataFrame([("2021-05", 20), ("2021-05", 21)], "month string, v int")
    publish_partitions(update, path, "month")
    publish_partitions(update, path, "month")
    got = sorted((r.month, r.v) for r in spark.read.schema("v int, month string").parquet(path).collect())
    assert got == [("2021-04", 1), ("2021-05", 20), ("2021-05", 21)]


def test_replace_all_skips_empty_input(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1,)], "x int")
    assert replace_all(df, path)
    assert not replace_all(df.limit(0), path)
    assert spark.read.parquet(path).count() == 1


def test_input_status_counts_data_rows(spark, scratch):
    # Review export rows made up for the test.
    folder = f"{scratch}/in"
    os.makedirs(folder)
    header = ",".join(schemas.APP_REVIEWS.names)
    with open(f"{folder}/a.csv", "w") as f:
        f.write(header + '\nr1,u,,"two\nlines",5,1,,2024-01-01 00:00:00,,,\nr2,u,,x,4,1,,,,,\n')
    open(f"{folder}/zero.csv", "w").close()
    with open(f"{folder}/head.csv", "w") as f:
        f.write(header + "\n")
    with open(f"{folder}/other.csv", "w") as f:
        f.write(header + "\nr9,u,,x,4,1,,,,,\n")
    got = {r.file_name: (r.data_rows, r.status)
           for r in input_status(spark, folder, ["a.csv", "zero.csv", "head.csv", "gone.csv"], schemas.APP_REVIEWS).collect()}
    assert got == {"a.csv": (2, "process"), "zero.csv": (0, "empty"), "head.csv": (0, "empty"), "gone.csv": (0, "empty")}


def test_json_lines_and_arrays_with_omitted_members(spark, scratch):
    os.makedirs(f"{scratch}/lines")
    with open(f"{scratch}/lines/a.json", "w") as f:
        f.write(json.dumps({"review_id": "1", "content": "a\nb", "score": 5}) + "\n")
        f.write(json.dumps({"review_id": "2", "content": "日本"}) + "\n")
    with open(f"{scratch}/arr.json", "w") as f:
        json.dump([{"review_id": "3", "thumbs_up_count": 7}, {"review_id": "3", "thumbs_up_count": 7}], f)
    df = read_json(spark, [f"{scratch}/lines"], schemas.APP_REVIEWS, [f"{scratch}/arr.json"])
    got = sorted((r.review_id, r.content, r.score, r.thumbs_up_count) for r in df.collect())
    assert got == [("1", "a\nb", 5, None), ("2", "日本", None, None), ("3", None, None, 7), ("3", None, None, 7)]


def test_ride_export_with_byte_order_mark(spark, scratch):
    header = ",".join(h for h, _ in schemas.RIDE_EXPORT_HEADER)
    path = f"{scratch}/2021-04_date.csv"
    with open(path, "wb") as f:
        f.write(codecs.BOM_UTF8 + (header + "\n2021-04-06 20:35:28,2021-04-06 21:11:01,007,A St,065,B St,"
                                   "8174,2133,0.23,58.3,15.5,58.3,15.6,\n").encode())
    row = read_ride_export(spark, path).first()
    assert (row.departure, row.departure_id, row.distance_m, row.air_temperature_c, row.source_file) == (
        "2021-04-06 20:35:28", "007", 8174.0, None, "2021-04_date.csv")


class Collect:
    """Writer for the test: appends batches to a JSON-lines file, refusing negative values."""

    def __init__(self, folder, partition):
        self.f = open(os.path.join(folder, f"part-{partition}.jsonl"), "w")

    def write(self, batch):
        values = batch.column(0).to_pylist()
        if 999 in values:
            raise OSError("no space left")
        self.f.writelines(json.dumps({"x": v}) + "\n" for v in values if v >= 0)
        return [(i, "negative") for i, v in enumerate(values) if v < 0]

    def close(self):
        self.f.close()


def test_write_batches_reports_every_refused_row(spark, scratch):
    folder = f"{scratch}/sink"
    os.makedirs(folder)
    df = spark.range(0, 2000, numPartitions=3).select(F.when(F.col("id") % 2 == 1, -F.col("id")).otherwise(F.col("id")).alias("x"))
    report = write_batches(df, lambda p: Collect(folder, p), batch_size=300).collect()
    written = [json.loads(line)["x"] for f in os.listdir(folder) for line in open(os.path.join(folder, f))]
    assert sorted(written) == list(range(0, 2000, 2))
    assert sum(r.written or 0 for r in report) == 1000 and sum(r.reason == "negative" for r in report) == 1000
    assert "{'x': -7}" in {r.rejected_row for r in report}


def test_write_batches_fails_when_the_target_does(spark, scratch):
    with pytest.raises(Exception, match="no space left"):
        write_batches(spark.range(990, 1010).select(F.col("id").alias("x")), lambda p: Collect(scratch, p))


def test_json_load_replaces_earlier_rows(spark, scratch):
    schema = spark.range(1).schema
    for n, parts in ((100, 4), (50, 2)):
        spark.range(0, n, numPartitions=parts).write.json(f"{scratch}/in{n}")
        assert warehouse.load_json_files(spark, [f"{scratch}/in{n}"], [], schema, "json_rows").count() == n


def test_times_and_keys_do_not_depend_on_the_session(spark):
    """03:30 does not exist in Helsinki on the day that clocks change."""
    from lakeloom.functions import parse_review_time, parse_ride_time, ride_key, whole_hours
    old = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        row = spark.sql("SELECT timestamp_ntz'2021-03-28 03:30:00' a, timestamp_ntz'2021-03-28 06:30:00' b, '2021-01-01 10:00:00\n' t, double(0) v").select(
            whole_hours("a", "b").alias("h"), whole_hours("b", "a").alias("back"), ride_key("v", F.lit("7"), "a").alias("k"),
            parse_review_time("t").alias("r"), parse_ride_time("t").alias("d")).first()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert tuple(row) == (3, -3, "0.000000000000000000_7_2021-03-28 03:30:00", None, None)


def test_ride_export_keeps_line_breaks_in_names(spark, scratch):
    header = ",".join(name for name, _ in schemas.RIDE_EXPORT_HEADER)
    with open(f"{scratch}/2021-04_date.csv", "w") as f:
        f.write(header + '\n2021-04-06 20:35:28,2021-04-06 20:45:28,007,"Two\nlines",008,B,5.5,60,1,1,1,1,1,1\n')
    rows = read_ride_export(spark, scratch).collect()
    assert [(r.departure_name, r.distance_m) for r in rows] == [("Two\nlines", 5.5)]


def test_drop_index_column(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    with open(f"{src}/x.csv", "w") as f:
        f.write(",category_id,name,last_update\n0,1,Action,2024-01-01T00:00:00.000000\n1,2,\\N,\\N\n")
    out = warehouse.drop_index_column(spark, src, f"{scratch}/out", schemas.CATEGORY, 1)
    assert out.columns == schemas.CATEGORY.names
    assert sorted((r.category_id, r.name) for r in out.collect()) == [(1, "Action"), (2, None)]


def test_csv_keeps_empty_and_null_apart(spark, scratch):
    df = spark.createDataFrame([("",), (None,), ("a,\"b\"\nc",)], "s string")
    write_csv(df, f"{scratch}/c")
    from lakeloom.sources import read_csv
    back = [r.s for r in read_csv(spark, f"{scratch}/c", df.schema).collect()]
    assert sorted(back, key=str) == sorted(["", None, "a,\"b\"\nc"], key=str)


def test_csv_folder_reads_every_csv_with_its_origin(spark, scratch):
    from lakeloom.sources import read_csv_folder
    folder = f"{scratch}/months"
    os.makedirs(folder)
    for month, n in (("2021-04", 2), ("2021-05", 3)):
        with open(f"{folder}/{month}_date.csv", "w") as f:
            f.write("v\n" + "".join(f"{i}\n" for i in range(n)))
    with open(f"{folder}/notes.txt", "w") as f:
        f.write("v\n99\n")
    df = read_csv_folder(spark, folder, T.StructType([T.StructField("v", T.IntegerType())]))
    got = sorted((r.file_name, r.v) for r in df.collect())
    assert got == [("2021-04_date.csv", 0), ("2021-04_date.csv", 1), ("2021-05_date.csv", 0), ("2021-05_date.csv", 1),
                   ("2021-05_date.csv", 2)]


def test_published_route_counts_have_few_files_per_month(spark, scratch):
    rows = [(f"2022-{m:02d}", f"stop {i}", "harbour", i) for m in (5, 6) for i in range(100)]
    counts = spark.createDataFrame(rows, "month string, departure_name string, return_name string, count long").repartition(16)
    rides.publish_route_counts(counts, f"{scratch}/published")
    assert len(spark.read.parquet(f"{scratch}/published").inputFiles()) <= 4
    assert sorted(tuple(r) for r in rides.read_route_counts(spark, f"{scratch}/published").collect()) == sorted(rows)
