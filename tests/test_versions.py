"""Tables replaced as a whole, and copies that follow their source by changed rows."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from lakeloom.functions import month_key
from lakeloom.sources import merges, versions


def test_readers_get_complete_versions_only(spark, scratch):
    table = scratch + "/table"
    good = spark.range(100).withColumn("load", F.lit(1))
    read = lambda: sorted({(r.load, r.n) for r in versions.read_version(spark, table, good.schema).groupBy("load").agg(F.count("*").alias("n")).collect()})
    assert read() == []
    assert versions.publish_version(good, table) and read() == [(1, 100)]
    before = versions.read_version(spark, table, good.schema)
    broken = spark.range(0, 1000, 1, 4).withColumn("load", F.when(F.col("id") == 999, F.raise_error(F.lit("broken off"))).otherwise(2))
    with pytest.raises(Exception, match="broken off"):
        versions.publish_version(broken, table)
    assert read() == [(1, 100)]
    assert not versions.publish_version(good.limit(0), table) and read() == [(1, 100)]
    assert versions.publish_version(good.limit(7).withColumn("load", F.lit(3)), table) and read() == [(3, 7)]
    assert before.count() == 100  # a reader that had begun keeps its version


def test_merged_copies_equal_their_source(spark, scratch):
    path, at = scratch + "/copy", lambda month, day=1: dt.datetime(2025, month, day)
    schema = "id long, at timestamp_ntz, note string"
    merges.write_copy(spark.createDataFrame([(1, at(1), "a"), (2, at(2), "b"), (3, at(3), "c"), (4, None, "d"), (5, at(5), "e")], schema), path, month_key("at"))
    files = lambda month: {(f, os.path.getmtime(f)) for f in glob.glob(f"{path}/part={month}/*.parquet")}
    untouched = files("2025-01")
    # Row 2 changes, 3 moves to another month and leaves its own empty, 4 gets a month, 6 and 7 are new.
    changes = spark.createDataFrame([(2, at(2), "B"), (3, at(5), "C"), (4, at(2), "D"), (6, at(6), "f"), (7, None, None)], schema)
    for again in (False, True):
        report = merges.merge_changes(changes, path, "id", month_key("at"))
        assert report.columns == ["id", "at", "note", "change"]
        assert {r.id: r.change for r in report.collect()} == {2: "updated", 3: "updated", 4: "updated", 6: "updated" if again else "added", 7: "updated" if again else "added"}
        assert sorted((r.id, r.note) for r in merges.read_copy(spark, path, changes.schema).collect()) == [
            (1, "a"), (2, "B"), (3, "C"), (4, "D"), (5, "e"), (6, "f"), (7, None)]
    assert files("2025-01") == untouched
