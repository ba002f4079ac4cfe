"""Streams over files the test writes: restarts, replays and late rows (rows made up for the test)."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.sources import write_csv
from lakeloom.streaming import changelog
from lakeloom.streaming import reviews as review_streams
from lakeloom.streaming import rides as ride_streams
from lakeloom.streaming.changelog import read_current, write_changes
from lakeloom.streaming.sources import RIDE_FILE


def _land_csv(spark, df, landing, name, scratch):
    """Write ``df`` as one CSV file named ``name`` into ``landing``."""
    tmp = f"{scratch}/tmp_{name}"
    write_csv(df, tmp, single_file=True)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(landing, exist_ok=True)
    shutil.copyfile(os.path.join(tmp, part), os.path.join(landing, name))


def _rides(spark, rows):
    full = [(d, "2022-05-01 23:00:00", "001", "N", "002", "S", dist, 600.0, 0.2, 58.0, 15.0, 58.1, 15.1, 10.0) for d, dist in rows]
    return spark.createDataFrame(full, RIDE_FILE)


def test_changelog_replay_is_idempotent(spark, scratch):
    path = f"{scratch}/log"
    a = spark.createDataFrame([("k", 1)], "key string, v int")
    write_changes(a, 0, path)
    write_changes(spark.createDataFrame([("k", 2), ("j", 5)], "key string, v int"), 1, path)
    write_changes(spark.createDataFrame([("k", 2), ("j", 5)], "key string, v int"), 1, path)
    got = sorted(tuple(r) for r in read_current(spark, path, a.schema, ["key"]).collect())
    assert got == [("j", 5), ("k", 2)]


def test_daily_rollup_over_split_and_late_files(spark, scratch):
    landing, work, ckpt = f"{scratch}/land", f"{scratch}/work", f"{scratch}/ckpt"
    _land_csv(spark, _rides(spark, [("2022-05-01 08:00:00", 10.0)]), landing, "2022-05_date.csv", scratch)
    ride_streams.rollup_stream(spark, landing, work, ckpt, "day", max_files=1)
    _land_csv(spark, _rides(spark, [("2022-05-01 09:00:00", 20.0)]), landing, "2022-05b_date.csv", scratch)
    ride_streams.rollup_stream(spark, landing, work, ckpt, "day", max_files=1)
    _land_csv(spark, _rides(spark, [("2022-05-01 10:00:00", 60.0), ("2022-06-01 10:00:00", 1.0)]), landing,
              "2022-06_date.csv", scratch)
    ride_streams.rollup_stream(spark, landing, work, ckpt, "day", max_files=1)
    ride_streams.rollup_stream(spark, landing, work, ckpt, "day", max_files=1)
    got = {r.ride_date: r.avg_distance for r in ride_streams.read_rollup(spark, work, "day").collect()}
    assert got == {dt.date(2022, 5, 1): 30.0, dt.date(2022, 6, 1): 1.0}
    months = {r.month: r.avg_distance for r in _monthly(spark, landing, scratch)}
    assert months == {"2022-05": 30.0, "2022-06": 1.0}


def _monthly(spark, landing, scratch):
    work, ckpt = f"{scratch}/mwork", f"{scratch}/mckpt"
    ride_streams.rollup_stream(spark, landing, work, ckpt, "month", max_files=2)
    return ride_streams.read_rollup(spark, work, "month").collect()


def test_route_counts_and_raw_landing_count_each_file_once(spark, scratch):
    landing = f"{scratch}/land"
    _land_csv(spark, _rides(spark, [("2022-05-01 08:00:00", 1.0), ("bad", 1.0)]), landing, "2022-05_date.csv", scratch)
    table, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    ride_streams.route_counts_stream(spark, landing, table, ckpt)
    ride_streams.route_counts_stream(spark, landing, table, ckpt)
    _land_csv(spark, _rides(spark, [("2022-05-02 08:00:00", 1.0)]), landing, "2022-06_date.csv", scratch)
    ride_streams.route_counts_stream(spark, landing, table, ckpt)
    assert [tuple(r) for r in ride_streams.read_route_counts(spark, table).collect()] == [("2022-05", "N", "S", 2)]
    raw, rckpt = f"{scratch}/raw", f"{scratch}/rckpt"
    ride_streams.raw_landing(spark, landing, raw, rckpt)
    ride_streams.raw_landing(spark, landing, raw, rckpt)
    ids = [r.ride_id for r in ride_streams.read_raw_landing(spark, raw).collect()]
    assert len(ids) == 2 and len(set(ids)) == 2 and all(len(i) == 36 and i == i.lower() for i in ids)
    _land_csv(spark, _rides(spark, [("2022-05-03 08:00:00", 1e20), ("2022-05-03 08:00:00", 2.0)]), landing, "2022-07_date.csv", scratch)
    ride_streams.raw_landing(spark, landing, raw, rckpt)
    assert ride_streams.read_raw_landing(spark, raw).count() == 3
    assert [r.reason for r in spark.read.parquet(ride_streams.rejected_rides(raw)).collect()] == ["distance_m_out_of_range"]


def _reviews(spark, rows):
    full = [(f"r{i}", "u", None, c, s, 1, None, at, None, None, None) for i, (c, s, at) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.APP_REVIEWS)


def test_review_streams_resume_and_count_late_days(spark, scratch):
    landing = f"{scratch}/land"
    _land_csv(spark, _reviews(spark, [("Good", 5, "2024-01-02 10:00:00"), ("good", 3, "2024-01-02 11:00:00")]),
              landing, "a.csv", scratch)
    open(f"{landing}/empty.csv", "w").close()
    daily, dckpt = f"{scratch}/daily", f"{scratch}/dckpt"
    cleaned, cckpt = f"{scratch}/clean", f"{scratch}/cckpt"
    counts, kckpt = f"{scratch}/counts", f"{scratch}/kckpt"
    for _ in range(2):
        review_streams.daily_rating_stream(spark, landing, daily, dckpt)
        review_streams.clean_arrivals(spark, landing, cleaned, cckpt)
        review_streams.comment_counts_stream(spark, landing, counts, kckpt)
    _land_csv(spark, _reviews(spark, [("Good", 1, "2024-01-01 09:00:00"), (None, 2, "bad")]), landing, "b.csv", scratch)
    review_streams.daily_rating_stream(spark, landing, daily, dckpt)
    review_streams.clean_arrivals(spark, landing, cleaned, cckpt)
    review_streams.comment_counts_stream(spark, landing, counts, kckpt)
    got = sorted((r.date, r.avg_rating, r.reviews) for r in review_streams.read_daily_rating(spark, daily).collect())
    assert got == [(dt.datetime(2024, 1, 1), 1.0, 1), (dt.datetime(2024, 1, 2), 4.0, 2)]
    assert review_streams.read_cleaned(spark, cleaned).count() == 4
    top = [tuple(r) for r in review_streams.read_top_comments(spark, counts).collect()]
    assert top == [("Good", 2), ("good", 1), (None, 1)]


def test_refresh_serves_newest_snapshot(spark, scratch):
    landing, work, served = f"{scratch}/land", f"{scratch}/work", f"{scratch}/served"
    _land_csv(spark, _reviews(spark, [("one", 5, "2024-01-02 10:00:00")]), landing, "a.csv", scratch)
    review_streams.refresh_on_update(spark, landing, work, served)
    assert review_streams.reviews.read_served(spark, served).count() == 1
    _land_csv(spark, _reviews(spark, [("two", 5, "2024-01-03 10:00:00"), ("", 1, None)]), landing, "b.csv", scratch)
    review_streams.refresh_on_update(spark, landing, work, served)
    review_streams.refresh_on_update(spark, landing, work, served)
    rows = review_streams.reviews.read_served(spark, served).collect()
    assert sorted((r.content for r in rows), key=str) == sorted(["one", "two", None], key=str)


def test_readiness_stream_in_either_order(spark, scratch):
    landing = f"{scratch}/msgs"
    os.makedirs(landing)
    def msg(key):
        return '{"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": "%s"}}}]}' % key
    import json
    with open(f"{landing}/1.json", "w") as f:
        f.write(json.dumps({"event_id": 1, "message": msg("processed_by_spark/2021-04_modified.csv")}) + "\n")
    table, ckpt = f"{scratch}/ready", f"{scratch}/ckpt"
    ride_streams.readiness_stream(spark, landing, table, ckpt)
    assert [r.status for r in ride_streams.read_readiness(spark, table).collect()] == ["waiting"]
    with open(f"{landing}/2.json", "w") as f:
        f.write(json.dumps({"event_id": 2, "message": msg("by_months/2021-04_date.csv")}) + "\n")
        f.write(json.dumps({"event_id": 3, "message": msg("by_months/2021-04_date.csv")}) + "\n")
    ride_streams.readiness_stream(spark, landing, table, ckpt)
    assert [tuple(r) for r in ride_streams.read_readiness(spark, table).collect()] == [("2021-04", True, True, "ready")]


def _replay_last_batch(checkpoint):
    """Make the next start re-run the last micro-batch: its offsets stay, its commit goes.
    The checkpoint belongs to this test."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batches_change_nothing(spark, scratch):
    landing = f"{scratch}/land"
    _land_csv(spark, _rides(spark, [("2022-05-01 08:00:00", 10.0), ("2022-05-01 09:00:00", 30.0)]), landing,
              "2022-05_date.csv", scratch)
    work, ckpt = f"{scratch}/work", f"{scratch}/ckpt"
    counts, cckpt = f"{scratch}/counts", f"{scratch}/cckpt"
    raw, rckpt = f"{scratch}/raw", f"{scratch}/rckpt"
    ride_streams.rollup_stream(spark, landing, work, ckpt, "day")
    ride_streams.route_counts_stream(spark, landing, counts, cckpt)
    ride_streams.raw_landing(spark, landing, raw, rckpt)
    for c in (ckpt, cckpt, rckpt):
        _replay_last_batch(c)
    ride_streams.rollup_stream(spark, landing, work, ckpt, "day")
    ride_streams.route_counts_stream(spark, landing, counts, cckpt)
    ride_streams.raw_landing(spark, landing, raw, rckpt)
    assert [r.avg_distance for r in ride_streams.read_rollup(spark, work, "day").collect()] == [20.0]
    assert [r["count"] for r in ride_streams.read_route_counts(spark, counts).collect()] == [2]
    assert ride_streams.read_raw_landing(spark, raw).count() == 2


def test_changelog_reads_only_the_newest_fold_and_what_follows(spark, scratch):
    path, schema = f"{scratch}/log", "key string, v int"
    batch = lambda i: spark.createDataFrame([("k", i), (f"only-{i}", i)], schema)
    for i in [*range(changelog.FOLD_EVERY), changelog.FOLD_EVERY - 1, changelog.FOLD_EVERY]:
        write_changes(batch(i), i, path, ["key"])
    current = read_current(spark, path, batch(0).schema, ["key"])
    got = {r.key: r.v for r in current.collect()}
    assert got == {"k": changelog.FOLD_EVERY} | {f"only-{i}": i for i in range(changelog.FOLD_EVERY + 1)}
    after = f"{path}/batch_id={changelog.FOLD_EVERY}"
    folded = f"{path}_folded/batch_id={changelog.FOLD_EVERY - 1}"
    assert spark.read.parquet(after).count() == 2 and spark.read.parquet(folded).count() == changelog.FOLD_EVERY + 1
