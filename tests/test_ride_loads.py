"""Batched ride loads with refused rows, and corrected deliveries (rides made up for the test)."""

import datetime as dt

from lakeloom.plans import ride_deliveries, rides
from lakeloom.sources import FolderWriter
from lakeloom.sources.readers import read_written
from tests.compare import normalized
from tests.test_rides_edge import NAN, frame, ride


def test_refused_rides_are_reported_and_others_of_their_batch_loaded(spark, scratch):
    rows = [ride("2022-05-01 08:00:00", dist=d) for d in (1.0, 1e20, -1.0, NAN, float("inf"), 2.0)] + [
        ride("bad"), ride("bad", src="b.csv"), ride("2022-05-01 08:00:00", speed=-1e25, src="c.csv"), *[ride(dist=5.0, src="d.csv", dep="2022-05-02 08:00:00")] * 2]
    report = rides.load_report(spark, frame(spark, rows).repartition(3), lambda p: FolderWriter(f"{scratch}/loaded", p, rides.refuse_negative("distance_m")), f"{scratch}/refused")
    assert {tuple(r) for r in report.collect()} == {("2022-05_date.csv", 7, 1, 3, 3), ("b.csv", 1, 1, 0, 0), ("c.csv", 1, 0, 1, 0), ("d.csv", 2, 0, 0, 2)}
    assert sorted(float(r.distance_m) for r in spark.read.parquet(f"{scratch}/loaded").collect()) == [0, 1, 2, 5, 5]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/refused").collect())
    assert reasons == ["avg_speed_kmh_out_of_range", "distance_m below 0", "distance_m_out_of_range", "distance_m_out_of_range"]
    empty = rides.load_report(spark, frame(spark, []), lambda p: FolderWriter(f"{scratch}/none", p), f"{scratch}/none-refused")
    assert empty.count() == 0


def test_raw_table_keeps_other_keys_and_stores_what_it_cannot_hold(spark, scratch):
    load = lambda rows, old, new: rides.load_raw_records(spark, rides.split_by_month(frame(spark, rows)), old, f"{scratch}/{new}", f"{scratch}/{new}-rejected")
    load([ride("2022-05-01 08:00:00", dist=1.0), ride("2022-05-01 09:00:00", dist=2.0)], None, "first")
    table = load([ride("2022-05-01 08:00:00", dist=3.0), ride("2022-05-01 10:00:00", dist=1e20)], f"{scratch}/first", "second")
    assert sorted(float(r.distance_m) for r in table.collect()) == [2, 3]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/second-rejected").collect()] == ["distance_m_out_of_range"]


def tables(spark, store):
    return [normalized(t.collect()) for t in (ride_deliveries.daily_table(spark, store), ride_deliveries.monthly_table(spark, store), ride_deliveries.route_table(spark, store))]


def test_corrected_delivery_updates_every_table(spark, scratch):
    store, may, june = scratch + "/store", "2022-05_date.csv", "2022-06_date.csv"
    first = [ride("2022-05-01 08:00:00", dist=1.0), ride("2022-05-02 08:00:00", dist=9.0), ride("2022-04-30 08:00:00", dist=4.0), ride("bad"),
             ride("2022-06-01 08:00:00", dist=5.0, src=june), ride("2022-05-01 09:00:00", dist=3.0, src=june)]
    take = lambda rows, *files: ride_deliveries.take_delivery(spark, frame(spark, rows), spark.createDataFrame([(f,) for f in files], "f string"), store)
    take(first, may, june)
    daily = {r.ride_date: (r.rides, r.avg_distance) for r in ride_deliveries.daily_table(spark, store).collect()}
    assert daily == {dt.date(2022, 4, 30): (1, 4.0), dt.date(2022, 5, 1): (2, 2.0), dt.date(2022, 5, 2): (1, 9.0), dt.date(2022, 6, 1): (1, 5.0)}
    corrected = [ride("2022-05-01 08:00:00", dist=7.0)]
    for _ in range(2):  # the second time changes nothing
        take(corrected, may)
        stored = rides.split_by_month(frame(spark, corrected + first[4:]))
        daily = rides.daily_metrics(stored).join(stored.groupBy(stored.departure.cast("date").alias("ride_date")).count(), "ride_date")
        expected = [daily.select("ride_date", "count", *daily.columns[1:-1]), rides.monthly_metrics(stored), rides.route_counts(stored)]
        assert tables(spark, store) == [normalized(t.collect()) for t in expected]
    take([], may)
    assert {r.month for r in ride_deliveries.monthly_table(spark, store).collect()} == {"2022-05", "2022-06"}
    assert ride_deliveries.stored_rides(spark, store).count() == 2
    assert read_written(spark, scratch + "/nowhere", ride_deliveries.DAILY).count() == 0
