"""Ride parsing, keys, means and reports on hand-built rows (station names made up for the test)."""

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.plans import rides

NAN = float("nan")


def ride(dep, ret="2022-05-01 10:30:00", dep_id="001", dep_name="North", ret_id="002", ret_name="South",
         dist=100.0, dur=600.0, speed=0.2, temp=10.0, src="2022-05_date.csv"):
    return (dep, ret, dep_id, dep_name, ret_id, ret_name, dist, dur, speed, 58.0, 15.0, 58.1, 15.1, temp, src)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.BIKE_RIDES)


def test_split_and_quarantine_cover_every_row(spark):
    rows = [ride("03/04/2020 10:00"), ride("2020-03-04 10:00:00"), ride("junk"), ride(None), ride("  "), ride("2020-03-04 10:00:00")]
    df = frame(spark, rows)
    split = rides.split_by_month(df).collect()
    assert sorted(r.month for r in split) == ["2020-03", "2020-03", "2020-04"]
    bad = rides.quarantine(df).collect()
    assert sorted(r.reason for r in bad) == ["departure_missing", "departure_missing", "departure_unreadable"]
    assert len(split) + len(bad) == len(rows)


def test_means_skip_null_and_nan_and_fill_zero_after(spark):
    rows = [ride("2022-05-01 08:00:00", dist=10.0, temp=None), ride("2022-05-01 09:00:00", dist=None, temp=None),
            ride("2022-05-01 10:00:00", dist=NAN, temp=None), ride("2022-05-01 11:00:00", dist=20.0, temp=None)]
    r = rides.split_by_month(frame(spark, rows))
    day = rides.daily_metrics(r).first()
    assert (day.ride_date, day.avg_distance, day.avg_temp) == (dt.date(2022, 5, 1), 15.0, 0.0)
    month = rides.monthly_metrics(r).first()
    assert (month.month, month.avg_distance) == ("2022-05", 15.0)


def test_colliding_keys_keep_latest_file_then_longer_ride(spark):
    dep = "2022-05-01 08:00:00"
    rows = [ride(dep, dur=100.0, src="2022-05_date.csv"), ride(dep, dur=50.0, src="2022-06_date.csv"),
            ride(dep, dur=70.0, src="2022-06_date.csv"), ride("2022-05-02 08:00:00", speed=NAN, ret_id=None)]
    records, rejected = rides.ride_records(rides.split_by_month(frame(spark, rows)))
    got = sorted((r.ride_id, r.duration_sec) for r in records.collect())
    assert got == [("0.000000000000000000__2022-05-02 08:00:00", decimal.Decimal("600")),
                   ("0.200000000000000000_002_2022-05-01 08:00:00", decimal.Decimal("70"))]
    assert rejected.count() == 0


def test_out_of_range_measure_is_rejected_not_zeroed(spark):
    rows = [ride("2022-05-01 08:00:00", dist=1e30), ride("2022-05-01 09:00:00")]
    records, rejected = rides.ride_records(rides.split_by_month(frame(spark, rows)))
    assert records.count() == 1
    assert [r.reason for r in rejected.collect()] == ["distance_m_out_of_range"]


def test_month_stays_text_through_month_folders(spark, scratch):
    r = rides.split_by_month(frame(spark, [ride("2031-05-02 10:00:00"), ride("2031-06-02 10:00:00")]))
    path = f"{scratch}/months"
    rides.write_month_folders(r, path)
    back = rides.read_month_folders(spark, path)
    assert dict(back.dtypes)["month"] == "string"
    assert sorted(x.month for x in back.collect()) == ["2031-05", "2031-06"]
    rides.write_month_folders(r.filter(F.col("month") == "2031-06"), path)
    assert rides.read_month_folders(spark, path).count() == 2


def test_route_files_one_sorted_file_per_month(spark, scratch):
    rows = [ride("2022-05-01 08:00:00", dep_name=n) for n in ["b", "a", None, "a"]] + [ride("2022-06-01 08:00:00")]
    counts = rides.route_counts(rides.split_by_month(frame(spark, rows)))
    path = f"{scratch}/routes"
    rides.write_route_files(counts, path)
    may = [f for f in os.listdir(f"{path}/month=2022-05") if f.endswith(".csv")]
    assert len(may) == 1
    lines = open(f"{path}/month=2022-05/{may[0]}").read().splitlines()
    assert [line.split(",")[0] for line in lines[1:]] == ["a", "b", "\\N"]


def test_station_counts_sum_to_rides(spark):
    rows = [ride("2022-05-01 08:00:00", dep_name=None), ride("2022-05-01 09:00:00"), ride("2022-05-01 10:00:00", ret_name="North")]
    got = rides.station_counts(rides.split_by_month(frame(spark, rows))).collect()
    per_role = {}
    for r in got:
        per_role[r.role] = per_role.get(r.role, 0) + r["count"]
    assert per_role == {"departure": 3, "return": 3}


def test_station_balance_drops_only_the_unreadable_side(spark):
    rows = [ride("2022-05-01 08:00:00", ret="bad"), ride("2022-05-01 09:00:00", ret="2022-05-02 01:00:00", ret_id="001")]
    got = sorted(tuple(r) for r in rides.station_daily_balance(frame(spark, rows)).collect())
    assert got == [("001", dt.date(2022, 5, 1), 2, 0, -2), ("001", dt.date(2022, 5, 2), 0, 1, 1)]


def test_temperature_bands_floor(spark):
    rows = [ride("2022-05-01 08:00:00", temp=t) for t in [-0.1, 5.0, 4.9, None, NAN]]
    got = sorted(((r.band_low, r.rides) for r in rides.temperature_bands(rides.split_by_month(frame(spark, rows))).collect()), key=str)
    assert got == sorted([(-5, 1), (5, 1), (0, 1), (None, 2)], key=str)


def test_late_arrivals_lag(spark):
    rows = [ride("2022-05-31 23:00:00", src="2022-06_date.csv"), ride("2022-05-01 08:00:00")]
    got = sorted(tuple(r) for r in rides.late_arrivals(rides.split_by_month(frame(spark, rows))).collect())
    assert got == [("2022-05", "2022-05", 0, 1), ("2022-06", "2022-05", 1, 1)]


def test_station_directory_modes(spark):
    rows = [ride("2022-05-01 08:00:00", dep_id="007", dep_name="B"), ride("2022-05-01 09:00:00", dep_id="007", dep_name="A"),
            ride("2022-05-01 10:00:00", dep_id="007", dep_name=None)]
    got = {r.station_id: (r.name, r.sightings) for r in rides.station_directory(frame(spark, rows)).collect()}
    assert got == {"007": ("A", 3), "002": ("South", 3)}


def test_top_routes_keep_ties(spark):
    rows = [ride("2022-05-01 08:00:00", ret_id=str(i % 3)) for i in range(6)]
    got = rides.top_routes_per_month(rides.split_by_month(frame(spark, rows)), k=1).collect()
    assert sorted((r.return_id, r.rides, r.route_rank) for r in got) == [("0", 2, 1), ("1", 2, 1), ("2", 2, 1)]


def test_readiness_needs_both_keys(spark):
    keys = ["by_months/2021-04_date.csv", "processed_by_spark/2021-04_modified.csv", "by_months/2021-05_date.csv",
            "by_months/2021-05_date.csv", "by_months/sub/2021-06_date.csv", "processed_by_spark/2021-07_modified.csv.tmp",
            "processed_by_spark/2021-08_modified.csv"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = sorted(tuple(r) for r in rides.month_readiness(df).collect())
    assert got == [("2021-04", True, True, "ready"), ("2021-05", True, False, "waiting"),
                   ("2021-08", False, True, "waiting")]


def test_export_holds_every_row_of_a_large_table(spark, scratch):
    big = spark.range(60000).select(
        F.col("id").cast("string").alias("month"),
        *[(F.col("id") / 7).cast("decimal(38,18)").alias(c) for c in ["avg_distance", "avg_duration", "avg_speed_kmh", "avg_temp"]],
    )
    big.write.parquet(f"{scratch}/monthly")
    odd = spark.createDataFrame([('a,"b"\nc', None, None, None, None)], schemas.MONTHLY_RIDES)
    odd.write.mode("append").parquet(f"{scratch}/monthly")
    got = rides.export_tables(spark, {"monthly": (f"{scratch}/monthly", schemas.MONTHLY_RIDES)}, f"{scratch}/out").collect()
    assert [tuple(r) for r in got] == [("monthly", 60001)]
    size = sum(os.path.getsize(os.path.join(dp, f)) for dp, _, fs in os.walk(f"{scratch}/out") for f in fs)
    assert size > 1_000_000
    from lakeloom.sources import read_export
    back = read_export(spark, f"{scratch}/out/monthly", schemas.MONTHLY_RIDES, "csv")
    assert back.filter(F.col("month") == 'a,"b"\nc').count() == 1
    assert back.exceptAll(spark.read.schema(schemas.MONTHLY_RIDES).parquet(f"{scratch}/monthly")).count() == 0
