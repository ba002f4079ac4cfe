"""Stockouts, bikes in use and station needs against plain timelines."""

import datetime as dt
from collections import defaultdict

import pytest

from lakeloom.functions import parse_ride_time
from lakeloom.plans import capacity
from tests.compare import data_dir

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2025, 9, 28)


def plain_stockouts(copies, rentals, as_of=capacity.AS_OF):
    """Every moment between two changes is looked at on its own."""
    store_of, stock = {}, defaultdict(set)
    for copy, film, store in copies:
        if film is not None:
            store_of[copy] = (film, store)
            stock[film, store].add(copy)
    out = defaultdict(list)
    for copy, start, end in rentals:
        end = min(end or as_of, as_of)
        if copy in store_of and start is not None and start < end:
            out[store_of[copy]].append((copy, start, end))
    result = {}
    for key, held in stock.items():
        moments = sorted({t for _, a, b in out[key] for t in (a, b)})
        spans, hours, before = 0, 0.0, False
        for a, b in zip(moments, moments[1:]):
            full = {copy for copy, start, end in out[key] if start <= a < end} == held
            hours += full * (b - a).total_seconds() / 3600
            spans += full and not before
            before = full
        result[key] = (len(held), spans, round(hours, 6))
    return result


def rows_of(df):
    return {(r.film_id, r.store_id): (r.copies, r.stockouts, round(r.hours_out, 6)) for r in df.collect()}


def test_stockouts_of_overlapping_touching_and_open_rentals(spark):
    copies = [(1, 1, 1), (2, 1, 1), (3, 2, None), (4, 2, None), (5, None, 1), (6, 3, 1), (7, 1, 2)]
    hours = [(1, 0, 10), (1, 5, 12), (2, 8, 9), (2, 9, 11), (2, 11, 30), (3, 1, 4), (4, 2, None), (3, 50, 500), (5, 0, 9), (6, 7, 7), (6, 9, 8),
             (7, 0, 1), (7, 1, 2), (7, 3, 4), (7, 100, 200), (99, 1, 2), (None, 1, 5)]
    rentals = [(c, START + a * HOUR, None if b is None else START + b * HOUR) for c, a, b in hours] + [(1, None, START)]
    got = capacity.film_stockouts(spark.createDataFrame(copies, "inventory_id long, film_id long, store_id long"),
                                  spark.createDataFrame(rentals, "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz"))
    assert rows_of(got) == plain_stockouts(copies, rentals)
    assert rows_of(got)[1, 1] == (2, 1, 4.0) and rows_of(got)[3, 1] == (1, 0, 0.0) and rows_of(got)[1, 2] == (1, 2, 3.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stockouts_of_the_tables(spark, scale):
    read = lambda t, *c: [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/{t}.parquet").select(*c).collect()]
    expected = plain_stockouts(read("inventory", "inventory_id", "film_id", "store_id"), read("rental", "inventory_id", "rental_date", "return_date"))
    assert rows_of(capacity.run_film_stockouts(spark, data_dir(scale))) == expected


def table_rides(spark, scale):
    raw = spark.read.parquet(f"{data_dir(scale)}/bike_rides.parquet")
    rows = raw.withColumns({"d": parse_ride_time("departure"), "r": parse_ride_time("return")}).collect()
    return {tuple(map(str, r)): r for r in rows}.values()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bikes_in_use_and_needed(spark, scale):
    changes, days, stations = defaultdict(int), set(), defaultdict(lambda: defaultdict(int))
    for r in table_rides(spark, scale):
        if r.d and r.r and r.r > r.d:
            changes[r.d] += 1
            changes[r.r] -= 1
            days.add(r.d.date())
        for station, at, taken in ((r.departure_id, r.d, 1), (r.return_id, r.r, -1)):
            if station is not None and at is not None:
                stations[station, at.date()][at] += taken
    best, level = {}, 0
    for day in days:
        changes[dt.datetime.combine(day, dt.time())] += 0
    for at in sorted(changes):
        level += changes[at]
        if at.date() in days and level > best.get(at.date(), (-1,))[0]:
            best[at.date()] = (level, at)
    assert {r.day: (r.peak, r.peak_at) for r in capacity.run_rides_peak_in_use(spark, data_dir(scale)).collect()} == best
    needs = {}
    for key, own in stations.items():
        level, levels = 0, [0]
        for at in sorted(own):
            level += own[at]
            levels.append(level)
        needs[key] = (max(levels), -min(levels))
    assert {(r.station_id, r.day): (r.bikes_needed, r.docks_needed) for r in capacity.run_station_bikes_needed(spark, data_dir(scale)).collect()} == needs


def test_bikes_that_left_on_earlier_days_count(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    rides = [(at(1, 22), at(3, 1)), (at(1, 23), at(2, 0)), (at(2, 0), at(2, 5)), (at(3, 9), at(3, 10)), (at(4, 3), at(4, 3)), (at(4, 3), None), (at(3, 10), at(3, 11))]
    got = capacity.peak_in_use(spark.createDataFrame(rides, "departure timestamp_ntz, return timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == [(at(1, 0).date(), 2, at(1, 23)), (at(2, 0).date(), 2, at(2, 0)), (at(3, 0).date(), 1, at(3, 0))]
