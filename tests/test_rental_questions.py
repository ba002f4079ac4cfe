"""Rental questions that count along several tables, against plain loops over the same rows."""

from collections import defaultdict

import pytest

from lakeloom.plans import rentals, warehouse
from tests.compare import data_dir

pytestmark = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


class Shop:
    """The rental tables as dictionaries."""

    def __init__(self, spark, scale):
        read = lambda table, *columns: [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/{table}.parquet").select(*columns).collect()]
        self.films = {f for f, in read("film", "film_id")}
        self.film_of = dict(read("inventory", "inventory_id", "film_id"))
        self.rentals = {r: rest for r, *rest in read("rental", "rental_id", "inventory_id", "customer_id", "rental_date", "return_date")}
        self.payments = read("payment", "rental_id", "amount")
        self.actors = {a: " ".join(n for n in names if n is not None) for a, *names in read("actor", "actor_id", "first_name", "last_name")}
        names, cities = dict(read("category", "category_id", "name")), dict(read("address", "address_id", "city"))
        self.city_of = {c: cities.get(a) for c, a in read("renter", "customer_id", "address_id") if a in cities}
        self.kinds, self.cast = defaultdict(list), defaultdict(list)
        for film, kind in read("film_category", "film_id", "category_id"):
            self.kinds[film] += [names[kind]] if kind in names else []
        for film, actor in read("film_actor", "film_id", "actor_id"):
            self.cast[film].append(actor)


def test_actors_by_rentals(spark, scale):
    shop, counts = Shop(spark, scale), defaultdict(int)
    for copy, *_ in shop.rentals.values():
        film = shop.film_of.get(copy)
        for actor in shop.cast[film] if film in shop.films else ():
            counts[actor] += actor in shop.actors
    best = sorted(((-n, a) for a, n in counts.items() if n))[:10]
    assert [tuple(r) for r in rentals.run_top_actors_by_rentals(spark, data_dir(scale)).collect()] == [(a, shop.actors[a], -n) for n, a in best]


def test_revenue_by_category(spark, scale):
    shop, sums = Shop(spark, scale), defaultdict(list)
    for rental, amount in shop.payments:
        for kind in shop.kinds[shop.film_of.get(shop.rentals[rental][0])] if rental in shop.rentals else ():
            sums[kind].append(amount)
    total = {kind: sum(a for a in own if a is not None) if any(a is not None for a in own) else None for kind, own in sums.items()}
    above = lambda x: sum(t is not None and (x is None or t > x) for t in total.values())
    got = {(r.category, r.payment, r.payment_rank) for r in rentals.run_category_revenue_ranking(spark, data_dir(scale)).collect()}
    assert got == {(kind, t, above(t) + 1) for kind, t in total.items()}
    top = rentals.run_top_category_by_revenue(spark, data_dir(scale)).collect()
    assert [tuple(r) for r in top] == [min(total.items(), key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))]


def test_hours_by_city_and_category(spark, scale):
    shop, hours = Shop(spark, scale), defaultdict(lambda: defaultdict(int))
    for copy, customer, start, end in shop.rentals.values():
        film = shop.film_of.get(copy)
        if end is not None and start is not None and film in shop.films and customer in shop.city_of:
            for kind in shop.kinds[film]:
                hours[shop.city_of[customer]][kind] += (end - start).total_seconds() // 3600
    best = {(city, kind, n) for city, own in hours.items() for kind, n in own.items() if n == max(own.values())}
    rows = lambda df: {(r.city_name, r.category_name, r.total_hours) for r in df.collect()}
    assert rows(rentals.run_city_category_hours_all(spark, data_dir(scale))) == best
    named = {b for b in best if b[0] is not None and (b[0][:1] in ("a", "A") or "-" in b[0])}
    assert rows(rentals.run_top_category_by_city_hours(spark, data_dir(scale))) == named


def test_report_holds_every_answer(spark, scale):
    got = {r.table_name: r.row_count for r in warehouse.run_rental_report_all(spark, data_dir(scale)).collect()}
    assert got == {name: job(spark, data_dir(scale)).count() for name, job in warehouse.RENTAL_REPORT.items()}
