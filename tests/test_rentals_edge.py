"""Hand-built rental tables for the tie, null and merge rules."""

import datetime as dt
from decimal import Decimal

from lakeloom.plans import rentals

T0 = dt.datetime(2024, 6, 1, 10, 0)


def frames(spark, **tables):
    schemas = {
        "category": "category_id bigint, name string",
        "film": "film_id bigint, title string",
        "film_category": "film_id bigint, category_id bigint",
        "actor": "actor_id bigint, first_name string, last_name string",
        "film_actor": "actor_id bigint, film_id bigint",
        "inventory": "inventory_id bigint, film_id bigint, store_id bigint",
        "renter": "customer_id bigint, address_id bigint, active int",
        "address": "address_id bigint, city string",
        "rental": "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, return_date timestamp_ntz",
        "payment": "payment_id bigint, rental_id bigint, amount decimal(5,2), customer_id bigint",
    }
    return {k: spark.createDataFrame(v, schemas[k]) for k, v in tables.items()}


def test_top_three_keeps_ties_and_namesakes(spark):
    counts = [7, 5, 5, 5, 4]
    actors = [(i, "Sam", "Lee" if i != 2 else None) for i in range(1, 6)]
    films, links = [], []
    fid = 0
    for a, c in zip(range(1, 6), counts):
        for _ in range(c):
            fid += 1
            films.append((fid, 1))
            links.append((a, fid))
    t = frames(spark, category=[(1, "Children"), (2, "children")], film_category=films, actor=actors, film_actor=links)
    got = rentals.top_actors_in_category(t["actor"], t["film_actor"], t["film_category"], t["category"]).collect()
    assert sorted(r.movie_count for r in got) == [5, 5, 5, 7]
    assert sorted(r.actor_name for r in got) == ["Sam", "Sam Lee", "Sam Lee", "Sam Lee"]


def test_city_hours_floor_and_ties(spark):
    rows = [
        (1, T0, 1, 1, T0 + dt.timedelta(minutes=90)),
        (2, T0, 1, 1, T0 + dt.timedelta(minutes=90)),
        (3, T0, 2, 1, T0 + dt.timedelta(seconds=3599, microseconds=200000)),
        (4, T0, 3, 1, T0 + dt.timedelta(hours=2)),
        (5, T0, 1, 2, None),
    ]
    t = frames(
        spark, rental=rows, renter=[(1, 10, 1), (2, 20, 1)], address=[(10, "a-town"), (20, "Aberdeen")],
        inventory=[(1, 100, 1), (2, 200, 1), (3, 300, 1)], film=[(100, "x"), (200, "y"), (300, "z")],
        film_category=[(100, 1), (200, 2), (300, 2)], category=[(1, "Drama"), (2, "Comedy")],
    )
    got = rentals.top_category_by_city_hours(t["rental"], t["renter"], t["address"], t["inventory"], t["film"],
                                             t["film_category"], t["category"]).collect()
    assert sorted(tuple(r) for r in got) == [("a-town", "Comedy", 2), ("a-town", "Drama", 2)]


def test_city_activity_merges_names_and_ignores_other_flags(spark):
    t = frames(spark, renter=[(1, 1, 1), (2, 2, 0), (3, 2, 2), (4, 1, None)], address=[(1, "Oslo"), (2, "Oslo")])
    got = rentals.customer_activity_by_city(t["renter"], t["address"]).collect()
    assert [tuple(r) for r in got] == [("Oslo", 1, 1)]


def test_top_revenue_tie_takes_smaller_name_and_counts_refunds(spark):
    payments = [(1, 1, Decimal("5.00"), 1), (2, 2, Decimal("6.00"), 1), (3, 2, Decimal("-1.00"), 1),
                (4, None, Decimal("9.00"), 1)]
    t = frames(
        spark, payment=payments, rental=[(1, T0, 1, 1, None), (2, T0, 2, 1, None)],
        inventory=[(1, 10, 1), (2, 20, 1)], film_category=[(10, 1), (20, 2)], category=[(1, "b"), (2, "a")],
    )
    top = rentals.top_category_by_revenue(t["payment"], t["rental"], t["inventory"], t["film_category"], t["category"])
    assert [tuple(r) for r in top.collect()] == [("a", Decimal("5.00"))]
    ranked = rentals.category_revenue_ranking(t["payment"], t["rental"], t["inventory"], t["film_category"], t["category"])
    assert sorted(tuple(r) for r in ranked.collect()) == [("a", Decimal("5.00"), 1), ("b", Decimal("5.00"), 1)]


def test_top_k_breaks_ties_by_actor_id(spark):
    t = frames(
        spark, film=[(1, "f")], film_actor=[(2, 1), (1, 1)], actor=[(1, "A", "B"), (2, "C", "D")],
        inventory=[(1, 1, 1)], rental=[(1, T0, 1, 1, None)],
    )
    got = rentals.top_actors_by_rentals(t["film"], t["film_actor"], t["actor"], t["inventory"], t["rental"], k=1)
    assert [r.actor_id for r in got.collect()] == [1]


def test_films_without_copies_keep_duplicates_and_null_titles(spark):
    t = frames(spark, film=[(1, "x"), (2, "x"), (3, None), (4, "y")], inventory=[(1, 4, 1)])
    got = [r.title for r in rentals.films_not_in_inventory(t["film"], t["inventory"]).collect()]
    assert sorted(got, key=str) == sorted(["x", "x", None], key=str)


def test_reactivated_renters_rented_after_their_last_payment(spark):
    day = lambda d: dt.datetime(2024, 6, d)
    # Renter 1 came back, 2 rented at the moment of the last payment, 3 never paid, 4 is active, 5 has no address.
    renter = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 2, 0), (4, 2, 1), (5, 9, 0)], "customer_id long, address_id long, active int")
    address = spark.createDataFrame([(1, "Turku"), (2, None)], "address_id long, city string")
    rental = spark.createDataFrame([(1, day(1)), (1, day(5)), (1, day(6)), (2, day(4)), (3, day(8)), (4, day(9)), (1, None)],
                                   "customer_id long, rental_date timestamp_ntz")
    payment = spark.createDataFrame([(1, day(2)), (1, day(4)), (2, day(4)), (3, None), (4, day(1))], "customer_id long, payment_date timestamp_ntz")
    got = {tuple(r) for r in rentals.renter_reactivation(renter, address, rental, payment).collect()}
    assert got == {("Turku", 2, 1), (None, 1, 0)}
