"""Renter jobs against plain Python over the same rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import pytest

from lakeloom.operators import partners
from lakeloom.plans import customers
from tests.compare import data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def rows(spark, scale, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/{table}.parquet").select(*columns).collect()]


def plain_baskets(rentals, copies, k=5):
    film_of, baskets, shared = dict(copies), defaultdict(set), defaultdict(Counter)
    for copy, customer, at in rentals:
        if customer is not None and at is not None and film_of.get(copy) is not None:
            baskets[customer, at.date()].add(film_of[copy])
    for films in baskets.values():
        for a, b in permutations(films, 2):
            shared[a][b] += 1
    return {(a, i + 1): (b, n) for a, found in shared.items() for i, (b, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:k])}


def baskets_of(df):
    return {(r.film_id, r.position): (r.other_film_id, r.baskets) for r in df.collect()}


@SCALES
def test_films_rented_together(spark, scale):
    expected = plain_baskets(rows(spark, scale, "rental", "inventory_id", "customer_id", "rental_date"), rows(spark, scale, "inventory", "inventory_id", "film_id"))
    assert baskets_of(customers.run_films_rented_together(spark, data_dir(scale))) == expected


def test_crowded_baskets_count_like_others(spark):
    rng, day = random.Random(1), dt.datetime(2025, 1, 1)
    copies = [(i, i // 2) for i in range(120)]
    rentals = [(rng.randrange(120), rng.randrange(30), day + dt.timedelta(hours=rng.randrange(100))) for _ in range(400)]
    for customer, size in ((50, 60), (51, 40), (52, 45)):
        rentals += [(i, customer, day) for i in rng.sample(range(120), size)]
    tables = (spark.createDataFrame(rentals, "inventory_id long, customer_id long, rental_date timestamp_ntz"),
              spark.createDataFrame(copies, "inventory_id long, film_id long"))
    expected = plain_baskets(rentals, copies)
    for crowded in (3, 20, 1000):
        assert baskets_of(customers.films_rented_together(*tables, crowded=crowded)) == expected


def rows_made(node):
    """The most rows that any step of a finished plan has put out."""
    kind, count = node.getClass().getSimpleName(), node.metrics().get("numOutputRows")
    below = [node.children().apply(i) for i in range(node.children().size())]
    below += [node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [node.plan()] if kind.endswith("QueryStageExec") else []
    return max([count.get().value() if count.isDefined() else 0, *map(rows_made, below)])


@pytest.mark.parametrize("block_items", [8192, 40])
def test_crowded_baskets_make_no_row_per_pair(spark, monkeypatch, block_items):
    monkeypatch.setattr(partners, "BLOCK_ITEMS", block_items)
    rng, day = random.Random(2), dt.datetime(2025, 1, 1)
    copies = [(i, i) for i in range(300)]
    rentals = [(i, customer, day) for customer in range(40) for i in rng.sample(range(300), 200)]
    rentals += [(rng.randrange(300), 100 + rng.randrange(50), day) for _ in range(300)]
    found = customers.films_rented_together(
        spark.createDataFrame(rentals, "inventory_id long, customer_id long, rental_date timestamp_ntz"),
        spark.createDataFrame(copies, "inventory_id long, film_id long"), crowded=100)
    assert baskets_of(found) == plain_baskets(rentals, copies)
    assert rows_made(found._jdf.queryExecution().executedPlan()) <= 2 * len(rentals)  # the baskets hold 800,000 pairs


@SCALES
def test_cohort_retention(spark, scale):
    months = defaultdict(set)
    for customer, at in rows(spark, scale, "rental", "customer_id", "rental_date"):
        if customer is not None and at is not None:
            months[customer].add(at.year * 12 + at.month - 1)
    cohorts = Counter((min(own), m - min(own)) for own in months.values() for m in own)
    expected = {(f"{c // 12}-{c % 12 + 1:02}", later): (n, n / cohorts[c, 0]) for (c, later), n in cohorts.items()}
    got = {(r.cohort, r.months_later): (r.renters, r.share) for r in customers.run_renter_cohort_retention(spark, data_dir(scale)).collect()}
    assert got == expected


@SCALES
def test_balances(spark, scale):
    film = {f: (rate, days) for f, rate, days in rows(spark, scale, "film", "film_id", "rental_rate", "rental_duration")}
    copies = dict(rows(spark, scale, "inventory", "inventory_id", "film_id"))
    charged, paid = defaultdict(Decimal), defaultdict(Decimal)
    for customer, copy, start, end in rows(spark, scale, "rental", "customer_id", "inventory_id", "rental_date", "return_date"):
        if copies.get(copy) in film:
            rate, days = film[copies[copy]]
            late = 0 if start is None or days is None else math.floor(((end or customers.AS_OF) - start - dt.timedelta(days=days)) / dt.timedelta(days=1))
            charged[customer] += (rate or 0) + max(late, 0)
    for customer, amount in rows(spark, scale, "payment", "customer_id", "amount"):
        paid[customer] += amount or 0
    got = {r.customer_id: (r.charged, r.paid, r.owed) for r in customers.run_renter_balances(spark, data_dir(scale)).collect()}
    assert got == {c: (charged[c], paid[c], charged[c] - paid[c]) for c, in rows(spark, scale, "renter", "customer_id")}


def plain_groups(accounts):
    group = {c: c for c, _, _ in accounts}
    while True:
        least = {}
        for c, address, email in accounts:
            for mark in ("a", address), ("e", (email or "").strip().lower() or None):
                if mark[1] is not None:
                    least[mark] = min(least.get(mark, group[c]), group[c])
        new = {c: min(group[c], least.get(("a", a), c), least.get(("e", (e or "").strip().lower() or None), c)) for c, a, e in accounts}
        if new == group:
            return group
        group = new


def test_account_groups(spark):
    accounts = [(i, i // 2, f"{(i + 1) // 2}@x.org") for i in range(2, 40)] + [(50, None, None), (51, None, " "), (52, 900, "A@b.c"), (53, 901, " a@B.c\t"), (54, 900, None), (1, 902, "one@x.org")]
    for scale, found in ((None, spark.createDataFrame(accounts, "customer_id long, address_id long, email string")), ("odd", None)):
        expected = plain_groups(accounts if scale is None else rows(spark, scale, "renter", "customer_id", "address_id", "email"))
        got = customers.account_groups(found) if scale is None else customers.run_renter_account_groups(spark, data_dir(scale))
        sizes = Counter(expected.values())
        assert {r.customer_id: (r.group_id, r.accounts) for r in got.collect()} == {c: (g, sizes[g]) for c, g in expected.items()}


@SCALES
def test_rental_facts(spark, scale):
    read = lambda *a: rows(spark, scale, *a)
    copies = {c: (f, s) for c, f, s in read("inventory", "inventory_id", "film_id", "store_id")}
    titles, names, cities = dict(read("film", "film_id", "title")), dict(read("category", "category_id", "name")), dict(read("address", "address_id", "city"))
    homes = {c: cities.get(a) for c, a in read("renter", "customer_id", "address_id")}
    kinds, payments = defaultdict(set), defaultdict(list)
    for f, c in read("film_category", "film_id", "category_id"):
        kinds[f] |= {names[c]} - {None} if c in names else set()
    for r, amount in read("payment", "rental_id", "amount"):
        payments[r].append(amount or 0)
    expected = {}
    for key, start, end, copy, customer in read("rental", "rental_id", "rental_date", "return_date", "inventory_id", "customer_id"):
        film, store = copies.get(copy, (None, None))
        hours = None if start is None or end is None else (end - start) // dt.timedelta(hours=1)
        own = payments[key]
        expected[key] = (start, customer, homes.get(customer), store, film, titles.get(film), sorted(kinds[film]), hours, len(own), Decimal(sum(own)))
    got = customers.run_rental_fact_table(spark, data_dir(scale)).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r)[1:] for r in got} == expected
