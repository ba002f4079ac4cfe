"""Renters and what they rent: baskets, return visits, balances, households, and the wide rental table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeloom.functions import day_key, micros_between, month_key, strip_spaces, whole_hours
from lakeloom.operators import share
from lakeloom.operators.components import connected
from lakeloom.operators.partners import most_shared
from lakeloom.plans.rentals import MONEY
from lakeloom.session import fresh_path
from lakeloom.sources import load_table
from lakeloom.sources.versions import publish_version, read_version

AS_OF = dt.datetime(2025, 10, 1)
_DAY = 24 * 3_600_000_000


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]


# --- films_rented_together ----------------------------------------------------------------

def films_rented_together(rental: DataFrame, inventory: DataFrame, k: int = 5, crowded: int = 200) -> DataFrame:
    """Per film, the ``k`` films that share most baskets with it; ties by film_id.

    A basket is what a customer rented on one day. Films in baskets of more than ``crowded`` films
    are counted in blocks (see ``most_shared``); the result is the same for any value.
    """
    rented = rental.where("customer_id is not null and rental_date is not null").join(
        inventory.where("film_id is not null").select("inventory_id", "film_id"), "inventory_id")
    rented = rented.select("customer_id", day_key("rental_date").alias("day"), "film_id").distinct()
    return most_shared(rented, ["customer_id", "day"], "film_id", k, crowded).select(
        F.col("item").alias("film_id"), "position", F.col("other").alias("other_film_id"), F.col("n").alias("baskets"))


def run_films_rented_together(spark: SparkSession, root: str) -> DataFrame:
    return films_rented_together(*_tables(spark, root, "rental", "inventory"))


# --- renter_cohort_retention --------------------------------------------------------------

def cohort_retention(rental: DataFrame) -> DataFrame:
    """Per month of first rental and month since: renters of that cohort who rented then, and their share."""
    visits = rental.where("customer_id is not null and rental_date is not null").select(
        "customer_id", month_key("rental_date").alias("cohort"), (F.year("rental_date") * 12 + F.month("rental_date")).alias("month"))
    # A renter has at most one entry per calendar month, however many rentals.
    months = visits.groupBy("customer_id").agg(F.min("cohort").alias("cohort"), F.min("month").alias("first"), F.collect_set("month").alias("months"))
    active = months.select("cohort", "first", F.explode("months").alias("month")).groupBy(
        "cohort", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("renters"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("renters"))).over(Window.partitionBy("cohort"))
    return active.withColumn("share", share(F.col("renters"), size))


def run_renter_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(load_table(spark, root, "rental"))


# --- renter_balances ----------------------------------------------------------------------

def renter_balances(renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame,
                    as_of: dt.datetime = AS_OF, daily_fee: Decimal = Decimal("1.00")) -> DataFrame:
    """Per renter: what the rentals cost with late fees, what was paid, and the difference.

    A late fee is due for each full day beyond the film's rental duration. A rental that is still open
    is charged up to ``as_of``. A rental whose copy or film is unknown costs nothing.
    """
    prices = inventory.select("inventory_id", "film_id").join(film.select("film_id", "rental_rate", "rental_duration"), "film_id")
    until = F.coalesce("return_date", F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    late = F.floor((micros_between("rental_date", until) - F.col("rental_duration").cast("bigint") * F.lit(_DAY)) / F.lit(_DAY))
    fee = F.coalesce(F.greatest(late, F.lit(0)), F.lit(0)).cast("decimal(9,0)") * F.lit(daily_fee)
    cost = (F.coalesce("rental_rate", F.lit(0)) + fee).cast(MONEY)
    charged = rental.join(prices, "inventory_id").groupBy("customer_id").agg(F.sum(cost).alias("charged"))
    paid = payment.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    rows = renter.select("customer_id").join(charged, "customer_id", "left").join(paid, "customer_id", "left")
    rows = rows.select("customer_id", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("charged", "paid")])
    return rows.withColumn("owed", (F.col("charged") - F.col("paid")).cast(MONEY))


def run_renter_balances(spark: SparkSession, root: str) -> DataFrame:
    return renter_balances(*_tables(spark, root, "renter", "rental", "inventory", "film", "payment"))


# --- renter_account_groups ----------------------------------------------------------------

def account_groups(renter: DataFrame) -> DataFrame:
    """Per account: the smallest customer_id of all accounts that shared addresses or emails lead to, and their number.

    Each account is linked to the first one with its address or email, not to all of them.
    """
    email = strip_spaces(F.translate("email", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    marks = renter.select("customer_id", F.explode(F.array(
        F.struct(F.lit("address").alias("kind"), F.col("address_id").cast("string").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.when(email != "", email).alias("value")))).alias("mark")).where("mark.value is not null")
    first = marks.groupBy("mark").agg(F.min("customer_id").alias("first"))
    found = connected(marks.join(first, "mark"), "customer_id", "first")
    accounts = renter.select("customer_id").join(found.withColumnRenamed("node", "customer_id"), "customer_id", "left")
    accounts = accounts.select("customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    return accounts.join(accounts.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts")), "group_id").select("customer_id", "group_id", "accounts")


def run_renter_account_groups(spark: SparkSession, root: str) -> DataFrame:
    return account_groups(load_table(spark, root, "renter"))


# --- rental_fact_table --------------------------------------------------------------------

def rental_facts(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame, category: DataFrame,
                 renter: DataFrame, address: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per rental with film, categories, store, city, hours kept and money paid.

    Lists and sums are made per film and per rental before they are attached, and all joins keep
    the rental, so no row is lost or repeated.
    """
    names = film_category.select("film_id", "category_id").join(category.select("category_id", "name"), "category_id")
    names = names.groupBy("film_id").agg(F.array_sort(F.collect_set("name")).alias("categories"))
    copies = inventory.select("inventory_id", "film_id", "store_id").join(film.select("film_id", "title"), "film_id", "left").join(names, "film_id", "left")
    homes = renter.select("customer_id", "address_id").join(address.select("address_id", "city"), "address_id").select("customer_id", "city")
    paid = payment.where("rental_id is not null").groupBy("rental_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    rows = rental.join(copies, "inventory_id", "left").join(homes, "customer_id", "left").join(paid, "rental_id", "left")
    return rows.select(
        "rental_id", "rental_date", "customer_id", "city", "store_id", "film_id", "title",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"), whole_hours("rental_date", "return_date").alias("hours"),
        F.coalesce("payments", F.lit(0)).alias("payments"), F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid"))


def run_rental_fact_table(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root, "rental", "inventory", "film", "film_category", "category", "renter", "address", "payment")
    facts, table = rental_facts(*tables), fresh_path(spark, "tables", "rental_facts")
    publish_version(facts, table)
    return read_version(spark, table, facts.schema)
