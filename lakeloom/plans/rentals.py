"""Analytical questions over the film-rental database.

Every function takes DataFrames and returns a lazy DataFrame; ``run_*`` functions read
the tables from ``<root>/<table>.parquet``.

Plan notes: rentals and payments are the facts and grow with the data. Counts are
aggregated down to the film (or copy) before joining the film-actor and film-category
bridges, so the bridges multiply aggregated rows and not raw rentals. Ties are ranked
with ``rank_within``, which never sorts a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeloom.functions import full_name, month_key, whole_hours
from lakeloom.operators import count_where, keep_max, rank_within, top_k
from lakeloom.sources import load_table

MONEY = "decimal(15,2)"


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]


def _film_rentals(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """(film_id, rentals): rentals per film through the rented copy, aggregated early."""
    return (
        rental.select("inventory_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )


def _film_category_names(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """(film_id, category): one row per film_category link to an existing category."""
    return film_category.select("film_id", "category_id").join(
        category.select("category_id", F.col("name").alias("category")), "category_id"
    ).drop("category_id")


# --- films_per_category -------------------------------------------------------------------

def films_per_category(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Links per category name (film and category must exist), most first."""
    links = film_category.join(film.select("film_id"), "film_id", "left_semi")
    return (
        _film_category_names(links, category)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("number"))
        .orderBy(F.desc("number"), F.asc_nulls_last("category"))
    )


def run_films_per_category(spark: SparkSession, root: str) -> DataFrame:
    return films_per_category(*_tables(spark, root, "film", "film_category", "category"))


FILMS_PER_CATEGORY_SQL = """
SELECT c.name AS category, count(*) AS number
FROM film_category fc JOIN category c ON fc.category_id = c.category_id
WHERE fc.film_id IN (SELECT film_id FROM film)
GROUP BY c.name
"""


# --- top_actors_by_rentals ----------------------------------------------------------------

def top_actors_by_rentals(
    film: DataFrame, film_actor: DataFrame, actor: DataFrame, inventory: DataFrame, rental: DataFrame,
    k: int = 10,
) -> DataFrame:
    """The k actors with the most (rental, actor-of-the-rented-film) pairs; ties by actor_id."""
    per_film = _film_rentals(rental, inventory).join(film.select("film_id"), "film_id", "left_semi")
    per_actor = (
        film_actor.select("actor_id", "film_id")
        .join(per_film, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("rentals").alias("rental_count"))
    )
    named = per_actor.join(
        actor.select("actor_id", full_name("first_name", "last_name").alias("full_name")), "actor_id"
    )
    return top_k(named.select("actor_id", "full_name", "rental_count"),
                 [F.desc("rental_count"), F.asc("actor_id")], k)


def run_top_actors_by_rentals(spark: SparkSession, root: str) -> DataFrame:
    return top_actors_by_rentals(*_tables(spark, root, "film", "film_actor", "actor", "inventory", "rental"))


# --- category revenue ---------------------------------------------------------------------

def category_revenue(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """(category, payment): payments summed per category name, reached through the rented copy's
    film. A film in two categories credits both. Sums are taken per film first."""
    per_copy = (
        payment.select("rental_id", "amount")
        .join(rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id")
        .agg(F.sum("amount").alias("amount"))
    )
    per_film = (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        per_film.join(_film_category_names(film_category, category), "film_id")
        .groupBy("category")
        .agg(F.sum("amount").cast(MONEY).alias("payment"))
    )


def top_category_by_revenue(payment, rental, inventory, film_category, category) -> DataFrame:
    """The category name with the highest payment sum (null sums last, ties by name)."""
    sums = category_revenue(payment, rental, inventory, film_category, category)
    return top_k(sums, [F.desc_nulls_last("payment"), F.asc_nulls_last("category")], 1)


def run_top_category_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return top_category_by_revenue(*_tables(spark, root, "payment", "rental", "inventory", "film_category", "category"))


def category_revenue_ranking(payment, rental, inventory, film_category, category) -> DataFrame:
    """Every category reached by a payment, with payment_rank (ties share, gaps left)."""
    sums = category_revenue(payment, rental, inventory, film_category, category)
    return rank_within(sums, [], "payment", "payment_rank").select("category", "payment", "payment_rank")


def run_category_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    return category_revenue_ranking(*_tables(spark, root, "payment", "rental", "inventory", "film_category", "category"))


# --- films_not_in_inventory ---------------------------------------------------------------

def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Titles of films with no copy; one row per such film."""
    return film.join(inventory.select("film_id"), "film_id", "left_anti").select("title")


def run_films_not_in_inventory(spark: SparkSession, root: str) -> DataFrame:
    return films_not_in_inventory(*_tables(spark, root, "film", "inventory"))


FILMS_NOT_IN_INVENTORY_SQL = """
SELECT f.title FROM film f WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


# --- actors per category ------------------------------------------------------------------

def _actor_category_counts(actor, film_actor, film_category, category, name: str | None = None) -> DataFrame:
    """(category, actor_id, movie_count): (film_actor, film_category) pairs per actor and
    category name, counting links per film first."""
    links = _film_category_names(film_category, category)
    if name is not None:
        links = links.filter(F.col("category") == F.lit(name))
    per_film = links.groupBy("film_id", "category").agg(F.count(F.lit(1)).alias("links"))
    counts = (
        film_actor.select("actor_id", "film_id")
        .join(per_film, "film_id")
        .groupBy("category", "actor_id")
        .agg(F.sum("links").alias("movie_count"))
    )
    return counts.join(
        actor.select("actor_id", full_name("first_name", "last_name").alias("actor_name")), "actor_id"
    )


def top_actors_in_category(actor, film_actor, film_category, category, name: str = "Children", k: int = 3) -> DataFrame:
    """Actors with the most films in category ``name`` (exact match), every tie at rank k kept."""
    counts = _actor_category_counts(actor, film_actor, film_category, category, name)
    return (
        rank_within(counts, [], "movie_count", "_rank", max_rank=k)
        .select("actor_name", "movie_count")
        .orderBy(F.desc("movie_count"), F.asc("actor_name"))
    )


def run_top_actors_in_category(spark: SparkSession, root: str) -> DataFrame:
    return top_actors_in_category(*_tables(spark, root, "actor", "film_actor", "film_category", "category"))


def actor_category_leaders(actor, film_actor, film_category, category, k: int = 3) -> DataFrame:
    """Per category name, the actors in most of its films, top k with ties kept."""
    counts = _actor_category_counts(actor, film_actor, film_category, category)
    return rank_within(counts, ["category"], "movie_count", "_rank", max_rank=k).select(
        "category", "actor_id", "actor_name", "movie_count"
    )


def run_actor_category_leaders(spark: SparkSession, root: str) -> DataFrame:
    return actor_category_leaders(*_tables(spark, root, "actor", "film_actor", "film_category", "category"))


_ACTOR_CATEGORY_COUNTS_SQL = """
SELECT c.name AS category, a.actor_id, concat_ws(' ', a.first_name, a.last_name) AS actor_name,
       count(*) AS movie_count
FROM film_actor fa
JOIN film_category fc ON fc.film_id = fa.film_id
JOIN category c ON c.category_id = fc.category_id
JOIN actor a ON a.actor_id = fa.actor_id
{where}
GROUP BY c.name, a.actor_id, a.first_name, a.last_name
"""
TOP_ACTORS_IN_CATEGORY_SQL = f"""
SELECT actor_name, movie_count FROM (
  SELECT *, rank() OVER (ORDER BY movie_count DESC) AS rk
  FROM ({_ACTOR_CATEGORY_COUNTS_SQL.format(where="WHERE c.name = 'Children'")}) s
) t WHERE rk <= 3 ORDER BY movie_count DESC
"""
ACTOR_CATEGORY_LEADERS_SQL = f"""
SELECT category, actor_id, actor_name, movie_count FROM (
  SELECT *, rank() OVER (PARTITION BY category ORDER BY movie_count DESC) AS rk
  FROM ({_ACTOR_CATEGORY_COUNTS_SQL.format(where="")}) s
) t WHERE rk <= 3
"""


# --- customer_activity_by_city ------------------------------------------------------------

def customer_activity_by_city(renter: DataFrame, address: DataFrame) -> DataFrame:
    """Active (1) and inactive (0) renters per city name, most inactive first."""
    return (
        renter.select("address_id", "active")
        .join(address.select("address_id", "city"), "address_id")
        .groupBy("city")
        .agg(
            count_where(F.col("active") == 1).alias("active_customer"),
            count_where(F.col("active") == 0).alias("inactive_customer"),
        )
        .orderBy(F.desc("inactive_customer"), F.asc_nulls_last("city"))
    )


def run_customer_activity_by_city(spark: SparkSession, root: str) -> DataFrame:
    return customer_activity_by_city(*_tables(spark, root, "renter", "address"))


CUSTOMER_ACTIVITY_BY_CITY_SQL = """
SELECT a.city, count(*) FILTER (WHERE r.active = 1) AS active_customer,
       count(*) FILTER (WHERE r.active = 0) AS inactive_customer
FROM renter r JOIN address a ON r.address_id = a.address_id
GROUP BY a.city
"""


# --- renter_reactivation ------------------------------------------------------------------

def renter_reactivation(renter: DataFrame, address: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per city name, inactive renters and those of them who rented again after their last payment.

    A renter without a dated payment has no last payment and is not reactivated. Rentals and
    payments are reduced to one row per renter before they are joined.
    """
    last_payment = payment.groupBy("customer_id").agg(F.max("payment_date").alias("paid"))
    last_rental = rental.groupBy("customer_id").agg(F.max("rental_date").alias("rented"))
    return (
        renter.filter(F.col("active") == 0).select("customer_id", "address_id")
        .join(address.select("address_id", "city"), "address_id")
        .join(last_payment, "customer_id", "left")
        .join(last_rental, "customer_id", "left")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("inactive_customer"),
             count_where(F.col("rented") > F.col("paid")).alias("reactivated_customer"))
    )


def run_renter_reactivation(spark: SparkSession, root: str) -> DataFrame:
    return renter_reactivation(*_tables(spark, root, "renter", "address", "rental", "payment"))


RENTER_REACTIVATION_SQL = """
SELECT a.city, count(*) AS inactive_customer,
       count(*) FILTER (WHERE (SELECT max(rental_date) FROM rental x WHERE x.customer_id = r.customer_id)
                            > (SELECT max(payment_date) FROM payment p WHERE p.customer_id = r.customer_id)) AS reactivated_customer
FROM renter r JOIN address a ON r.address_id = a.address_id
WHERE r.active = 0 GROUP BY a.city
"""


# --- rental hours per city and category ---------------------------------------------------

def city_category_hours(rental, renter, address, inventory, film, film_category, category,
                        city_filter=None) -> DataFrame:
    """(city_name, category_name, total_hours) over returned rentals, hours floored per rental."""
    cities = address.select("address_id", F.col("city").alias("city_name"))
    if city_filter is not None:
        cities = cities.filter(city_filter(F.col("city_name")))
    per_rental = (
        rental.filter(F.col("return_date").isNotNull())
        .select("customer_id", "inventory_id", whole_hours("rental_date", "return_date").alias("hours"))
        .join(renter.select("customer_id", "address_id"), "customer_id")
        .join(cities, "address_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id"), "film_id", "left_semi")
    )
    # Films have about one category each, so the bridge barely multiplies rentals; one
    # aggregation after it is cheaper than pre-aggregating per (city, film).
    return (
        per_rental.join(_film_category_names(film_category, category), "film_id")
        .groupBy("city_name", F.col("category").alias("category_name"))
        .agg(F.sum("hours").cast("bigint").alias("total_hours"))
    )


def a_or_hyphen(city):
    """Cities starting with 'a' or 'A', or containing '-' (no trimming, no accent folding)."""
    return city.startswith("a") | city.startswith("A") | city.contains("-")


def top_category_by_city_hours(rental, renter, address, inventory, film, film_category, category) -> DataFrame:
    """For cities starting with a/A or containing '-', the categories with most whole hours."""
    totals = city_category_hours(rental, renter, address, inventory, film, film_category, category, a_or_hyphen)
    return keep_max(totals, ["city_name"], "total_hours").orderBy(
        F.desc("total_hours"), "city_name", "category_name"
    )


def run_top_category_by_city_hours(spark: SparkSession, root: str) -> DataFrame:
    return top_category_by_city_hours(*_tables(
        spark, root, "rental", "renter", "address", "inventory", "film", "film_category", "category"))


def city_category_hours_all(rental, renter, address, inventory, film, film_category, category) -> DataFrame:
    """For every city name, the categories with the most whole rental hours."""
    totals = city_category_hours(rental, renter, address, inventory, film, film_category, category)
    return keep_max(totals, ["city_name"], "total_hours")


def run_city_category_hours_all(spark: SparkSession, root: str) -> DataFrame:
    return city_category_hours_all(*_tables(
        spark, root, "rental", "renter", "address", "inventory", "film", "film_category", "category"))


# --- open_rentals_age ---------------------------------------------------------------------

OPEN_RENTALS_AS_OF = "2025-10-01 00:00:00"


def open_rentals_age(rental, inventory, film, as_of: str = OPEN_RENTALS_AS_OF) -> DataFrame:
    """Unreturned rentals with their film title and whole hours out at ``as_of``
    ('yyyy-MM-dd HH:mm:ss', zone-less)."""
    copies = inventory.select("inventory_id", "film_id").join(film.select("film_id", "title"), "film_id", "left")
    return (
        rental.filter(F.col("return_date").isNull())
        .select("rental_id", "customer_id", "inventory_id", "rental_date")
        .join(copies, "inventory_id", "left")
        .select(
            "rental_id", "customer_id", "title",
            whole_hours(F.col("rental_date"), F.lit(as_of).cast("timestamp_ntz")).alias("hours_open"),
        )
        .orderBy(F.desc_nulls_last("hours_open"), "rental_id")
    )


def run_open_rentals_age(spark: SparkSession, root: str) -> DataFrame:
    return open_rentals_age(*_tables(spark, root, "rental", "inventory", "film"))


OPEN_RENTALS_AGE_SQL = """
SELECT r.rental_id, r.customer_id, f.title,
       CAST(floor(epoch_us(TIMESTAMP '2025-10-01 00:00:00' - r.rental_date) / 3600000000.0) AS BIGINT) AS hours_open
FROM rental r
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
WHERE r.return_date IS NULL
"""


# --- rentals_without_payment --------------------------------------------------------------

def rentals_without_payment(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals no payment refers to."""
    return rental.select("rental_id", "customer_id", "rental_date").join(
        payment.select("rental_id").filter(F.col("rental_id").isNotNull()), "rental_id", "left_anti"
    )


def run_rentals_without_payment(spark: SparkSession, root: str) -> DataFrame:
    return rentals_without_payment(*_tables(spark, root, "rental", "payment"))


RENTALS_WITHOUT_PAYMENT_SQL = """
SELECT r.rental_id, r.customer_id, r.rental_date FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""


# --- top_films_per_category ---------------------------------------------------------------

def top_films_per_category(rental, inventory, film, film_category, category, k: int = 5) -> DataFrame:
    """Per category name, the most-rented films, top k with ties kept."""
    per_film = _film_rentals(rental, inventory).join(film.select("film_id", "title"), "film_id")
    per_cat = (
        per_film.join(_film_category_names(film_category, category), "film_id")
        .groupBy("category", "film_id", "title")
        .agg(F.sum("rentals").alias("rentals"))
    )
    return rank_within(per_cat, ["category"], "rentals", "film_rank", max_rank=k).select(
        "category", "film_id", "title", "rentals", "film_rank"
    )


def run_top_films_per_category(spark: SparkSession, root: str) -> DataFrame:
    return top_films_per_category(*_tables(spark, root, "rental", "inventory", "film", "film_category", "category"))


TOP_FILMS_PER_CATEGORY_SQL = """
SELECT category, film_id, title, rentals, film_rank FROM (
  SELECT c.name AS category, f.film_id, f.title, count(*) AS rentals,
         CAST(rank() OVER (PARTITION BY c.name ORDER BY count(*) DESC) AS INTEGER) AS film_rank
  FROM rental r
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  JOIN film_category fc ON fc.film_id = f.film_id
  JOIN category c ON c.category_id = fc.category_id
  GROUP BY c.name, f.film_id, f.title
) t WHERE film_rank <= 5
"""


# --- renter_lifetime_value ----------------------------------------------------------------

def renter_lifetime_value(renter: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per renter: rentals, total paid (0.00 if none), first and last rental time."""
    rentals = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    paid = payment.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    return (
        renter.select("customer_id")
        .join(rentals, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY).alias("paid"),
            "first_rental", "last_rental",
        )
    )


def run_renter_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return renter_lifetime_value(*_tables(spark, root, "renter", "rental", "payment"))


RENTER_LIFETIME_VALUE_SQL = """
SELECT c.customer_id, coalesce(r.rentals, 0) AS rentals,
       CAST(coalesce(p.paid, 0) AS DECIMAL(15,2)) AS paid, r.first_rental, r.last_rental
FROM renter c
LEFT JOIN (SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental,
                  max(rental_date) AS last_rental FROM rental GROUP BY customer_id) r
  ON r.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, sum(amount) AS paid FROM payment GROUP BY customer_id) p
  ON p.customer_id = c.customer_id
"""


# --- inventory_utilization ----------------------------------------------------------------

def inventory_utilization(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film: copies, rentals of those copies, and rentals per copy (null without copies)."""
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    rentals = _film_rentals(rental, inventory)
    return (
        film.select("film_id")
        .join(copies, "film_id", "left")
        .join(rentals, "film_id", "left")
        .select(
            "film_id",
            F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        )
        .withColumn("rentals_per_copy", F.when(F.col("copies") > 0, F.col("rentals") / F.col("copies")))
    )


def run_inventory_utilization(spark: SparkSession, root: str) -> DataFrame:
    return inventory_utilization(*_tables(spark, root, "film", "inventory", "rental"))


INVENTORY_UTILIZATION_SQL = """
SELECT f.film_id, coalesce(c.copies, 0) AS copies, coalesce(r.rentals, 0) AS rentals,
       CASE WHEN coalesce(c.copies, 0) > 0 THEN coalesce(r.rentals, 0) / c.copies END AS rentals_per_copy
FROM film f
LEFT JOIN (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id) c ON c.film_id = f.film_id
LEFT JOIN (SELECT i.film_id, count(*) AS rentals FROM rental x JOIN inventory i ON i.inventory_id = x.inventory_id
           GROUP BY i.film_id) r ON r.film_id = f.film_id
"""


# --- monthly activity ---------------------------------------------------------------------

def monthly_active_renters(rental: DataFrame) -> DataFrame:
    """Rentals and distinct renting customers per month of rental_date."""
    return rental.groupBy(month_key("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"), F.count_distinct("customer_id").alias("renters")
    )


def run_monthly_active_renters(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active_renters(*_tables(spark, root, "rental"))


MONTHLY_ACTIVE_RENTERS_SQL = """
SELECT strftime(rental_date, '%Y-%m') AS month, count(*) AS rentals, count(DISTINCT customer_id) AS renters
FROM rental GROUP BY 1
"""


def monthly_active_renters_approx(rental: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like ``monthly_active_renters`` with a HyperLogLog++ estimate of the distinct renters:
    fixed-size sketches merged map-side, so no month needs its customer set in memory."""
    return rental.groupBy(month_key("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("renters_estimate"),
    )


def run_monthly_active_renters_approx(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active_renters_approx(*_tables(spark, root, "rental"))


def monthly_revenue_by_staff(payment: DataFrame) -> DataFrame:
    """Payments and their total per payment month and staff member."""
    return (
        payment.groupBy(month_key("payment_date").alias("month"), "staff_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("amount"))
        .orderBy("month", "staff_id")
    )


def run_monthly_revenue_by_staff(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_by_staff(*_tables(spark, root, "payment"))


MONTHLY_REVENUE_BY_STAFF_SQL = """
SELECT strftime(payment_date, '%Y-%m') AS month, staff_id, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(15,2)) AS amount
FROM payment GROUP BY 1, 2
"""


# --- store_category_rentals ---------------------------------------------------------------

def store_category_rentals(rental, inventory, film_category, category) -> DataFrame:
    """Rentals per store of the rented copy and category name of its film."""
    per_copy_film = (
        rental.select("inventory_id")
        .join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
        .groupBy("store_id", "film_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    return (
        per_copy_film.join(_film_category_names(film_category, category), "film_id")
        .groupBy("store_id", "category")
        .agg(F.sum("rentals").cast("bigint").alias("rentals"))
    )


def run_store_category_rentals(spark: SparkSession, root: str) -> DataFrame:
    return store_category_rentals(*_tables(spark, root, "rental", "inventory", "film_category", "category"))


STORE_CATEGORY_RENTALS_SQL = """
SELECT i.store_id, c.name AS category, count(*) AS rentals
FROM rental r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY i.store_id, c.name
"""


# --- late_returns_by_store_category -------------------------------------------------------

def late_returns_by_store_category(rental, inventory, film, film_category, category) -> DataFrame:
    """Per store of the copy and category name of its film: returned rentals, those kept
    longer than the film's rental_duration in days, and their share."""
    copies = inventory.select("inventory_id", "store_id", "film_id").join(
        film.select("film_id", "rental_duration"), "film_id")
    returned = (
        rental.filter(F.col("return_date").isNotNull())
        .select("inventory_id", "rental_date", "return_date")
        .join(copies, "inventory_id")
        .select("store_id", "film_id",
                (F.col("return_date") > F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))).alias("late"))
    )
    per_film = returned.groupBy("store_id", "film_id").agg(
        F.count(F.lit(1)).alias("returned"), count_where(F.col("late")).alias("late"))
    return (
        per_film.join(_film_category_names(film_category, category), "film_id")
        .groupBy("store_id", "category")
        .agg(F.sum("returned").cast("bigint").alias("returned"), F.sum("late").cast("bigint").alias("late"))
        .withColumn("late_share", F.col("late") / F.col("returned"))
    )


def run_late_returns_by_store_category(spark: SparkSession, root: str) -> DataFrame:
    return late_returns_by_store_category(*_tables(spark, root, "rental", "inventory", "film", "film_category", "category"))


LATE_RETURNS_BY_STORE_CATEGORY_SQL = """
SELECT i.store_id, c.name AS category, count(*) AS returned,
       count(*) FILTER (WHERE r.return_date > r.rental_date + f.rental_duration * INTERVAL 1 DAY) AS late,
       (count(*) FILTER (WHERE r.return_date > r.rental_date + f.rental_duration * INTERVAL 1 DAY))::DOUBLE / count(*) AS late_share
FROM rental r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN film_category fc ON fc.film_id = i.film_id
JOIN category c ON c.category_id = fc.category_id
WHERE r.return_date IS NOT NULL
GROUP BY i.store_id, c.name
"""
