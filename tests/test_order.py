"""Row order where a query promises one, checked on collected rows."""

import datetime as dt
import re

from lakeloom.plans import rentals, reviews, rides
from tests.compare import data_dir

MIN_TS = dt.datetime.min


def _sorted(keys) -> bool:
    return all(a <= b for a, b in zip(keys, keys[1:]))


def test_rental_orders(spark):
    root = data_dir("sf0.01")
    assert _sorted([-r.number for r in rentals.run_films_per_category(spark, root).collect()])
    assert _sorted([-r.inactive_customer for r in rentals.run_customer_activity_by_city(spark, root).collect()])
    assert _sorted([-r.total_hours for r in rentals.run_top_category_by_city_hours(spark, root).collect()])
    assert _sorted([-r.movie_count for r in rentals.run_top_actors_in_category(spark, root).collect()])
    top = rentals.run_top_actors_by_rentals(spark, root).collect()
    assert len(top) == 10 and _sorted([(-r.rental_count, r.actor_id) for r in top])
    aged = rentals.run_open_rentals_age(spark, root).collect()
    assert _sorted([(-r.hours_open, r.rental_id) for r in aged])
    staff = rentals.run_monthly_revenue_by_staff(spark, data_dir("odd")).collect()
    assert _sorted([(r.month is not None, r.month or "", r.staff_id is not None, r.staff_id or 0) for r in staff])


def test_review_orders(spark):
    root = data_dir("odd")
    cleaned = reviews.run_reviews_clean(spark, root).collect()
    keys = [(r.at is None, -(r.at - MIN_TS).total_seconds() if r.at else 0, r.review_id) for r in cleaned]
    assert _sorted(keys)
    daily = reviews.run_reviews_daily_rating(spark, root).collect()
    assert len(daily) == 20 and _sorted([r.date for r in daily])
    monthly = reviews.run_reviews_monthly_rating(spark, root).collect()
    assert _sorted([r.month for r in monthly])
    top = reviews.run_reviews_top_comments(spark, root).collect()
    assert _sorted([(-r["count"], r.content is None, r.content or "") for r in top])


def test_route_counts_order_within_month(spark):
    rows = rides.run_rides_route_counts(spark, data_dir("odd")).collect()
    keys = [(r.month, r.departure_name is None, r.departure_name or "", r.return_name is None, r.return_name or "") for r in rows]
    assert _sorted(keys)


def test_random_keys_are_version_4(spark):
    from pyspark.sql import functions as F
    ids = [r.u for r in spark.range(2000).select(F.expr("uuid()").alias("u")).collect()]
    assert len(set(ids)) == 2000
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", u) for u in ids)
