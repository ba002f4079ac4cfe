"""Physical plans: no Python evaluation, no cartesian products, filters and pruning at the scan."""

import pytest

from lakeloom.plans import capacity, customers, rentals, reviews, rides
from tests.compare import data_dir

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

# Jobs that only read: every run_* of the plan modules except those that write outputs.
WRITERS = {
    "run_reviews_clean", "run_reviews_reload_collection", "run_reviews_load_and_report", "run_rides_route_counts",
    "run_rides_raw_records", "run_rides_daily_metrics", "run_rides_monthly_metrics", "run_rides_batch_load",
    "run_rides_export_tables", "run_rides_load_report", "run_rental_fact_table", "run_renter_account_groups",
}
JOBS = [
    getattr(mod, name) for mod in (capacity, customers, rentals, reviews, rides)
    for name in sorted(dir(mod)) if name.startswith("run_") and name not in WRITERS
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian_nodes(spark, job):
    assert len(JOBS) >= 40
    text = plan(job(spark, data_dir("sf0.01")))
    for node in BANNED:
        assert node not in text, node


def test_scan_reads_only_needed_columns(spark):
    text = plan(rentals.run_films_not_in_inventory(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<film_id:bigint,title:string>" in text or "struct<film_id:bigint,title:string>" in text
    assert "description" not in text


def test_city_filter_reaches_the_scan(spark):
    df = rentals.run_top_category_by_city_hours(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "StartsWith(city" in text or "startswith" in text.lower()
    assert "isnotnull(return_date" in plan(df)


@pytest.mark.parametrize("job", [rides.run_rides_station_directory, rides.run_rides_station_month_rank], ids=lambda j: j.__name__)
def test_rides_are_scanned_once(spark, job):
    assert plan(job(spark, data_dir("sf0.01"))).count("FileScan parquet") == 1
