import datetime as dt
import decimal

from lakeloom.plans import warehouse


def _namespace(spark, name, scratch):
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}_db'")
    spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string").write.option("path", f"{scratch}/{name}_t").saveAsTable(f"{name}.t1")


def test_clone_refuses_unsafe_requests_and_replaces_on_request(spark, scratch):
    _namespace(spark, "src_ns", scratch)
    assert warehouse.clone_database(spark, "src_ns", "SRC_NS", f"{scratch}/c0").count() == 0
    got = warehouse.clone_database(spark, "src_ns", "dst_ns", f"{scratch}/c1").collect()
    assert [tuple(r) for r in got] == [("t1", 2)]
    spark.createDataFrame([(9,)], "z int").write.option("path", f"{scratch}/extra").saveAsTable("dst_ns.extra")
    assert warehouse.clone_database(spark, "src_ns", "DST_NS", f"{scratch}/c2").count() == 0
    assert spark.table("dst_ns.extra").count() == 1
    replaced = warehouse.clone_database(spark, "src_ns", "DST_NS", f"{scratch}/c3", replace=True).collect()
    assert [tuple(r) for r in replaced] == [("t1", 2)]
    assert sorted(t.name for t in spark.catalog.listTables("dst_ns")) == ["t1"]
    assert spark.table("src_ns.t1").count() == 2


def test_backfill_window_boundaries(spark):
    params = spark.sql("SELECT * FROM VALUES (DATE'2025-02-06', TIMESTAMP_NTZ'2025-02-12 09:00:00', DATE'2025-01-28'),"
                       " (DATE'2025-02-14', TIMESTAMP_NTZ'2025-02-14 16:00:00', DATE'2025-02-06')"
                       " AS p(run_date, loaded_at, previous_run_date)")
    pays = spark.createDataFrame([
        (1, decimal.Decimal("1.00"), dt.datetime(2025, 1, 28, 23, 0)), (2, decimal.Decimal("2.00"), dt.datetime(2025, 2, 6, 23, 0)),
        (3, decimal.Decimal("3.00"), dt.datetime(2025, 2, 7, 0, 0))], "payment_id bigint, amount decimal(5,2), payment_date timestamp_ntz")
    got = [(r.run_date.isoformat(), r.payments, r.amount) for r in warehouse.backfill(pays, params).collect()]
    assert got == [("2025-02-06", 1, decimal.Decimal("2.00")), ("2025-02-14", 1, decimal.Decimal("3.00"))]
    empty = [(r.payments, r.amount) for r in warehouse.backfill(pays.limit(0), params).collect()]
    assert empty == [(0, None), (0, None)]


def test_backfill_parameters_chain_runs():
    sql = warehouse.backfill_values_sql()
    assert sql.count("DATE'") == 40 and "DATE'2025-01-28'" in sql


def test_staged_load_leaves_target_on_failure(spark, scratch):
    target = f"{scratch}/target"
    warehouse.staged_load(spark, lambda: spark.createDataFrame([(1,)], "x int"), f"{scratch}/stage", target)

    def broken():
        raise RuntimeError("transform failed")

    try:
        warehouse.staged_load(spark, broken, f"{scratch}/stage2", target)
    except RuntimeError:
        pass
    assert [r.x for r in spark.read.parquet(target).collect()] == [1]


def test_snapshot_rerun_replaces_copies(spark, scratch):
    from tests.compare import data_dir
    root = data_dir("sf0.01")
    first = sorted(tuple(r) for r in warehouse.snapshot_tables(spark, root, f"{scratch}/lake").collect())
    again = sorted(tuple(r) for r in warehouse.snapshot_tables(spark, root, f"{scratch}/lake").collect())
    source = sorted((t, spark.read.parquet(f"{root}/{t}.parquet").count()) for t in warehouse.schemas.RENTAL_TABLES)
    assert first == again == source
    copy = spark.read.parquet(f"{scratch}/lake/rental.parquet")
    assert copy.exceptAll(spark.read.parquet(f"{root}/rental.parquet")).count() == 0
    # Large tables are range-partitioned: each file holds one contiguous key range.
    from pyspark.sql import functions as F
    ranges = sorted((r.lo, r.hi) for r in copy.groupBy(F.input_file_name()).agg(
        F.min("rental_id").alias("lo"), F.max("rental_id").alias("hi")).collect())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
