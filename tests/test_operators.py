from pyspark.sql import functions as F

from lakeloom.operators import (
    blank_to_null, drop_leading, fill_strings, keep_max, latest_per_key, mean_of, rank_within, split_valid, upsert,
)


def test_rank_keeps_every_tie_at_k(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([7, 5, 5, 5, 4])], "id int, c int")
    kept = rank_within(df, [], "c", "r", max_rank=3).orderBy("id").collect()
    assert [(r.c, r.r) for r in kept] == [(7, 1), (5, 2), (5, 2), (5, 2)]
    few = spark.createDataFrame([(1, 3), (2, 1)], "id int, c int")
    assert rank_within(few, [], "c", "r", max_rank=3).count() == 2


def test_rank_within_groups_and_nulls_last(spark):
    df = spark.createDataFrame([("a", 3), ("a", None), ("a", 3), ("a", 1), ("b", 2)], "g string, m int")
    got = sorted(((r.g, r.m, r.r) for r in rank_within(df, ["g"], "m", "r").collect()), key=str)
    assert got == sorted([("a", 3, 1), ("a", 3, 1), ("a", 1, 3), ("a", None, 4), ("b", 2, 1)], key=str)


def test_keep_max_keeps_ties(spark):
    df = spark.createDataFrame([("x", "c1", 5), ("x", "c2", 5), ("x", "c3", 1), ("y", "c1", None)], "g string, k string, m int")
    assert sorted(r.k for r in keep_max(df, ["g"], "m").collect()) == ["c1", "c2"]


def test_latest_per_key_orders_with_nulls_lowest(spark):
    rows = [("k", "2021-05", 10.0, "a"), ("k", "2021-06", None, "b"), ("k", "2021-06", 3.0, "c"), ("j", None, None, "d")]
    df = spark.createDataFrame(rows, "key string, src string, dur double, v string")
    got = {r.key: r.v for r in latest_per_key(df, ["key"], [F.col("src"), F.col("dur")]).collect()}
    assert got == {"k": "c", "j": "d"}


def test_latest_per_key_hot_key(spark):
    df = spark.range(30000).select((F.col("id") % 3 == 0).cast("int").alias("key"), F.col("id").alias("v"))
    got = {r.key: r.v for r in latest_per_key(df, ["key"], [F.col("v")]).collect()}
    assert got == {1: 29997, 0: 29999}


def test_upsert_replaces_whole_rows(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert sorted(tuple(r) for r in upsert(cur, new, ["k"]).collect()) == [(1, "a"), (2, "B"), (3, "C")]
    again = upsert(upsert(cur, new, ["k"]), new, ["k"])
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_mean_skips_null_and_nan(spark):
    df = spark.createDataFrame([(10.0,), (None,), (float("nan"),), (20.0,)], "x double")
    assert df.agg(mean_of("x")).first()[0] == 15.0
    assert spark.createDataFrame([(None,)], "x double").agg(mean_of("x")).first()[0] is None


def test_fill_and_blank(spark):
    df = spark.createDataFrame([(None, None, 1), ("", "t", None)], "a string, at string, n int")
    filled = fill_strings(df, "-", exclude=["at"]).collect()
    assert [tuple(r) for r in filled] == [("-", None, 1), ("", "t", None)]
    assert [tuple(r) for r in blank_to_null(df).collect()] == [(None, None, 1), (None, "t", None)]


def test_split_valid_reports_reason(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "x int")
    good, bad = split_valid(df, {"negative": F.col("x") >= 0})
    assert [r.x for r in good.collect()] == [1]
    assert sorted(((r.x, r.reason) for r in bad.collect()), key=str) == sorted([(-1, "negative"), (None, "negative")], key=str)


def test_drop_leading(spark):
    df = spark.createDataFrame([(0, "a", 1)], "_c0 int, b string, c int")
    assert drop_leading(df, 1).columns == ["b", "c"]


def test_exact_median_matches_sorting(spark):
    import random
    from lakeloom.operators import exact_median
    rnd = random.Random(3)
    rows = [("a", rnd.choice([1.5, 2.0, 2.0, 7.25, -3.0, 40.0])) for _ in range(101)]
    rows += [("b", float(x)) for x in (4, 1, 3, 2)] + [("c", None), ("d", 5.0)] + [("h", 2.0)] * 3000 + [("h", 9.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", bucket_width=2.0).collect()}

    def med(xs):
        xs = sorted(xs)
        n = len(xs)
        return (xs[(n - 1) // 2] + xs[n // 2]) / 2

    want = {g: med([v for k, v in rows if k == g and v is not None]) for g in "abdh"}
    assert got == want


def test_null_tokens_only_in_named_columns(spark):
    from lakeloom.operators import null_tokens
    df = spark.createDataFrame([("NA", "NA"), ("null", "x"), ("ok", None)], "a string, b string")
    got = [tuple(r) for r in null_tokens(df, ["a"], ["NA", "null"]).collect()]
    assert got == [(None, "NA"), (None, "x"), ("ok", None)]


def _brute_rank(rows, k=None):
    """(group, value) -> rank as 1 + rows of the group with a larger value; nulls last."""
    out = []
    for g, v in rows:
        same = [x for h, x in rows if h == g]
        if v is None:
            r = 1 + sum(x is not None for x in same)
        else:
            r = 1 + sum(x is not None and x > v for x in same)
        if k is None or r <= k:
            out.append((g, v, r))
    return sorted(out, key=str)


def test_global_top_k_matches_brute_force(spark):
    import random
    rnd = random.Random(11)
    rows = [("all", rnd.randint(0, 400)) for _ in range(2000)] + [("all", 400)] * 3 + [("all", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    for k in (1, 3, 10):
        got = sorted(((r.g, r.v, r.r) for r in rank_within(df, [], "v", "r", max_rank=k).collect()), key=str)
        assert got == _brute_rank(rows, k)


def test_group_rank_with_a_hot_group(spark):
    import random
    rnd = random.Random(5)
    rows = [("hot", rnd.randint(0, 50)) for _ in range(3000)]
    rows += [(f"g{i % 40}", rnd.randint(0, 20)) for i in range(6000)] + [("g1", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted(((r.g, r.v, r.r) for r in rank_within(df, ["g"], "v", "r").collect()), key=str)
    assert got == _brute_rank(rows)
