"""Review cleaning, serving and reports on hand-built rows (all text made up for the test)."""

import datetime as dt

from lakeloom import schemas
from lakeloom.plans import reviews


def review_rows(spark, rows):
    full = [(f"r{i}", "u", None, content, score, 1, None, at, None, None, None) for i, (content, score, at) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.APP_REVIEWS)


def test_missing_and_digit_content(spark):
    df = review_rows(spark, [(None, 5, "2024-01-01 10:00:00"), ("123", 4, "2024-01-01 11:00:00"),
                             ("ok", 3, "2024-01-02 10:00:00"), ("hello", 2, "2024-01-03 10:00:00")])
    cleaned = reviews.clean_reviews(df)
    assert [r.content for r in cleaned.collect()] == ["hello", "ok", "", ""]
    served = reviews.served_rows(cleaned)
    top = {r.content: r["count"] for r in reviews.top_comments(served).collect()}
    assert top == {None: 2, "ok": 1, "hello": 1}
    assert [r.content for r in reviews.short_comments(served).collect()] == ["ok"]


def test_bad_time_sorted_last_and_left_out_of_daily(spark):
    df = review_rows(spark, [("a", 5, "bad"), ("b", 5, "2023-03-01 08:00:00"), ("c", None, "2023-03-01 09:00:00"),
                             ("d", 3, "2023-03-01 23:59:59"), ("e", 1, "2023-03-02")])
    cleaned = reviews.clean_reviews(df).collect()
    assert cleaned[-1].content == "a" and cleaned[-1].at is None
    daily = reviews.daily_rating(reviews.served_rows(reviews.clean_rows(df))).collect()
    assert [(r.date, r.avg_rating, r.avg_rating_text) for r in daily] == [
        (dt.datetime(2023, 3, 1), 4.0, "4.00"), (dt.datetime(2023, 3, 2), 1.0, "1.00")]


def test_snapshot_round_trips_awkward_text(spark, scratch):
    text = ['He said "hi", then left', "line one\nline two", "tab\tinside", " lead and trail ", ""]
    df = reviews.clean_rows(review_rows(spark, [(t, 1, "2024-01-01 10:00:00") for t in text]))
    path = f"{scratch}/snap"
    assert reviews.write_snapshot(df, path)
    back = sorted(r.content for r in reviews.read_snapshot(spark, path).collect())
    assert back == sorted(r.content for r in df.collect())


def test_no_data_leaves_outputs_untouched(spark, scratch):
    path = f"{scratch}/snap"
    full = reviews.clean_rows(review_rows(spark, [("x", 1, "2024-01-01 10:00:00")]))
    assert reviews.write_snapshot(full, path)
    assert not reviews.write_snapshot(full.limit(0), path)
    assert reviews.read_snapshot(spark, path).count() == 1
    served = f"{scratch}/served"
    assert reviews.reload_collection(spark, path, served)
    empty = f"{scratch}/empty"
    spark.createDataFrame([], schemas.CLEAN_REVIEWS).write.mode("overwrite").parquet(empty)
    reviews.write_csv(spark.createDataFrame([], schemas.CLEAN_REVIEWS), f"{scratch}/empty_csv")
    assert not reviews.reload_collection(spark, f"{scratch}/empty_csv", served)
    assert reviews.read_served(spark, served).count() == 1


def test_reload_twice_is_idempotent(spark, scratch):
    df = reviews.clean_rows(review_rows(spark, [("", 1, "2024-01-01 10:00:00"), ("x", 2, None)]))
    snap, served = f"{scratch}/snap", f"{scratch}/served"
    reviews.write_snapshot(df, snap)
    reviews.reload_collection(spark, snap, served)
    first = sorted(map(tuple, reviews.read_served(spark, served).collect()), key=str)
    reviews.reload_collection(spark, snap, served)
    assert sorted(map(tuple, reviews.read_served(spark, served).collect()), key=str) == first
    assert sorted((r.content for r in reviews.read_served(spark, served).collect()), key=str) == sorted([None, "x"], key=str)


def test_dedup_keeps_highest_count_row_whole(spark):
    rows = [("r1", "a", None, "old", 5, 1, None, "t", None, None, None),
            ("r1", "a", None, "new", 4, 9, None, "t", None, None, None),
            ("r1", "a", None, "none", 4, None, None, "t", None, None, None),
            ("r2", "b", None, "x", 1, None, None, "t", None, None, None),
            ("r2", "b", None, "x", 1, None, None, "t", None, None, None)]
    got = {r.review_id: (r.content, r.score, r.thumbs_up_count)
           for r in reviews.dedup(spark.createDataFrame(rows, schemas.APP_REVIEWS)).collect()}
    assert got == {"r1": ("new", 4, 9), "r2": ("x", 1, None)}


def test_top_words_ignores_case_and_edge_apostrophes(spark):
    df = review_rows(spark, [("Good good 'good' can't", 1, None), ("GOOD ''", 1, None), ("great!", 1, None)])
    got = [tuple(r) for r in reviews.top_words(df).collect()]
    assert got == [("good", 4), ("can't", 1), ("great", 1)]


def test_documents_keep_nulls(spark):
    import json
    df = reviews.served_rows(reviews.clean_rows(review_rows(spark, [("hi", None, "2024-01-01 10:00:00")])))
    doc = json.loads(reviews.documents(df).first().document)
    assert list(doc) == schemas.APP_REVIEWS.names and doc["score"] is None and doc["content"] == "hi"
    assert doc["at"].startswith("2024-01-01T10:00:00")
