"""Cleaning, serving and reporting of scraped app-store reviews.

The cleaner fills, parses and strips in a single projection followed by one sort. The
served collection is the cleaned snapshot with empty strings read as missing. The reports
are grouped counts and means over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakeloom import schemas
from lakeloom.functions import clean_text, day_key, day_start, fixed2, hours_between, month_key, parse_review_time, row_document
from lakeloom.operators import blank_to_null, count_where, exact_median, fill_strings, latest_per_key, share, top_k
from lakeloom.sources import read_csv, replace_all, write_csv
from lakeloom.sources.readers import load_table
from lakeloom.session import fresh_path

REVIEW_COLUMNS = schemas.APP_REVIEWS.names


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "app_reviews").select(*REVIEW_COLUMNS)


# --- cleaning -----------------------------------------------------------------------------

def clean_rows(reviews: DataFrame) -> DataFrame:
    """Row-wise cleaning, unordered: null text becomes '-', ``at`` is parsed (unreadable ->
    null), and ``content`` keeps only ASCII letters, whitespace and . , ! ? ' without edge
    whitespace."""
    filled = fill_strings(reviews, "-", exclude=["at"])
    return filled.select(
        *[
            parse_review_time("at").alias("at") if c == "at"
            else clean_text("content").alias("content") if c == "content"
            else F.col(c)
            for c in REVIEW_COLUMNS
        ]
    )


def newest_first(df: DataFrame) -> DataFrame:
    """Newest review first, unreadable times last, ties by review_id."""
    return df.orderBy(F.desc_nulls_last("at"), F.asc_nulls_last("review_id"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """The cleaned snapshot: ``clean_rows`` sorted newest first."""
    return newest_first(clean_rows(reviews))


def write_snapshot(cleaned: DataFrame, path: str) -> bool:
    """Write the cleaned snapshot as CSV with header, newest first, replacing the previous one. An input
    without data rows takes the no-data branch and leaves ``path`` untouched. Pass unsorted
    rows, so that the test for data rows reads only the first of them."""
    if cleaned.isEmpty():
        return False
    write_csv(newest_first(cleaned), path)
    return True


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.CLEAN_REVIEWS)


def run_reviews_clean(spark: SparkSession, root: str) -> DataFrame:
    cleaned, path = clean_rows(_reviews(spark, root)), fresh_path(spark, "reviews", "snapshot")
    return newest_first(read_snapshot(spark, path) if write_snapshot(cleaned, path) else cleaned)


_WS = r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_CLEAN_CONTENT_SQL = (
    "regexp_replace(regexp_replace(coalesce(content, '-'), '[^A-Za-z" + _WS + r"\.,!\?'']', '', 'g'), "
    "'^[" + _WS + "]+|[" + _WS + "]+$', '', 'g')"
)
_PARSE_AT_SQL = "coalesce(try_strptime(\"at\", '%Y-%m-%d %H:%M:%S'), try_strptime(\"at\", '%Y-%m-%d'))"
_CLEAN_SELECT_SQL = f"""
SELECT review_id, coalesce(user_name, '-') AS user_name, coalesce(user_image, '-') AS user_image,
       {_CLEAN_CONTENT_SQL} AS content, score, thumbs_up_count,
       coalesce(review_created_version, '-') AS review_created_version, {_PARSE_AT_SQL} AS "at",
       coalesce(reply_content, '-') AS reply_content, coalesce(replied_at, '-') AS replied_at,
       coalesce(app_version, '-') AS app_version
FROM app_reviews
"""
REVIEWS_CLEAN_SQL = _CLEAN_SELECT_SQL
_SERVED_SQL = f"""
SELECT nullif(review_id, '') AS review_id, nullif(user_name, '') AS user_name,
       nullif(user_image, '') AS user_image, nullif(content, '') AS content, score, thumbs_up_count,
       nullif(review_created_version, '') AS review_created_version, "at",
       nullif(reply_content, '') AS reply_content, nullif(replied_at, '') AS replied_at,
       nullif(app_version, '') AS app_version
FROM ({_CLEAN_SELECT_SQL}) c
"""


# --- served collection --------------------------------------------------------------------

def served_rows(cleaned: DataFrame) -> DataFrame:
    """What the served collection holds for a cleaned snapshot: empty strings read as null."""
    return blank_to_null(cleaned)


def reload_collection(spark: SparkSession, snapshot_path: str, served_path: str) -> bool:
    """Full refresh of the served table from a cleaned snapshot. A snapshot without data rows
    leaves the served table untouched; reruns give the same table."""
    return replace_all(served_rows(read_snapshot(spark, snapshot_path)), served_path)


def read_served(spark: SparkSession, served_path: str) -> DataFrame:
    return spark.read.schema(schemas.CLEAN_REVIEWS).parquet(served_path)


def run_reviews_reload_collection(spark: SparkSession, root: str) -> DataFrame:
    snapshot, served = fresh_path(spark, "reviews", "snapshot"), fresh_path(spark, "reviews", "served")
    write_snapshot(clean_rows(_reviews(spark, root)), snapshot)
    reload_collection(spark, snapshot, served)
    return read_served(spark, served)


REVIEWS_RELOAD_COLLECTION_SQL = _SERVED_SQL


def _served(spark: SparkSession, root: str) -> DataFrame:
    return served_rows(clean_rows(_reviews(spark, root)))


# --- reports over the served rows ---------------------------------------------------------

def top_comments(served: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent exact comments; ties by content in code-point order, null last."""
    counts = served.groupBy("content").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.desc("count"), F.asc_nulls_last("content")], k)


def run_reviews_top_comments(spark: SparkSession, root: str) -> DataFrame:
    return top_comments(_served(spark, root))


REVIEWS_TOP_COMMENTS_SQL = f"""
SELECT content, count(*) AS count FROM ({_SERVED_SQL}) s GROUP BY content
ORDER BY count DESC, content ASC NULLS LAST LIMIT 5
"""


def short_comments(served: DataFrame, n: int = 5, limit: int | None = 20) -> DataFrame:
    """Comments shorter than n characters; ``limit`` of them, or all with ``limit=None``."""
    out = served.filter(F.col("content").isNotNull() & (F.length("content") < n)).select("content")
    return out.limit(limit) if limit is not None else out


def run_reviews_short_comments(spark: SparkSession, root: str) -> DataFrame:
    return short_comments(_served(spark, root))


def daily_rating(served: DataFrame, limit: int = 20) -> DataFrame:
    """Mean score per day (as a midnight timestamp) for the ``limit`` earliest days."""
    daily = (
        served.filter(F.col("at").isNotNull())
        .groupBy(day_start("at").alias("date"))
        .agg(F.avg("score").alias("avg_rating"))
        .withColumn("avg_rating_text", fixed2("avg_rating"))
    )
    return top_k(daily, [F.asc("date")], limit)


def run_reviews_daily_rating(spark: SparkSession, root: str) -> DataFrame:
    return daily_rating(_served(spark, root))


REVIEWS_DAILY_RATING_SQL = f"""
SELECT CAST(date_trunc('day', "at") AS TIMESTAMP) AS date, avg(score) AS avg_rating,
       printf('%.2f', round(CAST(avg(score) AS DECIMAL(38,10)), 2)) AS avg_rating_text
FROM ({_SERVED_SQL}) s WHERE "at" IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 20
"""


def documents(served: DataFrame) -> DataFrame:
    """One self-describing JSON document per served row, nulls written as JSON null."""
    return served.select(row_document(served).alias("document"))


def run_reviews_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents(_served(spark, root))


# --- reports over the raw export ----------------------------------------------------------

def _score_stats() -> list:
    return [
        F.count(F.lit(1)).alias("reviews"),
        F.avg("score").alias("avg_score"),
        share(count_where(F.col("score").isin(1, 2)), F.count("score")).alias("low_share"),
    ]


def score_by_version(reviews: DataFrame) -> DataFrame:
    """Volume, mean score and share of scores 1-2 per app version (null is one group)."""
    return reviews.groupBy("app_version").agg(*_score_stats())


def run_reviews_score_by_version(spark: SparkSession, root: str) -> DataFrame:
    return score_by_version(_reviews(spark, root))


_SCORE_STATS_SQL = """count(*) AS reviews, avg(score) AS avg_score,
       CASE WHEN count(score) > 0 THEN (count(*) FILTER (WHERE score IN (1, 2)))::DOUBLE / count(score) END AS low_share"""
REVIEWS_SCORE_BY_VERSION_SQL = f"SELECT app_version, {_SCORE_STATS_SQL} FROM app_reviews GROUP BY app_version"


def monthly_rating(reviews: DataFrame) -> DataFrame:
    """Volume, mean score and low-score share per month of readable review time."""
    return (
        reviews.withColumn("at", parse_review_time("at"))
        .filter(F.col("at").isNotNull())
        .groupBy(month_key("at").alias("month"))
        .agg(*_score_stats())
        .orderBy("month")
    )


def run_reviews_monthly_rating(spark: SparkSession, root: str) -> DataFrame:
    return monthly_rating(_reviews(spark, root))


REVIEWS_MONTHLY_RATING_SQL = f"""
SELECT strftime(t, '%Y-%m') AS month, {_SCORE_STATS_SQL}
FROM (SELECT *, {_PARSE_AT_SQL} AS t FROM app_reviews) s WHERE t IS NOT NULL GROUP BY 1
"""


def reply_latency(reviews: DataFrame) -> DataFrame:
    """Per month of review: reviews, replied reviews and the exact median reply time in hours."""
    parsed = reviews.select(
        parse_review_time("at").alias("at"), parse_review_time("replied_at").alias("replied_at")
    ).filter(F.col("at").isNotNull()).select(
        month_key("at").alias("month"), "replied_at", hours_between("at", "replied_at").alias("hours"))
    counts = parsed.groupBy("month").agg(F.count(F.lit(1)).alias("reviews"), F.count("replied_at").alias("replied"))
    medians = exact_median(parsed, ["month"], "hours", bucket_width=1.0)
    return counts.join(medians, "month", "left").select(
        "month", "reviews", "replied", F.col("median").alias("median_reply_hours"))


def run_reviews_reply_latency(spark: SparkSession, root: str) -> DataFrame:
    return reply_latency(_reviews(spark, root))


REVIEWS_REPLY_LATENCY_SQL = f"""
SELECT strftime(t, '%Y-%m') AS month, count(*) AS reviews, count(r) AS replied,
       quantile_cont(epoch_us(r - t) / 3600000000.0, 0.5) AS median_reply_hours
FROM (SELECT {_PARSE_AT_SQL} AS t,
             coalesce(try_strptime(replied_at, '%Y-%m-%d %H:%M:%S'), try_strptime(replied_at, '%Y-%m-%d')) AS r
      FROM app_reviews) s
WHERE t IS NOT NULL GROUP BY 1
"""


def comment_words() -> Column:
    """The words of a cleaned, lower-cased comment: runs of letters and apostrophes without edge apostrophes."""
    lowered = F.lower(clean_text(F.coalesce(F.col("content"), F.lit("-"))))
    runs = F.regexp_extract_all(lowered, F.lit("[a-z']+"), 0)
    return F.filter(F.transform(runs, lambda w: F.regexp_replace(w, "^'+|'+$", "")), lambda w: w != "")


def top_words(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent ``comment_words``; ties by word.

    Words are counted with a partially aggregated groupBy, so very common words are
    reduced map-side.
    """
    words = reviews.select(F.explode(comment_words()).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, [F.desc("occurrences"), F.asc("word")], k)


def run_reviews_top_words(spark: SparkSession, root: str) -> DataFrame:
    return top_words(_reviews(spark, root))


REVIEWS_TOP_WORDS_SQL = f"""
SELECT word, count(*) AS occurrences FROM (
  SELECT regexp_replace(w, '^''+|''+$', '', 'g') AS word
  FROM (SELECT unnest(regexp_extract_all(lower({_CLEAN_CONTENT_SQL}), '[a-z'']+')) AS w FROM app_reviews) x
) y WHERE word <> '' GROUP BY word ORDER BY occurrences DESC, word LIMIT 20
"""


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word, the low (score 1 or 2) and the other reviews that contain it, and their shares of all such
    reviews; words most typical of low reviews first. Reviews without a score are left out."""
    scored = reviews.where("score is not null").select((F.col("score").isin(1, 2)).alias("low"), F.array_distinct(comment_words()).alias("words"))
    is_low = F.col("low")
    counts = scored.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if(is_low).alias("low_reviews"), F.count_if(~is_low).alias("other_reviews"))
    total = lambda which: scored.agg(F.count_if(which)).scalar()
    shares = counts.select("*", share(F.col("low_reviews"), total(is_low)).alias("low_share"),
                           share(F.col("other_reviews"), total(~is_low)).alias("other_share"))
    return shares.orderBy(F.desc(F.col("low_share") - F.col("other_share")), "word")


def run_reviews_complaint_words(spark: SparkSession, root: str) -> DataFrame:
    return complaint_words(_reviews(spark, root))


REVIEWS_COMPLAINT_WORDS_SQL = f"""
WITH r AS (SELECT score BETWEEN 1 AND 2 AS low, list_distinct(list_filter(list_transform(
             regexp_extract_all(lower({_CLEAN_CONTENT_SQL}), '[a-z'']+'), lambda w: regexp_replace(w, '^''+|''+$', '', 'g')),
             lambda w: w <> '')) AS words
           FROM app_reviews WHERE score IS NOT NULL),
     t AS (SELECT count(*) FILTER (WHERE low) AS lows, count(*) FILTER (WHERE NOT low) AS others FROM r)
SELECT word, low_reviews, other_reviews, low_reviews / nullif(lows, 0) AS low_share, other_reviews / nullif(others, 0) AS other_share
FROM (SELECT word, count(*) FILTER (WHERE low) AS low_reviews, count(*) FILTER (WHERE NOT low) AS other_reviews
      FROM (SELECT low, unnest(words) AS word FROM r) w GROUP BY word) c, t
"""


def daily_reviewers_approx(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Reviews per day of readable time and a HyperLogLog++ estimate of distinct reviewer names."""
    return (
        reviews.withColumn("at", parse_review_time("at"))
        .filter(F.col("at").isNotNull())
        .groupBy(day_key("at").alias("review_date"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.approx_count_distinct("user_name", rsd).cast("double").alias("reviewers_estimate"),
        )
    )


def run_reviews_daily_reviewers_approx(spark: SparkSession, root: str) -> DataFrame:
    return daily_reviewers_approx(_reviews(spark, root))


def dedup(reviews: DataFrame) -> DataFrame:
    """One row per review_id: a scrape with the highest thumbs_up_count (null lowest)."""
    count = F.col("thumbs_up_count")
    return latest_per_key(reviews, ["review_id"], [count.isNotNull(), count])


def run_reviews_dedup(spark: SparkSession, root: str) -> DataFrame:
    return dedup(_reviews(spark, root))


# --- load and report ----------------------------------------------------------------------

def load_and_report(spark: SparkSession, snapshot_path: str, served_path: str, report_root: str) -> DataFrame:
    """Reload the served collection from a new snapshot, then write the top comments, short
    comments and daily ratings as result tables. Returns (report, rows) per written table."""
    reload_collection(spark, snapshot_path, served_path)
    served = read_served(spark, served_path)
    reports = {
        "top_comments": top_comments(served),
        "short_comments": short_comments(served),
        "daily_rating": daily_rating(served),
    }
    out = None
    for name, df in reports.items():
        path = f"{report_root}/{name}"
        df.write.mode("overwrite").parquet(path)
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def run_reviews_load_and_report(spark: SparkSession, root: str) -> DataFrame:
    snapshot = fresh_path(spark, "reviews", "snapshot")
    write_snapshot(clean_rows(_reviews(spark, root)), snapshot)
    return load_and_report(spark, snapshot, fresh_path(spark, "reviews", "served"), fresh_path(spark, "reviews", "reports"))


REVIEWS_LOAD_AND_REPORT_SQL = f"""
SELECT 'top_comments' AS report, count(*) AS rows FROM ({REVIEWS_TOP_COMMENTS_SQL}) t
UNION ALL
SELECT 'short_comments', least(20, count(*)) FROM ({_SERVED_SQL}) s WHERE content IS NOT NULL AND length(content) < 5
UNION ALL
SELECT 'daily_rating', count(*) FROM ({REVIEWS_DAILY_RATING_SQL}) d
"""


# Ties on the highest count resolve to the greatest whole row, as ``latest_per_key`` does.
REVIEWS_DEDUP_SQL = """
SELECT review_id, user_name, user_image, content, score, thumbs_up_count, review_created_version, "at",
       reply_content, replied_at, app_version
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY thumbs_up_count DESC NULLS LAST, user_name DESC NULLS LAST, user_image DESC NULLS LAST,
             content DESC NULLS LAST, score DESC NULLS LAST, review_created_version DESC NULLS LAST,
             "at" DESC NULLS LAST, reply_content DESC NULLS LAST, replied_at DESC NULLS LAST,
             app_version DESC NULLS LAST) AS rn
  FROM app_reviews
) t WHERE rn = 1
"""


# --- reviews_version_regressions ---------------------------------------------------------

VERSION_PATTERN = r"^[0-9]+(\.[0-9]+)*\z"


def version_regressions(reviews_df: DataFrame) -> DataFrame:
    """Per app version ('27.3.2' style, compared part by part as numbers): reviews, mean
    score, the previous version's mean and the change. ``regression`` is true when the mean
    fell. Reviews without a version, and versions that are not dotted numbers ('5.0-beta'),
    come last and have no previous version. The window runs over one row per version, a small
    table, not over reviews."""
    per_version = (
        reviews_df.groupBy("app_version")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score"))
        .withColumn("_key", F.when(F.col("app_version").rlike(VERSION_PATTERN),
                                    F.transform(F.split("app_version", r"\."), lambda p: p.try_cast("decimal(38,0)"))))
    )
    ordered = Window.orderBy(F.col("_key").asc_nulls_last(), F.col("app_version").asc_nulls_last())
    previous = lambda c: F.when(F.col("_key").isNotNull(), F.lag(c).over(ordered))
    return (
        per_version.select(
            "app_version", "reviews", "avg_score",
            previous("app_version").alias("previous_version"),
            previous("avg_score").alias("previous_avg_score"),
        )
        .withColumn("score_change", F.col("avg_score") - F.col("previous_avg_score"))
        .withColumn("regression", F.col("score_change") < 0)
    )


def run_reviews_version_regressions(spark: SparkSession, root: str) -> DataFrame:
    return version_regressions(_reviews(spark, root))


REVIEWS_VERSION_REGRESSIONS_SQL = """
SELECT app_version, reviews, avg_score,
       before AS previous_version, before_score AS previous_avg_score,
       avg_score - before_score AS score_change, avg_score - before_score < 0 AS regression
FROM (SELECT *, CASE WHEN k IS NOT NULL THEN lag(app_version) OVER w END AS before,
             CASE WHEN k IS NOT NULL THEN lag(avg_score) OVER w END AS before_score FROM (
  SELECT app_version, count(*) AS reviews, avg(score) AS avg_score,
         CASE WHEN regexp_matches(app_version, '^[0-9]+(\\.[0-9]+)*$')
              THEN list_transform(string_split(app_version, '.'), lambda x: CAST(x AS BIGINT)) END AS k
  FROM app_reviews GROUP BY app_version
) v WINDOW w AS (ORDER BY k NULLS LAST, app_version NULLS LAST)) t
"""
