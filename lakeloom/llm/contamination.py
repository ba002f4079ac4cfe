"""Benchmark passages in training documents: found, verified and removed.

The benchmark's word n-grams form a hash table that is broadcast. Every window of every
document is looked up in it, and a hash that is found is verified on the words themselves.
Only built-in functions are used. Only what is found is shuffled and grouped, by text, so
that copies of a document count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import bind, materialize

#: Words are runs of ASCII letters and digits and of all code points above 127.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPANS = "array<struct<start:int,stop:int>>"
ADDED = ["n_words", "hit_spans", "item_ids"]
#: Words whose windows are looked up together.
PART = 64
#: Tasks that share the copies of one text.
SALTS = 16


def _words(text: str) -> Column:
    """The words of a text with A-Z in lower case."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, NO_WORD), lambda w: w != "")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _window_hashes(hashes: Column, size: int) -> Column:
    """Hash of each window of ``size`` words, from the hashes of the words."""
    return F.when(F.size(hashes) >= size, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - size), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
    ).otherwise(F.array().cast("array<bigint>"))


def _gram(words: Column, start: Column, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start + 1, size), " ")


def benchmark_grams(benchmark: DataFrame, n: int = 10, key: str = "item_id", text: str = "text") -> tuple[DataFrame, list[int]]:
    """(hash, size, gram, items): each distinct window of ``n`` words with the items that hold it,
    and the sizes that occur.

    An item of fewer words is one window; items without words, and null texts or keys, have none.
    """
    rows = benchmark.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("item"), _words(text).alias("words"))
    rows = materialize(rows.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(n))), "items")
    sizes = sorted(r[0] for r in rows.select("size").distinct().collect())
    grams = None
    for size in sizes:
        own = rows.where(F.col("size") == size).select(
            "item", "size", "words", F.posexplode(bind(_hashes(F.col("words")), lambda h: _window_hashes(h, size))).alias("start", "hash"))
        own = own.select("hash", "size", _gram(F.col("words"), F.col("start"), size).alias("gram"), "item")
        grams = own if grams is None else grams.union(own)
    if grams is None:
        return benchmark.sparkSession.createDataFrame([], "hash bigint, size int, gram string, items array<string>"), []
    return materialize(grams.groupBy("hash", "size", "gram").agg(F.collect_set("item").alias("items")), "grams"), sizes


def _union(spans: Column) -> Column:
    """Sorted spans of words with overlapping and touching ones merged."""
    pair = lambda a, b: F.struct(a.alias("start"), b.alias("stop"))
    none = F.array().cast(_SPANS)
    return F.aggregate(spans, F.struct(none.alias("done"), F.lit(0).alias("start"), F.lit(0).alias("stop")), lambda s, x: F.when(
        x.start <= s.stop, F.struct(s.done.alias("done"), F.when(s.stop == 0, x.start).otherwise(s.start).alias("start"), F.greatest(s.stop, x.stop).alias("stop"))
    ).otherwise(F.struct(F.when(s.stop > 0, F.concat(s.done, F.array(pair(s.start, s.stop)))).otherwise(s.done).alias("done"), x.start.alias("start"), x.stop.alias("stop"))),
        lambda s: F.when(s.stop > 0, F.concat(s.done, F.array(pair(s.start, s.stop)))).otherwise(none))


def find_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text", max_broadcast: int = 1_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (spans of words inside benchmark windows, merged)
    and ``item_ids`` (sorted texts of the ids of the items whose windows occur).

    These columns are replaced if present, and ``_text``, ``_salt`` and ``_row`` are dropped. Null and blank texts have no words and no hits, and
    an empty benchmark gives no hits. The n-grams are broadcast up to ``max_broadcast`` of them;
    more are joined by shuffling, with the same result.
    """
    grams, sizes = benchmark_grams(benchmark, n)
    docs = docs.drop(*ADDED, "_text", "_salt", "_row")
    digest = F.md5(F.coalesce(F.col(text), F.lit("")))
    # Windows carry the words around them, so a long text is cut into parts that overlap by a window.
    parts = bind(_words(text), lambda words: F.when(F.size(words) > 0, F.transform(
        F.sequence(F.lit(0), F.size(words) - 1, F.lit(PART)),
        lambda i: F.transform(F.sequence(i, F.least(i + PART + n - 2, F.size(words) - 1)), lambda j: F.get(words, j)))))
    words = docs.select(digest.alias("_text"), F.posexplode(parts).alias("part", "words"))
    # One list holds the windows of all sizes; ``skip`` is where those of a size begin.
    windows = words.select("_text", "part", "words", F.posexplode(bind(_hashes(F.col("words")), lambda h: F.concat(
        F.array().cast("array<bigint>"), *[_window_hashes(h, size) for size in sizes]))).alias("at", "hash"))
    skip, past = F.lit(0), F.lit(0)
    for size in sizes:
        skip = F.when(F.col("size") == size, past).otherwise(skip)
        past = past + F.greatest(F.size("words") - size + 1, F.lit(0))
    table = F.broadcast(grams) if grams.count() <= max_broadcast else grams
    start = F.col("at") - skip
    hits = windows.join(table, "hash").where((start >= 0) & (_gram(F.col("words"), start, F.col("size")) == F.col("gram")))
    start = start + F.col("part") * PART
    hits = hits.select("_text", F.struct(start.alias("start"), (start + F.col("size")).alias("stop")).alias("span"), "items")
    found = hits.groupBy("_text").agg(F.array_sort(F.collect_set("span")).alias("spans"), F.collect_set("items").alias("items"))
    found = found.select("_text", _union(F.col("spans")).alias("hit_spans"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"))
    # A text may have very many copies: they are dealt over several tasks, each with what was found in the text.
    found = found.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    # Words are counted before the join, so a caller that drops the text moves none of it.
    count = F.size(_words(text)).cast("bigint")
    row = F.monotonically_increasing_id()
    counted = docs.withColumns({"n_words": count, "_row": row}).withColumns({
        # Texts without words match nothing, so each gets a key of its own.
        "_text": F.when(F.col("n_words") > 0, digest).otherwise(F.col("_row").cast("string")), "_salt": F.pmod("_row", F.lit(SALTS)).cast("int")})
    return counted.join(found, ["_text", "_salt"], "left").withColumns({
        "hit_spans": F.coalesce("hit_spans", F.array().cast(_SPANS)),
        "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
    }).select(*docs.columns, *ADDED)


def n_hit() -> Column:
    """Number of words inside ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0), lambda n, x: n + x.stop - x.start).cast("bigint")


def remove_passages(found: DataFrame, text: str = "text", max_share: float = 0.5) -> DataFrame:
    """Documents without their benchmark passages, as ``find_passages`` marked them.

    The words of a hit and what separates them go; the rest of the text stays as it is. A
    document with more than ``max_share`` of its words hit is removed whole. Documents without
    hits are unchanged, those with null text too.
    """
    left = found.where((F.size("hit_spans") == 0) | (n_hit() <= max_share * F.col("n_words")))
    # Each word with the separator before it; hit words go with it, all but the first of a span keep none.
    inside = lambda i: F.exists("hit_spans", lambda s: (s.start <= i) & (i < s.stop))
    tokens = F.regexp_extract_all(text, F.lit(f"({NO_WORD})?{WORD}"), F.lit(0))
    tail = F.regexp_extract(text, f"({NO_WORD})?$", 0)
    cleaned = F.concat(F.array_join(F.filter(tokens, lambda w, i: ~inside(i)), ""), tail)
    return left.withColumn(text, F.when(F.size("hit_spans") > 0, cleaned).otherwise(F.col(text))).drop(*ADDED)
