"""Ranked search against a plain scoring of every document."""

import math
import random
import re

import numpy as np

from lakeloom.llm import queries, search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=10):
    """Every document scored for every item by the rule itself."""
    terms = {key: terms_of(text) for key, text in docs if key is not None}
    terms = {key: found for key, found in terms.items() if found}
    n_docs, length, holding = len(terms), sum(map(len, terms.values())), {}
    for found in terms.values():
        for t in set(found):
            holding[t] = holding.get(t, 0) + 1
    result = {}
    for item, text in items:
        scores = {}
        for key, found in terms.items():
            m = 10 + 90 * len(found) * n_docs // length
            for t in set(terms_of(text)) & set(found):
                tf = found.count(t)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                scores[key] = scores.get(key, 0) + weight * (10**9 * tf // (1000 * tf + 8 * m))
        top = sorted((-s, key) for key, s in scores.items() if s > 0)[:k]
        result |= {(item, i + 1): (key, -s) for i, (s, key) in enumerate(top)}
    return result


def test_search_equals_plain_scoring(spark, odd_docs):
    rng = random.Random(1)
    text = lambda n: " ".join(f"W{min(rng.randrange(60), rng.randrange(60))}é" for _ in range(n))
    rows = [(100 + i, text(rng.randrange(1, 80))) for i in range(300)] + [(1000 + i, "tie w1é") for i in range(30)]
    docs = odd_docs.select("doc_id", "text").distinct().union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = [(i, text(rng.randrange(1, 25))) for i in range(20)] + [(50, "tie"), (51, None), (52, "..."), (53, "unseen"), (None, "tie w1é w2é"), (54, "same words HERE")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search([tuple(r) for r in docs.collect()], items)
    for block in (2000, 9):
        got = search.search(docs.repartition(3), benchmark, block=block)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in got.collect()} == expected
    assert search.search(docs.limit(0), benchmark).count() == search.search(docs, benchmark.limit(0)).count() == 0


def test_no_accumulators_once_the_rest_cannot_reach_the_best():
    # The rare term puts two documents ahead; the common one cannot lift any other to them.
    lists = {0: (np.array([3, 7]), np.array([90, 80]), 90), 1: (np.arange(10), np.full(10, 5), 5)}
    docs, scores = search.search_shard(np.array([0, 1]), lists, 10, k=2, floor=1)
    assert docs.tolist() == [3, 7] and scores.tolist() == [95, 85]
    # With an equal bound a document with a smaller key could still tie, so all stay.
    lists[1] = (np.arange(10), np.full(10, 80), 80)
    assert len(search.search_shard(np.array([0, 1]), lists, 10, k=2, floor=1)[0]) == 10


def test_search_of_the_tables(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet").select(c, "text") for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = {(r.item_id, r.rank): (r.doc_id, r.score) for r in queries.run_ranked_search(spark, sf001).collect()}
    assert got == plain_search([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
