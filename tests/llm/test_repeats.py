"""Removal of repeated passages against a dictionary of all windows."""

import hashlib
import random

import numpy as np

from lakeloom.llm import queries, repeats


def plain_removal(docs, size=50):
    """Kept words of each document, from the set of keys at which every window starts."""
    holders, words = {}, [(key, (text or "").encode().split()) for key, text in docs]
    for key, own in words:
        for i in range(len(own) - size + 1):
            window = tuple(own[i:i + size])
            if key is not None:
                holders[window] = min(holders.get(window, key), key)
    kept = []
    for key, own in words:
        gone = set()
        for i in range(len(own) - size + 1):
            if key is not None and holders[tuple(own[i:i + size])] < key:
                gone |= set(range(i, i + size))
        kept.append((key, len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    return sorted(kept, key=str)


def made_up_documents(rng, size):
    """Documents that share passages, copies with edits, runs of one word, and short periods."""
    word = lambda: f"w{rng.randrange(300)}"
    passages = [[word() for _ in range(rng.randrange(size - 1, 3 * size))] for _ in range(8)]
    passages += [["same"] * (2 * size), ["a", "b"] * size, ["a", "b", "b"] * size, ["x"] * (size - 1)]
    docs = []
    for _ in range(150):
        text = []
        for _ in range(rng.randrange(4)):
            text += [word() for _ in range(rng.randrange(30))]
            passage = rng.choice(passages)
            start = rng.randrange(3) * rng.randrange(20)
            text += [w if rng.random() > 0.005 else word() for w in passage[start:]]
        docs.append(text)
    docs += [docs[i] for i in range(0, 60, 3)]
    rng.shuffle(docs)
    return [" ".join(d) for d in docs]


def test_removal_equals_brute_force(spark, odd_docs):
    rng = random.Random(1)
    for size in (50, 12):
        rows = [(100 + i, text) for i, text in enumerate(made_up_documents(rng, size))] + [(None, "same " * 120), (90, "w1\xa0w2 \t\n w3")]
        docs = odd_docs.select("doc_id", "text", "n_words").union(
            spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string")).repartition(3)
        got = repeats.remove_repeats(docs, size=size)
        assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
        expected = plain_removal([(r.doc_id, r.text) for r in docs.collect()], size)
        assert sum(r[2] > 0 for r in expected) > 50
        assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()), key=str) == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_anchor_of_a_window_does_not_depend_on_what_is_around_it():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 2**63, 80).astype(np.uint64)
    passage[30:33] = passage[29]
    found = []
    for before, after in ((0, 0), (1, 40), (33, 7), (200, 200)):
        words = np.concatenate([rng.integers(0, 2**63, before).astype(np.uint64), passage, rng.integers(0, 2**63, after).astype(np.uint64)])
        start, count, name, _ = repeats.anchors(words, np.zeros(len(words), np.int64), 50)
        assert count.sum() == len(words) - 49
        found.append([int(np.repeat(name, count)[before + i]) for i in range(31)])
        # Cutting a text changes nothing either.
        start, count, name, _ = repeats.anchors(words[before:before + 60], np.zeros(60, np.int64), 50)
        assert [int(x) for x in np.repeat(name, count)] == found[0][:11]
    assert found.count(found[0]) == 4


def test_digests_of_the_tables(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    expected = {key: (n, gone, hashlib.sha256(left.encode()).hexdigest()) for key, n, gone, left in plain_removal(docs)}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.run_repeated_passages(spark, sf001).collect()} == expected
