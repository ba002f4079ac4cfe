"""Ranked lexical search: the best documents of a large corpus for each of many queries.

Documents are searched in shards that Spark deals out, with statistics of the whole corpus. In a
shard each query works term at a time, rarest first. Documents get an accumulator when a term
is found in them. Once the terms that are left cannot lift a new document to the score of the
k-th best one, no more accumulators are made; the survivors are still scored exactly. The best
documents of all shards are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.storage import materialize, pieces, utf8
from lakeloom.llm.word_hashes import hash_slices, token_spans
from lakeloom.session import ship_package

#: Share of a document's length in its score, in hundredths.
LENGTH_SHARE = 90
_CAPITALS = np.arange(256, dtype=np.uint8)
_CAPITALS[65:91] += 32


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each term (A-Z in lower case) and the first term of each text.

    Terms are runs of ASCII letters, digits and code points above 127. They are told apart by
    64-bit hashes.
    """
    starts, ends, bounds = token_spans(data, offsets, symbols=False)
    return hash_slices(_CAPITALS[data], (starts, ends))[0], bounds


def query_terms(queries: DataFrame, text: str = "text") -> list[tuple[int, np.ndarray]]:
    """(number, hashes of the distinct terms) of each query of one block."""
    found = []
    for number, value in queries.select("number", text).toLocalIterator():
        data = np.frombuffer((value or "").encode(), np.uint8)
        found.append((number, np.unique(term_hashes(data, np.array([0, len(data)]))[0])))
    return found


def postings(docs: DataFrame, vocabulary: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_terms, terms, counts) of every document with terms: its length, and the places in the
    sorted ``vocabulary`` of the terms it holds with their occurrences."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in pieces(offsets):
                hashes, bounds = term_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                place = np.searchsorted(known, hashes)
                place[place == len(known)] = 0
                hits = np.flatnonzero(known[place] == hashes) if len(known) else np.zeros(0, np.int64)
                owner = np.searchsorted(bounds, hits, "right") - 1
                codes, counts = np.unique(owner * max(1, len(known)) + place[hits], return_counts=True)
                edges = np.searchsorted(codes, np.arange(b - a + 1) * max(1, len(known))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(edges), pa.array(v, t))
                         for v, t in ((codes % max(1, len(known)), pa.int32()), (counts, pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(np.diff(bounds)), *lists], ["key", "n_terms", "terms", "counts"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), text)
    return rows.mapInArrow(run, "key bigint, n_terms bigint, terms array<int>, counts array<bigint>").where("n_terms > 0")


@dataclass
class Index:
    """Term weights of the whole corpus, and the terms of each query from the heaviest on."""

    n_docs: int
    n_terms: int
    weights: np.ndarray
    queries: list[tuple[int, np.ndarray]]
    k: int

    def impacts(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What an occurrence list adds to the score of its document, in whole numbers."""
        size = 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths * self.n_docs) // self.n_terms
        return self.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * size))


def best(keys: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by the smaller key."""
    if len(scores) > k:  # keep all that tie with the k-th before sorting
        enough = scores >= np.partition(scores, -k)[-k]
        keys, scores = keys[enough], scores[enough]
    order = np.lexsort((keys, -scores))[:k]
    return keys[order], scores[order]


def search_shard(terms: np.ndarray, lists: dict[int, tuple[np.ndarray, np.ndarray, int]], n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of a shard that can be among the k best; a superset of these.

    ``lists`` has the documents of each term, what the term adds to them, and the most that it
    adds. ``terms`` come rarest first. ``floor`` is a score that k documents elsewhere reach.
    """
    held = [lists[t] for t in terms.tolist() if t in lists]
    left = np.cumsum([0, *(most for _, _, most in reversed(held))])[::-1]  # the most that terms from here on add
    scores, done = np.zeros(n_docs, np.int64), 0
    for docs, adds, _ in held:
        if left[done] < floor:
            break
        scores[docs] += adds
        done += 1
        if left[done] > floor:  # else the next turn ends the growth anyway
            reached = scores[scores > 0]
            if len(reached) >= k:
                floor = max(floor, int(np.partition(reached, -k)[-k]))
    survivors = np.flatnonzero(scores)
    totals = scores[survivors]
    for j in range(done, len(held)):
        able = totals + left[j] >= floor
        survivors, totals = survivors[able], totals[able]
        if not len(survivors):
            break
        docs, adds, _ = held[j]
        at = np.minimum(np.searchsorted(docs, survivors), len(docs) - 1)
        totals = totals + np.where(docs[at] == survivors, adds[at], 0)
    return survivors, totals


def _search(index: Index, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    leaders = {number: none for number, _ in index.queries}
    for batch in batches:
        keys, lengths = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        terms, counts = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
        owner = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
        adds = index.impacts(terms, counts, lengths[owner])
        order = np.argsort(terms, kind="stable")
        terms, owner, adds = terms[order], owner[order], adds[order]
        found, first = np.unique(terms, return_index=True)
        edges = [*first.tolist(), len(terms)]
        lists = {t: (owner[a:b], adds[a:b], int(adds[a:b].max())) for t, a, b in zip(found.tolist(), edges, edges[1:])}
        for number, wanted in index.queries:
            old_keys, old_scores = leaders[number]
            floor = int(old_scores[-1]) if len(old_scores) == index.k else 1
            docs, scores = search_shard(wanted, lists, len(batch), index.k, floor)
            if len(docs):
                leaders[number] = best(np.concatenate([old_keys, keys[docs]]), np.concatenate([old_scores, scores]), index.k)
    for number, (keys, scores) in leaders.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number, np.int64)), pa.array(keys), pa.array(scores)], ["number", "key", "score"])


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text", block: int = 2000) -> DataFrame:
    """(``query_key``, rank, ``key``, score): the ``k`` best documents of every query, best first.

    A document's score sums, over the distinct terms of the query that it holds, a weight that
    falls with the number of documents that hold the term, times a share that grows with the
    occurrences and shrinks with the document's length. All is done in whole numbers. Only
    scores above 0 count, and equal scores go by the smaller key. ``key`` is an integer.

    Queries are worked off in blocks of about ``block``; each block passes over all documents.
    Rows of one query key are one query. Queries without terms, null ones too, have no result, as
    have empty tables; documents without a key are left out.
    """
    ship_package(docs.sparkSession)
    docs = docs.where(F.col(key).isNotNull())
    rows = queries.groupBy(F.col(query_key).alias("query")).agg(F.concat_ws(" ", F.collect_list(query_text)).alias("text"))
    rows = materialize(rows.select("query", "text", F.monotonically_increasing_id().alias("number")), "queries")
    blocks = max(1, -(-rows.count() // block))
    found = None
    for i in range(blocks):
        wanted = query_terms(rows.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == i))
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(terms for _, terms in wanted)]))
        index = materialize(postings(docs, vocabulary, key, text), "postings")
        n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = np.zeros(len(vocabulary), np.int64)
        for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        places = [(number, np.searchsorted(vocabulary, terms)) for number, terms in wanted]
        ranked = [(number, place[np.argsort(held[place], kind="stable")]) for number, place in places]
        shared = docs.sparkSession.sparkContext.broadcast(Index(n_docs, max(1, n_terms), weights, ranked, k))
        part = index.mapInArrow(lambda batches, shared=shared: _search(shared.value, batches), "number bigint, key bigint, score bigint")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "key")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(rows, "number").select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score")
