"""SimHash near-duplicate classes through a segment-count embedding.

A fingerprint is mapped to the number of one bits in each of its segments. The Manhattan
distance of two such vectors never exceeds the Hamming distance of the fingerprints, so a
search for close vectors finds every close pair of fingerprints.

The search is a grid join: the segments are dealt into ``distance + 3`` bands. Fingerprints
that differ in at most ``distance`` bits agree on all counts of at least three bands, so each
fingerprint enters one grid cell per choice of three bands and close pairs share a cell.
Within a cell the Manhattan bound is checked first, then the exact bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.components import connected
from lakeloom.llm.storage import materialize, utf8
from lakeloom.session import ship_package

BITS = 64
#: Bits of a segment; two bits hold a count of 0, 1 or 2.
SEGMENT = 2
#: A larger grid cell is compared in pairs of blocks of about this many fingerprints.
BLOCK = 2048


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the word shingles of a UTF-8 text, as a signed 64-bit integer.

    A-Z is lower-cased and words are separated by ASCII white space. A bit is set if it is
    set in more than half of the shingle hashes, repeats included. A text of fewer words is
    one shingle; a text without words gives 0.
    """
    text = b" ".join(text.lower().split())
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(text)][shingle - 1:] or [len(text)]
    hashes = np.array([xxhash.xxh64_intdigest(text[a:b], seed) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 15):
        part = hashes[k:k + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, output: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` added (or replaced). A null text gives 0."""
    ship_package(docs.sparkSession)
    kept = docs.drop(output)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(batch.schema.names.index(text)))
            data = data.tobytes()
            marks = [fingerprint(data[a:b], shingle) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.int64())], [*batch.schema.names, output])

    return kept.mapInArrow(add, kept.select("*", F.lit(0).cast("bigint").alias(output)).schema)


def segment_counts(marks: np.ndarray) -> np.ndarray:
    """One row per fingerprint with the number of one bits of each segment."""
    bits = np.unpackbits(marks.view(np.uint8).reshape(-1, 8), axis=1)
    return bits.reshape(len(marks), BITS // SEGMENT, SEGMENT).sum(axis=2, dtype=np.int8)


def bit_distance(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """Differing bits; unsigned, since numpy counts the bits of a negative number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _close(one: int, counts: np.ndarray, marks: np.ndarray, embedded: np.ndarray, distance: int) -> np.ndarray:
    """Which of ``marks`` are within ``distance`` bits: the Manhattan bound, then the bits."""
    near = np.abs(embedded - counts).sum(axis=1) <= distance
    near[near] = bit_distance(marks[near], one) <= distance
    return near


def cell_links(marks: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one cell that a chain of close pairs connects.

    A group of g fingerprints gives g - 1 links to its first member, not all its pairs.
    """
    links, embedded = [], segment_counts(marks)
    while len(marks) > 1:
        first, frontier = marks[0], [(marks[0], embedded[0])]
        marks, embedded = marks[1:], embedded[1:]
        while frontier and len(marks):
            near = _close(*frontier.pop(), marks, embedded, distance)
            if near.any():
                found = marks[near]
                links += [(int(first), int(x)) for x in found]
                frontier += list(zip(found, embedded[near]))
                marks, embedded = marks[~near], embedded[~near]
    return links


def fingerprint_links(marks: DataFrame, distance: int = 4) -> DataFrame:
    """(a, b): links between distinct values of column ``fingerprint`` that connect the same
    classes as all pairs within ``distance`` bits do."""
    bands = distance + 3
    edges = [round(i * BITS / SEGMENT / bands) * SEGMENT for i in range(bands + 1)]
    masks = [sum(1 << k for k in range(a, b)) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m
              for m in (sum(masks[i] for i in chosen) for chosen in combinations(range(bands), 3))]
    # Each two-bit field gets the count of its bits: both set gives 10, one set gives 01.
    low = F.lit(int("01" * (BITS // 2), 2))
    x, half = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1)
    counts = F.shiftleft(x.bitwiseAND(half).bitwiseAND(low), 1).bitwiseOR(x.bitwiseXOR(half).bitwiseAND(low)).alias("counts")
    cells = marks.select("fingerprint", counts).select(
        "fingerprint", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in signed])).alias("grid", "cell"))

    crowded = cells.groupBy("grid", "cell").count().where(F.col("count") > BLOCK)
    crowded = materialize(crowded.select("grid", "cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "cells")
    placed = cells.join(crowded, ["grid", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    placed = placed.select("grid", "cell", "fingerprint", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    groups = placed.groupBy("grid", "cell", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")).agg(
        F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            members = batch.column(0)
            values, offsets = members.values.to_numpy(), members.offsets.to_numpy()
            sizes = np.diff(offsets)
            pairs = offsets[:-1][sizes == 2]
            a, b = values[pairs], values[pairs + 1]
            near = np.abs(segment_counts(a) - segment_counts(b)).sum(axis=1) <= distance
            near &= bit_distance(a, b) <= distance
            for k in np.flatnonzero(sizes > 2):
                found += cell_links(values[offsets[k]:offsets[k + 1]], distance)
            more = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([a[near], more[:, 0]])), pa.array(np.concatenate([b[near], more[:, 1]]))], ["a", "b"])

    return groups.select("members").mapInArrow(links, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest key that a chain of fingerprints, each within
    ``distance`` bits of the next, reaches; a document without such links has its own key.
    Equal texts share one fingerprint and are searched once. Documents with null, empty or
    blank text have fingerprint 0 and are linked like any other. Repeated keys give one row
    each. A null key never becomes a component while a document with a key is in reach.
    """
    marks = fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle=shingle)
    marks = materialize(marks.select("key", "fingerprint"), "fingerprints")
    first = marks.groupBy("fingerprint").agg(F.min("key").alias("first"))
    classes = connected(fingerprint_links(first, distance)).withColumnRenamed("node", "fingerprint")
    joined = first.join(classes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    joined = materialize(joined, "classes")
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    # Only classes of several fingerprints can have a smaller key than the fingerprint's own.
    named = joined.join(least, "component").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
