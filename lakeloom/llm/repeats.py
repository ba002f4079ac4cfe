"""Long passages that repeat across documents, found by recompression and removed.

The words of a text are renamed in rounds: first every run of one word gets a name, then pairs
of neighbouring names. A name is a hash of what it stands for and decides by itself on which side
of a pair it may stand, so equal passages get equal names everywhere inside, whatever
surrounds them, and no round needs to ask other documents.

For each symbol the words are known that settled its name. A window of text is looked up by the
longest symbol settled within it, its anchor. Equal windows have equal anchors, and a run of
windows shares one. Documents are then compared in three steps, from few rows to many:

1. Runs of windows with the same anchor and the same words: all but the first document repeat.
2. Anchors with different words around them: single windows of the first documents are compared.
3. All other anchors occur once, and nothing below them is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import materialize, pieces, utf8
from lakeloom.llm.word_hashes import hash_slices, word_spans
from lakeloom.session import ship_package

ROUNDS = 5
#: A pair of more words than this is left apart.
LONGEST = 20
#: Windows that are worked on at once.
PART = 1 << 17
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """64-bit hash of pairs of 64-bit values; the order counts."""
    h = (a ^ (a >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + np.asarray(b).astype(np.uint64) * _ODD
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive words, from hashes of doubled lengths."""
    total, done, block, length = np.zeros(len(words) + 1, np.uint64), 0, words, 1
    total = total[:len(words)]
    while size >> (length.bit_length() - 1):
        if size & length:  # append a block of this length to what is there
            n = len(words) - done - length + 1
            if n <= 0:
                return words[:0]
            total = total[:n] * np.uint64(pow(int(_ODD), length, 1 << 64)) + block[done:done + n]
            done += length
        block = block[:-length] * np.uint64(pow(int(_ODD), length, 1 << 64)) + block[length:] if len(block) > length else block[:0]
        length *= 2
    return mix(total, size)


def parse(words: np.ndarray, texts: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """(name, start, stop, low, high) of the symbols over ``words``.

    ``texts`` tells which text a word belongs to. The words [low, high) settle the name of the
    symbol at [start, stop). At the edge of a text they reach beyond it, since other words could
    stand there.
    """
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (texts[1:] != texts[:-1])
    start = np.flatnonzero(new)
    stop = np.append(start[1:], len(words))
    text, runs = texts[start], stop - start
    name = np.where(runs > 1, mix(words[start], runs), words[start])
    low, high = start - 1, stop + 1
    for k in range(rounds):
        right = mix(name, k) >> np.uint64(63) > 0  # the side of a pair on which the name may stand
        beside, length = text[1:] == text[:-1], stop - start
        pair = beside & ~right[:-1] & right[1:] & (length[:-1] + length[1:] <= LONGEST)
        first, second = np.append(pair, False), np.append(False, pair)
        # A symbol left alone is settled by the neighbour it could have joined.
        alone, able = ~first & ~second, length < LONGEST
        lows, highs = low.copy(), high.copy()
        i = np.flatnonzero(alone & able & right)
        inner = i[i > 0]
        inner = inner[beside[inner - 1]]
        edge = np.setdiff1d(i, inner, assume_unique=True)
        lows[inner], highs[inner] = np.minimum(low[inner], low[inner - 1]), np.maximum(high[inner], high[inner - 1])
        lows[edge] = np.minimum(low[edge], start[edge] - 1)
        i = np.flatnonzero(alone & able & ~right)
        inner = i[i < len(name) - 1]
        inner = inner[beside[inner]]
        edge = np.setdiff1d(i, inner, assume_unique=True)
        lows[inner], highs[inner] = np.minimum(low[inner], low[inner + 1]), np.maximum(high[inner], high[inner + 1])
        highs[edge] = np.maximum(high[edge], stop[edge] + 1)
        i = np.flatnonzero(first)
        name = name.copy()
        name[i] = mix(name[i], name[i + 1])
        stop[i] = stop[i + 1]
        lows[i], highs[i] = np.minimum(low[i], low[i + 1]), np.maximum(high[i], high[i + 1])
        kept = ~second
        name, start, stop, low, high, text = name[kept], start[kept], stop[kept], lows[kept], highs[kept], text[kept]
    return name, start, stop, low, high


def anchors(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(start, count, name, context) for each run of windows of ``size`` words with one anchor.

    ``context`` stands for all words of the run. A window without any settled symbol is its own anchor.
    """
    windows = window_hashes(words, size)
    at = np.flatnonzero(texts[:len(windows)] == texts[size - 1:]) if len(windows) else np.zeros(0, np.int64)
    if not len(at):
        return at, at, windows, windows
    name, start, stop, low, high = parse(words, texts)
    usable = np.flatnonzero(high - low <= size)
    name, start, low, high, length = name[usable], start[usable], low[usable], high[usable], (stop - start)[usable]
    rank = (length.astype(np.uint64) << np.uint64(56)) | (mix(name, 99) >> np.uint64(8))
    best, chosen = np.zeros(len(at), np.uint64), np.full(len(at), -1)
    near, open_ = np.searchsorted(start, at), np.arange(len(at))
    while True:
        open_ = open_[near[open_] < len(start)]
        open_ = open_[start[near[open_]] < at[open_] + size]
        if not len(open_):
            break
        s, i = near[open_], at[open_]
        better = (low[s] >= i) & (high[s] <= i + size) & (rank[s] > best[open_])
        best[open_[better]], chosen[open_[better]] = rank[s[better]], s[better]
        near[open_] += 1
    own = windows[at]
    new = np.ones(len(at), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1) | ((chosen[1:] < 0) & (own[1:] != own[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    count, symbol = last - first + 1, chosen[first]
    alone = symbol < 0
    names = np.where(alone, own[first], mix(name[symbol], length[symbol]) if len(name) else own[first])
    context = np.where(alone, own[first], mix(mix(own[first], own[last]), count))
    return at[first], count, names, context


def _texts(batch: pa.RecordBatch, column: int):
    """(first row, hashes of words, row of each word, first word of each row) for runs of rows of a batch."""
    data, offsets = utf8(batch.column(column))
    for a, b in pieces(offsets):
        part = data[offsets[a]:offsets[b]]
        starts, ends, bounds = word_spans(part, offsets[a:b + 1] - offsets[a])
        yield a, hash_slices(part, (starts, ends))[0], np.repeat(np.arange(b - a), np.diff(bounds)), bounds


def anchor_table(docs: DataFrame, size: int = 50) -> DataFrame:
    """(key, digest, start, count, name, context): the runs of windows of each text, see ``anchors``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, texts, bounds in _texts(batch, 2):
                for p in range(0, len(words), PART):
                    # What a window's anchor is depends on its own words alone, so texts can be cut anywhere.
                    part = slice(p, p + PART + size - 1)
                    start, count, name, context = anchors(words[part], texts[part], size)
                    row = texts[p + start]
                    place = pa.array(first + row)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(place), batch.column(1).take(place), pa.array((p + start - bounds[row]).astype(np.int32)),
                         pa.array(count.astype(np.int32)), pa.array(name.view(np.int64)), pa.array(context.view(np.int64))],
                        ["key", "digest", "start", "count", "name", "context"])

    return docs.select("key", "digest", "text").mapInArrow(run, "key bigint, digest bigint, start int, count int, name bigint, context bigint")


def _single_windows(docs: DataFrame, size: int) -> DataFrame:
    """(key, digest, start, window): hash of each window in ``runs`` (start, count) of a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(3)
            counts = runs.value_lengths().to_numpy(zero_copy_only=False)
            begins, lengths = (runs.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            edges = np.append(0, np.cumsum(counts))
            for first, words, texts, bounds in _texts(batch, 2):
                found = window_hashes(words, size)
                part = slice(edges[first], edges[first + len(bounds) - 1])
                row = np.repeat(np.arange(len(bounds) - 1), counts[first:first + len(bounds) - 1])
                total = lengths[part]
                start = np.repeat(begins[part] - np.cumsum(total) + total, total) + np.arange(total.sum())
                row = np.repeat(row, total)
                place = pa.array(first + row)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(place), batch.column(1).take(place), pa.array(start.astype(np.int32)),
                                                  pa.array(found[bounds[row] + start].view(np.int64))], ["key", "digest", "start", "window"])

    return docs.select("key", "digest", "text", "runs").mapInArrow(run, "key bigint, digest bigint, start int, window bigint")


def repeated_spans(docs: DataFrame, size: int = 50) -> DataFrame:
    """(key, digest, start, stop): spans of words covered by windows that also start in a text with a smaller key.

    ``docs`` has key, digest (of the text) and text. Spans of one document may overlap.
    """
    runs = materialize(anchor_table(docs, size), "anchors")
    contexts = runs.groupBy("name", "context").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    contexts = materialize(contexts, "contexts")
    varied = contexts.groupBy("name").count().where("count > 1").select("name", F.lit(True).alias("varied"))
    shared = contexts.join(varied, "name", "left").where("varied or first < last").select("name", "context", "first", F.coalesce("varied", F.lit(False)).alias("varied"))
    located = materialize(runs.join(shared, ["name", "context"]).where("key > first or varied"), "shared-runs")
    whole = located.where("key > first").select("key", "digest", "start", (F.col("start") + F.col("count") + size - 1).alias("stop"))
    unclear = located.where("key = first").groupBy("key", "digest").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    windows = materialize(_single_windows(docs.join(unclear, ["key", "digest"]), size), "windows")
    known = windows.groupBy("window").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    single = windows.join(known, "window").where("key > first").select("key", "digest", "start", (F.col("start") + size).alias("stop"))
    return whole.union(single)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """``docs`` without words in passages of ``size`` words that also stand in a document with a smaller key.

    Each window of ``size`` consecutive words is judged on the input. If the same words stand in
    a document with a smaller ``key`` (an integer), all words of the window go. ``text`` becomes the
    words that are left, joined by one space; ``n_words`` and ``n_removed`` count the words before
    and the removed ones, and replace columns of these names. Words are separated by ASCII white space.

    Null and blank texts become empty. Documents without a key are compared with none and keep their
    words. Rows of one key don't repeat each other.
    """
    ship_package(docs.sparkSession)
    given = docs.drop("n_words", "n_removed")
    body = F.coalesce(F.col(text), F.lit(""))
    source = given.select(F.col(key).cast("bigint").alias("key"), F.xxhash64(body).alias("digest"), body.alias("text"))
    spans = repeated_spans(source.where("key is not null"), size)
    spans = spans.groupBy("key", "digest").agg(F.array_distinct(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    spans = spans.select(F.struct("key", "digest").alias("_place"), F.col("spans").alias("_spans"))
    marked = given.withColumn("_place", F.struct(F.col(key).cast("bigint").alias("key"), F.xxhash64(body).alias("digest")))
    marked = marked.join(spans, "_place", "left").select(*given.columns, "_spans")
    names, column = given.columns, given.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, total, removed = [], [], []
            for value, spans in zip(batch.column(column), batch.column(len(batch.columns) - 1)):
                words = (value.as_py() or "").encode().split()
                total.append(len(words))
                if spans.is_valid:
                    cover = np.zeros(len(words) + 1, np.int64)
                    for name, step in (("start", 1), ("stop", -1)):
                        np.add.at(cover, spans.values.field(name).to_numpy(zero_copy_only=False), step)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(cover)[:-1] == 0)]
                left.append(b" ".join(words).decode())
                removed.append(total[-1] - len(words))
            columns = list(batch.columns[:-1])
            columns[column] = pa.array(left, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_words", "n_removed"])

    return marked.mapInArrow(run, given.select("*", F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed")).schema)
