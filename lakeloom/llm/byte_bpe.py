"""Byte-level BPE encoding and decoding without regular expressions.

Token candidates ("words") are located with array operations. Every code point gets a class
that already knows what follows it. Each class is a transition function over a few scanner
states; composing functions is associative, so a long text is cut into lanes that are composed
side by side, and the lanes are then chained. A word starts wherever the scanner leaves the
previous word. The resulting byte slices are merged pair by pair, with a cache of known words.

The words are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakeloom.llm.storage import pieces, utf8
from lakeloom.session import ship_package

# Classes of code points. SHORT and LONG are apostrophes before s, t, m, d and before re, ve, ll.
# GAP is white space before more white space or the end; BLANK is a plain space and BREAK any
# other white space, both right before text.
LETTER, NUMBER, OTHER, SHORT, LONG, GAP, BLANK, BREAK = range(8)
# Scanner states: what the last code point belongs to. CLOSED: the next one starts a word.
# ONE and TWO: so many letters of a contraction are still to come.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_GAP, AFTER_BLANK, ONE, TWO = range(8)
#: Cached words per Python worker; the cache is emptied when full.
CACHED_WORDS = 1 << 20
#: Words of so many bytes are merged with a heap.
LONG_WORD = 256


def _scanner() -> tuple[np.ndarray, np.ndarray]:
    """next[class, state], and starts[class, state]: whether the code point starts a word.

    Classes from 8 on are those of a text's first code point: they ignore the state.
    """
    after = np.zeros((16, 8), np.uint8)
    after[LETTER], after[NUMBER], after[OTHER] = IN_LETTERS, IN_NUMBERS, IN_OTHERS
    after[SHORT], after[LONG] = ONE, TWO
    after[GAP], after[BLANK], after[BREAK] = IN_GAP, AFTER_BLANK, CLOSED
    starts = np.ones((16, 8), bool)
    for kind, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (GAP, IN_GAP)):
        starts[kind, state] = False
    starts[[LETTER, NUMBER, OTHER, SHORT, LONG], AFTER_BLANK] = False
    for kind in (SHORT, LONG):  # within a run of symbols an apostrophe is one of them
        after[kind, [IN_OTHERS, AFTER_BLANK]] = IN_OTHERS
        starts[kind, IN_OTHERS] = False
    after[LETTER, TWO], after[LETTER, ONE] = ONE, CLOSED
    starts[LETTER, [ONE, TWO]] = False
    after[8:], starts[8:] = after[:8, :1], True
    return after, starts


AFTER, STARTS = _scanner()


@cache
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or GAP (any white space) of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    # Code points of the White_Space property.
    table[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = GAP
    return table


def classify(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Class of each code point of texts that start at ``firsts`` (ascending positions)."""
    base = code_point_classes()[points]
    classes, n = base.copy(), len(points)
    first = np.zeros(n + 3, bool)  # also true past the end
    first[firsts], first[n:] = True, True
    before_text = np.zeros(n, bool)
    before_text[:-1] = (base[1:] != GAP) & ~first[1:n]
    last_gap = (base == GAP) & before_text
    classes[last_gap] = np.where(points[last_gap] == 32, BLANK, BREAK)
    quotes = np.flatnonzero(points == ord("'"))
    quotes = quotes[~first[quotes + 1]]
    one = points[quotes + 1]
    classes[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    more = ~first[quotes + 2]
    quotes, one = quotes[more], one[more]
    two = points[quotes + 2]
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    classes[quotes[np.logical_or.reduce(pairs)]] = LONG
    classes[firsts] += 8
    return classes


def word_starts(classes: np.ndarray, lane: int = 256) -> np.ndarray:
    """Positions at which words start, by a scan over transition functions."""
    n = len(classes)
    lanes = -(-n // lane)
    table = np.zeros(lanes * lane, np.uint8)
    table[:n] = classes
    table = np.ascontiguousarray(table.reshape(lanes, lane).T)
    flat = AFTER.ravel()
    # Compose the functions of each lane for every state it may begin in.
    composed = np.tile(np.arange(8, dtype=np.uint8), (lanes, 1))
    for column in table:
        composed = flat[(column.astype(np.int16) * 8)[:, None] + composed]
    # Chain the lanes, then replay each from its known first state.
    state, firsts = CLOSED, np.empty(lanes, np.uint8)
    for k, row in enumerate(composed.tolist()):
        firsts[k] = state
        state = row[state]
    states, state = np.empty((lane, lanes), np.uint8), firsts
    for k, column in enumerate(table):
        states[k] = state
        state = flat[column.astype(np.int16) * 8 + state]
    return np.flatnonzero(STARTS[table, states].T.ravel()[:n])


class Coder:
    """Ranks of a vocabulary, the cache of merged words and the table for decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.cache = ranks, {}
        words = [b""] * (max(ranks.values(), default=-1) + 1)
        for word, rank in ranks.items():
            words[rank] = word
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(words), np.uint8)

    def merge(self, word: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, the leftmost first, until none is left."""
        if (known := self.ranks.get(word)) is not None:
            return [known]
        return self._merge_short(word) if len(word) < LONG_WORD else self._merge_long(word)

    def _merge_short(self, word: bytes) -> list[int]:
        rank, none, n = self.ranks.get, len(self.lengths), len(word)
        bounds = list(range(n + 1))
        pairs = [rank(word[i:i + 2], none) for i in range(n - 1)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            del bounds[i + 1], pairs[i]
            if i:
                pairs[i - 1] = rank(word[bounds[i - 1]:bounds[i + 1]], none)
            if i < len(pairs):
                pairs[i] = rank(word[bounds[i]:bounds[i + 2]], none)
        return [self.ranks[word[a:b]] for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges with a heap of pairs, for words of any length."""
        ranks, n = self.ranks, len(word)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, i, end = heapq.heappop(pairs)
            middle = ends[i]
            if middle in (0, n) or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                if (r := ranks.get(word[i:ends[end]])) is not None:
                    heapq.heappush(pairs, (r, i, ends[end]))
            if (j := before[i]) >= 0 and (r := ranks.get(word[j:end])) is not None:
                heapq.heappush(pairs, (r, j, end))
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i:ends[i]]])
            i = ends[i]
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts one after another, and where the ids of each text begin."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        heads = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each code point
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        texts = np.unique(offsets[:-1][np.diff(offsets) > 0])
        starts = heads[word_starts(classify(points, np.searchsorted(heads, texts)))]
        known, merged, bounds = self.cache, [], starts.tolist()
        for a, b in zip(bounds, [*bounds[1:], len(raw)]):
            word = raw[a:b]
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = known[word] = self.merge(word)
            merged.append(ids)
        counts = np.zeros(len(merged) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, merged), np.int64, len(merged)), out=counts[1:])
        ids = np.fromiter(chain.from_iterable(merged), np.int32, counts[-1])
        return ids, counts[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """Bytes of ``ids`` put at their retained places."""
        lengths = self.lengths[ids]
        return self.bytes[np.repeat(self.begins[ids] - places, lengths) + np.arange(size)]


_CODERS: dict[str, Coder] = {}


def _coder(vocabulary) -> Coder:
    """The worker's coder of a broadcast vocabulary; it outlives the task."""
    name, ranks = vocabulary.value
    if name not in _CODERS:
        _CODERS.clear()
        _CODERS[name] = Coder(ranks)
    return _CODERS[name]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of lines ``<base64> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}


def _broadcast(df: DataFrame, ranks: dict[bytes, int]):
    """A vocabulary has a fixed size, a few MB at most."""
    ship_package(df.sparkSession)
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    return df.sparkSession.sparkContext.broadcast((name, ranks))


Batches = Iterator[pa.RecordBatch]


def _encoder(vocabulary, text: str, ids: str, places: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        coder = _coder(vocabulary)
        for batch in batches:
            data, offsets = utf8(batch.column(batch.schema.names.index(text)))
            for a, b in pieces(offsets):
                found, bounds = coder.encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                lengths = coder.lengths[found]
                at = np.cumsum(lengths) - lengths
                at -= np.repeat(offsets[a:b] - offsets[a], np.diff(bounds))
                bounds = pa.array(bounds.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, b - a).columns, pa.ListArray.from_arrays(bounds, pa.array(found)),
                     pa.ListArray.from_arrays(bounds, pa.array(at.astype(np.int32)))], [*batch.schema.names, ids, places])
    return run


def _decoder(vocabulary, ids: str, places: str, output: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        coder = _coder(vocabulary)
        for batch in batches:
            texts = []
            for found, at in zip(*(batch.column(batch.schema.names.index(c)) for c in (ids, places))):
                if not found.is_valid or not len(found):
                    texts.append(b"")
                    continue
                found, at = found.values.to_numpy(), at.values.to_numpy().astype(np.int64)
                texts.append(coder.decode(found, at, int(at[-1] + coder.lengths[found[-1]])).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, output])
    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids",
           places: str = "token_places") -> DataFrame:
    """``docs`` with two more columns (replaced if present): the token ids of the whole text,
    and the byte position of each token in it. Null and empty texts give empty lists."""
    kept = docs.drop(ids, places)
    more = [T.StructField(c, T.ArrayType(T.IntegerType())) for c in (ids, places)]
    return kept.mapInArrow(_encoder(_broadcast(docs, ranks), text, ids, places), T.StructType([*kept.schema.fields, *more]))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", places: str = "token_places",
           output: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for (binary; null ids give no bytes)."""
    kept = encoded.drop(output)
    return kept.mapInArrow(_decoder(_broadcast(encoded, ranks), ids, places, output),
                           T.StructType([*kept.schema.fields, T.StructField(output, T.BinaryType())]))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256): a checksum of both directions per document.

    Texts are encoded and decoded in the same pass, so neither ids nor decoded texts leave the
    worker. The digests are those of the comma-separated ids and of the decoded bytes.
    """
    vocabulary = _broadcast(docs, ranks)
    encoder, decoder = _encoder(vocabulary, text, "ids", "places"), _decoder(vocabulary, "ids", "places", "decoded")

    def run(batches: Batches) -> Batches:
        names = [str(i).encode() for i in range(len(_coder(vocabulary).lengths))]
        for batch in decoder(encoder(batches)):
            lists = [x.values.to_numpy().tolist() for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, lists), pa.int64()),
                pa.array(hashlib.sha256(b",".join([names[i] for i in x])).hexdigest() for x in lists),
                pa.array(hashlib.sha256(x.as_py()).hexdigest() for x in batch.column(4))], [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kept = docs.select(key, text)
    strings = [T.StructField(c, T.StringType()) for c in ("ids_sha256", "decoded_sha256")]
    return kept.mapInArrow(run, T.StructType([kept.schema.fields[0], T.StructField("n_tokens", T.LongType()), *strings]))
