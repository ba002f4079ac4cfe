"""Convolutional toxicity classifier with thresholds per language.

Words are embedded through hashes of the whole word and of its first bytes. Convolutions of
several widths run over the whole text; each filter is max-pooled within segments of the text,
and a text is described by its two strongest segments and the mean over all segments. The
network is trained in numpy on a bounded labelled sample; all other labelled texts set the
thresholds, and scoring is one pass over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import materialize, pieces, utf8
from lakeloom.llm.training import known_labels, labelled_texts, sampled_labels
from lakeloom.llm.word_hashes import hash_slices, lower, token_spans
from lakeloom.session import ship_package

WIDTHS = (1, 2, 3)
SEGMENT = 64
#: Words of a long text that are pooled at once; whole segments.
RUN = 1024 * SEGMENT
#: Thresholds lie on multiples of half a bin of the score's range.
BINS = 1000


def word_ids(data: np.ndarray, offsets: np.ndarray, buckets: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Two embedding rows per word (whole word, prefix) and the first word of each text."""
    data = lower(data)
    starts, ends, bounds = token_spans(data, offsets, symbols=False)
    whole, head = hash_slices(data, (starts, ends), (starts, np.minimum(ends, starts + prefix)))
    size = np.uint64(buckets)
    return np.stack([whole % size, head % size + size], axis=1).astype(np.int32), bounds


def _segments(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word when every text is padded to whole segments, and segments per text."""
    lengths = np.diff(bounds)
    counts = np.maximum(1, -(-lengths // SEGMENT))
    first = (np.cumsum(counts) - counts) * SEGMENT
    return np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], lengths), counts


@dataclass
class ConvolutionalModel:
    """Parameters of the network."""

    buckets: int = 1 << 16
    prefix: int = 6
    dims: int = 8
    filters: int = 12
    seed: int = 7

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.embedding = rng.normal(0, 0.05, (2 * self.buckets + 1, self.dims)).astype(np.float32)
        self.embedding[-1] = 0  # padding
        n = len(WIDTHS) * self.filters
        self.weights = {f"w{w}": rng.normal(0, 0.5 / w, (w, self.dims, self.filters)).astype(np.float32) for w in WIDTHS}
        self.weights |= {"b": np.zeros(n, np.float32), "out": rng.normal(0, 0.1, 3 * n).astype(np.float32), "bias": np.full(1, -2, np.float32)}

    def _pool(self, ids: np.ndarray, bounds: np.ndarray):
        """Pooled features of each text, and what the gradient needs."""
        place, counts = _segments(bounds)
        rows = int(counts.sum()) * SEGMENT
        x = np.zeros((rows + max(WIDTHS), self.dims), np.float32)
        x[place] = self.embedding[ids[:, 0]] + self.embedding[ids[:, 1]]
        maps = [sum(x[j:rows + j] @ self.weights[f"w{w}"][j] for j in range(w)) for w in WIDTHS]
        # A window that reaches past the end of its own text sees padding or the next text.
        left = np.zeros(rows, np.int64)
        left[place] = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
        for w, found in zip(WIDTHS, maps):
            found[left < w] = -np.inf
        maps = np.concatenate(maps, axis=1).reshape(-1, SEGMENT, len(self.weights["b"]))
        peak = maps.argmax(axis=1)
        top = np.take_along_axis(maps, peak[:, None], 1)[:, 0] + self.weights["b"]
        top = np.maximum(top, 0)
        begins = np.cumsum(counts) - counts
        first = np.maximum.reduceat(top, begins)
        is_first = top == np.repeat(first, counts, axis=0)
        # Of equal segments only one is the strongest.
        order = np.cumsum(is_first, axis=0)
        is_first &= order == np.repeat(order[begins] - is_first[begins] + 1, counts, axis=0)
        second = np.maximum.reduceat(np.where(is_first, 0, top), begins)
        mean = np.add.reduceat(top, begins) / counts[:, None]
        return np.concatenate([first, second, mean], axis=1), (x, place, counts, peak, top, is_first, second)

    def _pool_runs(self, ids: np.ndarray) -> np.ndarray:
        """``_pool`` of one text; each run also sees the first words of the next one, which windows reach."""
        tops = []
        for k in range(0, len(ids), RUN):
            part = ids[k:k + RUN + max(WIDTHS) - 1]
            tops.append(self._pool(part, np.array([0, len(part)]))[1][4][:RUN // SEGMENT])
        top = np.concatenate(tops)
        second, first = np.partition(top, -2, axis=0)[-2:]
        return np.concatenate([first, second, top.mean(axis=0)])[None]

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text. A single text of very many words is pooled in runs of segments."""
        features = self._pool(ids, bounds)[0] if len(bounds) > 2 or len(ids) <= RUN else self._pool_runs(ids)
        logits = features @ self.weights["out"] + self.weights["bias"]
        return 1 / (1 + np.exp(-logits.astype(np.float64)))

    def _gradients(self, ids: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
        features, (x, place, counts, peak, top, is_first, second) = self._pool(ids, bounds)
        logits = features @ self.weights["out"] + self.weights["bias"]
        error = ((1 / (1 + np.exp(-logits)) - labels) / len(labels)).astype(np.float32)
        grads = {"out": features.T @ error + 1e-4 * self.weights["out"], "bias": error.sum(keepdims=True)}
        a, b, c = (np.repeat(g, counts, axis=0) for g in np.split(np.outer(error, self.weights["out"]), 3, axis=1))
        is_second = ~is_first & (top == np.repeat(second, counts, axis=0))
        flow = (a * is_first + b * is_second + c / np.repeat(counts, counts)[:, None]) * (top > 0)
        grads["b"] = flow.sum(axis=0)
        dx = np.zeros_like(x)
        at = peak + np.arange(len(peak))[:, None] * SEGMENT
        for k, w in enumerate(WIDTHS):
            part = slice(k * self.filters, (k + 1) * self.filters)
            grad = np.zeros_like(self.weights[f"w{w}"])
            for j in range(w):
                rows, g = at[:, part] + j, flow[:, part]
                grad[j] = np.einsum("sfd,sf->df", x[rows], g)
                np.add.at(dx, rows.ravel(), (g[:, :, None] * self.weights[f"w{w}"][j].T[None]).reshape(-1, self.dims))
            grads[f"w{w}"] = grad
        return grads, ids, dx[place]

    def fit(self, ids: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the dense weights, Adagrad on the embedding rows that a batch touches.

        One embedding dimension begins as the log-odds of a word between the two labels.
        """
        docs = np.repeat(np.arange(len(labels)), np.diff(bounds))
        seen = np.zeros((2, 2 * self.buckets + 1))
        for column in (0, 1):
            for label in (0, 1):
                pairs = np.unique(np.stack([docs, ids[:, column]], 1)[labels[docs] == label], axis=0)
                np.add.at(seen[label], pairs[:, 1], 1)
        positives = max(1, labels.sum())
        odds = np.log((seen[1] + 0.2) / (positives + 0.4)) - np.log((seen[0] + 0.8) / (max(1, len(labels) - positives) + 1.6))
        self.embedding[:-1, 0] = np.where(seen.sum(0) > 1, np.clip(odds, -1, 4), 0)[:-1] / 4
        for w in WIDTHS:
            self.weights[f"w{w}"][:, 0, : self.filters // 2] = np.abs(self.weights[f"w{w}"][:, 0, : self.filters // 2]) + 0.5 / w
        rng, step = np.random.default_rng(self.seed), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        squares = np.full(len(self.embedding), 1e-3, np.float32)
        for _ in range(epochs):
            for chosen in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch)):
                parts = [ids[bounds[i]:bounds[i + 1]] for i in chosen]
                grads, used, dx = self._gradients(np.concatenate(parts), np.cumsum([0, *map(len, parts)]), labels[chosen])
                step += 1
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                rows = np.flatnonzero(np.abs(dx).sum(axis=1))
                for column in (0, 1):
                    touched, g = used[rows, column], dx[rows]
                    np.add.at(squares, touched, (g * g).mean(axis=1))
                    np.add.at(self.embedding, touched, -rate * 2 * g / np.sqrt(squares[touched])[:, None])


def best_threshold(bins: dict[int, tuple[int, int]], default: float) -> float:
    """The cut with the highest F1, halfway to the next lower scores; ``default`` without positives.

    ``bins`` has the number of documents and of positives for each of the ``BINS`` equal parts
    of the score's range that occurs.
    """
    order = sorted(bins, reverse=True)
    seen, hits = np.cumsum([bins[k] for k in order], axis=0).T if order else np.zeros((2, 1), np.int64)
    if not hits[-1]:
        return default
    k = int((2 * hits / (seen + hits[-1])).argmax())
    below = order[k + 1] + 1 if k + 1 < len(order) else 0
    return (order[k] + below) / (2 * BINS)


def score_counts(scored: DataFrame, known: DataFrame, key: str = "doc_id") -> dict[str | None, dict[int, tuple[int, int]]]:
    """Documents and positives by language and score bin, for all scored documents with a label in ``known``."""
    lang = F.col("lang") if "lang" in scored.columns else F.lit(None).cast("string")
    rows = scored.select(F.col(key).alias("key"), F.struct("toxicity", lang.alias("lang")).alias("top")).join(known, "key")
    # Of repeated keys one row is used.
    once = rows.groupBy("key", "label").agg(F.max("top").alias("top"))
    found: dict[str | None, dict[int, tuple[int, int]]] = {}
    level = F.least(F.floor(F.col("top.toxicity") * BINS), F.lit(BINS - 1)).cast("int")
    for r in once.groupBy("top.lang", level.alias("bin")).agg(F.count("*").alias("n"), F.sum(F.col("label").cast("bigint")).alias("positives")).collect():
        found.setdefault(r.lang, {})[r.bin] = (r.n, r.positives)
    return found


def fitting_labels(labels: DataFrame, label: str = "toxic", key: str = "doc_id", max_training_docs: int = 6000) -> DataFrame:
    """(key, label) of the labels that fit the network: at most ``max_training_docs``.

    A fifth of the labels is never among them, so some are always left to set thresholds.
    """
    usable = labels.where(F.pmod(F.xxhash64(F.lit("threshold"), F.col(key)), F.lit(5)) != 4)
    return sampled_labels(usable, label, key, max_training_docs)


def train(docs: DataFrame, chosen: DataFrame, key: str = "doc_id", text: str = "text") -> ConvolutionalModel:
    """Fit the network on the documents of ``fitting_labels``. Without labels the scores are an even prior."""
    texts, marks, _ = labelled_texts(docs, chosen, key, text)
    model, marks = ConvolutionalModel(), np.array(marks, np.int64)
    if not len(marks):
        return model
    parts = []
    for t in texts:
        data = np.frombuffer(t.encode(), np.uint8)
        parts.append(word_ids(data, np.array([0, len(data)]), model.buckets, model.prefix)[0] if len(data) else np.zeros((0, 2), np.int32))
    model.fit(np.concatenate(parts), np.cumsum([0, *map(len, parts)]), marks)
    return model


def language_thresholds(counts: dict[str | None, dict[int, tuple[int, int]]], weight: int = 20) -> dict[str | None, float]:
    """The cut of each language, and under None that of all others, from ``score_counts``.

    A language's own best cut counts as much as it has positives, and the general cut as much
    as ``weight`` of them, so a language with few labels stays close to the general cut.
    """
    total: dict[int, tuple[int, int]] = {}
    for bins in counts.values():
        for k, (n, positives) in bins.items():
            total[k] = (total.get(k, (0, 0))[0] + n, total.get(k, (0, 0))[1] + positives)
    general = best_threshold(total, 0.5)
    cuts: dict[str | None, float] = {None: general}
    for lang, bins in counts.items():
        if lang:
            positives = sum(p for _, p in bins.values())
            cuts[lang] = (positives * best_threshold(bins, general) + weight * general) / (positives + weight)
    return cuts


def score(docs: DataFrame, model: ConvolutionalModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1); a column of this name is replaced.

    Null and empty texts get the score of a text without words. Without ``keep_text`` the
    text does not leave the Python worker.
    """
    ship_package(docs.sparkSession)
    shared, given = docs.sparkSession.sparkContext.broadcast(model), docs.drop("toxicity")
    column = given.columns.index(text)
    kept = [i for i in range(len(given.columns)) if keep_text or i != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            data, offsets = utf8(batch.column(column))
            found = [np.zeros(0)]
            for a, b in pieces(offsets, 1 << 18):
                ids, bounds = word_ids(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], network.buckets, network.prefix)
                found.append(network.score(ids, bounds))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(np.concatenate(found))],
                                             [*(batch.schema.names[i] for i in kept), "toxicity"])

    left = given if keep_text else given.drop(text)
    return given.mapInArrow(run, left.select("*", F.lit(0.0).alias("toxicity")).schema)


def judge(scored: DataFrame, thresholds: dict[str | None, float], lang: str = "lang") -> DataFrame:
    """``scored`` with ``is_toxic``: at or above the threshold of its language.

    Without a ``lang`` column, or for a null or unseen language, the general threshold holds.
    """
    cut = F.lit(thresholds[None])
    for name, value in thresholds.items():
        if name is not None and lang in scored.columns:
            cut = F.when(F.col(lang) == name, value).otherwise(cut)
    return scored.withColumn("is_toxic", F.col("toxicity") >= cut)


def classify(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
             keep_text: bool = True, max_training_docs: int = 6000) -> DataFrame:
    """``docs`` with ``toxicity`` and ``is_toxic``, by a network trained on ``labels``.

    All texts are scored once and written with their scores. Labels not used for fitting then
    set a threshold per language; only keys, languages and scores meet them. Languages choose a
    threshold and are no input of the score. Without labels every score is an even prior.
    """
    chosen = materialize(fitting_labels(labels, label, key, max_training_docs), "fitting-labels")
    scored = materialize(score(docs.drop("is_toxic"), train(docs, chosen, key, text), text, keep_text), "toxicity")
    left = known_labels(labels, label, key).join(F.broadcast(chosen), "key", "left_anti")
    return judge(scored, language_thresholds(score_counts(scored, left, key)))
