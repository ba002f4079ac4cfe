"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every token has a sparse random index vector. The vector of a word is the sum of the index
vectors of its neighbours over the whole corpus, so words used alike get similar vectors. A
document is the mean and the spread of its word vectors, and a two-layer network trained in
numpy scores it. A temperature fitted on held-back documents calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import pieces, utf8
from lakeloom.llm.training import labelled_sample
from lakeloom.llm.word_hashes import hash_slices, token_spans
from lakeloom.session import ship_package

#: Words are hashed to this many vectors, so the table of vectors has a fixed size.
BUCKETS = 1 << 14
DIMS = 24
#: Nonzero places of an index vector, and neighbours on either side.
PLACES, WINDOW = 4, 2


def token_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word or run of symbols, and the first token of each text."""
    starts, ends, bounds = token_spans(data, offsets, symbols=True)
    return (hash_slices(data, (starts, ends))[0] % np.uint64(BUCKETS)).astype(np.int64), bounds


def index_vectors(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of each bucket's index vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, DIMS, (BUCKETS, PLACES)), rng.choice([-1.0, 1.0], (BUCKETS, PLACES))


def add_contexts(sums: np.ndarray, ids: np.ndarray, bounds: np.ndarray, places: np.ndarray, signs: np.ndarray) -> None:
    """Add the index vectors of all neighbours to the rows of ``sums``; its last column counts them."""
    docs = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for k in range(1, WINDOW + 1):
        same = docs[k:] == docs[:-k]
        a, b = ids[:-k][same], ids[k:][same]
        words, others = np.concatenate([a, b]), np.concatenate([b, a])
        cells = words[:, None] * (DIMS + 1) + places[others]
        sums += np.bincount(cells.ravel(), signs[others].ravel(), sums.size).reshape(sums.shape)
        sums[:, -1] += np.bincount(words, minlength=BUCKETS)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all buckets from the contexts of every document.

    Each task adds up its own table; the tables are summed by Spark. What reaches the driver
    is one table of fixed size. Buckets without contexts have the zero vector.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        sums = np.zeros((BUCKETS, DIMS + 1))
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in pieces(offsets):
                add_contexts(sums, *token_buckets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]), places, signs)
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(c.astype(np.int64)) for c in sums[used].T)], ["bucket", *names])

    names = [f"v{i}" for i in range(DIMS + 1)]
    tables = docs.select(text).mapInArrow(run, "bucket bigint, " + ", ".join(f"{c} bigint" for c in names))
    rows = tables.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in names]).toPandas().to_numpy(np.float64)
    vectors = np.zeros((BUCKETS, DIMS))
    if len(rows):
        sums, counts = rows[:, 1:-1], rows[:, -1:]
        centred = sums / counts - sums.sum(0) / counts.sum()
        vectors[rows[:, 0].astype(int)] = centred / np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)
    return vectors.astype(np.float32)


def pool(ids: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each text, the mean product of adjacent
    vectors (1 for a repeated word), and the length on a log scale."""
    lengths = np.diff(bounds)
    out = np.zeros((len(lengths), 2 * DIMS + 2))
    out[:, -1] = np.log1p(lengths)
    full = np.flatnonzero(lengths)
    if len(full):
        x, n = vectors[ids], lengths[full, None]
        mean = np.add.reduceat(x, bounds[full], dtype=np.float64) / n
        out[full, :DIMS] = mean
        products = np.zeros(len(x))
        products[1:] = (x[1:] * x[:-1]).sum(axis=1)
        products[bounds[full]] = 0
        out[full, -2] = np.add.reduceat(products, bounds[full]) / np.maximum(n[:, 0] - 1, 1)
        out[full, DIMS:-2] = np.sqrt(np.maximum(np.add.reduceat(x * x, bounds[full], dtype=np.float64) / n - mean**2, 0))
    return out


@dataclass
class PooledNetwork:
    """Two layers over the pooled vectors; ``temperature`` divides the logits."""

    vectors: np.ndarray
    hidden: int = 32
    seed: int = 5
    temperature: float = 1.0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def logits(self, features: np.ndarray) -> np.ndarray:
        w = self.weights
        if not w:  # never trained: an even prior
            return np.zeros(len(features))
        return np.tanh((features - w["mean"]) / w["scale"] @ w["in"] + w["b"]) @ w["out"] + w["bias"]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))

    def fit(self, features: np.ndarray, labels: np.ndarray, epochs: int = 60, batch: int = 64, rate: float = 0.003) -> None:
        rng, n = np.random.default_rng(self.seed), features.shape[1]
        fixed = {"mean": features.mean(0), "scale": features.std(0) + 1e-3}
        w = {"in": rng.normal(0, n**-0.5, (n, self.hidden)), "b": np.zeros(self.hidden), "out": rng.normal(0, 0.1, self.hidden), "bias": np.zeros(1)}
        self.weights = fixed | w
        moments, step = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}, 0
        x = (features - fixed["mean"]) / fixed["scale"]
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch)):
                h = np.tanh(x[rows] @ w["in"] + w["b"])
                error = (1 / (1 + np.exp(-(h @ w["out"] + w["bias"]))) - labels[rows]) / len(rows)
                back = np.outer(error, w["out"]) * (1 - h * h)
                grads = {"in": x[rows].T @ back + 1e-4 * w["in"], "b": back.sum(0), "out": h.T @ error + 1e-4 * w["out"], "bias": error.sum(keepdims=True)}
                step += 1
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """The temperature with the lowest log loss on documents not trained on."""
        logits, choices = self.logits(features), np.geomspace(0.25, 8, 61)
        losses = [np.logaddexp(0, np.where(labels == 1, -1, 1) * logits / t).mean() for t in choices]
        self.temperature = float(choices[int(np.argmin(losses))])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          max_training_docs: int = 8000) -> PooledNetwork:
    """Word vectors from all documents, and a network from at most ``max_training_docs`` labelled ones.

    A fifth of the labelled documents is held back for the temperature. Without labels every
    score is 0.5.
    """
    model = PooledNetwork(word_vectors(docs, text))
    texts, marks, _ = labelled_sample(docs, labels, label, key, text, max_training_docs)
    if texts:
        encoded = [np.frombuffer(t.encode(), np.uint8) for t in texts]
        features = np.concatenate([pool(*token_buckets(d, np.array([0, len(d)])), model.vectors) for d in encoded])
        marks, held = np.array(marks), np.arange(len(texts)) % 5 == 4
        model.fit(features[~held], marks[~held])
        if held.any():
            model.calibrate(features[held], marks[held])
    return model


def score(docs: DataFrame, model: PooledNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, replaced if present).

    Null and empty texts get the score of a text without words.
    """
    ship_package(docs.sparkSession)
    shared, kept = docs.sparkSession.sparkContext.broadcast(model), docs.drop("quality_score")
    column = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            data, offsets = utf8(batch.column(column))
            found = [np.zeros(0)]
            for a, b in pieces(offsets, 1 << 19):
                ids, bounds = token_buckets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                found.append(network.score(pool(ids, bounds, network.vectors)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], [*batch.schema.names, "quality_score"])

    return kept.mapInArrow(run, kept.select("*", F.lit(0.0).alias("quality_score")).schema)
