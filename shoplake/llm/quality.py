"""Quality scores for texts: random-indexing word vectors, and a small neural network on them.

Each word has a sparse random index vector. A word's context vector is the sum of the index
vectors of its neighbours over the whole corpus; words are filed under a fixed number of hash
buckets, so the table of vectors has a fixed size. A document is the mean of its words' vectors.
A two-layer network learns from labelled documents, and a temperature fitted on some that it
hasn't seen turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import saved, summed, tokens_of

BUCKETS, WIDTH, MARKED, REACH = 1 << 14, 48, 3, 2
POOLED = WIDTH + 2
MOST_LABELLED = 20_000


def _buckets(starts: np.ndarray, ends: np.ndarray, hashes) -> np.ndarray:
    return (hashes(starts, ends) >> np.uint64(50)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of each bucket's random index vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, WIDTH, (BUCKETS, MARKED)), rng.choice([-1.0, 1.0], (BUCKETS, MARKED))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """(BUCKETS, WIDTH) context vectors of unit length, from all documents."""
    places, signs = _index_vectors()

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for starts, ends, first, hashes in tokens_of(batch.column(0)):
            words = _buckets(starts, ends, hashes)
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for step in range(1, REACH + 1):
                a, b = words[:-step], words[step:]
                same = doc[:-step] == doc[step:]
                a, b = np.concatenate([a[same], b[same]]), np.concatenate([b[same], a[same]])
                total += np.bincount((a[:, None] * WIDTH + places[b]).ravel(),
                                     signs[b].ravel(), minlength=len(total))
    vectors = summed(docs.select("text"), add, BUCKETS * WIDTH).reshape(BUCKETS, WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pool(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean of the words' vectors, how alike neighbours are on average, and the log of the
    number of words."""
    mean, alike = np.zeros(WIDTH), 0.0
    for at in range(0, len(words), 100_000):
        part = vectors[words[at:at + 100_001]]  # one more, for the last pair of neighbours
        alike += np.einsum("ij,ij->", part[1:], part[:-1])
        mean += part[:100_000].sum(axis=0)
    return np.concatenate([mean / len(words), [alike / max(1, len(words) - 1),
                                               np.log1p(len(words))]])


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, vector): pooled word vectors; zeros for a text without words."""
    sent = docs.sparkSession.sparkContext.broadcast(vectors.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [np.zeros((0, POOLED), np.float32)]
            for starts, ends, first, hashes in tokens_of(batch.column(1)):
                words, counts = _buckets(starts, ends, hashes), np.diff(first)
                part = np.zeros((len(counts), POOLED), np.float32)
                for i in np.flatnonzero(counts):
                    part[i] = _pool(words[first[i]:first[i + 1]], sent.value)
                means.append(part)
            flat = np.concatenate(means)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), POOLED)
                 .cast(pa.list_(pa.float32()))], ["doc_id", "vector"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, vector array<float>")


class Network(NamedTuple):
    """Two layers and a temperature; ``shift`` and ``scale`` bring the inputs to one range."""

    shift: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.shift) / self.scale @ w1 + b1) @ w2 + b2

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60) -> Network:
    """Adam on the log loss with four fifths of the rows; the rest sets the temperature."""
    if not len(x):
        return Network(np.zeros(POOLED), np.ones(POOLED),
                       [np.zeros((POOLED, 1)), np.zeros(1), np.zeros(1), np.zeros(())])
    rng = np.random.default_rng(3)
    order = rng.permutation(len(x))
    tune, learn = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x[learn].mean(axis=0), x[learn].std(axis=0) + 1e-6,
                  [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                   rng.normal(0, hidden ** -0.5, hidden), np.zeros(())])
    z = (x - net.shift) / net.scale
    first, second = ([np.zeros_like(w) for w in net.layers] for _ in range(2))
    step = 0
    for _ in range(epochs):
        rng.shuffle(learn)
        for at in range(0, len(learn), 256):
            rows = learn[at:at + 256]
            w1, b1, w2, b2 = net.layers
            inner = np.tanh(z[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - inner ** 2)
            step += 1
            for i, g in enumerate([z[rows].T @ back + 1e-4 * w1, back.sum(axis=0),
                                   inner.T @ error + 1e-4 * w2, error.sum()]):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g ** 2
                net.layers[i] = net.layers[i] - 0.003 * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if not len(tune):
        return net
    margins = np.where(y[tune] > 0, 1, -1) * net.logits(x[tune])
    grid = np.geomspace(0.25, 8, 60)
    loss = [np.logaddexp(0, -margins / t).mean() for t in grid]
    return net._replace(temperature=float(grid[int(np.argmin(loss))]))


def quality_scores(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED
                   ) -> DataFrame:
    """(doc_id, score) for every document: the probability of label 1.

    ``labels`` has rows (doc_id, label), label 0 or 1; others are left out. The network learns
    from ``most_labelled`` of them at most, drawn by hash and before they meet the documents; the word vectors come from all
    documents. NULL and empty texts get the score of a text without words.
    """
    vectors = saved(document_vectors(docs, word_vectors(docs)), "document-vectors")
    drawn = (labels.where("label in (0, 1)").select("doc_id", "label")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_labelled))
    labelled = (saved(drawn.join(vectors, "doc_id"), "labelled").toPandas()
                .sort_values(["doc_id", "label"]))
    x = np.array(labelled["vector"].tolist(), np.float64).reshape(-1, POOLED)
    net = fit(x, labelled["label"].to_numpy(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, POOLED)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net(rows))],
                                             ["doc_id", "score"])
    return vectors.mapInArrow(run, "doc_id long, score double")
