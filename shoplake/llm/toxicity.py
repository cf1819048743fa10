"""Toxicity categories from a chain of linear classifiers on hashed words.

The features of a text are its tokens and the beginnings of its words, hashed. From the labelled
documents come the features that tell a category best; a document is the set of those it has. The
categories are predicted one after another: each logistic regression also sees the probabilities
of the categories before it. In training these are out-of-fold, so a later model learns from
predictions as they will be, not from ones that have seen the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import list_array, saved, summed, tokens_of

BITS = 18
PREFIXES = (4, 5, 6)  # bytes
FEATURES = 256
FOLDS = 4
MOST_LABELLED = 20_000


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(document, hashed feature) of every token and word beginning, slice by slice."""
    for starts, ends, first, hashes in tokens_of(texts):
        doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
        found = [hashes(starts, ends)]
        docs = [doc]
        for n in PREFIXES:
            longer = ends - starts > n
            found.append(hashes(starts[longer], starts[longer] + n) ^ np.uint64(n << 46))
            docs.append(doc[longer])
        yield (np.concatenate(docs),
               (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), len(first) - 1)


def _telling(labelled: DataFrame, categories: list[str]) -> np.ndarray:
    """The FEATURES hashed features whose share among a category's documents is highest above
    that among the others, in standard errors."""
    size = 1 << BITS
    width = size + 1  # one more for the number of documents

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        flags = np.stack([batch.column(i + 1).to_numpy(zero_copy_only=False)
                          for i in range(len(categories))])
        at = 0
        for doc, feature, n in _features(batch.column(0)):
            doc, feature = np.divmod(np.unique(doc << BITS | feature), size)
            for k, own in enumerate([np.ones(n, bool), *(flags[:, at:at + n] > 0)]):
                total[k * width:(k + 1) * width - 1] += np.bincount(feature[own[doc]],
                                                                    minlength=size)
                total[(k + 1) * width - 1] += own.sum()
            at += n
    counts = summed(labelled.select("text", *categories), add, width * (len(categories) + 1))
    every, *inside = counts.reshape(-1, width)
    score = np.zeros(size)
    for own in inside:
        n, rest = max(own[-1], 1), max(every[-1] - own[-1], 1)
        share = (every[:-1] + 1) / (every[-1] + 2)
        gap = own[:-1] / n - (every[:-1] - own[:-1]) / rest
        score = np.maximum(score, gap / np.sqrt(share * (1 - share) * (1 / n + 1 / rest)))
    best = np.argsort(-score, kind="stable")[:FEATURES]
    return np.sort(best[score[best] > 3])


def _present(docs: DataFrame, telling: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep`` columns and the telling features of each text, as their numbers."""
    number = np.full(1 << BITS, -1, np.int16)
    number[telling] = np.arange(len(telling))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for doc, feature, n in _features(batch.column("text")):
                feature = number[feature]
                pairs = np.unique(doc[feature >= 0] << BITS | feature[feature >= 0])
                counts.append(np.bincount(pairs >> BITS, minlength=n))
                values.append(pairs & (1 << BITS) - 1)
            found = list_array(np.concatenate(counts), pa.array(np.concatenate(values), pa.int32()))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], found],
                                             [*keep, "features"])
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.select(*keep, "text").mapInArrow(
        run, ", ".join(f"{c} {kinds[c]}" for c in keep) + ", features array<int>")


def _matrix(features: list, width: int) -> np.ndarray:
    x = np.zeros((len(features), width))
    for i, own in enumerate(features):
        x[i, own] = 1
    return x


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients, the intercept last, by Newton's method; the intercept isn't penalised."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


class Chain(NamedTuple):
    """One row of coefficients per category; the i-th also has i for the categories before it."""

    models: list[np.ndarray]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """(rows, categories) probabilities."""
        for w in self.models:
            x = np.hstack([x, 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))[:, None]])
        return x[:, x.shape[1] - len(self.models):]


def fit_chain(x: np.ndarray, y: np.ndarray) -> Chain:
    """Fit on rows of features and of 0/1 categories."""
    # Rows that are alike count as one with a weight, separately in each fold.
    fold = np.random.default_rng(5).integers(0, FOLDS, len(x))
    table, weight = np.unique(np.hstack([fold[:, None], y, x]), axis=0, return_counts=True)
    fold, y, x = table[:, 0], table[:, 1:1 + y.shape[1]], table[:, 1 + y.shape[1]:]
    models = []
    for k in range(y.shape[1]):
        models.append(logistic(x, y[:, k], weight))
        if k + 1 < y.shape[1]:
            unseen = np.zeros(len(x))
            for f in range(FOLDS):
                w = logistic(x[fold != f], y[fold != f, k], weight[fold != f])
                unseen[fold == f] = 1 / (1 + np.exp(-np.clip(x[fold == f] @ w[:-1] + w[-1],
                                                             -30, 30)))
            x = np.hstack([x, unseen[:, None]])
    return Chain(models)


def toxicity(docs: DataFrame, labels: DataFrame, categories: list[str],
             most_labelled: int = MOST_LABELLED) -> DataFrame:
    """doc_id and one probability per category, for every document.

    ``labels`` has doc_id and a 0/1 column per category, named so and given in the order of the
    chain; rows with a NULL in them are left out. The models learn from ``most_labelled``
    documents at most, drawn by hash. A NULL or empty text has no features, and so gets the
    probabilities of a text without any telling word.
    """
    drawn = (labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    labelled = saved(docs.select("doc_id", "text").join(drawn, "doc_id"), "labelled")
    telling = _telling(labelled, categories)
    rows = _present(labelled, telling, categories).toPandas()
    chain = fit_chain(_matrix(rows["features"], len(telling)),
                      rows[categories].to_numpy(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1)
            x = np.zeros((len(found), len(telling)))
            x[np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy())),
              found.flatten().to_numpy()] = 1
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, chain(x).T)],
                                             ["doc_id", *categories])
    return _present(docs, telling, ["doc_id"]).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} double" for c in categories))
