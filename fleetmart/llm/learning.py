"""What the learned text classifiers share: labelled samples, hashed terms and calibrated scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.text import Words, bounded_sample, slices

#: Labelled rows a classifier is fitted on at most (about; see ``bounded_sample``).
SAMPLE_ROWS = 20_000

#: Terms of many texts: ``ids[first[i]:first[i + 1]]`` are the distinct terms of text ``i``.
Terms = tuple[np.ndarray, np.ndarray]


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of ``key`` as text falls into ``fold`` of ``folds``; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def distinct_terms(text_of: np.ndarray, hashes: np.ndarray, texts: int, bits: int) -> Terms:
    """Distinct terms per text, each term's hash cut to ``bits``."""
    keys = np.unique((text_of.astype(np.uint64) << np.uint64(bits)) | (hashes >> np.uint64(64 - bits)))
    first = np.searchsorted(keys, np.arange(texts + 1, dtype=np.uint64) << np.uint64(bits))
    return first, (keys & np.uint64((1 << bits) - 1)).astype(np.int64)


def labelled_terms(docs: DataFrame, labels: DataFrame, label: str, terms: Callable[[Words], Terms],
                   rows: int = SAMPLE_ROWS, keep: str = "word") -> tuple[Terms, np.ndarray]:
    """Terms and 0/1 labels of about ``rows`` labelled documents, for fitting on the driver.

    The sample has a fixed size whatever the corpus holds, so its labels may be
    broadcast. Null labels are left out; a document labelled twice counts twice.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    sample = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, "doc_id", rows)), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            first, ids = terms(Words(part.column("text"), lower=True, keep=keep))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"),
                 pa.array([ids[a:b].astype(np.int32).tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                ["doc_id", "label", "ids"])

    found = sample.mapInArrow(extract, "doc_id long, label int, ids binary").toPandas()
    found = found.sort_values(["doc_id", "label"], kind="stable")
    ids = [np.frombuffer(x, np.int32) for x in found["ids"]]
    first = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
    flat = np.concatenate(ids).astype(np.int64) if ids else np.zeros(0, np.int64)
    return (first, flat), found["label"].to_numpy(np.float64)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each ``i``; 0 where there are none."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def calibration(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (logistic regression on one feature)."""
    if len(np.unique(labels)) < 2:
        return 0.0, float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    # Targets short of 0 and 1 keep the slope finite when the margins part the classes.
    positive = labels.sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    weights = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p))
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return max(float(weights[0]), 0.0), float(weights[1])


def score_texts(docs: DataFrame, terms: Callable[[Words], Terms], model, keep: str = "word") -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; ``model.predict`` gets the terms of a slice of texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = terms(Words(part.column("text"), lower=True, keep=keep))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(shared.value.predict(found), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_below(docs: DataFrame, terms: Callable[[Words], Terms], model, threshold: float,
               keep: str = "word") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = terms(Words(part.column("text"), lower=True, keep=keep))
            yield part.filter(pa.array(shared.value.predict(found) < threshold))

    return docs.mapInArrow(select, docs.schema)
