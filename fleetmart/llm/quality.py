"""Text quality scores from a linear model on naive Bayes features.

Each text is the set of its n-grams: single words, and runs of one to three
word shapes (which kinds of characters a word has and whether it repeats the
word before). An n-gram counts as the logarithm of how much likelier it is in
good than in bad texts. On these features a linear model with hinge loss is
fitted by dual coordinate descent, from a bounded sample of labelled documents.

Null and empty texts have no n-grams and get the score of the model's bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import learning
from fleetmart.llm.text import Words, documents, mix

HASH_BITS = 18
#: Score from which a document counts as good.
THRESHOLD = 0.3


def _byte_kinds() -> np.ndarray:
    """A bit for each kind of byte: lower case or not ASCII, upper case, digit, sentence mark, other symbol."""
    kinds = np.zeros(256, np.uint8)
    for byte in range(33, 256):
        char = chr(byte)
        kinds[byte] = (1 if byte > 126 or char.islower() else 2 if char.isupper() else 4 if char.isdigit()
                       else 8 if char in ".,;:?'\"-()" else 16)
    return kinds


_KINDS = _byte_kinds()


def ngram_terms(words: Words) -> learning.Terms:
    """The distinct words and word-shape runs of each text."""
    text_of = words.text_of()
    if not len(text_of):
        return np.zeros(len(words.counts) + 1, np.int64), np.zeros(0, np.int64)
    shape = np.bitwise_or.reduceat(_KINDS[words.data], words.starts).astype(np.uint64)
    again = np.zeros(len(text_of), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    shape += again * np.uint64(32) + np.uint64(1)
    runs, owners, codes = [words.hashes], [text_of], shape
    for size in (1, 2, 3):
        if size > 1:
            codes = codes[:-1] * np.uint64(64) + shape[size - 1:]
        whole = text_of[:len(codes)] == text_of[size - 1:]
        runs.append(mix(codes[whole] + np.uint64(size << 32)))
        owners.append(text_of[:len(codes)][whole])
    return learning.distinct_terms(np.concatenate(owners), np.concatenate(runs), len(words.counts), HASH_BITS)


@dataclass
class NgramClassifier:
    """A weight for each hashed n-gram, a bias, and the calibration of the margin."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def predict(self, terms: learning.Terms) -> np.ndarray:
        first, ids = terms
        margin = learning.sums(self.weights[ids], first) / np.sqrt(np.maximum(np.diff(first), 1)) + self.bias
        return learning.sigmoid(self.slope * margin + self.offset)


def count_ratios(terms: learning.Terms, labels: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    """For each n-gram, the log of its share among good texts' n-grams over that among bad texts'."""
    first, ids = terms
    good = np.repeat(labels, np.diff(first)) > 0
    size = 1 << HASH_BITS
    counts = [np.bincount(ids[x], minlength=size) + smooth for x in (good, ~good)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(terms: learning.Terms, values: np.ndarray, signs: np.ndarray, rows: np.ndarray,
              cost: float = 1.0, epochs: int = 10, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of least hinge loss, by coordinate steps on the dual problem.

    ``values`` holds a feature's value for each term. Each step solves the dual
    problem of one row exactly and keeps the weights up to date.
    """
    first, ids = terms
    weights, bias = np.zeros(1 << HASH_BITS), 0.0
    duals = np.zeros(len(signs))
    norms = learning.sums(values ** 2, first) + 1
    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for row in draw.permutation(rows):
            at, x = ids[first[row]:first[row + 1]], values[first[row]:first[row + 1]]
            slope = signs[row] * (weights[at] @ x + bias) - 1
            new = min(max(duals[row] - slope / norms[row], 0.0), cost)
            if new != duals[row]:
                step = (new - duals[row]) * signs[row]
                weights[at] += step * x
                bias += step
                moved = max(moved, abs(step))
                duals[row] = new
        if moved < 1e-3:
            break
    return weights, bias


def fit_classifier(terms: learning.Terms, labels: np.ndarray, seed: int = 7) -> NgramClassifier:
    """Fit on four fifths of the rows and calibrate the scores on the rest."""
    first, ids = terms
    if len(np.unique(labels)) < 2:
        return NgramClassifier(np.zeros(1 << HASH_BITS), 0.0, *learning.calibration(labels, labels))
    ratios = count_ratios(terms, labels)
    values = ratios[ids] / np.sqrt(np.maximum(np.repeat(np.diff(first), np.diff(first)), 1))
    order = np.random.default_rng(seed).permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    weights, bias = fit_hinge(terms, values, np.where(labels > 0, 1.0, -1.0), used)
    model = NgramClassifier(weights * ratios, bias)
    check = held if len(held) >= 20 else order
    margins = learning.sums(weights[ids] * values, first)[check] + bias
    model.slope, model.offset = learning.calibration(margins, labels[check])
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = learning.SAMPLE_ROWS) -> NgramClassifier:
    """Learn from ``labels`` (doc_id, quality) of ``docs`` (doc_id, text), on about ``rows`` labelled rows."""
    return fit_classifier(*learning.labelled_terms(docs, labels, "quality", ngram_terms, rows))


def score(docs: DataFrame, model: NgramClassifier) -> DataFrame:
    """``doc_id`` and quality ``score`` (0 to 1) of every row of ``docs``."""
    return learning.score_texts(docs, ngram_terms, model)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out of the fitting."""
    docs = documents(spark, source_dir)
    held_out = learning.in_fold("doc_id", 5, 0)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
