"""Toxicity scores from a factorization machine over hashed words.

Besides a weight for each word, the machine learns a short vector for each, and
adds the products of the vectors of all pairs of words in a text. So an insult
next to the mention of a group can count for more than both do alone. It is
fitted on a bounded sample of labelled documents and then scores every text.

Every word that a few of these documents use is known to the machine, also if it
tells nothing by itself. Words that toxic documents use clearly more or less often
start with the weight that this suggests, all others with none, and weights are
drawn back to where they started.

Null and empty texts have no words and get the score of the model's bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import learning
from fleetmart.llm.text import Words, documents

HASH_BITS = 18
#: Score from which a document counts as toxic.
THRESHOLD = 0.3


def word_terms(words: Words) -> learning.Terms:
    """The distinct words of each text."""
    return learning.distinct_terms(words.text_of(), words.hashes, len(words.counts), HASH_BITS)


@dataclass
class FactorizationMachine:
    """Bias, a weight and a factor vector for each known word, and the calibration of the margin.

    ``place`` has the row of each hashed word in ``weights`` and ``factors``, or -1.
    """

    bias: float
    place: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def known(self, terms: learning.Terms) -> learning.Terms:
        """The rows of the known words of each text."""
        first, ids = terms
        rows = self.place[ids]
        return np.concatenate([[0], np.cumsum(rows >= 0)])[first], rows[rows >= 0]

    def margin(self, known: learning.Terms) -> np.ndarray:
        first, rows = known
        own = self.factors[rows]
        pairs = (learning.sums(own, first) ** 2 - learning.sums(own ** 2, first)).sum(axis=1) / 2
        return self.bias + learning.sums(self.weights[rows], first) + pairs

    def predict(self, terms: learning.Terms) -> np.ndarray:
        return learning.sigmoid(self.slope * self.margin(self.known(terms)) + self.offset)


def known_words(terms: learning.Terms, labels: np.ndarray, texts: int, errors: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words that at least ``texts`` texts have, each with a first weight.

    The weight is how much the odds of a toxic text change with the word, if its share of toxic
    texts is ``errors`` standard errors or more off the overall share, and 0 otherwise.
    """
    first, ids = terms
    size, share = 1 << HASH_BITS, labels.mean() if len(labels) else 0.0
    number = np.bincount(ids, minlength=size)
    found = np.flatnonzero(number >= texts)
    if not 0 < share < 1:
        return found, np.zeros(len(found))
    number, toxic = number[found], np.bincount(ids, np.repeat(labels, np.diff(first)), size)[found]
    odds = np.log((toxic + 0.5) / (number - toxic + 0.5)) - np.log(share / (1 - share))
    return found, np.where(np.abs(toxic - number * share) >= errors * np.sqrt(number * share * (1 - share)), odds, 0.0)


def fit_machine(terms: learning.Terms, labels: np.ndarray, factors: int = 4, epochs: int = 15,
                batch: int = 64, rate: float = 0.05, decay: float = 0.3, texts: int = 5, errors: float = 5.0,
                seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batch gradient steps with a rate per weight; a fifth of the rows calibrates the scores.

    ``texts`` and ``errors`` are those of :func:`known_words`.
    """
    draw = np.random.default_rng(seed)
    words, weights = known_words(terms, labels, texts, errors)
    place = np.full(1 << HASH_BITS, -1, np.int32)
    place[words] = np.arange(len(words))
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    # One table holds weight and factors of a word, so a step updates both at once.
    start = np.column_stack([weights, np.zeros((len(words), factors))])
    table = start + np.column_stack([np.zeros(len(words)), draw.normal(0, 0.01, (len(words), factors))])
    machine = FactorizationMachine(float(np.log(share / (1 - share))), place, table[:, 0], table[:, 1:])
    if not len(labels):
        return machine
    first, rows = machine.known(terms)
    squares = np.full(table.shape, 1e-2)
    order = draw.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]

    def pick(texts: np.ndarray) -> learning.Terms:
        lengths = first[texts + 1] - first[texts]
        begin = np.concatenate([[0], np.cumsum(lengths)])
        return begin, rows[np.arange(begin[-1]) + np.repeat(first[texts] - begin[:-1], lengths)]

    for _ in range(epochs):
        for texts in np.array_split(draw.permutation(used), len(used) // batch + 1):
            begin, at = pick(texts)
            error = learning.sigmoid(machine.margin((begin, at))) - labels[texts]
            machine.bias -= rate * float(error.sum()) / batch
            own, lengths = table[at, 1:], np.diff(begin)
            slope = np.column_stack([np.ones(len(at)), np.repeat(learning.sums(own, begin), lengths, axis=0) - own])
            slope *= np.repeat(error, lengths)[:, None]
            step = np.stack([np.bincount(at, slope[:, k], len(words)) for k in range(factors + 1)],
                            axis=1).astype(float)  # without any known word these are whole numbers
            step += decay * (table - start)
            squares += step ** 2
            table -= rate * step / np.sqrt(squares)
    check = held if len(held) >= 100 else order
    machine.slope, machine.offset = learning.calibration(machine.margin(pick(check)), labels[check])
    return machine


def fit(docs: DataFrame, labels: DataFrame, rows: int = learning.SAMPLE_ROWS) -> FactorizationMachine:
    """Learn from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text), on about ``rows`` labelled rows."""
    return fit_machine(*learning.labelled_terms(docs, labels, "toxic", word_terms, rows, keep="alnum"))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every row of ``docs``."""
    return learning.score_texts(docs, word_terms, model, keep="alnum")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out of the fitting."""
    docs = documents(spark, source_dir)
    held_out = learning.in_fold("doc_id", 4, 2)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without the rows whose text is scored toxic; learns from all labels of ``source_dir``."""
    model = fit(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return learning.keep_below(docs, word_terms, model, THRESHOLD, keep="alnum")
