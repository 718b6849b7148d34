"""Language of a text from one Bloom filter that answers for all languages at once.

Each slot of the filter holds a bitmask with a bit per language. Looking up an
n-gram takes the masks of its slots and returns, by one bitwise "and", every
language that uses it. A text's language is the one whose bit is set for most
of its n-grams, after taking off the hits that chance alone gives.

Null texts and texts without a letter get ``und`` and a score of 0. Texts whose
n-grams no language knows get the commonest language and a score of 0. Equal
counts go to the language that comes first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import learning
from fleetmart.llm.text import bounded_sample, documents, mix, slices, text_bytes

UNDETERMINED = "und"
SLOT_BITS = 21
#: Documents the filter is built from at most (about).
SAMPLE_ROWS = 20_000
#: Share of a language's n-grams that one must reach to count as used by it; so a language has
#: ``1 / LEAST_SHARE`` n-grams at most.
LEAST_SHARE = 1e-5
#: An n-gram is stray in a language that uses it this much less than another one.
STRAY = 0.1


def _letters() -> np.ndarray:
    """Each byte of a letter in lower case, all others as a space."""
    table = np.full(256, 32, np.uint8)
    table[128:] = np.arange(128, 256)
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


_LETTERS = _letters()


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of four bytes with three letters or more, and the first one of each text."""
    data, offsets = text_bytes(column)
    if len(data) < 4:
        return np.zeros(len(offsets), np.int64), np.zeros(0, np.uint32)
    text = _LETTERS[data]
    wide, letter = text.astype(np.uint32), (text != 32).astype(np.uint8)
    codes = wide[:-3] | (wide[1:-2] << 8) | (wide[2:-1] << 16) | (wide[3:] << 24)
    valid = letter[:-3] + letter[1:-2] + letter[2:-1] + letter[3:] >= 3
    for back in (1, 2, 3):  # runs that would reach into the next text
        at = offsets[1:] - back
        valid[at[(at >= offsets[:-1]) & (at < len(valid))]] = False
    found = np.flatnonzero(valid)
    return np.searchsorted(found, offsets), codes[found]


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    spread = mix(codes.astype(np.uint64) + np.uint64(1))
    return (spread >> np.uint64(64 - SLOT_BITS)).astype(np.int64), (spread & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


@dataclass
class LanguageFilter:
    """Languages, the slots (a column for every 64 languages) and the share of false hits for each language."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray
    commonest: str

    def counts(self, first: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """For each text and language, how many n-grams the language knows, without those due to chance."""
        one, two = _slots(codes)
        total = np.diff(first)
        out = np.zeros((len(total), len(self.languages)))
        for part in range(self.masks.shape[1]):
            known = self.masks[one, part] & self.masks[two, part]
            for bit, index in enumerate(range(part * 64, min(part * 64 + 64, len(self.languages)))):
                hits = np.concatenate([[0], np.cumsum((known >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
                share = self.chance[index]
                out[:, index] = (hits[first[1:]] - hits[first[:-1]] - total * share) / (1 - share)
        return np.maximum(out, 0)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (the language's part of all languages' counts) of each text."""
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        first, codes = ngrams(column)
        counts = self.counts(first, codes)
        best, total = counts.argmax(axis=1), counts.sum(axis=1)
        score = counts[np.arange(len(counts)), best] / np.maximum(total, 1e-9)
        # N-grams take all bytes beyond ASCII for letters, also those of dashes and quotes.
        letter = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = [(self.languages[b] if t > 0 else self.commonest) if has else UNDETERMINED
                 for b, t, has in zip(best, total, letter)]
        return names, np.where(letter, score, 0.0)


def build_filter(counts: list[tuple[str, int, int]]) -> LanguageFilter:
    """The filter over ``(language, n-gram code, count)`` rows, each code used by its language."""
    totals: dict[str, int] = {}
    for name, _, count in counts:
        totals[name] = totals.get(name, 0) + count
    languages = sorted(totals)
    masks = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 64))), np.uint64)
    for index, name in enumerate(languages):
        codes = np.array([code for language, code, _ in counts if language == name], np.uint64)
        for slots in _slots(codes):
            masks[slots, index // 64] |= np.uint64(1 << index % 64)
    filled = [float(((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()) for i in range(len(languages))]
    commonest = min(languages, key=lambda x: (-totals[x], x)) if languages else UNDETERMINED
    return LanguageFilter(languages, masks, np.array(filled) ** 2, commonest)


def fit(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageFilter:
    """Build the filter from about ``rows`` rows of ``docs`` (doc_id, text, lang); null languages are left out."""
    sample = bounded_sample(docs.where("lang is not null").select("doc_id", "text", "lang"), "doc_id", rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names = part.column("lang").dictionary_encode()
            first, codes = ngrams(part.column("text"))
            keys = (np.repeat(names.indices.to_numpy(), np.diff(first)).astype(np.uint64) << np.uint64(32)) | codes
            found, times = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array((found >> np.uint64(32)).astype(np.int32))),
                 pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(times.astype(np.int64))],
                ["lang", "code", "n"])

    found = sample.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    totals = found.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = found.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    used = shares.where(F.col("share") >= LEAST_SHARE)
    most = used.groupBy("code").agg(F.max("share").alias("most"))
    kept = used.join(most, "code").where(F.col("share") >= STRAY * F.col("most"))
    return build_filter([tuple(r) for r in kept.select("lang", "code", "n").collect()])


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names, score = shared.value.predict(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the fitting."""
    docs = documents(spark, source_dir)
    held_out = learning.in_fold("doc_id", 4, 2)
    return identify(docs, fit(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
