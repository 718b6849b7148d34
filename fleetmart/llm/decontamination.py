"""Find benchmark passages in training documents, also where a few words were changed.

Fixed masks are laid over every run of ``SPAN`` words; a mask hashes only the
words it selects, so a changed word under a gap doesn't matter. Runs whose hash
also occurs in a benchmark item are joined with it. Around each such hit the
words of both sides are compared one by one: ``SPAN`` words in a row of which at
least ``LEAST_EQUAL`` are equal make the document a leak.

Items of fewer than ``SPAN`` words are searched as a whole and word for word, by
a hash of all their words. Those of fewer than ``LEAST_WORDS`` are everyday phrases,
which say nothing about where a document comes from. They are not searched;
``unsearched_items`` lists them.

Words are runs of letters and digits in lower case, so punctuation doesn't
count; in scripts written without spaces each character is a word. Null and
empty texts leak nothing. Repeated documents and items are each judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.text import Words, documents, mix, slices

#: Which of 13 words each mask compares. Any two places lie under gaps of one mask, so every run of 13 words
#: with at most two changed ones is found. (The gaps are the lines of the Fano plane, each of its points two places.)
MASKS = ("1111001101000", "1110110000110", "1001100011011", "1000011110101",
         "0111010011101", "0110101110011", "0001111101110")
SPAN = len(MASKS[0])
LEAST_EQUAL = 11
#: Words of the shortest item that is searched.
LEAST_WORDS = 6
#: Bits of the filter that keeps most runs out of the join. Its size is fixed; a huge benchmark only makes it less sharp.
FILTER_BITS = 24
_SIDE = SPAN - 1


def masked_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of every run of ``SPAN`` words under each mask."""
    last = np.repeat(words.first[1:], words.counts) - SPAN
    starts = np.flatnonzero(np.arange(len(words.hashes)) <= last)
    hashes = []
    for number, mask in enumerate(MASKS):
        total = np.full(len(starts), number + 1, np.uint64)
        for place in (i for i, bit in enumerate(mask) if bit == "1"):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words.hashes[starts + place]
        hashes.append(mix(total))
    return np.tile(starts, len(MASKS)), np.concatenate(hashes)


def short_runs(words: Words, sizes: list[int], whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start word, hash and size of every run of ``sizes`` words; with ``whole`` only those that are a whole text."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for size in sizes:
        starts, hashes = words.windows(size)
        if whole:
            kept = np.isin(starts, words.first[:-1][words.counts == size])
            starts, hashes = starts[kept], hashes[kept]
        found.append((starts, hashes, np.full(len(starts), size)))
    return tuple(np.concatenate(column) for column in zip(*found))


def surroundings(words: Words, starts: np.ndarray, blank: int) -> np.ndarray:
    """32-bit hashes of the words around each run, ``blank`` where the text has none."""
    short = np.concatenate([words.hashes.astype(np.uint32) | np.uint32(2), [np.uint32(blank)]])
    at = starts[:, None] + np.arange(-_SIDE, SPAN + _SIDE)
    text = np.searchsorted(words.first, starts, side="right") - 1
    inside = (at >= words.first[text][:, None]) & (at < words.first[text + 1][:, None])
    return short[np.where(inside, at, len(words.hashes))]


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the filter for each hash."""
    keep = np.uint64((1 << FILTER_BITS) - 1)
    return hashes & keep, (hashes >> np.uint64(FILTER_BITS)) & keep


def runs(texts: DataFrame, key: str, blank: int, only: np.ndarray | None = None,
         sizes: list[int] | None = None) -> DataFrame:
    """``key``, run ``hash``, ``start``, ``size`` and the words ``around`` the run, for the runs that pass the filter ``only``.

    Besides the masked runs, there are all runs of ``sizes`` words, or without ``sizes`` the texts too short for a mask.
    """
    shared = None if only is None else texts.sparkSession.sparkContext.broadcast(only)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"), lower=True, keep="script")
            starts, hashes = masked_runs(words)
            short = short_runs(words, range(LEAST_WORDS, SPAN) if sizes is None else sizes, sizes is None)
            size = np.concatenate([np.full(len(starts), SPAN), short[2]])
            starts, hashes = np.concatenate([starts, short[0]]), np.concatenate([hashes, short[1]])
            if shared is not None:
                one, two = _bits(hashes)
                kept = np.flatnonzero(shared.value[one])
                kept = kept[shared.value[two[kept]]]
                starts, hashes, size = starts[kept], hashes[kept], size[kept]
            text = np.searchsorted(words.first, starts, side="right") - 1
            if (size < SPAN).any():  # a text may hold a short run very often; its first place is enough
                order = np.lexsort((starts, hashes, text))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (np.diff(text[order]) == 0) & (hashes[order[1:]] == hashes[order[:-1]])
                kept = np.flatnonzero(~again | (size == SPAN))
                starts, hashes, size, text = starts[kept], hashes[kept], size[kept], text[kept]
            around = surroundings(words, starts, blank)
            yield pa.RecordBatch.from_arrays(
                [part.column(key).take(pa.array(text)), pa.array(hashes.view(np.int64)),
                 pa.array(starts - words.first[text]), pa.array(size), pa.array([row.tobytes() for row in around], pa.binary())],
                ["key", "hash", "start", "size", "around"])

    return (texts.select(key, "text").mapInArrow(find, "key long, hash long, start long, size long, around binary")
            .withColumnRenamed("key", key))


def hash_filter(found: DataFrame) -> np.ndarray:
    """One flag for each of ``2 ** FILTER_BITS`` places, set where a run's hash falls."""
    keep = (1 << FILTER_BITS) - 1
    places = found.select(F.explode(F.array(
        F.col("hash").bitwiseAND(keep), F.shiftrightunsigned("hash", FILTER_BITS).bitwiseAND(keep))).alias("place"))
    # 64 places to a row: there are at most 2 ** 18 rows, however large the benchmark is.
    packed = (places.groupBy(F.shiftright("place", 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas())
    words = np.zeros((1 << FILTER_BITS) // 64, np.uint64)
    words[packed["word"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.int64).view(np.uint64)
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the hits around which enough words are equal; ``equal`` is the largest count in a run.

    Of a short item all words must be equal.
    """
    width = SPAN + 2 * _SIDE
    for batch in batches:
        sides = [np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint32).reshape(-1, width)
                 for name in ("around", "other")]
        total = np.cumsum(np.pad(sides[0] == sides[1], ((0, 0), (1, 0))), axis=1)
        equal = (total[:, SPAN:] - total[:, :-SPAN]).max(axis=1, initial=0)
        size = batch.column("size").to_numpy()
        whole = total[np.arange(len(size)), _SIDE + size] - total[:, _SIDE]
        equal = np.where(size < SPAN, whole, equal)
        kept = pa.array(np.flatnonzero(equal >= np.where(size < SPAN, size, LEAST_EQUAL)))
        names = ["doc_id", "hash", "other", "start"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name).take(kept) for name in names),
                                          pa.array(equal.astype(np.int64)).take(kept)], [*names, "equal"])


def unsearched_items(benchmark: DataFrame) -> DataFrame:
    """``item_id`` and ``n_words`` of the rows of ``benchmark`` that are too short to be searched."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"), lower=True, keep="script")
            yield pa.RecordBatch.from_arrays([part.column("item_id"), pa.array(words.counts)], ["item_id", "n_words"])

    return benchmark.select("item_id", "text").mapInArrow(count, "item_id long, n_words long").where(F.col("n_words") < LEAST_WORDS)


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Places of documents that match one of ``items``: ``doc_id``, ``hash``, ``other``, ``start`` and number of ``equal`` words.

    ``items`` are the runs of a benchmark. A run that many items share is compared once; ``hash`` and ``other`` tell which it is.
    Runs are found and compared in tasks of their own, so no task holds two Python workers at once.
    """
    sizes = sorted(row["size"] for row in items.where(F.col("size") < SPAN).select("size").distinct().collect())
    hits = runs(docs, "doc_id", 0, hash_filter(items), sizes).drop("size").repartition("doc_id")
    pairs = hits.join(items.select("hash", "size", F.col("around").alias("other")).distinct(), "hash")
    return pairs.select("doc_id", "hash", "start", "size", "around", "other").mapInArrow(
        _compare, "doc_id long, hash long, other binary, start long, equal long")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold: ``doc_id``, ``item_id``, first word of the passage, most equal words in a run.

    A row for each pair of document and item; documents without any passage have none.
    """
    items = runs(benchmark, "item_id", 1)
    owners = items.select("item_id", "hash", F.col("around").alias("other")).distinct()
    return find_passages(docs, items).join(owners, ["hash", "other"]).groupBy("doc_id", "item_id").agg(
        F.min("start").alias("start_word"), F.max("equal").alias("equal_words"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_leaks(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without those that hold a passage of ``source_dir``'s benchmark."""
    leaks = find_passages(docs, runs(spark.read.parquet(f"{source_dir}/benchmark.parquet"), "item_id", 1))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
