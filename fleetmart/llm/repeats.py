"""Remove passages that an earlier document holds already, found with suffix automata.

A window is ``WINDOW`` words in a row. Each word goes that lies in a window which
also occurs in a document with a smaller id.

0. Exact copies of an earlier text go as a whole and take no further part.
1. Every window is filed under the least hash of its short word runs. Equal windows
   are filed alike, and neighbouring windows mostly too, so there are few entries.
2. Entries that two documents or more share lead to the passages worth comparing.
3. The passages of one entry meet in one task, by document id. There the earlier
   ones form a suffix automaton, the reference, and each next document is streamed
   through it: where the automaton has matched ``WINDOW`` words or more, the passage
   is a repeat. Then the document's own new passages join the reference.
4. Entries that more than ``MOST_IN_REFERENCE`` documents share would make a large
   reference in one task. Their windows are compared by hash instead, which Spark
   combines before it moves them. The result is the same.

Null and empty texts have no words. Rows with the same id never remove words from
each other, and a row without an id neither loses words nor removes any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.text import Words, documents, slices

WINDOW = 50
#: Words in the short runs whose hashes file a window.
RUN = 8
#: Passages of one entry have 99 words at most, so this many make an automaton of about 200 MB at most.
MOST_IN_REFERENCE = 3000


def filed_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring windows filed alike: entry, first window's start and last window's start."""
    starts, hashes = words.windows(RUN)
    if not len(starts):
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2
    least = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    least[starts] = hashes
    width, wide = WINDOW - RUN + 1, 1
    while wide * 2 <= width:  # least of 1, 2, 4, ... runs from each place on
        least[:-wide] = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    if rest := width - wide:
        least[:-rest] = np.minimum(least[:-rest], least[rest:])
    last = np.repeat(words.first[1:], words.counts) - WINDOW
    whole = np.flatnonzero(np.arange(len(words.hashes)) <= last)
    entry = least[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (entry[1:] != entry[:-1]) | (np.diff(whole) > 1) | np.isin(whole[1:], words.first)
    begin = np.flatnonzero(new)
    return entry[begin], whole[begin], whole[np.append(begin[1:], len(whole)) - 1] if len(begin) else whole


def entries(docs: DataFrame) -> DataFrame:
    """``entry``, ``doc_id`` and ``text_hash`` of all stretches of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"))
            entry, first, _ = filed_windows(words)
            text = np.searchsorted(words.first, first, side="right") - 1
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(entry.view(np.int64)), part.column("doc_id").take(at), part.column("text_hash").take(at)],
                ["entry", "doc_id", "text_hash"])

    return docs.where("doc_id is not null").select("doc_id", "text_hash", "text").mapInArrow(
        run, "entry long, doc_id long, text_hash long")


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_hash`` of the documents whose whole text an earlier one has."""
    known = docs.where("doc_id is not null").select("doc_id", "text_hash")
    first = known.groupBy("text_hash").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    return known.join(first, "text_hash").where("doc_id > holder").select("doc_id", "text_hash").distinct()


def passages(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The stretches of ``docs`` filed under their ``wanted`` entries, with a 32-bit hash for each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"))
            entry, first, last = filed_windows(words)
            text = np.searchsorted(words.first, first, side="right") - 1
            lists = part.column("entries")
            sizes = np.diff(lists.offsets.to_numpy())
            known = np.stack([np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64),
                              lists.flatten().to_numpy().view(np.uint64)], axis=1)
            known = np.unique(known.view([("text", np.uint64), ("entry", np.uint64)]))
            own = np.stack([text.astype(np.uint64), entry], axis=1).view([("text", np.uint64), ("entry", np.uint64)])
            kept = np.flatnonzero(np.isin(own.ravel(), known.ravel()))
            short = words.hashes.astype(np.uint32)
            at = pa.array(text[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(entry[kept].view(np.int64)), part.column("doc_id").take(at), part.column("text_hash").take(at),
                 pa.array(first[kept] - words.first[text[kept]]),
                 pa.array([short[a:b + WINDOW].tobytes() for a, b in zip(first[kept], last[kept])], pa.binary())],
                ["entry", "doc_id", "text_hash", "start", "words"])

    return docs.join(wanted, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "entries").mapInArrow(
        run, "entry long, doc_id long, text_hash long, start long, words binary")


class SuffixAutomaton:
    """Recognises every run of words of the passages added to it."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths, self.last, self.parts = [-1], [0], 0, 0

    def _extend(self, word: int) -> None:
        state = len(self.moves)
        self.moves.append({})
        self.links.append(0)
        self.lengths.append(self.lengths[self.last] + 1)
        at = self.last
        while at >= 0 and word not in self.moves[at]:
            self.moves[at][word] = state
            at = self.links[at]
        if at >= 0:
            to = self.moves[at][word]
            if self.lengths[to] == self.lengths[at] + 1:
                self.links[state] = to
            else:
                copy = len(self.moves)
                self.moves.append(dict(self.moves[to]))
                self.links.append(self.links[to])
                self.lengths.append(self.lengths[at] + 1)
                while at >= 0 and self.moves[at].get(word) == to:
                    self.moves[at][word] = copy
                    at = self.links[at]
                self.links[to] = self.links[state] = copy
        self.last = state

    def add(self, words: list[int]) -> None:
        """Add a passage, parted from the others by a mark that no text holds."""
        self.parts -= 1
        for word in (*words, self.parts):
            self._extend(word)

    def matches(self, words: list[int]) -> list[int]:
        """For each word, how many words up to it form a run that was added."""
        state = length = 0
        out = []
        for word in words:
            while state and word not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            if word in self.moves[state]:
                state = self.moves[state][word]
                length += 1
            out.append(length)
        return out


class Reference:
    """The passages of one entry in the documents so far."""

    def __init__(self) -> None:
        self.seen: set[bytes] = set()
        self.automaton: SuffixAutomaton | None = None

    def repeated(self, passage: bytes) -> tuple[list[tuple[int, int]], bool]:
        """Word ranges of ``passage`` covered by windows that occur in the reference, and whether it occurs as a whole.

        Windows of different passages may cover all words although other windows of ``passage`` are new.
        """
        if passage in self.seen:
            return [(0, len(passage) // 4)], True
        if not self.seen:
            return [], False
        if self.automaton is None:
            self.automaton = SuffixAutomaton()
            for known in sorted(self.seen):
                self.automaton.add(np.frombuffer(known, np.uint32).tolist())
        ranges: list[tuple[int, int]] = []
        lengths = self.automaton.matches(np.frombuffer(passage, np.uint32).tolist())
        for end, length in enumerate(lengths, 1):
            if length >= WINDOW:
                start = ranges.pop()[0] if ranges and ranges[-1][1] >= end - WINDOW else end - WINDOW
                ranges.append((start, end))
        return ranges, lengths[-1] == len(lengths)

    def add(self, passage: bytes) -> None:
        if passage not in self.seen:
            self.seen.add(passage)
            if self.automaton is not None:
                self.automaton.add(np.frombuffer(passage, np.uint32).tolist())


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated words in passages that come sorted by entry and document."""
    entry = document = None
    reference, waiting = Reference(), []
    for batch in batches:
        out: list[tuple[int, int, int, int]] = []
        for to, doc, text, start, words in zip(*(column.to_pylist() for column in batch.columns)):
            if to != entry:
                entry, document, reference, waiting = to, doc, Reference(), []
            elif doc != document:
                for passage in waiting:
                    reference.add(passage)
                document, waiting = doc, []
            found, whole = reference.repeated(words)
            out += [(doc, text, start + a, start + b) for a, b in found]
            if not whole:
                waiting.append(words)
        columns = zip(*out) if out else ([],) * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_hash", "start", "end"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of the passages, with its hash."""
    for batch in batches:
        words = Words.__new__(Words)
        flat = [np.frombuffer(x, np.uint32) for x in batch.column("words").to_pylist()]
        words.counts = np.array([len(x) for x in flat], np.int64)
        words.first = np.concatenate([[0], np.cumsum(words.counts)])
        words.hashes = np.concatenate([np.zeros(0, np.uint32), *flat]).astype(np.uint64)
        starts, hashes = words.windows(WINDOW)
        text = np.searchsorted(words.first, starts, side="right") - 1
        at = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(at), batch.column("text_hash").take(at),
             pa.array(batch.column("start").to_numpy()[text] + starts - words.first[text])],
            ["window", "doc_id", "text_hash", "start"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Word ranges of ``docs`` (doc_id, text, text_hash) that windows of earlier documents cover; ends may lie beyond the text."""
    copies = later_copies(docs)
    found = entries(docs).join(copies, ["doc_id", "text_hash"], "left_anti")
    shared = (found.groupBy("entry").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
              .where("least < most").select("entry", (F.col("n") > MOST_IN_REFERENCE).alias("common")))
    wanted = found.join(shared, "entry").groupBy("common", "doc_id", "text_hash").agg(F.collect_set("entry").alias("entries"))
    few = passages(docs, wanted.where("not common").drop("common"))
    streamed = (few.repartition("entry").sortWithinPartitions("entry", "doc_id", "text_hash", "start")
                .mapInArrow(_stream, "doc_id long, text_hash long, start long, end long"))
    windows = passages(docs, wanted.where("common").drop("common")).mapInArrow(
        _windows, "window long, doc_id long, text_hash long, start long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    hashed = (windows.join(first, "window").where("doc_id > holder")
              .select("doc_id", "text_hash", "start", (F.col("start") + WINDOW).alias("end")))
    whole = copies.select("doc_id", "text_hash", F.lit(0).cast("long").alias("start"), F.lit(1 << 62).alias("end"))
    return streamed.unionByName(hashed).unionByName(whole)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by one space, of every row of ``docs``."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    ranges = repeated_ranges(docs).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            removed, total, kept = [], [], []
            for text, found in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist()):
                words = (text or "").encode().split()  # bytes are split at ASCII white space only
                total.append(len(words))
                if found and len(words) >= WINDOW:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, [r["start"] for r in found], 1)
                    np.add.at(edge, [min(r["end"], len(words)) for r in found], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(ranges, ["doc_id", "text_hash"], "left").select("doc_id", "text", "ranges").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document repeat earlier ones, and a digest of the rest."""
    return remove_repeats(documents(spark, source_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
