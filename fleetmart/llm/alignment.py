"""Which tokens of two tokenizers cover the same text, and how often pairs of them do.

Both tokenizers encode a text with a blank in front. Where a token of each ends at
the same byte, both sequences can be cut. The cuts are found by divide and conquer: a
common end near the middle is looked up by bisection, then both halves are searched
alike; a stretch without a common end is a group. Within a group, tokens whose bytes
overlap are linked. How often a pair of ids is linked in all texts says how well they
match.

A block of texts is kept as numbers of words, beside the links of each distinct word.
The pairs of a block are counted together before they are shuffled, and each block gets
the totals of its own pairs back. So neither a table of all pairs nor the links of a
common pair have to fit anywhere.

Null and empty texts have no tokens. Neither have texts that a tokenizer doesn't give
back byte for byte. Rows that repeat a ``doc_id`` are aligned each by itself.
"""

from __future__ import annotations

import os
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetmart.llm.text import documents, slices
from fleetmart.llm.word_memory import WordMemory, letters_of_bytes
from fleetmart.session import shared_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Text whose links are counted together.
BLOCK_BYTES = 1 << 21
#: A link is one number: the first id times this, plus the second.
_BASE = 1 << 32


def shared_cuts(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """The places in two rising lists of token ends that hold the same end; the last of both do."""
    found, todo = [(len(a) - 1, len(b) - 1)], [(0, len(a) - 1, 0, len(b) - 1)]
    while todo:
        low, high, left, right = todo.pop()  # a[low:high] and b[left:right] lie between known cuts
        middle = (low + high) // 2
        for step in range(high - low):  # the middle, then its neighbours in turn
            at = middle + (step + 1) // 2 * (-1 if step % 2 else 1)
            other = bisect_left(b, a[at], left, right)
            if other < right and b[other] == a[at]:
                found.append((at, other))
                if low < at and left < other:
                    todo.append((low, at, left, other))
                if at + 1 < high and other + 1 < right:
                    todo.append((at + 1, high, other + 1, right))
                break
    found.sort()
    return found


def align(a: list[int], b: list[int], a_sizes: Iterable[int], b_sizes: Iterable[int]) -> tuple[list[int], str]:
    """Links and groups of two token sequences of the same bytes.

    Groups read ``a1,a2|b1;a3|b2``: ids of the first, then of the second sequence.
    """
    if len(a) == 1 or len(b) == 1:  # no cut is possible
        return [x * _BASE + y for x in a for y in b], ",".join(map(str, a)) + "|" + ",".join(map(str, b))
    a_ends, b_ends = list(accumulate(a_sizes)), list(accumulate(b_sizes))
    links, groups, i, j = [], [], 0, 0
    for last, other in shared_cuts(a_ends, b_ends):
        if i == last and j == other:  # most groups are one token each
            links.append(a[i] * _BASE + b[j])
            groups.append(f"{a[i]}|{b[j]}")
        else:
            groups.append(",".join(map(str, a[i:last + 1])) + "|" + ",".join(map(str, b[j:other + 1])))
            while i < last or j < other:
                links.append(a[i] * _BASE + b[j])
                end, second = a_ends[i], b_ends[j]
                i, j = i + (end <= second), j + (second <= end)
            links.append(a[i] * _BASE + b[j])
        i, j = last + 1, other + 1
    return links, ";".join(groups)


class Aligner:
    """Aligns words, each with the blank before it."""

    def __init__(self, byte_model: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.first = Tokenizer.from_str(byte_model)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=piece_model)
        letters = letters_of_bytes()
        self.a_bytes = {i: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
                        for token, i in self.first.get_vocab().items()}
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(len(self.second)) for piece in [self.second.id_to_piece(i)]]
        self.memory = WordMemory(self.work, np.int64, most=250_000)

    def work(self, words: list[str]) -> tuple[list[list[int]], list[str]]:
        """For each word: its numbers of tokens and groups, then its links. A word that isn't given back has none."""
        values, notes = [], []
        firsts = self.first.encode_batch_fast([" " + word for word in words], add_special_tokens=False)
        for word, one, b in zip(words, firsts, self.second.encode(words, num_threads=1)):
            a, whole = one.ids, (" " + word).encode()
            a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            links, groups = [], ""
            if b"".join(a_bytes) == whole == b"".join(b_bytes):
                links, groups = align(a, b, map(len, a_bytes), map(len, b_bytes))
            values.append([len(a), len(b), groups.count("|"), *links])
            notes.append(groups)
        return values, notes

    def block(self, texts: pa.Array) -> tuple[list[tuple[int, int, int, str, int, int]], list[np.ndarray]]:
        """For each text its numbers of tokens and groups, the groups, and from where to where its words go; and the table of words.

        The table has the number of each word in the order of the texts, and for each distinct word how often it occurs,
        how many links it has, and the links.
        """
        totals, whole, lengths = np.zeros((len(texts), 3), np.int64), np.ones(len(texts), bool), np.zeros(len(texts), np.int64)
        groups: list[list[str]] = [[] for _ in range(len(texts))]
        numbers, sizes, links, size, memory = [], [], [], 0, self.memory
        for owners, begins, places in memory.read(texts, BLOCK_BYTES):
            distinct, own = np.unique(places, return_inverse=True)
            counts = memory.values[memory.begins[distinct][:, None] + np.arange(3)]
            np.add.at(totals, owners, np.add.reduceat(counts[own], begins[:-1], axis=0))
            np.add.at(lengths, owners, np.diff(begins))
            np.logical_and.at(whole, owners, np.minimum.reduceat(counts[own, 2], begins[:-1]) > 0)
            notes = list(map(memory.notes.__getitem__, places.tolist()))
            for owner, a, b in zip(owners.tolist(), begins.tolist(), begins[1:].tolist()):
                groups[owner].append(";".join(notes[a:b]))
            numbers.append(own + size)
            sizes.append(memory.sizes[distinct] - 3)
            links.append(memory.joined(distinct, 3))
            size += len(distinct)
        ends = np.cumsum(lengths)
        rows = [(*totals[i].tolist(), ";".join(groups[i]), end - length, end) if good else (0, 0, 0, "", 0, 0)
                for i, (good, end, length) in enumerate(zip(whole.tolist(), ends.tolist(), lengths.tolist()))]
        words = np.concatenate([np.zeros(0, np.int64), *numbers])
        # Words of texts that have no tokens don't count.
        times = np.bincount(words[np.repeat(whole, lengths)], minlength=size)
        return rows, [words, times, *(np.concatenate([np.zeros(0, np.int64), *x]) for x in (sizes, links))]


@lru_cache(maxsize=1)
def _aligner(byte_model: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_model, piece_model)


_TABLE = ("words", "times", "sizes", "links")
_BLOCK = ("from_word", "to_word", "block", *_TABLE)
_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()),
                      *((name, pa.binary() if name in _TABLE else pa.int64()) for name in _BLOCK)])


def _unpack(column: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(column), np.int64)


def align_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """For each row of ``docs`` its numbers of tokens and groups, and the ``groups``.

    The other columns are for :func:`rate_links`. They say where in a ``block`` the text's words are, and the
    block's first row holds the table of its words, compressed.
    ``folder`` has the tokenizer files and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as one, open(os.path.join(folder, PIECE_FILE), "rb") as two:
        shared = docs.sparkSession.sparkContext.broadcast((one.read(), two.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, first = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        for block, part in enumerate(slices(batches, most=BLOCK_BYTES), first):
            rows, table = aligner.block(part.column("text"))
            columns = [part.column("doc_id").to_pylist(), *zip(*rows), [block] * len(rows),
                       *([zstandard.compress(values.tobytes()), *[None] * (len(rows) - 1)] for values in table)]
            yield pa.RecordBatch.from_pydict(dict(zip(_ALIGNED.names, columns)), _ALIGNED)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, from_word long, to_word long, block long, "
             "words binary, times binary, sizes binary, links binary")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and how often it is linked, for each ``block``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *table in zip(*(column.to_pylist() for column in batch.columns)):
                times, sizes, links = map(_unpack, table)
                pairs, own = np.unique(links, return_inverse=True)
                found = np.bincount(own, np.repeat(times, sizes), len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(found)],
                                                 ["block", "pair", "count"])

    return (aligned.where("links IS NOT NULL").select("block", "times", "sizes", "links")
            .mapInArrow(count, "block long, pair long, count long").where("count > 0"))


def _rate(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """Links of each text of a block, those with the best count of their second id, and the sum of all counts."""
    totals = totals.sort_by("pair")
    table = rows.filter(pc.is_valid(rows.column("links")))
    words, _, sizes, links = (_unpack(table.column(name)[0].as_py()) for name in _TABLE)
    at = np.searchsorted(totals.column("pair").to_numpy(), links)
    begin, end = rows.column("from_word").to_numpy(), rows.column("to_word").to_numpy()
    ends = np.append(0, np.cumsum(sizes))
    for name, column in (("n_links", None), ("n_best", "best"), ("count_sum", "total")):
        # Pairs of texts without tokens may have no total; nothing asks for their words.
        of_links = np.append(totals.column(column).to_numpy(), 0)[np.minimum(at, len(totals))] if column else np.ones(len(links), np.int64)
        of_words = np.diff(np.append(0, np.cumsum(of_links))[ends])
        until = np.append(0, np.cumsum(of_words[words]))
        rows = rows.append_column(name, pa.array(until[end] - until[begin]))
    return rows.drop_columns([*_BLOCK])


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` of each row instead of the columns about words.

    ``aligned`` is read more than once, so it should be stored.
    """
    counts = pair_counts(aligned)
    totals = counts.groupBy("pair").agg(F.sum("count").alias("total"))
    second = F.col("pair") % _BASE
    # There are as many rows here as pairs of ids that share bytes, however large the corpus is.
    rated = totals.withColumn("best", (F.col("total") == F.max("total").over(Window.partitionBy(second))).cast("long"))
    asked = counts.select("block", "pair").join(rated, "pair")
    kept = [field for field in aligned.schema if field.name not in _BLOCK]
    kind = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in kept),
                      "n_links long, n_best long, count_sum long"])
    return aligned.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(_rate, kind)


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual the links between their tokens are."""
    aligned = align_texts(documents(spark, source_dir)).withColumn(
        "groups", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).withColumnRenamed("groups", "groups_sha256")
    # A written table is compressed, which a checkpoint isn't.
    path = f"{shared_dir(spark)}/alignment-{uuid.uuid4()}"
    aligned.write.parquet(path)
    return rate_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
