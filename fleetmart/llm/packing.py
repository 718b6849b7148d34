"""Pack documents into as few training sequences of a fixed length as possible.

Each document becomes token ids with an end mark. Only documents longer than a
sequence are cut. How often each length occurs is all that best-fit packing needs:
from the longest length down, pieces go to the sequences whose free space they fill
best, many alike at once. The plan so has a size that depends on the sequence length
and not on the corpus. Pieces are numbered within their length, and each takes the
planned slot of its number.

Null and empty texts are the end mark alone. Rows that repeat a ``doc_id`` are packed
each by itself.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetmart.llm.text import documents, slices
from fleetmart.llm.word_memory import WordMemory, letters_of_bytes, spaces_and_stops
from fleetmart.session import shared_dir

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces of one length that are numbered, or slots that are written out, in one go.
_BLOCK = 2_000
#: Words of printable ASCII characters and of Latin and Cyrillic letters that need no Unicode rule but lower case.
_PLAIN_WORD = re.compile(r"[!-~À-\u012f\u0131-\u024f\u0400-\u045f]*")
#: How the vocabulary splits them, in lower case.
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|(?:[^\s\w]|_)+")
#: Text that is encoded at once; the more there is, the more words repeat.
_SLICE = 1 << 22
_KNOWN_PIECES = 300_000


def default_tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache(maxsize=1)
def _word_ids(model: str) -> WordMemory:
    """The token ids of words by the tokenizer ``model``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    tokenizer = Tokenizer.from_str(model)

    model, known = tokenizer.model, {}
    letters = {byte: letter for letter, byte in letters_of_bytes().items()}

    def piece_ids(piece: str) -> tuple[int, ...]:
        if piece not in known:
            written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(letters)
            known[piece] = tuple([token.id for token in model.tokenize(written)])
        return known[piece]

    def plain_ids(word: str) -> tuple[int, ...]:
        word = word.lower()
        return piece_ids(word) if word.isalpha() else tuple(chain.from_iterable(map(piece_ids, _PLAIN_PIECES.findall(word))))

    def work(words: list[str]) -> tuple[list[Sequence[int]], list[str]]:
        if len(known) > _KNOWN_PIECES:
            known.clear()
        # "<|" may begin a special token.
        plain = [_PLAIN_WORD.fullmatch(word) is not None and "<|" not in word for word in words]
        others = iter(tokenizer.encode_batch_fast([w for w, is_plain in zip(words, plain) if not is_plain], add_special_tokens=False))
        return [plain_ids(word) if is_plain else next(others).ids for word, is_plain in zip(words, plain)], []

    # This vocabulary has no white space, so all of it may part words, and stops are no part of a word.
    return WordMemory(work, np.dtype("<u4"), spaces_and_stops)


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, most: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """The token ``ids`` (little-endian unsigned 32-bit) of each document, in pieces of at most ``most`` tokens.

    ``piece`` counts from 0, ``start`` is the number of the document's tokens before it.
    """
    path = tokenizer_file or default_tokenizer_file()
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, end = _word_ids(shared.value), np.array([end_id], "<u4")
        for part in slices(batches, most=_SLICE):
            tokens: list[list[np.ndarray]] = [[] for _ in range(part.num_rows)]
            for owners, begins, places in memory.read(part.column("text")):
                cuts = np.concatenate([[0], np.cumsum(memory.sizes[places])])[begins].tolist()
                ids = memory.joined(places)
                for owner, a, b in zip(owners.tolist(), cuts, cuts[1:]):
                    tokens[owner].append(ids[a:b])
            rows = []
            for doc_id, found in zip(part.column("doc_id").to_pylist(), tokens):
                ids = np.concatenate([*found, end])
                rows += [(doc_id, number, at, min(most, len(ids) - at), ids[at:at + most].tobytes())
                         for number, at in enumerate(range(0, len(ids), most))]
            yield pa.RecordBatch.from_pydict(dict(zip(_PIECES.names, zip(*rows))), _PIECES)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


class Slots(NamedTuple):
    """Places for ``count`` pieces of one ``length``, those numbered from ``first_rank`` on.

    Each sequence from ``first_sequence`` on takes ``each`` of them, from ``offset`` on.
    """

    length: int
    first_rank: int
    count: int
    each: int
    first_sequence: int
    offset: int


def plan_slots(counts: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> list[Slots]:
    """Best-fit packing, longest first, of ``counts[length]`` pieces of each length into sequences of ``size`` tokens.

    Sequences with the same free space are handled as ranges, so the work depends on the number of lengths.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # free space: ranges of sequences (first, how many)
    spaces: list[int] = []
    opened, plan = 0, []

    def give_back(space: int, first: int, many: int) -> None:
        if space and many:
            if space not in free:
                free[space] = []
                insort(spaces, space)
            free[space].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, many = free[space].pop()
                if not free[space]:
                    del free[space], spaces[at]
            else:
                space, first, many = size, opened, -(-left // (size // length))
                opened += many
            each = min(space // length, left)
            used = min(many, left // each)
            plan.append(Slots(length, rank, used * each, each, first, size - space))
            give_back(space - each * length, first, used)
            give_back(space, first + used, many - used)
            rank, left = rank + used * each, left - used * each
    return plan


def with_rank(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``rank``: each piece's number among those of its length, from 0.

    Pieces of a common length are numbered in blocks, chosen by a hash, so no length has to fit into one task.
    """
    blocks = counts.select("length", F.ceil(F.col("count") / _BLOCK).alias("blocks"))
    placed = pieces.join(F.broadcast(blocks), "length").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "piece"), "blocks")).drop("blocks")
    before = placed.groupBy("length", "block").count().select(
        "length", "block", (F.sum("count").over(Window.partitionBy("length").orderBy("block")) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece"))
    return (placed.withColumn("own", own).join(before, ["length", "block"])
            .withColumn("rank", F.col("before") + F.col("own") - 1).drop("block", "own", "before"))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length) with the ``sequence_id`` and the ``offset`` in it that each takes.

    ``pieces`` is read more than once, so it should be stored.
    """
    counts = pieces.groupBy("length").count()
    known = {row["length"]: row["count"] for row in counts.collect()}  # at most ``size`` lengths
    spark = pieces.sparkSession
    plan = spark.createDataFrame(plan_slots(known, size), "length long, first_rank long, count long, each long, first_sequence long, offset long")
    number = F.col("from") + F.col("step")
    slots = (plan.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(_BLOCK).cast("long"))))
             .repartition("length", "from")
             .withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.lit(_BLOCK), F.col("count") - F.col("from")) - 1)))
             .select("length", (F.col("first_rank") + number).alias("rank"),
                     (F.col("first_sequence") + F.floor(number / F.col("each"))).alias("sequence_id"),
                     (F.col("offset") + number % F.col("each") * F.col("length")).alias("offset")))
    lengths = spark.createDataFrame(list(known.items()), "length long, count long")
    return with_rank(pieces, lengths).join(slots, ["length", "rank"]).select(*pieces.columns, "sequence_id", "offset")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 4096 tokens."""
    shared_dir(spark)  # names the checkpoint folder where the session does not
    pieces = token_pieces(documents(spark, source_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces.checkpoint())
