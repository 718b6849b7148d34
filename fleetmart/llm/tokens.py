"""Byte-level BPE encoding and decoding, with the merges done by a recursive DuckDB query in each task.

A task splits its texts into pieces (words with their leading blank, numbers,
runs of symbols, white space). The pieces its worker hasn't met before become rows of
adjacent tokens. The query joins these with the table of merges and contracts, in
each step, the leftmost pair of lowest rank of every piece, until no pair can be
merged. Decoding joins token ids with the bytes they stand for and puts these
together by an ordered aggregation.

A piece of more than ``LONGEST`` bytes would need as many steps as it has bytes,
so the ``tiktoken`` library merges these few. Null and empty texts have no tokens.
Very long texts are encoded and decoded in parts, between which no merge is possible.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import unicodedata
import weakref
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmart.llm.text import documents, slices
from fleetmart.llm.word_memory import text_parts

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's authors split text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts without the characters that Python's ``re`` puts in other classes; twice as fast.
PLAIN_PATTERN = re.compile(r"""'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
LONGEST = 64
#: Pieces whose tokens a Python worker remembers; beyond that it forgets those met only once.
REMEMBERED = 300_000
#: Rows of adjacent tokens, over all steps, that one recursive query may make; its memory grows with them.
MOST_ROWS = 1_000_000
#: Text that is encoded at once. Each query has a fixed cost, so few large ones are cheaper.
_SLICE = 1 << 21
#: Bytes of token ids that are decoded at once.
_DECODED_SLICE = 1 << 19
#: Characters or tokens from which a text is worked through in parts; shorter than any slice of several texts.
LONG_TEXT = 1 << 18
#: One thread, since Spark runs a task on each core, and freed memory goes back at once: the worker shares it with others.
DATABASE = {"threads": 1, "memory_limit": "200MB", "allocator_flush_threshold": "1MB",
            "allocator_bulk_deallocation_flush_threshold": "1MB"}

#: ``pairs`` has a row for each two adjacent tokens of a piece: where they start and what they are. ``best`` holds
#: the merged token, and where the left and the right one start, in one number, so its least value is the
#: leftmost pair of lowest rank.
CONTRACT = """
WITH RECURSIVE steps(piece, lpos, rpos, l, r, step) AS (
    SELECT piece, lpos, rpos, l, r, 0 FROM pairs
    UNION ALL
    SELECT s.piece,
           CASE WHEN s.lpos = (best & 255) THEN (best >> 8) & 255 ELSE s.lpos END,
           s.rpos,
           CASE WHEN s.lpos = (best & 255) THEN best >> 16 ELSE s.l END,
           CASE WHEN s.rpos = ((best >> 8) & 255) THEN best >> 16 ELSE s.r END,
           step + 1
    FROM steps s JOIN (
        SELECT piece, min((merged << 16) | (lpos << 8) | rpos) AS best
        FROM steps JOIN merges ON pair = (l << 16) | r
        GROUP BY piece) b
    ON s.piece = b.piece AND s.lpos <> ((best >> 8) & 255))
SELECT piece, l, r
FROM steps JOIN (SELECT piece, max(step) AS step FROM steps GROUP BY piece) USING (piece, step)
ORDER BY piece, lpos
"""

JOIN_BYTES = """
SELECT text, from_hex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM tokens JOIN vocabulary USING (id)
GROUP BY text ORDER BY text
"""

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Tokens and their ids, which are also their ranks, from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_rank_file() -> str:
    """The rank file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=1)
def _unlike() -> frozenset[str]:
    """Characters that ``re`` takes for letters, digits or white space otherwise than the split pattern does."""
    odd = []
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalnum() or char.isspace():
            kind = unicodedata.category(char)
            if not (kind[0] == "L" or kind == "Nd" or regex.match(r"\s", char)) or "\x1c" <= char <= "\x1f":
                odd.append(char)
    return frozenset(odd)


def split_pieces(text: str | None) -> list[str]:
    """The pieces of a text, each of which is encoded by itself."""
    if not text:
        return []
    return PLAIN_PATTERN.findall(text) if _unlike().isdisjoint(text) else regex.findall(PATTERN, text)


def cut(ids: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """``ids`` from each place in ``first`` to the next."""
    places = first.tolist()
    return [ids[a:b] for a, b in zip(places, places[1:])]


class Encoder:
    """Encodes pieces and remembers their tokens: piece ``i`` has ``ids[begins[i]:begins[i] + sizes[i]]``."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.one = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        self.long = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.db = duckdb.connect(config=DATABASE)
        merges = [(ranks[token[:cut]] << 16 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                  for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        pairs, merged = (pa.array(column, pa.int64()) for column in zip(*merges)) if merges else (pa.array([], pa.int64()),) * 2
        self.db.register("given", pa.table({"pair": pairs, "merged": merged}))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")
        self.forget()

    def close(self) -> None:
        self.db.close()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.begins, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.times = np.zeros(0, np.int64)

    def tidy(self) -> None:
        """Make room by keeping only the pieces met more than once, or none if these are too many."""
        kept = np.flatnonzero(self.times > 1)
        pieces, ids, begins, sizes = list(self.known), self.ids, self.begins[kept], self.sizes[kept]
        self.forget()
        if 0 < len(kept) <= REMEMBERED // 2:
            self.known = {pieces[i]: place for place, i in enumerate(kept.tolist())}
            ends = np.cumsum(sizes)
            self.ids = ids[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1])]
            self.begins, self.sizes, self.times = ends - sizes, sizes, np.ones(len(kept), np.int64)

    def contract(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Tokens of pieces that have between two and ``LONGEST`` bytes and are no token themselves."""
        data, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
        owner = np.repeat(np.arange(len(pieces)), sizes)
        place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        left = np.flatnonzero(place < sizes[owner] - 1)
        self.db.register("pairs", pa.table({
            "piece": owner[left], "lpos": place[left], "rpos": place[left] + 1,
            "l": self.one[data[left]], "r": self.one[data[left + 1]]}))
        found = self.db.execute(CONTRACT).fetchnumpy()
        first = np.searchsorted(found["piece"], np.arange(len(pieces) + 1))
        # The first left token and all right ones: make room for one more in front of each piece.
        ids = np.insert(found["r"], first[:-1], found["l"][first[:-1]])
        return cut(ids, first + np.arange(len(first)))

    def learn(self, pieces: set[str]) -> None:
        """Encode ``pieces`` and remember them."""
        done: dict[str, list[int] | np.ndarray] = {}
        rest: list[str] = []
        for piece in sorted(pieces):
            data = piece.encode()
            if (whole := self.ranks.get(data)) is not None:
                done[piece] = [whole]
            elif len(data) > LONGEST:
                done[piece] = self.long.encode_ordinary(piece)
            else:
                rest.append(piece)
        data = [piece.encode() for piece in rest]
        # A piece loses a row in each step, so it makes half as many rows as the square of its size.
        query = np.cumsum([len(p) ** 2 // 2 for p in data], dtype=np.int64) // MOST_ROWS
        cuts = [0, *(np.flatnonzero(np.diff(query)) + 1).tolist(), len(rest)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                done.update(zip(rest[start:end], self.contract(data[start:end])))
        sizes = np.array([len(ids) for ids in done.values()], np.int64)
        self.known.update(zip(done, range(len(self.sizes), len(self.sizes) + len(done))))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.times = np.concatenate([self.times, np.zeros(len(sizes), np.int64)])
        self.ids = np.concatenate([self.ids, np.concatenate(list(done.values())).astype(np.uint32)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(texts) == 1 and texts[0] and len(texts[0]) > LONG_TEXT:
            parts = (" " * (number > 0) + part for number, part in enumerate(text_parts(texts[0])))
            return [np.concatenate([ids for part in parts for ids in self.encode_short([part])])]
        return self.encode_short(texts)

    def encode_short(self, texts: list[str | None]) -> list[np.ndarray]:
        """The same for texts that are worked through at once."""
        pieces = [split_pieces(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.tidy()
        if new := set(chain.from_iterable(pieces)).difference(self.known):
            self.learn(new)
        counts = np.array([len(p) for p in pieces], np.int64)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), np.int64, counts.sum())
        self.times += np.bincount(at, minlength=len(self.times))
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.begins[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return cut(ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])])


class Decoder:
    """Puts the bytes of token ids together."""

    def __init__(self, ranks: Ranks):
        self.db = duckdb.connect(config=DATABASE)
        self.db.register("given", pa.table({"id": pa.array(ranks.values(), pa.uint32()), "hex": [t.hex() for t in ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")

    def close(self) -> None:
        self.db.close()

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes of each list of ids."""
        if len(texts) == 1 and len(texts[0]) > LONG_TEXT:
            return [b"".join(self.decode([texts[0][at:at + LONG_TEXT]])[0] for at in range(0, len(texts[0]), LONG_TEXT))]
        sizes = np.array([len(ids) for ids in texts], np.int64)
        self.db.register("tokens", pa.table({
            "text": np.repeat(np.arange(len(texts)), sizes), "place": np.arange(sizes.sum()),
            "id": np.concatenate([np.zeros(0, np.uint32), *texts])}))
        out = [b""] * len(texts)
        for text, data in self.db.execute(JOIN_BYTES).fetchall():
            out[text] = data
        return out


class SharedRanks(dict):
    """Ranks that Spark gives to a Python worker, and takes back once the worker has a task that doesn't use them."""


def _vocabulary(spark: SparkSession, path: str):
    """The vocabulary, for all tasks; its size is that of the file."""
    return spark.sparkContext.broadcast(SharedRanks(read_ranks(path)))


_KEPT: list[Encoder] = []


def _worker_encoder(ranks: Ranks) -> Encoder:
    """The encoder for ``ranks`` that this Python worker keeps from task to task, with the pieces it has met.

    It goes with the ranks that Spark takes back, so a worker has its memory free for other work.
    """
    if not _KEPT or _KEPT[0].ranks != ranks:
        _KEPT[:] = [Encoder(dict(ranks))]
        if isinstance(ranks, SharedRanks):
            weakref.finalize(ranks, _KEPT.clear)
    return _KEPT[0]


def _encoded(batches: Iterator[pa.RecordBatch], ranks: Ranks) -> Iterator[pa.RecordBatch]:
    encoder = _worker_encoder(ranks)
    for part in slices(batches, most=_SLICE):
        ids = [x.astype("<u4").tobytes() for x in encoder.encode(part.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], ranks: Ranks, name: str = "decoded") -> Iterator[pa.RecordBatch]:
    with closing(Decoder(ranks)) as decoder:
        for part in slices(batches, "ids", most=_DECODED_SLICE):
            data = decoder.decode([np.frombuffer(x or b"", "<u4") for x in part.column("ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], [*part.schema.names, name])


def _with_binary(docs: DataFrame, *names: str) -> T.StructType:
    return T.StructType([*docs.schema.fields, *(T.StructField(name, T.BinaryType()) for name in names)])


def encode(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``docs`` with ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers."""
    shared, docs = _vocabulary(docs.sparkSession, rank_file or default_rank_file()), docs.drop("ids")
    return docs.mapInArrow(lambda batches: _encoded(batches, shared.value), _with_binary(docs, "ids"))


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that the token ids in ``ids`` stand for."""
    shared, encoded = _vocabulary(encoded.sparkSession, rank_file or default_rank_file()), encoded.drop("decoded")
    return encoded.mapInArrow(lambda batches: _decoded(batches, shared.value), _with_binary(encoded, "decoded"))


def round_trip(docs: DataFrame, rank_file: str | None = None, decoded: str = "decoded") -> DataFrame:
    """``docs`` with ``ids`` and the bytes decoded from them, by one Python worker for each task instead of two.

    ``decoded`` names the column of the bytes. It and ``ids`` replace columns of the same name.
    """
    shared, docs = _vocabulary(docs.sparkSession, rank_file or default_rank_file()), docs.drop("ids", decoded)
    return docs.mapInArrow(lambda batches: _decoded(_encoded(batches, shared.value), shared.value, decoded),
                           _with_binary(docs, "ids", decoded))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text decoded from them."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    return round_trip(docs).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def add_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with the token ``ids`` of each text, their number ``n_tokens``, and whether they decode to the text (``round_trip``).

    Columns of these names are replaced, all others stay.
    """
    whole = round_trip(docs, decoded="decoded bytes")
    same = F.col("decoded bytes") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return whole.withColumns({"n_tokens": F.floor(F.octet_length("ids") / 4), "round_trip": same}).drop("decoded bytes")
