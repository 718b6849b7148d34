"""Vectorised reading of text columns inside Spark tasks.

Operators that run in ``mapInArrow`` get Arrow batches. The helpers here cut a
batch into slices of bounded size, find the words of all its texts at once and
give each word a 64-bit hash, so no Python code runs per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer; the same ones on every run.

    Rows are picked by a hash of ``key``, so the choice does not depend on
    partitioning and no row has to be sorted or moved.
    """
    share = rows / max(df.count(), 1)
    if share >= 1:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of text; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (one more entry than texts)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    up, down = np.full(size, _ODD), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _span_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, from one running polynomial sum."""
    size = 1 << max(20, int(len(values)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=8)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if lower:
        values = values.copy()
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=8)
def _separators(keep: str) -> np.ndarray:
    """Which bytes part words: white space, or with ``alnum`` and ``script`` all ASCII but letters and digits."""
    out = np.zeros(256, bool)
    if keep in ("alnum", "script"):
        out[:128] = [not chr(i).isalnum() for i in range(128)]
    else:
        out[list(SPACES)] = True
    return out


#: Scripts written without spaces: first and last code point of Thai and Lao, Burmese, Khmer, Tai scripts, Balinese,
#: Javanese and more Burmese, Tai Viet, Japanese signs and kana, Chinese characters, and narrow kana.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
             (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
             (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
_PARTS, _ALONE = 1, 2


@lru_cache(maxsize=1)
def _roles() -> np.ndarray:
    """For each code point, whether it parts words or is a word by itself."""
    out = np.zeros(0x110000, np.uint8)
    for first, last in _UNSPACED:
        out[first:last + 1] = _ALONE
    out[[i for i in range(128, 0x20000) if unicodedata.category(chr(i))[0] in "PSZ"]] = _PARTS
    return out


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and role of each character beyond ASCII."""
    at = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0).astype(np.int64)
    point = data[at] & (0x7F >> size)
    for k in (1, 2, 3):
        more = np.flatnonzero(size > k)
        point[more] = point[more] << 6 | data[at[more] + k] & 0x3F
    return at, at + size, _roles()[point]


class Words:
    """The words of a slice of texts, in order.

    With ``keep="script"``, punctuation of all scripts parts words, and each character
    of a script written without spaces is a word.

    ``hashes``, ``starts`` and ``ends`` (byte positions) have an entry for each
    word; the words of text ``i`` are those from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, lower: bool = False, keep: str = "word"):
        self.data, offsets = text_bytes(column)
        inner = ~_separators(keep)[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[offsets] = True
        if keep == "script":
            at, end, role = _wide_characters(self.data)
            for k in range(4):
                inner[at[(role == _PARTS) & (at + k < end)] + k] = False
            edge[at[role == _ALONE]] = edge[end[role == _ALONE]] = True
        begins, stops = inner.copy(), inner.copy()
        begins[1:] &= ~inner[:-1] | edge[1:-1]
        stops[:-1] &= ~inner[1:] | edge[1:-1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.hashes = _span_hash(_byte_values(lower)[self.data], self.starts, self.ends)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each run of ``size`` words within a text."""
        last = np.repeat(self.first[1:], self.counts) - size
        starts = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        return starts, _span_hash(self.hashes, starts, starts + size)
