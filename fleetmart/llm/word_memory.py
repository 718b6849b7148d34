"""Working through texts word by word, with each distinct word worked out only once in a task.

A text is cut at single spaces between other characters. The tokenizers used here
never join characters across such a place, so the words of a text can be encoded
apart, and texts repeat few distinct words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from fleetmart.llm.text import SPACES, text_bytes

_BREAK = re.compile(r"(?<=\S) (?=\S)")
#: Characters of a text that are handled at once.
AT_ONCE = 1 << 18


def text_parts(text: str | None, most: int = AT_ONCE) -> Iterator[str]:
    """``text`` in parts of about ``most`` characters; the space between two parts is left out."""
    start = 0
    while text and start < len(text):
        cut = _BREAK.search(text, start + most)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end + 1


def letters_of_bytes() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others as letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + place): byte for place, byte in enumerate(others)}


def _table(found: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(found)] = True
    return out


_SPACE = _table(SPACES)
_STOP, _ALNUM = _table(b".,;:!?"), _table(bytes(i for i in range(128) if chr(i).isalnum()))
_WHITE = _table(SPACES + b"\x1c\x1d\x1e\x1f")
#: White space beyond ASCII, as numbers of two or three bytes.
_WIDE_WHITE = [int.from_bytes(char.encode()) for char in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]


Breaks = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def single_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single spaces between other characters of a text; ``offsets`` has the texts' places in ``data``."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    at = np.flatnonzero(data == 32)
    at = at[~(edge[at] | edge[at + 1])]
    at = at[~(_WHITE[data[at - 1]] | _WHITE[data[at + 1]])]
    wide = np.flatnonzero((data[at - 1] >= 128) | (data[at + 1] >= 128))
    if len(wide):
        near = np.concatenate([np.zeros(3, np.int64), data, np.zeros(3, np.int64)])
        white = np.zeros(len(wide), bool)
        for first in (at[wide], at[wide] + 4):  # of the three bytes before, and after
            a, b, c = (near[first + k] for k in range(3))
            two = b << 8 | c if first[0] == at[wide[0]] else a << 8 | b
            white |= np.isin(two, _WIDE_WHITE) | np.isin(a << 16 | b << 8 | c, _WIDE_WHITE)
        at = np.delete(at, wide[white])
    return at, at[:0]


def spaces_and_stops(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ASCII white space, with empty words in between, and the stops behind letters and digits, which begin words."""
    return np.flatnonzero(_SPACE[data]), np.flatnonzero(_STOP[data[1:]] & _ALNUM[data[:-1]]) + 1


def distinct_words(column: pa.Array, breaks: Breaks) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """How many words each text has, the numbers of all words in order, and the distinct words, which these number.

    ``breaks`` finds the bytes between words, and places where a word begins right behind another one.
    """
    data, offsets = text_bytes(column)
    cuts, joints = breaks(data, offsets)
    filled = np.diff(offsets) > 0
    counts = np.diff(np.searchsorted(cuts, offsets)) + np.diff(np.searchsorted(joints, offsets)) + filled
    starts = np.sort(np.concatenate([offsets[:-1][filled], cuts + 1, joints]), kind="stable")
    inner = np.ones(len(data), bool)
    inner[cuts] = False
    places = np.append(starts - np.searchsorted(cuts, starts), len(data) - len(cuts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data[inner])).dictionary_encode()
    return counts, words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False).tolist()


class WordMemory:
    """Remembers for each word some numbers and a string, as ``work`` gives them for a list of new words.

    Beyond ``most`` words it forgets those met only once, and all if there still are too many, so its size is
    bounded. A Python worker may keep it from task to task.
    """

    def __init__(self, work: Callable[[list[str]], tuple[list[Sequence[int]], list[str]]], kind: np.dtype | type,
                 breaks: Breaks = single_spaces, most: int = 600_000):
        self.work, self.kind, self.breaks, self.most = work, kind, breaks, most
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.notes: list[str] = []
        self.used = 0  # of ``values``, which has room for more, like the arrays of a number for each word
        self.times = np.zeros(1 << 14, np.int64)
        self.values, self.begins, self.sizes = np.zeros(1 << 16, self.kind), np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _tidy(self) -> None:
        """Make room by keeping only the words met more than once."""
        kept = np.flatnonzero(self.times[:len(self.known)] > 1)
        words, notes = list(self.known), self.notes
        arrays = [self.values[a:a + n].tolist() for a, n in zip(self.begins[kept].tolist(), self.sizes[kept].tolist())]
        self.forget()
        if 0 < len(kept) <= self.most // 2:
            self._add([words[i] for i in kept], arrays, [notes[i] for i in kept] if notes else [])

    def _add(self, new: list[str], arrays: list[Sequence[int]], notes: list[str]) -> None:
        first, last = len(self.known), len(self.known) + len(new)
        values = np.fromiter(chain.from_iterable(arrays), self.kind)
        if last > len(self.begins):
            self.begins, self.sizes, self.times = (np.concatenate([x, np.zeros(last, np.int64)])
                                                   for x in (self.begins, self.sizes, self.times))
        if self.used + len(values) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros(self.used + len(values), self.kind)])
        self.values[self.used:self.used + len(values)] = values
        self.sizes[first:last] = np.fromiter(map(len, arrays), np.int64, len(new))
        self.begins[first:last] = self.used + np.cumsum(self.sizes[first:last]) - self.sizes[first:last]
        self.used += len(values)
        self.known.update(zip(new, range(first, last)))
        self.notes += notes

    def places(self, numbers: np.ndarray, words: list[str]) -> np.ndarray:
        """The place of each of the distinct ``words`` that ``numbers`` names, for use before the next call."""
        if len(self.known) > self.most:
            self._tidy()
        if new := [word for word in words if word not in self.known]:
            self._add(new, *self.work(new))
        places = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.times[places] += np.bincount(numbers, minlength=len(words))
        return places[numbers]

    def joined(self, places: np.ndarray, skip: int = 0) -> np.ndarray:
        """The numbers of the words at ``places``, each without its first ``skip`` numbers, one behind the other."""
        sizes = self.sizes[places] - skip
        ends = np.cumsum(sizes)
        return self.values[np.repeat(self.begins[places] + skip - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]

    def read(self, texts: pa.Array, at_once: int = AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Go through ``texts`` in order, all at once, or in parts of about ``at_once`` characters if it is a single long one.

        Gives the numbers of the texts that have words, where each one's words begin (one more entry than
        texts), and the places of all words.
        """
        parts = [texts]
        if len(texts) == 1 and len(texts[0].as_py() or "") > at_once:
            parts = (pa.array([part]) for part in text_parts(texts[0].as_py(), at_once))
        for part in parts:
            counts, numbers, words = distinct_words(part, self.breaks)
            owners = np.flatnonzero(counts)
            if len(owners):
                yield owners, np.append(0, np.cumsum(counts[owners])), self.places(numbers, words)
