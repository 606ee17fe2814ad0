"""Words of many texts at once, as numpy arrays.

The operators that count, compare or hash every word of a corpus read texts
as Arrow binary arrays (UTF-8).  A block of texts is one byte buffer here, and
words are runs of bytes of a given class, so the cost is a few array passes
per byte instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)

_code = np.arange(256)
#: Bytes of words that are separated by ASCII white space.
NOT_SPACE = ~((_code == 32) | ((_code >= 9) & (_code <= 13)))
#: Bytes of words made of ASCII letters and digits and of all other scripts.
ALNUM = ((_code >= 48) & (_code <= 57) | (_code >= 65) & (_code <= 90)
         | (_code >= 97) & (_code <= 122) | (_code >= 128))
#: First bytes of UTF-8 characters: one for each code point.
FIRST_BYTE = (_code & 0xC0) != 0x80

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n of the hash base or of its inverse, modulo 2**64."""
    if len(_powers[kind]) <= n:
        step = np.full(max(n, BLOCK_BYTES) + 2, _BASE if kind == "up" else _INVERSE, np.uint64)
        step[0] = 1
        _powers[kind] = np.multiply.accumulate(step)
    return _powers[kind]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(data, offsets)`` for runs of texts of about ``max_bytes`` in all.

    ``offsets`` has one entry more than there are texts.  A NULL text has
    length 0.  A longer text is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    if not len(texts):
        return
    wide = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """The words of a block: ``start``, ``end`` (bytes), ``text`` (its number)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
                 lower: bool = False) -> None:
        self.data, self.offsets, self.lower = data, offsets, lower
        n = len(data)
        inside = word_bytes[data]
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True
        edge = np.ones(n + 1, bool)
        if n:
            edge[1:n] = inside[1:] != inside[:-1]
        edge |= cut
        begins = edge[:n] & inside
        ends = edge[1:] & inside
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.count = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.count)), self.count)
        self._sums: np.ndarray | None = None

    def hashes_of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each ``start`` to its ``end``."""
        if self._sums is None:
            values = _BYTE_VALUES.copy()
            if self.lower:
                values[65:91] = values[97:123]
            terms = values[self.data]
            terms *= _power("up", len(terms))[:len(terms)]
            self._sums = np.zeros(len(terms) + 1, np.uint64)
            np.cumsum(terms, out=self._sums[1:])
        return mixed((self._sums[end] - self._sums[start]) * _power("down", len(self.data))[start])

    def hashes(self) -> np.ndarray:
        return self.hashes_of(self.start, self.end)

    def per_text(self, marked_bytes: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        sums = np.zeros(len(marked_bytes) + 1, np.int64)
        np.cumsum(marked_bytes, out=sums[1:])
        return np.diff(sums[self.offsets])

    def sum_words(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value of each word, for each text."""
        sums = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=sums[1:])
        return np.diff(sums[self.first])


def window_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``size`` words within a text, and its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k:k + n]
    at = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    return mixed(out[at]), at


def code_points(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Byte positions ``at`` in a block as code points from the start of their text."""
    sums = np.zeros(len(data) + 1, np.int64)
    np.cumsum(FIRST_BYTE[data], out=sums[1:])
    return sums[at] - sums[offsets[text]]


def repeated_lines(words: Words) -> np.ndarray:
    """For each text, its lines that have a word and equal an earlier line."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    text = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, start)], offsets[text + 1])
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[full], end[full], text[full]
    keys = words.hashes_of(start, end) ^ mixed(text.astype(np.uint64) + np.uint64(1))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(text[again], minlength=len(words.count))


def repeated_window_words(words: Words, hashes: np.ndarray, size: int) -> np.ndarray:
    """For each text, its words in windows of ``size`` words that it has twice or more."""
    keys, at = window_hashes(words, hashes, size)
    keys = keys ^ mixed(words.text[at].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words.count), np.int64)
    found = np.searchsorted(twice, keys)
    at = at[twice[np.minimum(found, len(twice) - 1)] == keys]
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + size, -1)
    return words.sum_words(np.cumsum(steps[:-1]) > 0)


def distinct_words(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many different words it has, and how often its commonest comes."""
    n = len(words.count)
    keys = hashes ^ mixed(words.text.astype(np.uint64) + np.uint64(1))
    _, first, count = np.unique(keys, return_index=True, return_counts=True)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, words.text[first], count)
    return np.bincount(words.text[first], minlength=n), most
