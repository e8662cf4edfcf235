"""Whole batches of texts as NumPy arrays: bytes, words and hashes of any
stretch, without a Python loop over characters or words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Multiplier of the polynomial hash modulo 2^64 (odd, 5 modulo 8) and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Lower-case ASCII letters as they are, capitals as lower case, other ASCII
#: as spaces; bytes of other scripts stay.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]
_PLAIN_DIGITS = _PLAIN.copy()
_PLAIN_DIGITS[48:58] = range(48, 58)
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, kept for the life of the process."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for k, factor in enumerate((BASE, INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


class Hasher:
    """Hashes of any stretch of a sequence, from prefix sums of one pass."""

    def __init__(self, values: np.ndarray) -> None:
        power, self.inverse = _power_tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


class Texts:
    """Some rows of a batch: their UTF-8 bytes back to back, and where each
    text begins (``bounds`` has one entry more than there are texts)."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> None:
        self.rows, self.data, self.bounds = rows, data, bounds

    def plain(self, digits: bool = False) -> Texts:
        """The same texts in lower case, with spaces for punctuation and, unless ``digits``, for digits."""
        return Texts(self.rows, (_PLAIN_DIGITS if digits else _PLAIN)[self.data], self.bounds)

    def byte_hasher(self) -> Hasher:
        return Hasher(_VALUES[self.data])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs without ASCII white space, and the
        number of words before each text."""
        solid = ~_SPACE[self.data]
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.bounds] = True
        starts = np.flatnonzero(solid & (cut[:-1] | np.concatenate(([True], ~solid[:-1]))[:len(solid)]))
        ends = np.flatnonzero(solid & (cut[1:] | np.concatenate((~solid[1:], [True]))[:len(solid)])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)


def texts_of(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 2 << 20) -> Iterator[Texts]:
    """The batches in pieces of about ``size`` bytes of text (a longer text is
    a piece of its own). A null text counts as empty."""
    for batch in batches:
        text = batch.column(column).cast(pa.large_string()).fill_null("")
        if not len(text):
            continue
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        start = 0
        while start < len(text):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            stop = min(stop, len(text))
            yield Texts(batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                        offsets[start:stop + 1] - offsets[start])
            start = stop


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start+1, ... of every stretch, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Stretches of an array of plain numbers as one binary value each."""
    raw = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(bounds.astype(np.int64) * raw.itemsize)), pa.py_buffer(raw)]).cast(pa.binary())


def word_strings(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """All words of ``texts.words()`` as one array of bytes."""
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    return binary_column(texts.data[~_SPACE[texts.data]], bounds)


def joined_words(texts: Texts, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space, as strings."""
    at, lengths = starts[kept], (ends - starts)[kept] + 1
    left = np.append(texts.data, np.uint8(32))[spread(at, lengths)]
    stops = np.cumsum(lengths)
    left[stops - 1] = 32
    count = np.concatenate(([0], np.cumsum(kept)))[first]
    # No space behind the last word of a text.
    last = count[1:][np.diff(count) > 0]
    whole = np.ones(len(left), bool)
    whole[stops[last - 1] - 1] = False
    sizes = np.concatenate(([0], stops))[count] - np.searchsorted(last, count, "right")
    return binary_column(left[whole], sizes).cast(pa.string())
