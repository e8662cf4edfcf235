"""Stretches of text that repeat themselves: runs of words with a period.

A run of period ``q`` is found at the scale ``B``, the largest power of two up
to ``q`` (for short periods, the smallest scale): a whole block of ``B`` words
lies in the run and stands again ``q`` words later, less than ``2 * B`` words
on. So at each scale every block is convolved with the words that follow it, and
distances at which the sum of squared differences is zero are candidate
periods. The sums are exact, from number-theoretic transforms modulo a prime
that no sum reaches. Candidates are then extended word by word to both sides.

All of this happens within a text, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatsieve.llm.arrays import joined_words, mixed, spread, texts_of, word_strings

#: A prime with transforms of up to 2^27 points, and an element of that order.
PRIME = 15 * (1 << 27) + 1
ROOT = pow(31, 15, PRIME)
P = np.uint64(PRIME)
#: Numbers transformed at once, so that they stay in the processor's cache.
CELLS = 1 << 16


@dataclass(frozen=True)
class RunRules:
    """A run has at least ``min_words`` words and ``min_periods`` periods.
    ``block`` is the smallest scale, a power of two. A whole block fits into
    every run if there are 3 periods or more and 3 blocks in ``min_words``."""

    min_words: int = 24
    min_periods: int = 3
    block: int = 8


@lru_cache(maxsize=64)
def _powers(root: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate((powers, powers * np.uint64(pow(root, len(powers), PRIME)) % P))
    return powers[:count]


def _transform(x: np.ndarray, root: int) -> np.ndarray:
    """The transform of every column; ``root`` has the order of their length."""
    size = len(x)
    powers = _powers(root, size // 2)
    x = x.reshape(size, 1, -1)
    while len(x) > 1:
        half, step = len(x) // 2, x.shape[1]
        low, high = x[:half], x[half:]
        out = np.empty((half, 2 * step, x.shape[2]), np.uint64)
        np.add(low, high, out=out[:, :step])
        np.minimum(out[:, :step], out[:, :step] - P, out=out[:, :step])  # unsigned: wraps below the prime
        np.remainder((low + (P - high)) * powers[::step].reshape(-1, 1, 1), P, out=out[:, step:])
        x = out
    return x[0]


def equal_blocks(values: np.ndarray, block: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``values`` that stand again ``offset`` to ``offset + block - 1``
    places later: their starts, and the distances. ``offset`` is a multiple of
    ``block``, and ``block`` squares of the largest value stay below the prime."""
    skip, count = offset // block, -(-len(values) // block)
    padded = np.zeros((count + skip + 1) * block, np.uint64)
    padded[:len(values)] = values
    squares = np.concatenate(([0], np.cumsum(padded.astype(np.int64) ** 2)))
    root = pow(ROOT, (1 << 27) // (2 * block), PRIME)
    back, scale = pow(root, -1, PRIME), np.uint64(pow(2 * block, -1, PRIME))
    starts, distances = [], []
    some = max(1, CELLS // (2 * block))
    for a in range(0, count, some):
        n = min(some, count - a)
        wide = np.zeros((2 * block, n + skip + 1), np.uint64)
        wide[:block] = padded[a * block:(a + n + skip + 1) * block].reshape(-1, block).T
        spectrum = _transform(wide, root)
        # What follows is two blocks side by side: the second is half a turn further.
        window, second = spectrum[:, skip:skip + n].copy(), spectrum[:, skip + 1:]
        window[0::2] += second[0::2]
        window[1::2] += P - second[1::2]
        mirrored = np.concatenate((spectrum[:1, :n], spectrum[:0:-1, :n]))
        products = _transform(mirrored * (window % P) % P, back)[:block] * scale % P
        begin = (a + np.arange(n)) * block
        later = begin + offset + np.arange(block)[:, None]
        both = squares[begin + block] - squares[begin] + squares[later + block] - squares[later]
        distance, which = np.nonzero(both == 2 * products.astype(np.int64))
        starts.append(begin[which])
        distances.append(distance + offset)
    return np.concatenate(starts), np.concatenate(distances)


def _agreeing(words: np.ndarray, left: np.ndarray, right: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from each pair of places on, going ``step`` by
    ``step`` and at most ``room`` words."""
    agree, open_, width = np.zeros(len(left), np.int64), np.arange(len(left)), 16
    while len(open_):
        on = []
        for part in np.array_split(open_, 1 + len(open_) * width // (1 << 20)):
            ahead = agree[part][:, None] + np.arange(width)
            inside = ahead < room[part][:, None]
            ahead = np.where(inside, ahead, 0) * step
            same = inside & (words[left[part][:, None] + ahead] == words[right[part][:, None] + ahead])
            whole = same.all(axis=1)
            agree[part] += np.where(whole, width, same.argmin(axis=1))
            on.append(part[whole])
        open_, width = np.concatenate(on), width * 2
    return agree


def word_runs(words: np.ndarray, bounds: np.ndarray, rules: RunRules = RunRules()) -> np.ndarray:
    """The runs in texts of numbered words; ``bounds`` says where each text
    begins. One row per run, by place and period: start, length, period."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    runs = np.zeros((0, 3), np.int64)
    block = rules.block
    while True:
        long_ = sizes >= max(rules.min_words, rules.min_periods * block)
        at = spread(bounds[:-1][long_], sizes[long_])
        if not len(at):
            break
        # Short random labels keep the sums below the prime; equal ones are checked below.
        bits = (30 - block.bit_length()) // 2
        labels = (mixed(words[at].astype(np.uint64) + np.uint64(block)) >> np.uint64(64 - bits)) + np.uint64(1)
        offsets = [0, block] if block == rules.block else [block]
        found = [equal_blocks(labels, block, offset) for offset in offsets]
        start, distance = (np.concatenate(x) for x in zip(*found, strict=True))
        inside = (distance > 0) & (start + distance + block <= len(at))
        start, distance = start[inside], distance[inside]
        inside = owner[at[start]] == owner[at[start + distance + block - 1]]
        start, distance = at[start[inside]], distance[inside]
        if len(runs):
            # A block that lies with its copy in a known run tells of that run only.
            order = np.argsort(runs[:, 0], kind="stable")
            ends = np.maximum.accumulate((runs[:, 0] + runs[:, 1])[order])
            before = np.searchsorted(runs[order, 0], start, "right")
            new = (before == 0) | (start + distance + block > ends[np.maximum(before - 1, 0)])
            start, distance = start[new], distance[new]
        equal = _agreeing(words, start, start + distance, np.full(len(start), block), 1) == block
        start, distance = start[equal], distance[equal]
        # Neighbouring blocks with one distance belong to one stretch: its first block stands for it.
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        head = np.ones(len(start), bool)
        head[1:] = (distance[1:] != distance[:-1]) | (start[1:] != start[:-1] + block)
        start, distance = start[head], distance[head]
        text = owner[start]
        after = _agreeing(words, start, start + distance, bounds[text + 1] - start - distance, 1)
        ahead = _agreeing(words, start - 1, start + distance - 1, start - bounds[text], -1)
        length = ahead + after + distance
        good = length >= np.maximum(rules.min_words, rules.min_periods * distance)
        runs = np.concatenate((runs, np.stack((start - ahead, length, distance), axis=1)[good]))
        block *= 2
    # A stretch is also found at multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    once = np.ones(len(runs), bool)
    once[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[once]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def with_periodic_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (array of
    start, length and period in words, by start and period) and ``collapsed``,
    the text with only the first period of each run, words joined by one space.

    Words are what stands between ASCII white space. ``docs`` has the columns
    ``doc_id`` and ``text``; others are ignored. A null text counts as empty: no
    runs, and ''. Repeated rows are judged one by one. Memory grows with the
    longest single text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches):
            starts, ends, first = texts.words()
            words = word_strings(texts, starts, ends).dictionary_encode().indices.to_numpy()
            runs = word_runs(words, first, rules)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            before = np.searchsorted(runs[:, 0], first)
            text = np.searchsorted(first, runs[:, 0], "right") - 1
            fields = [pa.array(x) for x in (runs[:, 0] - first[text], runs[:, 1], runs[:, 2])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": texts.rows.column("doc_id"), "n_words": pa.array(np.diff(first)),
                "runs": pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.StructArray.from_arrays(
                    fields, ["start", "length", "period"])),
                "collapsed": joined_words(texts, starts, ends, first, kept)})

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
