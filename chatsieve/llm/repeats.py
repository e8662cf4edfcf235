"""Passages that a corpus holds more than once, found exactly for every window
of a fixed length, in words or in bytes.

Neighbouring windows share most of their content, so windows do not travel one
by one. Each window is assigned to the smallest hash of the short pieces in it
(its minimiser), and consecutive windows with one minimiser form a run. Equal
windows have equal minimisers, so they meet in one bucket:

1. Runs whose bucket holds no other run are unique and drop out.
2. Runs with equal content as a whole are settled together.
3. The windows of a run all hold its minimiser, and each reaches half of the
   rest or more to its left or to its right. Only where different runs of a
   bucket agree on that stretch, at the edges of a shared passage, are single
   windows of that side compared, by the hash of each window's whole content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.arrays import Hasher, Texts, spread, texts_of
from chatsieve.llm.tables import stored


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` units (``"words"`` or ``"bytes"``), found by
    pieces of ``piece`` units. ``earlier``: a window counts as repeated if a
    document with a smaller id has it; else if it starts anywhere else."""

    unit: str
    length: int
    piece: int
    earlier: bool

    def hashed(self, texts: Texts) -> tuple[Hasher, np.ndarray]:
        """Hashes of stretches of units, and the units before each text."""
        if self.unit == "bytes":
            return texts.byte_hasher(), texts.bounds
        starts, ends, first = texts.words()
        return Hasher(texts.byte_hasher().of(starts, ends)), first


def _sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = best(x[:-step], x[step:])
        done += step
    return x


def _runs(texts: Texts, kind: Windows) -> pa.RecordBatch | None:
    """The runs of windows with one minimiser: ``doc_id, bucket, first, last``
    (windows), ``content`` (hash of all that they cover), ``again`` (whether the
    minimiser occurs twice, so that the run may repeat itself), ``middle`` (the
    last window that reaches further to the left of it than to the right), and
    the hashes ``left`` and ``right`` of what all windows up to and after the
    middle hold (null if there are none)."""
    hasher, bounds = kind.hashed(texts)
    n = int(bounds[-1])
    if n < kind.length:
        return None
    at = np.arange(n - kind.piece + 1)
    pieces = hasher.of(at, at + kind.piece)
    width = kind.length - kind.piece + 1
    least = _sliding(np.minimum, pieces, width)
    sizes = np.maximum(np.diff(bounds) - kind.length + 1, 0)
    windows = spread(bounds[:-1], sizes)  # starts of the windows that lie in one text
    if not len(windows):
        return None
    own = least[windows]
    fresh = np.ones(len(windows), bool)
    fresh[1:] = (own[1:] != own[:-1]) | (windows[1:] != windows[:-1] + 1)
    heads = np.flatnonzero(fresh)
    first, last = windows[heads], windows[np.append(heads[1:], len(windows)) - 1]
    again = np.zeros(len(first), bool)
    if not kind.earlier:
        chosen = np.flatnonzero(_sliding(np.maximum, np.pad(least, width - 1), width)[:len(pieces)] == pieces)
        twin = np.flatnonzero((pieces[chosen[1:]] == pieces[chosen[:-1]]) & (np.diff(chosen) <= width))
        # Every run with that minimiser whose windows reach the first occurrence.
        low = np.maximum(np.searchsorted(first, chosen[twin] - width, "right") - 1, 0)
        count = np.searchsorted(first, chosen[twin], "right") - low
        run = spread(low, count)
        again[run[own[heads][run] == np.repeat(pieces[chosen[twin]], count)]] = True
    middle, sides = last, [pa.array(own[heads].view(np.int64)), pa.nulls(len(first), pa.int64())]
    if not kind.earlier:
        # The minimiser's place: no run is longer than the reach of its windows.
        at, todo = np.searchsorted(chosen, last), np.arange(len(first))
        while len(todo):
            todo = todo[pieces[chosen[at[todo]]] != own[heads[todo]]]
            at[todo] += 1
        place, half = chosen[at], -(-(kind.length - kind.piece) // 2)
        middle = place - half
        low, high = np.maximum(middle, 0), np.minimum(place + kind.piece + half, n)
        sides = [pa.array(hasher.of(low, place + kind.piece).view(np.int64), mask=first > middle),
                 pa.array(hasher.of(place, high).view(np.int64), mask=last <= middle)]
    row = np.searchsorted(bounds, first, "right") - 1
    ids = texts.rows.column("doc_id").to_numpy(zero_copy_only=False)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids[row]), "bucket": pa.array(own[heads].view(np.int64)),
        "first": pa.array((first - bounds[row]).astype(np.int32)), "last": pa.array((last - bounds[row]).astype(np.int32)),
        "content": pa.array(hasher.of(first, last + kind.length).view(np.int64)), "again": pa.array(again),
        "middle": pa.array((middle - bounds[row]).astype(np.int32)), "left": sides[0], "right": sides[1]})


def _listed(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def _stretches(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A list column of (first, last) as arrays, with each pair's row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())
    flat = column.flatten()
    return rows, flat.field("first").to_numpy().astype(np.int64), flat.field("last").to_numpy().astype(np.int64)


def repeated_windows(docs: DataFrame, kind: Windows) -> DataFrame:
    """``doc_id`` and ``ranges``: the first and last start of every stretch of
    repeated windows, for the documents that have some. ``docs`` has the
    columns ``doc_id`` (unique) and ``text``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches):
            found = _runs(texts, kind)
            if found is not None:
                yield found

    runs = docs.mapInArrow(find, "doc_id bigint, bucket bigint, first int, last int, content bigint, again boolean, "
                           "middle int, left bigint, right bigint")
    many = F.min("doc_id") < F.max("doc_id") if kind.earlier else (F.count("*") > 1) | F.max("again")
    buckets = runs.groupBy("bucket").agg(many.alias("many")).where("many").select("bucket")
    runs = stored(runs.join(buckets, "bucket"), "shared-runs")

    contents = runs.groupBy("bucket", "content").agg(
        F.min("doc_id").alias("owner"), F.min(F.struct("doc_id", "first")).alias("sample"),
        F.count("*").alias("copies"), F.max("again").alias("again"), F.min("left").alias("left"), F.min("right").alias("right"))
    copied: Column = F.col("doc_id") > F.col("owner") if kind.earlier else F.col("copies") > 1
    settled = runs.join(contents.select("bucket", "content", "owner", "copies"), ["bucket", "content"]).where(copied).select(
        "doc_id", "first", "last")
    # Different contents that agree on a side; a minimiser that occurs twice may stand in either place.
    sides = contents.select("bucket", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("left").alias("part")), F.struct(F.lit(1).alias("side"), F.col("right").alias("part")))
    ).alias("x")).select("bucket", "x.*").where("part is not null")
    shared = sides.groupBy("bucket", "side", "part").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    twice = contents.groupBy("bucket").agg(F.max("again").alias("twice")).where("twice")
    # One settled run stands for all with its content when single windows are compared.
    left_over = runs.join(contents.select("bucket", "content", "owner", "copies", "sample"), ["bucket", "content"]).where(
        ~copied | (F.struct("doc_id", "first") == F.col("sample")))
    halves = left_over.select("doc_id", "bucket", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("left").alias("part"), "first", F.least("last", "middle").alias("last")),
        F.struct(F.lit(1).alias("side"), F.col("right").alias("part"), F.greatest("first", F.col("middle") + 1).alias("first"), "last"))
    ).alias("x")).select("doc_id", "bucket", "x.*").where("part is not null")
    open_runs = halves.join(twice, "bucket", "left_semi").unionByName(
        halves.join(twice, "bucket", "left_anti").join(shared, ["bucket", "side", "part"], "left_semi")).select("doc_id", "first", "last")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches):
            hasher, bounds = kind.hashed(texts)
            rows, first, last = _stretches(texts.rows.column("ranges"))
            ids = texts.rows.column("doc_id").to_numpy(zero_copy_only=False)[rows]
            for a in range(0, len(first), 20_000):
                lengths = (last - first + 1)[a:a + 20_000]
                at = spread(first[a:a + 20_000], lengths)
                begin = at + np.repeat(bounds[rows[a:a + 20_000]], lengths)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(np.repeat(ids[a:a + 20_000], lengths)), "first": pa.array(at.astype(np.int32)),
                    "window": pa.array(hasher.of(begin, begin + kind.length).view(np.int64))})

    windows = stored(docs.join(_listed(open_runs), "doc_id").mapInArrow(cut, "doc_id bigint, first int, window bigint"), "open-windows")
    seen = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.count("*").alias("copies")).where(
        "copies > 1")
    hits = windows.join(seen, "window").where(copied).select("doc_id", "first", F.col("first").alias("last"))
    return _listed(settled.unionByName(hits))


def without_repeats(docs: DataFrame, kind: Windows, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``kept`` (what is left, as bytes;
    words joined by one space), ``n_units``, ``n_removed`` and ``n_spans``
    (stretches removed). A unit goes if any repeated window covers it; windows
    are judged on the texts as they came. Texts shorter than a window stay
    whole, and a null text counts as empty. Document ids must be unique.
    """
    docs = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].cast("string").alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches):
            if kind.unit == "bytes":
                bounds = texts.bounds
            else:
                starts, ends, bounds = texts.words()
            rows, first, last = _stretches(texts.rows.column("ranges"))
            depth = np.zeros(int(bounds[-1]) + 1, np.int64)
            np.add.at(depth, bounds[rows] + first, 1)
            np.add.at(depth, bounds[rows] + last + kind.length, -1)
            gone = np.cumsum(depth)[:-1] > 0
            if kind.unit == "bytes":
                left, owner = texts.data[~gone], np.searchsorted(bounds, np.flatnonzero(~gone), "right") - 1
                sizes = np.bincount(owner, minlength=len(bounds) - 1)
            else:
                # Each kept word with one space behind it; the last space of a text is cut off below.
                padded = np.append(texts.data, np.uint8(32))
                at, lengths = starts[~gone], (ends - starts)[~gone] + 1
                left = padded[spread(at, lengths)]
                left[np.cumsum(lengths) - 1] = 32
                owner = np.searchsorted(bounds, np.flatnonzero(~gone), "right") - 1
                sizes = np.bincount(owner, lengths, len(bounds) - 1).astype(np.int64)
            ends_at = np.cumsum(sizes)
            raw, trim = left.tobytes(), int(kind.unit == "words")
            kept = [raw[b - n:max(b - trim, b - n)] for b, n in zip(ends_at.tolist(), sizes.tolist(), strict=True)]
            total = np.concatenate(([0], np.cumsum(gone)))
            fresh = gone.copy()
            fresh[1:] &= ~gone[:-1]
            inner = bounds[:-1][np.diff(bounds) > 0]
            fresh[inner] = gone[inner]  # a stretch never goes on into the next text
            spans = np.concatenate(([0], np.cumsum(fresh)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": texts.rows.column("doc_id"), "kept": pa.array(kept, pa.binary()),
                "n_units": pa.array(np.diff(bounds).astype(np.int64)), "n_removed": pa.array(np.diff(total[bounds])),
                "n_spans": pa.array(np.diff(spans[bounds]))})

    joined = docs.join(repeated_windows(docs, kind), "doc_id", "left")
    return joined.mapInArrow(keep, "doc_id bigint, kept binary, n_units bigint, n_removed bigint, n_spans bigint")
