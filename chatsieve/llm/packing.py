"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chatsieve.llm.arrays import texts_of
from chatsieve.llm.tokens import SLICE, encoder, with_end

#: Rows of pieces that a task gathers before it hands them on.
ROWS = 4000


class LevelPacker:
    """Places each part of less than a sequence where the sum of squares of
    the level counts stays smallest.

    ``counts[h]`` is the number of open sequences holding ``h`` tokens; a new
    part goes to a level that it fills up, or keeps the levels even, so that
    later parts find a gap of their size. Only full sequences are given out;
    ``rest`` cuts what is left in open ones freely, so one sequence at most is
    not full. Memory: one or a few open sequences per level.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def add(self, part: tuple, length: int) -> list | None:
        """Place a part; the sequence's parts if that filled it."""
        # Growth of the sum: level h loses a sequence, level h + length gains one.
        growth = 1 - 2 * self.counts[:self.size - length + 1]
        growth[self.counts[:len(growth)] == 0] = 4 * self.size * self.size
        growth[0] = 0
        growth[:-1] += 2 * self.counts[length:self.size] + 1
        level = int(np.argmin(growth))
        parts = [] if level == 0 else self.open[level].pop()
        self.counts[level] -= level > 0
        parts.append(part)
        if level + length == self.size:
            return parts
        self.counts[level + length] += 1
        self.open.setdefault(level + length, []).append(parts)
        return None

    def rest(self) -> Iterator[tuple]:
        """The parts of all open sequences, fullest first."""
        for level in sorted(self.open, reverse=True):
            for parts in self.open[level]:
                yield from parts


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: ``doc_id, start`` (the document's ids
    before it), ``length, ids`` (unsigned 32-bit little-endian numbers),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` in it.

    Each id lies in one piece, and each task packs its own documents: full
    stretches of a long one first, then its remainder with others. At most one
    sequence per task is not full. A null text counts as empty and yields its
    end id alone; repeated rows are packed each; other columns are ignored.
    """
    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].cast("string").alias("text"))
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("doc_id", T.LongType()), ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()),
        ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer).encode, LevelPacker(size)
        sequence = TaskContext.get().partitionId() << 33
        out: list[tuple] = []

        def give(parts: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for key, start, ids, total in parts:
                out.append((key, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def batch() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*out, strict=True)]
            out.clear()
            kinds = [pa.binary() if f.dataType == T.BinaryType() else pa.int64() for f in schema]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], schema.names)

        for texts in texts_of(batches, size=SLICE):
            ids, bounds = with_end(*encode(texts), end_id)
            for key, a, b in zip(texts.rows.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                whole = (b - a) // size * size
                for at in range(0, whole, size):
                    give([(key, at, ids[a + at:a + at + size], b - a)])
                if whole < b - a:
                    full = packer.add((key, whole, ids[a + whole:b].copy(), b - a), b - a - whole)
                    if full:
                        give(full)
                if len(out) >= ROWS:
                    yield batch()
        filling, room = [], size
        for key, start, ids, total in packer.rest():
            while len(ids):
                filling.append((key, start, ids[:room], total))
                start, ids, room = start + len(filling[-1][2]), ids[room:], room - len(filling[-1][2])
                if not room:
                    give(filling)
                    filling, room = [], size
        if filling:
            give(filling)
        if out:
            yield batch()

    return rows.mapInArrow(pack, schema)
