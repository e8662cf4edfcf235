"""Compressed files of token ids: an adaptive model of each id given the two
before it drives a range coder, in blocks that can be read alone."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.llm.arrays import binary_column, texts_of
from chatsieve.llm.tokens import SLICE, encoder, with_end

#: Ids in a block; the model starts anew in each. Ids that a section gathers
#: before it is written (a longer document makes a larger section).
BLOCK, SECTION = 4096, 2 << 20
SCALE, FLOOR = 30, np.uint64(1 << 31)
MAGIC = b"TOK2"
HEAD = "<4sQQ"


class BlockModels:
    """One model per block, all advanced together, one id of each at a time.

    Order 2 and order 1 each remember which id followed a context last and how
    often that held; adaptive odds by their trust and agreement weigh the two
    guesses against order 0, which predicts how common an id is: ids are numbered
    by frequency, and the bit lengths of these ranks are counted, from ``prior`` on.
    """

    def __init__(self, blocks: int, prior: np.ndarray) -> None:
        self.block = np.arange(blocks)
        self.after1, self.after2 = np.zeros(blocks << 10, np.int32), np.zeros(blocks << 11, np.int32)
        self.odds = np.full((2, blocks << 5), 1 << 14, np.int32)
        self.counts = np.repeat(prior.astype(np.int32)[:, None], blocks, axis=1)
        self.last = self.before = np.zeros(blocks, np.int64)
        self.steps = 0

    def predict(self) -> None:
        """Set both guesses and the widths of the intervals of the next ids."""
        if self.steps % 64 == 0:
            total = self.counts.sum(axis=0)
            self.sizes = (self.counts * np.int64(4096 - 17) // total + 1).astype(np.uint64)
            self.below = np.concatenate((np.zeros((1, len(total)), np.uint64), np.cumsum(self.sizes, axis=0)))
        self.steps += 1
        self.at1 = (self.block << 10) + (self.last * 40503 >> 4 & 1023)
        self.at2 = (self.block << 11) + ((self.last * 40503 ^ self.before * 60493) >> 5 & 2047)
        self.entry1, self.entry2 = self.after1[self.at1], self.after2[self.at2]
        self.guess1, self.guess2 = self.entry1 >> 2, self.entry2 >> 2
        self.case = ((self.block << 5) + ((self.entry2 & 3) << 3) + ((self.entry1 & 3) << 1)
                     + (self.guess1 == self.guess2))
        self.odds2, self.odds1 = self.odds[0][self.case], self.odds[1][self.case]
        self.width2 = self.odds2.astype(np.uint64) << np.uint64(SCALE - 16)
        rest = np.uint64(1 << SCALE) - self.width2
        self.width1 = (rest >> np.uint64(16)) * self.odds1.astype(np.uint64)
        self.unit = (rest - self.width1) >> np.uint64(12)

    def learn(self, ids: np.ndarray, magnitude: np.ndarray) -> None:
        """Take the ids that came."""
        hit2, hit1 = ids == self.guess2, ids == self.guess1
        for k, odds, hit in ((0, self.odds2, hit2), (1, self.odds1, hit1)):
            self.odds[k][self.case] = np.clip(odds + ((hit * 65536 - odds) >> 5), 512, 65024)
        for after, at, entry, hit in ((self.after1, self.at1, self.entry1, hit1), (self.after2, self.at2, self.entry2, hit2)):
            trust = entry & 3
            after[at] = np.where(hit, entry + (trust < 3), np.where(trust > 0, entry - 1, ids << 2))
        self.counts[magnitude, self.block] += 8
        self.before, self.last = self.last, ids


_MAGNITUDE = np.array([int(x).bit_length() for x in range(1 << 16)], np.int64)


def encode_blocks(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """Compressed blocks, behind the ids by frequency, the blocks' sizes and
    their checksums; ids are below 65,536."""
    if ids.size and int(ids.max()) >= 1 << 16:
        raise ValueError("token ids must be below 65,536")
    blocks = -(-len(ids) // block)
    steps = min(len(ids), block)
    times = np.bincount(ids)
    common = np.argsort(-times, kind="stable")[:np.count_nonzero(times)]
    rank = np.zeros(len(times), np.int64)
    rank[common] = np.arange(len(common))
    prior = 1 + np.bincount(_MAGNITUDE[rank], times, 17).astype(np.int64) * 1000 // max(len(ids), 1)
    grid = np.zeros(blocks * block, np.int64)
    grid[:len(ids)] = rank[ids]
    grid = grid.reshape(blocks, block).T[:steps]
    first, width, low = (np.zeros((steps, blocks), np.uint32) for _ in range(3))
    models = BlockModels(blocks, prior)
    for t in range(steps):
        models.predict()
        now = grid[t]
        size = _MAGNITUDE[now]
        hit2, hit1 = now == models.guess2, now == models.guess1
        first[t] = np.where(hit2, 0, models.width2 + np.where(
            hit1, 0, models.width1 + models.unit * models.below[size, models.block]))
        width[t] = np.where(hit2, models.width2, np.where(hit1, models.width1, models.unit * models.sizes[size, models.block]))
        # An id that no guess gave is told from others of its magnitude by plain bits.
        bits = np.where(hit2 | hit1, 0, np.maximum(size - 1, 0))
        low[t] = bits << 16 | (now & ((1 << bits) - 1))
        models.learn(now, size)
    # Coded from the last id to the first, so that they are read in order.
    state, words = np.full(blocks, FLOOR), np.zeros((2 * steps, blocks), np.uint32)
    used = np.zeros(blocks, np.int64)
    every = np.arange(blocks)

    def shrink(limit: np.ndarray) -> None:
        nonlocal state
        full = state >= limit
        at = every[full]
        words[used[at], at] = state[at].astype(np.uint32)
        used[at] += 1
        state[at] >>= np.uint64(32)

    scale = np.uint64(SCALE)
    for t in range(steps - 1, -1, -1):
        bits = (low[t] >> 16).astype(np.uint64)
        part = scale - bits
        shrink(np.uint64(1) << (part + np.uint64(33)))
        state = (state >> part << scale) + ((low[t] & 0xFFFF).astype(np.uint64) << part) + (state & ((np.uint64(1) << part) - np.uint64(1)))
        wide = width[t].astype(np.uint64)
        shrink(wide << np.uint64(33))
        whole = state // wide
        state = (whole << scale) + (state - whole * wide) + first[t]
    sent = [words[:n, k][::-1].tobytes() for k, n in enumerate(used.tolist())]
    checks = [zlib.crc32(ids[a:a + block].astype("<u4")) for a in range(0, len(ids), block)]
    return b"".join((struct.pack("<III", blocks, block, len(common)), common.astype("<u2").tobytes(), prior.astype("<u2").tobytes(),
                     np.array(checks, "<u4").tobytes(), state.astype("<u8").tobytes(), used.astype("<u4").tobytes(), *sent))


def decode_blocks(data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of ``encode_blocks``. A damaged block raises an error."""
    blocks, block, different = struct.unpack_from("<III", data)
    place = 12

    def numbers(kind: str, count: int) -> np.ndarray:
        nonlocal place
        found = np.frombuffer(data, kind, count, place)
        place += found.nbytes
        return found

    common, prior, checks = numbers("<u2", different), numbers("<u2", 17), numbers("<u4", blocks)
    state, used = numbers("<u8", blocks).copy(), numbers("<u4", blocks).astype(np.int64)
    words = np.append(numbers("<u4", int(used.sum())), np.uint32(0))
    at = np.cumsum(used) - used
    steps = min(n, block)
    out, models, every = np.zeros((steps, blocks), np.uint32), BlockModels(blocks, prior), np.arange(blocks)
    scale, mask = np.uint64(SCALE), np.uint64((1 << SCALE) - 1)

    def refill() -> None:
        short = every[state < FLOOR]
        state[short] = state[short] << np.uint64(32) | words[at[short]]
        at[short] += 1

    for t in range(steps):
        models.predict()
        slot = state & mask
        hit2 = slot < models.width2
        past = slot - models.width2
        hit1 = ~hit2 & (past < models.width1)
        level = np.minimum((past - models.width1) // models.unit, np.uint64(4095))
        size = (level >= models.below[1:17]).sum(axis=0)
        first = np.where(hit2, 0, models.width2 + np.where(hit1, 0, models.width1 + models.unit * models.below[size, every]))
        wide = np.where(hit2, models.width2, np.where(hit1, models.width1, models.unit * models.sizes[size, every]))
        state = wide * (state >> scale) + slot - first
        refill()
        known = hit2 | hit1
        bits = np.where(known, 0, np.maximum(size - 1, 0)).astype(np.uint64)
        part = scale - bits
        slot = state & mask
        value = slot >> part
        state = (state >> scale << part) + (slot & ((np.uint64(1) << part) - np.uint64(1)))
        refill()
        rest = np.where(size > 0, (np.uint64(1) << bits) | value, 0).astype(np.int64)
        now = np.where(hit2, models.guess2, np.where(hit1, models.guess1, rest))
        out[t] = now
        models.learn(now, _MAGNITUDE[now])
    # What stands behind the last id of a damaged block may be no rank at all.
    ids = common[np.minimum(out.T.reshape(-1)[:n], different - 1)].astype("<u4")
    if [zlib.crc32(ids[a:a + block]) for a in range(0, n, block)] != checks.tolist():
        raise ValueError("damaged block of a token file")
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending
    document order below ``path``.

    Each file is Parquet with one section per row: ``part`` and ``section``
    give the order, ``n_ids`` the ids in it, ``data`` the section itself (a
    head, the documents' ids and lengths, then the blocks with a checksum each). A
    section holds whole documents and can be read alone. A null text counts as
    empty; a repeated document id is written as often as it occurs.
    """
    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, section = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        keys, sizes, ids, held = [], [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal section
            every = np.concatenate(ids)
            own = np.concatenate(keys).astype("<i8").tobytes() + np.concatenate(sizes).astype("<i8").tobytes()
            data = struct.pack(HEAD, MAGIC, len(own) // 16, len(every)) + own + encode_blocks(every)
            section += 1
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "section": pa.array([section], pa.int32()),
                "n_ids": pa.array([len(every)], pa.int64()), "data": pa.array([data], pa.binary())})

        for texts in texts_of(batches, size=SLICE):
            found, bounds = with_end(*encode(texts), end_id)
            keys.append(texts.rows.column("doc_id").to_numpy(zero_copy_only=False))
            sizes.append(np.diff(bounds))
            ids.append(found)
            held += len(found)
            if held >= SECTION:
                yield packed()
                keys, sizes, ids, held = [], [], [], 0
        if held:
            yield packed()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part int, section int, n_ids bigint, data binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id, start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (unsigned 32-bit
    little-endian numbers). A damaged block raises an error."""
    files = spark.read.parquet(path)
    order = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row per written file: few enough for one ordered sum.
    parts = order.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = Window.partitionBy("part").orderBy("section")
    starts = (files.select("part", "section", "n_ids").join(parts, "part")
              .select("part", "section", (F.col("part_start") + F.sum("n_ids").over(within) - F.col("n_ids")).alias("start")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, start in zip(batch.column("data"), batch.column("start").to_pylist(), strict=True):
                data = data.as_py()
                magic, n_docs, n = struct.unpack_from(HEAD, data)
                at = struct.calcsize(HEAD)
                if magic != MAGIC:
                    raise ValueError("not a section of a token file")
                keys, sizes = np.frombuffer(data, "<i8", 2 * n_docs, at).reshape(2, -1)
                ids = decode_blocks(data[at + 16 * n_docs:], n)
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                for a in range(0, n_docs, 2000):
                    b = min(a + 2000, n_docs)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(keys[a:b]), "start": pa.array(start + bounds[a:b]), "n_tokens": pa.array(sizes[a:b]),
                        "ids": binary_column(ids[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])})

    return files.join(starts, ["part", "section"]).select("start", "data").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
