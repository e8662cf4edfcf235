"""Comparisons within groups of rows, and classes of linked rows, whatever the
size of a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.arrays import spread
from chatsieve.llm.tables import stored


def in_blocks(rows: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """``rows`` dealt so that any two of one ``key`` meet in one ``meeting``.

    Groups of one row go. A group of more than ``size`` rows is cut into blocks
    by a hash of ``member``, and each pair of blocks is a meeting of its own;
    ``side`` tells its two blocks apart (-1 where a block meets itself). Rows of a meeting are neighbours within a partition.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / size)
    own, other = F.col("_own"), F.col("_other")
    dealt = (rows.join(counts, key)
             .withColumn("_own", F.pmod(F.xxhash64(F.lit(7), member), blocks))
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
             .withColumn("meeting", F.xxhash64(key, F.least(own, other), F.greatest(own, other)))
             .withColumn("side", F.when(own == other, -1).otherwise((own > other).cast("int")))
             .drop("_n", "_own", "_other"))
    return dealt.repartition("meeting").sortWithinPartitions("meeting", member)


def meetings(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.Table]:
    """Tables of whole meetings, of at least ``rows`` rows where there are more."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column("meeting").to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            count -= cut
    if count:
        yield pa.Table.from_batches(held)


def pairs(table: pa.Table, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the two rows of every pair that must be compared, about
    ``most`` pairs at a time."""
    keys, side = table.column("meeting").to_numpy(), table.column("side").to_numpy()
    last = np.append(np.flatnonzero(np.diff(keys)) + 1, len(keys))
    ends = np.repeat(last, np.diff(np.concatenate(([0], last))))
    lengths = ends - np.arange(len(keys)) - 1
    total, start = np.cumsum(lengths), 0
    while start < len(keys):
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + most, "right")))
        own = np.arange(start, min(stop, len(keys)))
        left, right = np.repeat(own, lengths[own]), spread(own + 1, lengths[own])
        wanted = (side[left] < 0) | (side[left] != side[right])
        yield left[wanted], right[wanted]
        start = stop


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row number that each of ``n`` rows is linked to, however far."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def classes(edges: DataFrame) -> DataFrame:
    """``member`` and ``class_id`` (the smallest linked member) for every member
    of ``edges`` (``a``, ``b``), by turns of hanging each member's neighbours
    on the smallest of them. Only sums and joins touch a member's links, so one
    with very many is spread over tasks."""
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("a").alias("member"), F.col("b").alias("class_id"))
    return stars.unionByName(stars.select(F.col("class_id").alias("member"), "class_id").distinct())
