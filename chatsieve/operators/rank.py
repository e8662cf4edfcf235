"""Per-sender ranking, top-k and stable global ordering.

Senders are heavily skewed (one bot can write a tenth of all posts), so the
operators here avoid putting all of a sender's rows into one task:

* ``best_per_sender`` filters ``rank() == 1`` directly on the window, which
  Spark plans as a partial WindowGroupLimit before the shuffle: each map task
  forwards only its local best rows per sender.
* ``rank_by_sender`` needs every row's rank, so it counts rows per
  (sender, length) with a map-side combined aggregate, ranks those counts, and
  joins the ranks back on (sender, length), a key that spreads a hot sender
  over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.session import checkpoint_dir


def _length_order(length: str, pick: str) -> Column:
    if pick == "longest":
        return F.col(length).desc()
    if pick == "shortest":
        return F.col(length).asc()
    raise ValueError(f"pick must be 'longest' or 'shortest', not {pick!r}")


def best_per_sender(
    df: DataFrame,
    pick: str = "longest",
    ties: str = "all",
    tie_order: Sequence[Column | str] = (),
    keys: Sequence[str] = ("sender",),
    length: str = "word_count",
) -> DataFrame:
    """Each sender's longest (or shortest) rows.

    ties="all" keeps every row tied for the pick, repeats included.
    ties="first" keeps exactly one row per sender, the first by ``tie_order``.
    """
    order = [_length_order(length, pick)]
    if ties == "all":
        fn = F.rank()
    elif ties == "first":
        fn = F.row_number()
        order += [F.col(c) if isinstance(c, str) else c for c in tie_order]
    else:
        raise ValueError(f"ties must be 'all' or 'first', not {ties!r}")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", fn.over(w)).where(F.col("_pick") == 1).drop("_pick")


def rank_by_sender(
    df: DataFrame, keys: Sequence[str] = ("sender",), length: str = "word_count",
    name: str = "sender_rank",
) -> DataFrame:
    """Adds ``name`` = 1 + number of the sender's rows with a strictly larger
    length (ties share a rank, the next rank skips)."""
    counts = df.groupBy(*keys, length).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*keys).orderBy(F.col(length).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        *keys, length, (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias(name)
    )
    return df.join(ranks, [*keys, length])


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``name`` column.

    Sort plus limit plans as a distributed top-k (TakeOrderedAndProject):
    every task keeps its k best rows and only those meet in one place, so the
    final numbering touches at most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.select(F.row_number().over(Window.orderBy(*order)).alias(name), "*")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position",
                keep: Sequence[str] | None = None) -> DataFrame:
    """A 1-based position over the whole DataFrame in ``order``, without
    moving all rows into one partition. ``keep`` names the columns to return
    (default: all), so that long texts can order the rows without being stored.

    The rows are range-partitioned and sorted; each partition is counted, the
    counts (one row per partition) become offsets, and a row's position is its
    partition's offset plus its place inside the partition. Rows tied on the
    whole order may swap places, so give an order that is total on the
    output columns. The sorted rows are checkpointed to the session's
    checkpoint folder.
    """
    checkpoint_dir(df.sparkSession)
    # Materialized once, so the counts and the rows see the same partitions
    # even if adaptive execution would coalesce two reads differently.
    keep = df.columns if keep is None else list(keep)
    tagged = df.orderBy(*order).select(
        *keep,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: its size is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return numbered.select(
        (F.col("_off") + local + 1).cast("int").alias(name),
        *keep,
    )
