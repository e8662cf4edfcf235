"""Repeated captures of the same post: keep the latest one per id.

A crawler can capture a post several times; later captures carry newer
counters and may show the author or text as deleted. The current state of a
post is its capture with the largest retrieval time. Because the choice only
depends on (id, retrieval time), merging batches in any order or all at once
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_captures(df: DataFrame, key: str = "post_id", version: str = "retrieved_on") -> DataFrame:
    """One row per ``key``: the row with the largest ``version``.

    Rows equal in key and version are copies, so any one of them stands for
    all. The ``row_number() == 1`` filter runs as a partial group limit before
    the shuffle on the key.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_latest", F.row_number().over(w)).where(F.col("_latest") == 1).drop("_latest")


def merge_captures(current: DataFrame | None, batch: DataFrame,
                   key: str = "post_id", version: str = "retrieved_on") -> DataFrame:
    """The current-state table after applying one batch of captures."""
    combined = batch if current is None else current.unionByName(batch)
    return latest_captures(combined, key, version)


def upsert_captures(current_path: str | None, batch: DataFrame, out_path: str,
                    mode: str = "errorifexists", key: str = "post_id",
                    version: str = "retrieved_on") -> DataFrame:
    """Merge ``batch`` into the table at ``current_path`` (None for none yet)
    and write the merged table to ``out_path``; returns it as read back.

    The merged table goes to a new path, never to the one being read.
    """
    spark = batch.sparkSession
    current = spark.read.parquet(current_path) if current_path else None
    merge_captures(current, batch, key, version).write.mode(mode).parquet(out_path)
    return spark.read.parquet(out_path)
