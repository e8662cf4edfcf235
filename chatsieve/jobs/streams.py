"""Jobs: streams over the tables, run until the available input is processed.

Each job streams a table from ``tables_dir`` (new part files are picked up
by later runs with the same checkpoint), writes its output under a fresh
folder in the session's checkpoint folder and returns that output as read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsieve.jobs.common import DEFAULT
from chatsieve.session import fresh_work_dir
from chatsieve.sources.tables import read_table
from chatsieve.streaming import alerts, state
from chatsieve.streaming.sources import stream_table

# New part files taken per micro-batch: large enough that a big table is a
# few hundred batches, small enough that one batch fits the cluster.
FILES_PER_TRIGGER = 1000


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, tables_dir, name).schema
    return stream_table(spark, tables_dir, name, schema, FILES_PER_TRIGGER)


def stream_keyword_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for every post that qualifies for screening, appended by a restartable stream."""
    work = fresh_work_dir(spark, "post-alerts")
    alerts.append_alerts(
        alerts.post_alerts(_stream(spark, tables_dir, "posts"), DEFAULT), f"{work}/alerts", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/alerts")


def stream_chat_keyword_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for every chat message that mentions a default keyword in more than 10 words."""
    work = fresh_work_dir(spark, "chat-alerts")
    alerts.append_alerts(
        alerts.chat_message_alerts(_stream(spark, tables_dir, "chat_messages"), DEFAULT.with_(min_words=10)),
        f"{work}/alerts", f"{work}/checkpoint",
    )
    return spark.read.parquet(f"{work}/alerts")


def stream_best_per_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender's current longest qualifying posts, kept up to date by a stream."""
    work = fresh_work_dir(spark, "best-per-sender")
    version = state.track_best_per_sender(
        _stream(spark, tables_dir, "posts"), f"{work}/state", f"{work}/checkpoint", DEFAULT
    )
    if version is None:
        return spark.createDataFrame([], "sender string, post_id string, created_utc bigint, word_count int")
    return state.read_best(spark, f"{work}/state", version)


def stream_keyword_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mention counts per default keyword, maintained by a stream; late rows count in
    their hour."""
    work = fresh_work_dir(spark, "hourly-keywords")
    last = state.track_hourly_keyword_counts(
        _stream(spark, tables_dir, "posts"), f"{work}/updates", f"{work}/checkpoint", DEFAULT
    )
    if last is None:
        return spark.createDataFrame([], "window_start timestamp, keyword string, posts bigint")
    return state.read_hourly_counts(spark, f"{work}/updates", last)
