"""Streams end with the batch result whatever the batch sizes, stops and
restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

from chatsieve.config import ScreenParams
from chatsieve.jobs import reference_sql
from chatsieve.streaming import alerts, state
from tests.conftest import duck, rows_of_duck, rows_of_spark


def split_table(spark, tables_dir: str, name: str, parts: int) -> tuple[str, list[str]]:
    """The table as ``parts`` Parquet files in a staging folder, in row order."""
    staging = tempfile.mkdtemp(prefix=f"{name}-parts-")
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    df.coalesce(1).write.parquet(f"{staging}/all")
    whole = spark.read.parquet(f"{staging}/all")
    n = whole.count()
    from pyspark.sql import functions as F
    from pyspark.sql import Window

    numbered = whole.withColumn("_i", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))
    files = []
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        out = f"{staging}/part{p}"
        numbered.where((F.col("_i") > lo) & (F.col("_i") <= hi)).drop("_i").coalesce(1).write.parquet(out)
        files.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    return staging, files


def feed(files: list[str], folder: str, names: list[int]) -> None:
    for i in names:
        shutil.copy(files[i], os.path.join(folder, f"part-{i:03d}.parquet"))


def test_post_streams_survive_restarts(spark, sf001):
    schema = spark.read.parquet(os.path.join(sf001, "posts.parquet")).schema
    _, files = split_table(spark, sf001, "posts", 4)
    inbox = tempfile.mkdtemp(prefix="posts-inbox-")
    work = tempfile.mkdtemp(prefix="posts-streams-")
    params = ScreenParams()

    def run_all():
        alerts.append_alerts(alerts.post_alerts(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                                                .parquet(inbox), params), f"{work}/alerts", f"{work}/ck-alerts")
        version = state.track_best_per_sender(
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox),
            f"{work}/best", f"{work}/ck-best", params, every=2,
        )
        hourly = state.track_hourly_keyword_counts(
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox),
            f"{work}/hourly", f"{work}/ck-hourly", params, every=3,
        )
        return version, hourly

    feed(files, inbox, [0])
    run_all()
    feed(files, inbox, [2, 1])
    run_all()
    run_all()
    feed(files, inbox, [3])
    version, hourly = run_all()

    con = duck(sf001)
    assert rows_of_spark(spark.read.parquet(f"{work}/alerts")) == rows_of_duck(con, reference_sql.STREAM_KEYWORD_ALERTS)
    assert rows_of_spark(state.read_best(spark, f"{work}/best", version, every=2)) == rows_of_duck(
        con, reference_sql.STREAM_BEST_PER_SENDER
    )
    assert rows_of_spark(state.read_hourly_counts(spark, f"{work}/hourly", hourly, every=3)) == rows_of_duck(
        con, reference_sql.STREAM_KEYWORD_COUNTS_HOURLY
    )


def test_chat_alerts_survive_restarts(spark, sf001):
    schema = spark.read.parquet(os.path.join(sf001, "chat_messages.parquet")).schema
    _, files = split_table(spark, sf001, "chat_messages", 3)
    inbox = tempfile.mkdtemp(prefix="chat-inbox-")
    work = tempfile.mkdtemp(prefix="chat-streams-")

    def run():
        messages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        alerts.append_alerts(alerts.chat_message_alerts(messages), f"{work}/alerts", f"{work}/ck")

    feed(files, inbox, [1])
    run()
    feed(files, inbox, [0, 2])
    run()
    got = rows_of_spark(spark.read.parquet(f"{work}/alerts"))
    assert got == rows_of_duck(duck(sf001), reference_sql.STREAM_CHAT_KEYWORD_ALERTS)
