"""Stateless alert streams: every arriving post or chat message that
qualifies for screening becomes one alert row.

The alerts go to a Parquet file sink, whose commit log together with the
checkpoint makes the output exactly-once across stops and restarts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.config import ScreenParams
from chatsieve.functions.mail import message_id
from chatsieve.functions.text import matchable_keywords, matched_keywords
from chatsieve.plans.screening import candidates, long_chats
from chatsieve.streaming.sources import run_available


def post_alerts(posts: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """Candidates of the screening (no per-sender choice, no cap) as alert
    rows: post_id, retrieved_on, message_id, sender, subject, created_utc,
    word_count. Works on a batch or a streaming DataFrame."""
    found = candidates(posts, params, keep=["post_id", "retrieved_on"])
    return found.select(
        "post_id", "retrieved_on", message_id().alias("message_id"), "sender",
        F.col("title").alias("subject"), "created_utc", F.col("word_count").cast("int"),
    )


def chat_message_alerts(messages: DataFrame, params: ScreenParams = ScreenParams(min_words=10),
                        keep: Sequence[str] = ()) -> DataFrame:
    """Chat messages with more than ``min_words`` tokens mentioning a keyword:
    message_id, room, sender, sent_at, word_count, matched (distinct keywords
    found, ascending), then the ``keep`` columns. System messages (no sender)
    never alert. Works on a stream and on a table alike."""
    kws = matchable_keywords(params.keywords, params.stop_words, params.token_pattern)
    chats = messages.select(
        "message_id", "sent_at", *keep,
        F.col("room").alias("domain"), F.col("sender").alias("author"),
        F.lit("").alias("title"), F.col("body").alias("selftext"),
        F.col("sent_at").alias("created_utc"),
    )
    long_ = long_chats(chats, params, keep=["message_id", "sent_at", *keep])
    found = long_.select(
        "message_id", F.col("domain").alias("room"), F.col("author").alias("sender"), "sent_at",
        F.col("word_count").cast("int"), matched_keywords("tokens", kws).alias("matched"), *keep,
    )
    return found.where(F.size("matched") > 0)


def append_alerts(alerts: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append a streaming alert DataFrame to the Parquet table at ``out_path``
    until the available input is processed."""
    run_available(alerts.writeStream.format("parquet").outputMode("append"), checkpoint, out_path)
