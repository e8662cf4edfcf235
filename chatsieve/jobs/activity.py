"""Jobs: activity, keyword and approximate statistics of loaded chats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.jobs.common import DEFAULT, DEFAULT_MATCHABLE, loaded, loaded_tokens
from chatsieve.operators import activity


def sender_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender (author@domain) of the loaded chats: posts, total and largest word count, first
    and last post time and how many posts mention a default keyword."""
    return activity.sender_activity(loaded_tokens(spark, tables_dir), DEFAULT_MATCHABLE)


def domain_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain: loaded chats, distinct authors and how many posts qualify for screening."""
    return activity.domain_activity(loaded_tokens(spark, tables_dir), DEFAULT_MATCHABLE, DEFAULT.min_words)


def keyword_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and default keyword: posts mentioning it and their distinct senders."""
    return activity.keyword_daily_counts(loaded_tokens(spark, tables_dir), DEFAULT_MATCHABLE)


def keyword_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Monday-started UTC week and default keyword: posts mentioning it, distinct senders,
    the previous week's posts and the week-over-week change; the batch view of the hourly
    keyword stream."""
    return activity.keyword_weekly_trend(loaded_tokens(spark, tables_dir), DEFAULT_MATCHABLE)


def keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded chat and default keyword it mentions: how many of its terms equal the keyword."""
    return activity.keyword_hits(
        loaded_tokens(spark, tables_dir, keep=("post_id", "retrieved_on")), DEFAULT_MATCHABLE,
        ["post_id", "retrieved_on"],
    )


def keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unordered pair of default keywords: loaded chats mentioning both."""
    return activity.keyword_cooccurrence(loaded_tokens(spark, tables_dir), DEFAULT_MATCHABLE)


def message_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids (creation second @ domain) that several distinct posts would share, found
    before mail goes out."""
    return activity.message_id_collisions(loaded(spark, tables_dir))


def approx_distinct_senders_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain, a HyperLogLog++ estimate of distinct authors (relative error well inside 5%)."""
    return activity.approx_distinct_authors(loaded(spark, tables_dir))


def approx_word_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain, approximate median, 90th and 99th percentile of post length."""
    return activity.approx_length_quantiles(loaded_tokens(spark, tables_dir))


def row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique 64-bit id per topic document (no shuffle, no coordination)."""
    docs = loaded_tokens(spark, tables_dir).where(F.col("word_count") > DEFAULT.min_words)
    return docs.select("post_id", F.monotonically_increasing_id().alias("row_id"))
