"""Activity and keyword statistics over loaded chats.

All of these are grouped aggregations with map-side combining, so a hot
sender, domain or day costs one partial row per task, not one row per post.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.mail import message_id, sender_address
from chatsieve.functions.text import keyword_hit, matched_keywords


def sender_activity(chats: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per sender: posts, total and largest word count, first and last post
    time, and posts mentioning a keyword. Needs tokens and word_count."""
    return (
        chats.select(
            sender_address().alias("sender"), "word_count", "created_utc",
            keyword_hit("tokens", keywords).alias("_hit"),
        )
        .groupBy("sender")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("word_count").cast("long").alias("total_words"),
            F.max("word_count").cast("int").alias("max_words"),
            F.min("created_utc").alias("first_created"),
            F.max("created_utc").alias("last_created"),
            F.count(F.when(F.col("_hit"), F.lit(1))).alias("keyword_posts"),
        )
    )


def domain_activity(chats: DataFrame, keywords: Sequence[str], min_words: int) -> DataFrame:
    """Per domain: posts, distinct authors and screening candidates."""
    candidate = (F.col("word_count") > min_words) & keyword_hit("tokens", keywords)
    return (
        chats.select("domain", "author", candidate.alias("_cand"))
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_distinct("author").alias("senders"),
            F.count(F.when(F.col("_cand"), F.lit(1))).alias("candidates"),
        )
    )


def keyword_mentions(chats: DataFrame, keywords: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (chat, keyword it mentions): ``keep`` columns and keyword."""
    found = matched_keywords("tokens", keywords)
    return chats.select(*keep, F.explode(found).alias("keyword"))


def keyword_daily_counts(chats: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per UTC day and keyword: posts mentioning it and their distinct senders."""
    day = F.date_from_unix_date(F.floor(F.col("created_utc") / F.lit(86400)).cast("int"))
    rows = keyword_mentions(
        chats.withColumn("day", day).withColumn("sender", sender_address()), keywords, ["day", "sender"]
    )
    return rows.groupBy("day", "keyword").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("sender").alias("senders")
    )


def keyword_weekly_trend(chats: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per week (Monday to Sunday, UTC) and keyword, for every week in which
    the keyword is mentioned: posts mentioning it, their distinct senders, the
    posts of the calendar week before (0 when it had none) and the change.

    The weekly counts are aggregated first; the previous week comes from a
    window over those counts, partitioned by keyword, whose rows per keyword
    are bounded by the weeks of the data's time span, not by its size.
    """
    epoch_day = F.floor(F.col("created_utc") / F.lit(86400)).cast("int")
    # Day 0 (1970-01-01) was a Thursday, three days after a Monday.
    week = F.date_from_unix_date(epoch_day - F.pmod(epoch_day + F.lit(3), F.lit(7)))
    rows = keyword_mentions(
        chats.withColumn("week", week).withColumn("sender", sender_address()), keywords, ["week", "sender"]
    )
    weekly = rows.groupBy("week", "keyword").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("sender").alias("senders")
    )
    by_week = Window.partitionBy("keyword").orderBy("week")
    previous = F.when(
        F.lag("week").over(by_week) == F.date_sub("week", 7), F.lag("posts").over(by_week)
    ).otherwise(F.lit(0).cast("long"))
    return weekly.withColumn("previous_posts", previous).withColumn(
        "change", F.col("posts") - F.col("previous_posts")
    )


def keyword_hits(chats: DataFrame, keywords: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Per chat and mentioned keyword: how many of its terms equal it."""
    rows = keyword_mentions(chats, keywords, [*keep, "tokens"])
    occurrences = F.size(F.filter("tokens", lambda t: t == F.col("keyword")))
    return rows.select(*keep, "keyword", occurrences.cast("int").alias("occurrences"))


def keyword_cooccurrence(chats: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per unordered keyword pair: chats mentioning both.

    Pairs are formed inside each row from its own (at most len(keywords))
    matched keywords, so the work per row is bounded by the keyword list.
    """
    found = matched_keywords("tokens", keywords)
    rows = chats.select(found.alias("m")).where(F.size("m") >= 2)
    pairs = F.flatten(
        F.transform(
            "m",
            lambda a, i: F.transform(
                F.slice("m", i + 2, F.size("m")),
                lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")),
            ),
        )
    )
    return (
        rows.select(F.inline(pairs))
        .groupBy("keyword_a", "keyword_b")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def message_id_collisions(chats: DataFrame) -> DataFrame:
    """Message ids carried by at least two distinct posts."""
    return (
        chats.select(
            message_id().alias("message_id"), "post_id", sender_address().alias("sender")
        )
        .groupBy("message_id")
        .agg(
            F.count_distinct("post_id").alias("posts"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("sender").alias("senders"),
        )
        .where(F.col("posts") >= 2)
    )


def approx_distinct_authors(chats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per domain, a HyperLogLog++ estimate of distinct authors."""
    return chats.groupBy("domain").agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("senders_est")
    )


def approx_length_quantiles(chats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per domain, approximate p50, p90 and p99 of word_count (values present
    in the data, rank error about 1/accuracy)."""
    q = F.percentile_approx("word_count", [0.5, 0.9, 0.99], accuracy)
    return (
        chats.groupBy("domain")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "domain", "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


__all__ = [
    "sender_activity", "domain_activity", "keyword_mentions", "keyword_daily_counts",
    "keyword_hits", "keyword_cooccurrence", "message_id_collisions",
    "approx_distinct_authors", "approx_length_quantiles",
]
