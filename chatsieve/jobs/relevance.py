"""Jobs: how posts and terms relate to keyword lists."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.config import TOKEN_PATTERN
from chatsieve.functions.text import matchable_keywords
from chatsieve.jobs.common import DEFAULT, DEFAULT_MATCHABLE, loaded, loaded_tokens, topic_documents
from chatsieve.operators import mentions, missed, relevance
from chatsieve.sources.tables import read_table

#: Phrases that reviewers look for besides the keyword table.
EXTRA_PHRASES = ("buy the dip", "diamond hands", "central bank", "gas pipeline", "TL;DR")
CAPTURE = ("post_id", "retrieved_on")


def _long_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_tokens(spark, tables_dir, CAPTURE).where(F.col("word_count") > DEFAULT.min_words)


def keyword_lists(spark: SparkSession, tables_dir: str) -> dict[str, list[str]]:
    """The keyword table, a configuration written by people, by list name."""
    lists: dict[str, list[str]] = {}
    for row in read_table(spark, tables_dir, "keyword_lists").select("list_name", "keyword").distinct().collect():
        lists.setdefault(row["list_name"], []).append(row["keyword"])
    return lists


def suggest_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms outside the keyword list, with how strongly each goes with on-topic posts."""
    return relevance.associated_terms(topic_documents(spark, tables_dir), DEFAULT_MATCHABLE)


def find_missed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each post reads like the on-topic ones; a high score without a keyword is a miss."""
    return missed.likeness_scores(_long_posts(spark, tables_dir), DEFAULT_MATCHABLE, keep=["retrieved_on"])


def rank_by_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relevance of each post to each keyword list that it matches."""
    lists = {name: matchable_keywords(words, DEFAULT.stop_words) for name, words in keyword_lists(spark, tables_dir).items()}
    return relevance.relevance(_long_posts(spark, tables_dir), lists, CAPTURE)


def mentions_in_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mention of a listed word or phrase, with ten tokens on either side."""
    lists = {**keyword_lists(spark, tables_dir), "extra": EXTRA_PHRASES}
    phrases = [(name, re.findall(TOKEN_PATTERN, (entry or "").lower())) for name, own in lists.items() for entry in own]
    stop = set(DEFAULT.stop_words)
    return mentions.mentions(loaded(spark, tables_dir, CAPTURE), [(n, p) for n, p in phrases if set(p) - stop], CAPTURE)
