"""Shared inputs of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.config import CHAT_COLUMNS, ScreenParams
from chatsieve.functions.text import matchable_keywords, word_count
from chatsieve.operators.tokens import with_terms, with_tokens
from chatsieve.operators.validate import is_valid_chat
from chatsieve.sources.tables import read_table

DEFAULT = ScreenParams()
DEFAULT_MATCHABLE = matchable_keywords(DEFAULT.keywords, DEFAULT.stop_words)


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts table."""
    return read_table(spark, tables_dir, "posts")


def loaded(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """Valid chats of the posts table with ``keep`` columns first."""
    return posts(spark, tables_dir).where(is_valid_chat()).select(*keep, *CHAT_COLUMNS)


def loaded_tokens(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ("post_id",),
                  params: ScreenParams = DEFAULT) -> DataFrame:
    """Valid chats with tokens and word_count."""
    tok = with_tokens(loaded(spark, tables_dir, keep), "selftext", "tokens", params.token_pattern)
    return tok.withColumn("word_count", word_count("tokens"))


def topic_documents(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ("post_id", "retrieved_on"),
                    params: ScreenParams = DEFAULT) -> DataFrame:
    """Valid chats with more than min_words tokens, with their terms."""
    docs = loaded_tokens(spark, tables_dir, keep, params).where(F.col("word_count") > params.min_words)
    return with_terms(docs, "tokens", "terms", params.stop_words)
