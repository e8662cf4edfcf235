"""Jobs: what repeated captures and edits reveal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.jobs.common import DEFAULT, posts
from chatsieve.operators import edits, history
from chatsieve.session import fresh_work_dir
from chatsieve.sources.tables import read_table


def screen_edited_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading-desk messages whose edits took a default keyword out, with both texts."""
    messages, changes = (read_table(spark, tables_dir, name) for name in ("chat_messages", "message_edits"))
    return edits.hidden_keywords(messages, changes, DEFAULT)


def recover_withdrawn_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-topic posts that were later deleted, removed or rewritten, as they last qualified."""
    return history.withdrawn_posts(posts(spark, tables_dir), DEFAULT)


def build_post_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each post and when it was valid, from an archive and the captures of a
    later year added to it."""
    captures, folder = posts(spark, tables_dir), fresh_work_dir(spark, "post-history")
    later = F.col("retrieved_on") >= F.unix_timestamp(F.lit("2020-01-01 00:00:00"))
    history.add_captures(None, captures.where(~later), f"{folder}/archive", DEFAULT)
    return history.add_captures(f"{folder}/archive", captures.where(later), f"{folder}/all", DEFAULT)
