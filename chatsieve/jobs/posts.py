"""Jobs over the posts table: loading, validation, text steps and screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.config import CHAT_COLUMNS, EMAIL_SCHEMA
from chatsieve.functions.mail import mail_date as mail_date_col
from chatsieve.functions.mail import message_id as message_id_col
from chatsieve.functions.mail import sender_address as sender_col
from chatsieve.functions.mail import wrap_text
from chatsieve.functions.text import lowercase, matched_keywords
from chatsieve.functions.text import remove_stop_words as without_stop_words
from chatsieve.functions.text import tokenize as tokenize_col
from chatsieve.functions.text import word_count as word_count_col
from chatsieve.jobs.common import DEFAULT, DEFAULT_MATCHABLE, loaded, loaded_tokens, posts
from chatsieve.operators import validate
from chatsieve.operators.captures import upsert_captures
from chatsieve.operators.rank import best_per_sender as pick_per_sender
from chatsieve.operators.rank import number_rows, rank_by_sender as rank_rows, top_k
from chatsieve.operators.threads import reply_threads
from chatsieve.plans import screening
from chatsieve.session import checkpoint_dir, fresh_work_dir
from chatsieve.sources.tables import read_table
from chatsieve.streaming.alerts import chat_message_alerts


def select_input_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts projected to the five chat columns, in configured order."""
    return validate.select_input_columns(posts(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose five chat fields are all present."""
    return validate.drop_incomplete(posts(spark, tables_dir)).select("post_id", *CHAT_COLUMNS)


def drop_deleted_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose author is present and not the deleted-account marker."""
    return validate.drop_deleted_authors(posts(spark, tables_dir)).select("post_id", "author")


def drop_empty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose text is present and not exactly empty."""
    return validate.drop_empty_text(posts(spark, tables_dir)).select("post_id", "selftext")


def load_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts as chats: the five chat fields of the valid rows."""
    return validate.load_chats(posts(spark, tables_dir))


def quarantine_invalid_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows the chat loader rejects, with the first reason, to a
    quarantine table and return it as read back."""
    out = fresh_work_dir(spark, "quarantine")
    validate.load_with_quarantine(posts(spark, tables_dir), out, keep=["post_id", "retrieved_on"])
    return spark.read.parquet(out)


def screen_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after each screening stage, to audit what every filter removes."""
    return screening.funnel_counts(posts(spark, tables_dir), DEFAULT)


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with their text lower-cased; author and title keep their case."""
    return posts(spark, tables_dir).select("post_id", "author", "title", lowercase("selftext").alias("selftext"))


def email_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded chats mapped to the mail fields: message id, sender, subject, time, lower-cased
    body."""
    return loaded(spark, tables_dir, keep=()).select(
        message_id_col().alias("message_id"), sender_col().alias("sender"),
        F.col("title").alias("subject"), "created_utc", lowercase("selftext").alias("body"),
    )


def screen_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship screening of the posts table."""
    return screening.screen(posts(spark, tables_dir), DEFAULT)


def email_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship screening reduced to the five typed mail fields."""
    return screen_chats(spark, tables_dir).select(*EMAIL_SCHEMA.fieldNames()).to(EMAIL_SCHEMA)


def screen_chats_shortest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening that keeps each sender's shortest qualifying post, then the 1,000 longest of
    those."""
    return screening.screen(posts(spark, tables_dir), DEFAULT.with_(pick="shortest"))


def screen_chats_uncapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening without the 1,000-row cap: every sender's longest qualifying posts."""
    return screening.screen(posts(spark, tables_dir), DEFAULT.with_(k=None))


def screen_chats_one_per_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening with exactly one post per sender, ties broken by time, subject and body."""
    return screening.screen(posts(spark, tables_dir), DEFAULT.with_(ties="first"))


def chat_messages_as_chats(chat_messages: DataFrame) -> DataFrame:
    """Trading-desk chat mapped onto the chat fields: room as domain, sender
    as author, 'Message <id>' as title, body as text, send second as time."""
    return chat_messages.select(
        F.col("message_id"),
        F.col("room").alias("domain"),
        F.col("sender").alias("author"),
        F.concat(F.lit("Message "), F.col("message_id").cast("string")).alias("title"),
        F.col("body").alias("selftext"),
        F.unix_seconds("sent_at").alias("created_utc"),
    )


def screen_other_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screening on trading-desk chat, mapped onto the chat fields, with a 10-word threshold."""
    chats = chat_messages_as_chats(read_table(spark, tables_dir, "chat_messages"))
    return screening.screen(chats, DEFAULT.with_(min_words=10))


def screen_reply_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat message that would raise an alert (more than 10 words, a default keyword),
    together with each message up its reply chain, so a reviewer reads it in context."""
    messages = read_table(spark, tables_dir, "chat_messages")
    flagged = chat_message_alerts(messages, DEFAULT.with_(min_words=10), keep=["reply_to"])
    return reply_threads(flagged, messages)


def screen_by_keyword_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship screening once per named keyword list of the keyword table, in one pass."""
    return screening.screen_by_keyword_lists(
        posts(spark, tables_dir), read_table(spark, tables_dir, "keyword_lists"), DEFAULT
    )


def screen_latest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening on the current state of each post, its latest capture."""
    return screening.screen_latest(posts(spark, tables_dir), DEFAULT).select(
        "position", "post_id", "message_id", "sender", "subject", "created_utc", "body", "word_count"
    )


def mail_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mail Date header value of each loaded chat's creation time, in UTC."""
    return loaded(spark, tables_dir).select("post_id", "created_utc", mail_date_col().alias("mail_date"))


def wrap_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded chat's lower-cased body wrapped at spaces to 100 UTF-16 units."""
    return loaded(spark, tables_dir).select("post_id", wrap_text(lowercase("selftext")).alias("wrapped"))


def message_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded chat's message id: creation second @ domain (not unique)."""
    return loaded(spark, tables_dir).select("post_id", message_id_col().alias("message_id"))


def sender_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded chat's sender address author@domain."""
    return loaded(spark, tables_dir).select("post_id", sender_col().alias("sender"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of every post: runs of ASCII letters and digits of the lower-cased text."""
    return posts(spark, tables_dir).select("post_id", tokenize_col("selftext").alias("tokens"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of word tokens of every post, stop words included."""
    return posts(spark, tables_dir).select(
        "post_id", word_count_col(tokenize_col("selftext")).alias("word_count")
    )


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's tokens without the default stop words."""
    return posts(spark, tables_dir).select(
        "post_id", without_stop_words(tokenize_col("selftext"), DEFAULT.stop_words).alias("terms")
    )


def min_word_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded chats with more than 50 tokens."""
    return loaded_tokens(spark, tables_dir).where(F.col("word_count") > DEFAULT.min_words).select(
        "post_id", "word_count"
    )


def keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded chats with a default keyword among their terms, with the keywords found."""
    found = matched_keywords("tokens", DEFAULT_MATCHABLE)
    return loaded_tokens(spark, tables_dir).select("post_id", found.alias("matched")).where(
        F.size("matched") > 0
    )


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.candidates(posts(spark, tables_dir), DEFAULT, keep=["post_id"])


def rank_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every screening candidate's rank by length within its sender (ties share a rank).

    The ranks are computed from per-(sender, length) counts and joined back,
    which reads the candidates twice; the narrow candidate rows are
    checkpointed once so the posts are scanned and tokenized only once.
    """
    checkpoint_dir(spark)
    cands = _candidates(spark, tables_dir).select("post_id", "sender", "word_count").checkpoint(eager=True)
    return rank_rows(cands).select("post_id", "sender", "word_count", "sender_rank")


def best_per_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender's longest screening candidates, ties kept."""
    return pick_per_sender(_candidates(spark, tables_dir)).select(
        "post_id", "sender", "created_utc", "word_count"
    )


def best_per_sender_shortest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender's shortest screening candidates, ties kept."""
    return pick_per_sender(_candidates(spark, tables_dir), pick="shortest").select(
        "post_id", "sender", "created_utc", "word_count"
    )


def _post_order_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("body", lowercase("selftext"))


def best_per_sender_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One screening candidate per sender: the longest, ties broken by a fixed order."""
    cands = _post_order_keys(_candidates(spark, tables_dir))
    tie = [F.col(c).asc() for c in ("created_utc", "title", "body", "post_id")]
    return pick_per_sender(cands, ties="first", tie_order=tie).select(
        "sender", "post_id", "created_utc", "word_count"
    )


def _length_order():
    return [F.col("word_count").desc()] + [
        F.col(c).asc() for c in ("sender", "created_utc", "title", "body", "post_id")
    ]


def order_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender's best candidates numbered by length, longest first, in a total order."""
    best = _post_order_keys(pick_per_sender(_candidates(spark, tables_dir)))
    return number_rows(best, _length_order(), keep=["post_id", "sender", "word_count"])


def top_posts(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k longest of each sender's best candidates (k is 100)."""
    best = _post_order_keys(pick_per_sender(_candidates(spark, tables_dir)))
    return top_k(best, _length_order(), k).select("position", "post_id", "sender", "word_count")


def upsert_posts_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every post: its latest capture, written as a table."""
    out = fresh_work_dir(spark, "posts-current")
    return upsert_captures(None, posts(spark, tables_dir), out)
