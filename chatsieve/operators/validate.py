"""Row validation: the checks that decide which posts are loadable chats.

A chat needs all five input fields, a real author (not the deleted-account
marker) and non-empty text. The checks are plain column predicates, so
Catalyst pushes the null checks into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.config import CHAT_COLUMNS, DELETED_AUTHOR


def select_input_columns(df: DataFrame, columns: Sequence[str] = CHAT_COLUMNS) -> DataFrame:
    """Keep the configured input columns, in configured order."""
    return df.select(*columns)


def is_complete(columns: Sequence[str] = CHAT_COLUMNS) -> Column:
    """True when every one of ``columns`` is present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_real_author(author: str = "author", excluded: Sequence[str] = (DELETED_AUTHOR,)) -> Column:
    """Exact, case-sensitive comparison: '[Deleted]' is a real author. A null
    author is unknown and therefore not kept by a filter."""
    return ~F.col(author).isin(list(excluded))


def has_text(text: str = "selftext") -> Column:
    """Text other than exactly ''. White space only counts as text."""
    return F.col(text) != F.lit("")


def is_valid_chat(
    columns: Sequence[str] = CHAT_COLUMNS, author: str = "author", text: str = "selftext"
) -> Column:
    """True for a loadable chat: complete, a real author and non-empty text."""
    return is_complete(columns) & is_real_author(author) & has_text(text)


def drop_incomplete(df: DataFrame, columns: Sequence[str] = CHAT_COLUMNS) -> DataFrame:
    """Rows with every input column present."""
    return df.where(is_complete(columns))


def drop_deleted_authors(df: DataFrame, author: str = "author") -> DataFrame:
    """Rows whose author is present and not the deleted-account marker."""
    return df.where(is_real_author(author))


def drop_empty_text(df: DataFrame, text: str = "selftext") -> DataFrame:
    """Rows whose text is present and not exactly empty."""
    return df.where(has_text(text))


def load_chats(
    df: DataFrame, columns: Sequence[str] = CHAT_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Valid chats: the input columns (after any ``keep`` columns), filtered."""
    return df.where(is_valid_chat(columns)).select(*keep, *columns)


def rejection_reason(columns: Sequence[str] = CHAT_COLUMNS) -> Column:
    """The first failed check of a row, or null for a valid chat."""
    reason = None
    for c in columns:
        cond = F.col(c).isNull()
        label = F.lit(f"null_{c}")
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return (
        reason.when(F.col("author") == DELETED_AUTHOR, F.lit("deleted_author"))
        .when(F.col("selftext") == "", F.lit("empty_text"))
    )


def quarantine(df: DataFrame, keep: Sequence[str], columns: Sequence[str] = CHAT_COLUMNS) -> DataFrame:
    """Rows that ``load_chats`` drops, with the reason, for auditing."""
    return (
        df.select(*keep, rejection_reason(columns).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def load_with_quarantine(df: DataFrame, quarantine_out: str, keep: Sequence[str],
                         columns: Sequence[str] = CHAT_COLUMNS, mode: str = "errorifexists") -> DataFrame:
    """Write the rejected rows (``keep`` columns and reason) to the Parquet
    table ``quarantine_out`` and return the valid chats, unchanged."""
    quarantine(df, keep, columns).write.mode(mode).parquet(quarantine_out)
    return load_chats(df, columns)
