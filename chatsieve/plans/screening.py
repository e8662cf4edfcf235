"""Screening: which on-topic posts of each sender should be reviewed.

The flagship job reads chats (domain, author, title, selftext, created_utc),
keeps valid ones, tokenizes the lower-cased text, keeps posts with more than
``min_words`` tokens that mention a topic keyword, picks each sender's longest
(or shortest) post and returns the longest of those as e-mail records.

Plan shape: one scan with pushed-down null filters, one regex pass per row,
a partial per-sender group limit before the single shuffle on sender, and a
distributed top-k at the end. Nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.config import CHAT_COLUMNS, DELETED_AUTHOR, ScreenParams
from chatsieve.functions.mail import message_id, sender_address
from chatsieve.functions.text import lowercase, keyword_hit, matchable_keywords, word_count
from chatsieve.operators.captures import latest_captures
from chatsieve.operators.rank import best_per_sender, number_rows, top_k
from chatsieve.operators.tokens import with_tokens
from chatsieve.operators.validate import is_valid_chat


def long_chats(chats: DataFrame, params: ScreenParams, keep: Sequence[str] = ()) -> DataFrame:
    """Valid chats with more than ``min_words`` tokens, with ``tokens``,
    ``word_count`` and ``sender`` added."""
    valid = chats.where(is_valid_chat()).select(*keep, *CHAT_COLUMNS)
    tokenized = with_tokens(valid, "selftext", "tokens", params.token_pattern)
    wc = word_count("tokens")
    return tokenized.where(wc > params.min_words).select(
        "*", wc.alias("word_count"), sender_address().alias("sender")
    )


def candidates(chats: DataFrame, params: ScreenParams = ScreenParams(), keep: Sequence[str] = (),
               keep_tokens: bool = False) -> DataFrame:
    """Posts that qualify for screening, before any per-sender choice.

    Columns: ``keep``, the five chat columns, word_count, sender (and tokens
    when ``keep_tokens``).
    """
    kws = matchable_keywords(params.keywords, params.stop_words, params.token_pattern)
    found = long_chats(chats, params, keep).where(keyword_hit("tokens", kws))
    return found if keep_tokens else found.drop("tokens")


def with_on_topic(chats: DataFrame, params: ScreenParams = ScreenParams(), keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, the five chat columns and ``on_topic``: whether the row would
    qualify for screening. Every row stays, and on_topic is never null."""
    kws = matchable_keywords(params.keywords, params.stop_words, params.token_pattern)
    tokenized = with_tokens(chats.select(*keep, *CHAT_COLUMNS), "selftext", "tokens", params.token_pattern)
    qualifies = is_valid_chat() & (word_count("tokens") > params.min_words) & keyword_hit("tokens", kws)
    return tokenized.select(*keep, *CHAT_COLUMNS, F.coalesce(qualifies, F.lit(False)).alias("on_topic"))


def as_mail(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The e-mail view of chats: message_id, sender, subject, created_utc,
    body (lower-cased text) and word_count."""
    return df.select(
        *keep,
        message_id().alias("message_id"),
        sender_address().alias("sender"),
        F.col("title").alias("subject"),
        "created_utc",
        lowercase("selftext").alias("body"),
        "word_count",
    )


def screen_order(extra: Sequence[str] = ()) -> list[Column]:
    """Result order: longest first, then a fixed order on the mail fields.

    The message id comes last: two rows can agree on every other field yet
    differ in it (an '@' inside the author name shifts the domain), and it
    makes the order total on the output columns.
    """
    return [
        F.col("word_count").desc(),
        *[F.col(c).asc() for c in ("sender", "created_utc", "subject", "body", *extra, "message_id")],
    ]


def screen(
    chats: DataFrame,
    params: ScreenParams = ScreenParams(),
    keep: Sequence[str] = (),
    tie_extra: Sequence[str] = (),
) -> DataFrame:
    """The screening result as mail records.

    With a cap (``params.k``) the rows carry a 1-based ``position`` in result
    order; without one every per-sender pick is returned, unnumbered.
    ``keep`` carries extra input columns (such as a post id) through, and
    ``tie_extra`` names extra columns that end the tie order.
    """
    return screen_candidates(candidates(chats, params, keep), params, keep, tie_extra)


def screen_candidates(found: DataFrame, params: ScreenParams = ScreenParams(), keep: Sequence[str] = (),
                      tie_extra: Sequence[str] = ()) -> DataFrame:
    """The part of ``screen`` that follows the search for candidates."""
    mails = as_mail(found, keep)
    tie_order = [F.col(c).asc() for c in ("created_utc", "subject", "body", *tie_extra, "message_id")]
    best = best_per_sender(mails, params.pick, params.ties, tie_order)
    if params.k is None:
        return best
    return top_k(best, screen_order(tie_extra), params.k)


def screen_latest(captures: DataFrame, params: ScreenParams = ScreenParams(), key: str = "post_id",
                  version: str = "retrieved_on") -> DataFrame:
    """The screening of the latest capture of each post.

    Which capture is the latest is found from two narrow columns; only the
    texts of captures that qualify are shuffled by post.
    """
    newest = captures.groupBy(F.col(key).alias("_key")).agg(F.max(version).alias("_newest"))
    found = latest_captures(candidates(captures, params, [key, version]), key, version)
    current = found.join(newest, F.col(key).eqNullSafe(F.col("_key"))).where(F.col(version).eqNullSafe(F.col("_newest")))
    return screen_candidates(current, params, [key], [key])


def screen_numbered(chats: DataFrame, params: ScreenParams, keep: Sequence[str] = (),
                    tie_extra: Sequence[str] = ()) -> DataFrame:
    """Uncapped screening with a position over the whole result."""
    best = screen(chats, params.with_(k=None), keep, tie_extra)
    return number_rows(best, screen_order(tie_extra))


def funnel_counts(chats: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """Row counts after each screening stage, in one scan: counts per sender and
    length give the number of posts that are their sender's pick.

    Columns: stage_order, stage, row_count.
    """
    kws = matchable_keywords(params.keywords, params.stop_words, params.token_pattern)
    complete = F.lit(True)
    for c in CHAT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    not_deleted = complete & (F.col("author") != DELETED_AUTHOR)
    not_empty = not_deleted & (F.col("selftext") != "")
    tokenized = with_tokens(chats.select(*CHAT_COLUMNS), "selftext", "tokens", params.token_pattern)
    wc = word_count("tokens")
    over_min = not_empty & (wc > params.min_words)
    hit = over_min & keyword_hit("tokens", kws)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    stages = {
        "input": F.count(F.lit(1)), "complete": n(complete), "not_deleted": n(not_deleted),
        "not_empty": n(not_empty), "over_min_words": n(over_min), "keyword_hit": n(hit),
    }
    # Rows that drop out before the last filter share one group without a sender.
    by_length = tokenized.groupBy(
        F.when(hit, sender_address()).alias("sender"), F.when(hit, wc).alias("word_count")
    ).agg(*[count.alias(name) for name, count in stages.items()])
    picked = F.max_by if params.pick == "longest" else F.min_by
    by_sender = by_length.groupBy("sender").agg(
        *[F.sum(name).alias(name) for name in stages], picked("keyword_hit", "word_count").alias("best_per_sender")
    )
    names = [*stages, "best_per_sender"]
    total = by_sender.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])
    result = F.col("best_per_sender") if params.k is None else F.least("best_per_sender", F.lit(params.k))
    rows = [(name, F.col(name)) for name in names] + [("result", result)]
    return total.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("stage_order"), F.lit(name).alias("stage"), count.cast("long").alias("row_count"))
        for i, (name, count) in enumerate(rows, 1)
    ])))


def normalized_keyword_table(keyword_lists: DataFrame, list_col: str = "list_name",
                             keyword_col: str = "keyword") -> DataFrame:
    """(list_name, keyword): trimmed, lower-cased, non-empty, distinct."""
    kw = F.lower(F.regexp_replace(F.col(keyword_col), r"^\s+|\s+$", ""))
    return (
        keyword_lists.select(F.col(list_col).alias("list_name"), kw.alias("keyword"))
        .where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
        .distinct()
    )


def screen_by_keyword_lists(
    chats: DataFrame, keyword_lists: DataFrame, params: ScreenParams = ScreenParams()
) -> DataFrame:
    """The flagship screening once per named keyword list, in one pass.

    The text is tokenized once; each row is tagged with every list it
    matches, and ranking and the cap run per (list, sender) and per list.
    The keyword table is configuration, written by people and as small as that,
    and becomes literal match expressions.
    Columns: list_name, position, message_id, sender, subject, created_utc,
    word_count.
    """
    long_ = long_chats(chats, params)
    by_list: dict[str, list[str]] = {}
    for row in normalized_keyword_table(keyword_lists).collect():
        by_list.setdefault(row["list_name"], []).append(row["keyword"])
    tags = []
    for name in sorted(by_list):
        kws = matchable_keywords(by_list[name], params.stop_words, params.token_pattern)
        if kws:
            tags.append(F.when(keyword_hit("tokens", kws), F.lit(name)))
    if not tags:
        tagged = long_.where(F.lit(False)).withColumn("list_name", F.lit(None).cast("string"))
    else:
        hits = F.filter(F.array(*tags), lambda x: x.isNotNull())
        tagged = long_.select("*", F.explode(hits).alias("list_name"))
    mails = as_mail(tagged.drop("tokens"), ["list_name"])
    tie_order = [F.col(c).asc() for c in ("created_utc", "subject", "body", "message_id")]
    best = best_per_sender(mails, params.pick, params.ties, tie_order, keys=("list_name", "sender"))
    if params.k is not None:
        # A per-list group limit: each task forwards at most k rows per list.
        w = Window.partitionBy("list_name").orderBy(*screen_order())
        ranked = best.withColumn("position", F.row_number().over(w)).where(F.col("position") <= params.k)
    else:
        # Uncapped: number all rows globally in (list, result) order, then
        # restart the count at each list's first row (one row per list).
        numbered = number_rows(best, [F.col("list_name").asc(), *screen_order()], "_global")
        firsts = numbered.groupBy("list_name").agg(F.min("_global").alias("_first"))
        ranked = numbered.join(F.broadcast(firsts), "list_name").withColumn(
            "position", F.col("_global") - F.col("_first") + 1
        )
    return ranked.select(
        "list_name", F.col("position").cast("int"), "message_id", "sender", "subject",
        "created_utc", "word_count",
    )
