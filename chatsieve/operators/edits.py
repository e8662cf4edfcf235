"""Messages whose edits removed topic keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.config import ScreenParams
from chatsieve.functions.text import matchable_keywords, matched_keywords
from chatsieve.operators.tokens import with_tokens
from chatsieve.operators.validate import is_real_author


def hidden_keywords(messages: DataFrame, edits: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """Messages whose first text had a keyword that the current text lacks.

    The first text is ``body_before`` of a message's earliest edit (edits equal
    in message and time are copies); texts in between don't matter. Only
    originals with a keyword are joined to the messages, so the join carries
    few texts. Columns: message_id, room, sender, sent_at, original_body, body
    and ``removed``, the keywords taken out, ascending.
    """
    keywords = matchable_keywords(params.keywords, params.stop_words, params.token_pattern)
    originals = edits.groupBy("message_id").agg(F.min_by("body_before", "edited_at").alias("original_body"))
    had = with_tokens(originals.where(F.col("original_body").isNotNull()), "original_body", "_before",
                      params.token_pattern)
    had = had.select("message_id", "original_body", F.explode(F.array(matched_keywords("_before", keywords))).alias("_had"))
    current = messages.where(is_real_author("sender")).select("message_id", "room", "sender", "sent_at", "body")
    both = with_tokens(current.join(had.where(F.size("_had") > 0), "message_id"), "body", "_now", params.token_pattern)
    removed = F.array_except("_had", F.coalesce(F.col("_now"), F.array().cast("array<string>")))
    return both.select(
        "message_id", "room", "sender", "sent_at", "original_body", "body", removed.alias("removed")
    ).where(F.size("removed") > 0)
