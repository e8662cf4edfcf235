"""Chat transcripts: all messages of a room and day as one conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.config import DEFAULT_RECIPIENT, WRAP_WIDTH, ScreenParams
from chatsieve.functions.text import keyword_hit, lowercase, matchable_keywords, word_count
from chatsieve.operators.tokens import with_tokens
from chatsieve.operators.validate import has_text, is_real_author
from chatsieve.session import checkpoint_dir
from chatsieve.sinks import eml


def transcripts(messages: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """On-topic conversations: room, day (UTC), messages, senders, word_count
    and body, one line start 'HH:mm:ss sender: ' per message, in order of time.

    Whether a conversation is on topic is counted first, without texts; only
    the messages of those that are get gathered. A transcript is one text, so
    its messages must meet in one task.
    """
    keywords = matchable_keywords(params.keywords, params.stop_words, params.token_pattern)
    valid = messages.where(F.col("body").isNotNull() & is_real_author("sender") & has_text("body"))
    second = F.unix_seconds("sent_at")
    day = F.date_from_unix_date(F.floor(second / 86400).cast("int"))
    rows = valid.select("room", day.alias("day"), "sent_at", "message_id", "sender", "body")
    counted = with_tokens(rows, "body", "tokens", params.token_pattern).groupBy("room", "day").agg(
        F.count("*").alias("messages"), F.count_distinct("sender").alias("senders"),
        F.sum(word_count("tokens")).cast("bigint").alias("word_count"),
        F.max(keyword_hit("tokens", keywords)).alias("_hit"),
    ).where((F.col("word_count") > params.min_words) & F.col("_hit")).drop("_hit")

    of_day = F.pmod(second, F.lit(86400))
    clock = F.format_string("%02d:%02d:%02d", F.floor(of_day / 3600), F.floor(of_day % 3600 / 60), of_day % 60)
    entry = F.concat(clock, F.lit(" "), "sender", F.lit(": "), lowercase("body"))
    bodies = rows.join(counted.select("room", "day"), ["room", "day"], "left_semi").groupBy("room", "day").agg(
        F.array_sort(F.collect_list(F.struct("sent_at", "message_id", entry.alias("entry")))).alias("_entries"))
    return counted.join(bodies, ["room", "day"]).select(
        "room", "day", "messages", "senders", "word_count", F.array_join("_entries.entry", "\n").alias("body"))


def transcripts_to_eml(messages: DataFrame, output_folder: str, params: ScreenParams = ScreenParams(),
                       recipient: str = DEFAULT_RECIPIENT, width: int = WRAP_WIDTH, replace: bool = False) -> DataFrame:
    """Write each on-topic conversation as one MIME message to ``output_folder``
    and return the conversations. An existing folder is replaced only when
    ``replace`` is true.

    The sender is the room's address ('chat@<room>'; a room name that cannot be
    part of an address is written with '_' for each such character), the time
    is the start of the day, and the message id names day and room.
    """
    checkpoint_dir(messages.sparkSession)
    found = transcripts(messages, params).checkpoint(eager=True)
    host = F.regexp_replace("room", "[^A-Za-z0-9.-]", "_")
    day_start = F.unix_date("day").cast("bigint") * 86400
    mails = found.select(
        F.lit(None).cast("int").alias("position"), F.concat(day_start.cast("string"), F.lit("@"), host).alias("message_id"),
        F.concat(F.lit("chat@"), host).alias("sender"),
        F.concat(F.lit("Chat in "), "room", F.lit(" on "), F.col("day").cast("string")).alias("subject"),
        day_start.alias("created_utc"), "body")
    eml.write_eml_folder(eml.render_mime(mails, recipient, width), output_folder, replace=replace)
    return found
