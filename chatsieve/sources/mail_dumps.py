"""Read mail dumps of the former export program, which mail readers can't parse.

Such a dump holds messages back to back. Its headers name no boundary, yet the
text stands between boundary lines, and it was wrapped with LF CR, so that the
white space of a text is lost: on reading, each run of it becomes one space.

A text may hold lines that look like headers, boundaries or whole messages.
Only the boundary that follows a message's own headers ends that message.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.operators.threads import broadcast_row_limit
from chatsieve.session import checkpoint_dir
from chatsieve.sources.jsonl import read_numbered_records

#: Files are read in pieces that end where a line starts with a date header.
_SEPARATOR = "\nDate: "
_OPENING = r"^--(----=_Part_\S+)\r\n"
_CLOSING = r"\n--(----=_Part_\S+)--(?=\s|$)"

# Python workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parse(piece: str) -> tuple:
    """Message id, sender, subject, epoch second and text of one message,
    which starts with the value of its date header."""
    import re
    from email.header import decode_header, make_header
    from email.utils import mktime_tz, parsedate_tz
    from quopri import decodestring

    head, _, rest = piece.partition("\r\n\r\n")
    date, *lines = re.sub(r"\r\n(?=[ \t])", "", head).split("\r\n")
    fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
    subject = fields.get("subject")
    if subject and "=?" in subject:
        subject = str(make_header(decode_header(subject)))
    boundary, _, part = rest.partition("\r\n")
    part_head, _, text = part.partition(f"\n{boundary}--")[0].partition("\r\n\r\n")
    if "quoted-printable" in part_head.lower():
        text = decodestring(text.encode()).decode("utf-8", "replace")
    when = parsedate_tz(date)
    return fields.get("message-id"), fields.get("from"), subject, None if when is None else mktime_tz(when), text


def _opened() -> Column:
    """The boundary that stands behind a piece's headers, or an empty string."""
    after_head = F.try_element_at(F.split("value", "\r\n\r\n", 2), F.lit(2))
    return F.coalesce(F.regexp_extract(after_head, _OPENING, 1), F.lit(""))


def _marks() -> dict[str, Column]:
    """The boundaries that a piece ends, and the one that it opens but doesn't end."""
    ends = F.regexp_extract_all("value", F.lit(_CLOSING), 1)
    return {"ends": ends, "unfinished": F.when(~F.array_contains(ends, _opened()), _opened())}


def _joined_pieces(pieces: DataFrame, marks: DataFrame) -> DataFrame:
    """Whole messages (``value``) from the pieces of files and their ``_marks``.
    Nearly all are one piece; only the others are shuffled."""
    unfinished = marks.where("unfinished <> ''").select("file_name", "line_no", F.col("unfinished").alias("boundary"))
    # Where those few fit the broadcast threshold, the marks are not shuffled; without any, they are not even read.
    if unfinished.count() <= broadcast_row_limit(pieces.sparkSession, row_bytes=512):
        unfinished = F.broadcast(unfinished)
    ends = marks.select("file_name", F.col("line_no").alias("last"), F.explode("ends").alias("boundary"))
    spans = unfinished.join(ends, ["file_name", "boundary"]).where("last > line_no").groupBy("file_name", "line_no").agg(
        F.min("last").alias("last"))
    checkpoint_dir(pieces.sparkSession)
    # What looks like a message within another one belongs to the outer one.
    parts = spans.select("file_name", F.col("line_no").alias("start"), F.explode(F.sequence("line_no", "last")).alias("line_no")).groupBy(
        "file_name", "line_no").agg(F.min("start").alias("start")).checkpoint(eager=True)
    if parts.count() <= broadcast_row_limit(pieces.sparkSession):
        parts = F.broadcast(parts)
    placed = pieces.join(parts, ["file_name", "line_no"], "left")
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    joined = placed.where("start is not null").groupBy("file_name", "start").agg(
        F.array_join(in_order["value"], _SEPARATOR).alias("value"))
    return placed.where(F.col("start").isNull() & (_opened() != "")).select("value").unionByName(joined.select("value"))


def _one_space(text: str) -> Column:
    return F.trim(F.regexp_replace(text, "[ \t\r\n]+", " ")).alias(text)


def read_mail_dumps(spark: SparkSession, path: str) -> DataFrame:
    """``message_id, sender, subject, created_utc, body`` of every message in
    the dump files below ``path``, repeats included.

    Text outside any message is skipped. A message that was cut off ends at the
    next line that starts with a date header. A header that is missing, or a date
    that can't be read, gives null.
    """
    pieces, marks = read_numbered_records(spark, path, glob=None, line_sep=_SEPARATOR, notes=_marks())
    pieces = pieces.withColumn("value", F.regexp_replace("value", "^Date: ", ""))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(list(map(_parse, batch["value"])), columns=["message_id", "sender", "subject", "created_utc", "body"])
            yield found.astype({"created_utc": "Int64"})

    found = _joined_pieces(pieces, marks).mapInPandas(
        parse, "message_id string, sender string, subject string, created_utc bigint, body string")
    return found.select("message_id", "sender", _one_space("subject"), "created_utc", _one_space("body"))


def load_mail_dumps(spark: SparkSession, path: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write the messages of the dump files below ``path`` as a Parquet table
    at ``out``, and return it as read back."""
    read_mail_dumps(spark, path).write.mode(mode).parquet(out)
    return spark.read.parquet(out)
