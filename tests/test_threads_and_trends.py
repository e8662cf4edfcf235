"""Reply threads and weekly keyword trends on small tables built here, with
odd rows: reply cycles, replies to missing or later messages, a hot parent,
system messages and weeks without mentions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import types as T

from chatsieve.config import DEFAULT_KEYWORDS
from chatsieve.operators.activity import keyword_weekly_trend
from chatsieve.operators.tokens import with_tokens

MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("room", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("reply_to", T.LongType()),
    ]
)


def _at(minute: int) -> dt.datetime:
    return dt.datetime(2020, 3, 2, 9, 0) + dt.timedelta(minutes=minute)


def _messages():
    # Made-up chat rows: (id, minute, reply_to).
    shape = [
        (1, 0, None),      # thread root
        (2, 1, 1),
        (3, 2, 2),
        (4, 3, 3),         # depth 3 below the root
        (5, 4, 99),        # replies to a message not in the table
        (6, 5, 7),         # replies to a later message: not followed
        (7, 6, None),
        (8, 7, 9),         # 8 and 9 reply to each other
        (9, 8, 8),
        (10, 9, 10),       # replies to itself
        (11, 10, None),    # system message below
        (12, 11, 11),
    ]
    # A hot parent: many replies to message 1.
    shape += [(100 + i, 20 + i, 1) for i in range(40)]
    rows = []
    for mid, minute, parent in shape:
        sender = None if mid == 11 else f"user{mid % 5}.x"
        rows.append((mid, "desk-rates", sender, _at(minute), f"text of {mid}", parent))
    return rows


def _brute_chains(rows, flagged_ids):
    by_id = {r[0]: r for r in rows}
    out = Counter()
    for fid in flagged_ids:
        cur, depth = by_id[fid], 0
        out[(fid, depth, fid)] += 1
        while cur[5] is not None and cur[5] in by_id and by_id[cur[5]][3] < cur[3]:
            cur, depth = by_id[cur[5]], depth + 1
            out[(fid, depth, cur[0])] += 1
    return out


def _chat(day: dt.date, author: str, text: str):
    created = int(dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc).timestamp())
    return ("forum", author, "t", text, created)


def test_weekly_trend_counts_weeks_and_compares_with_the_calendar_week_before(spark):
    monday = dt.date(2020, 3, 2)
    rows = [
        _chat(monday, "a", "stock stock market"),                    # week 1: stock, market
        _chat(monday + dt.timedelta(days=6), "b", "Stock talk"),      # Sunday, still week 1
        _chat(monday + dt.timedelta(days=7), "a", "stock"),           # week 2
        _chat(monday + dt.timedelta(days=7), "a", "stock again"),     # same sender twice
        _chat(monday + dt.timedelta(days=28), "c", "stock"),          # week 5: weeks 3 and 4 empty
        _chat(monday - dt.timedelta(days=1), "d", "market"),          # Sunday before week 1
        _chat(monday, "e", "nothing here"),
    ]
    chats = spark.createDataFrame(rows, "domain string, author string, title string, selftext string, created_utc long")
    got = {
        (r.week, r.keyword): (r.posts, r.senders, r.previous_posts, r.change)
        for r in keyword_weekly_trend(with_tokens(chats), list(DEFAULT_KEYWORDS)).collect()
    }
    prev_week = monday - dt.timedelta(days=7)
    assert got == {
        (prev_week, "market"): (1, 1, 0, 1),
        (monday, "market"): (1, 1, 1, 0),
        (monday, "stock"): (2, 2, 0, 2),
        (monday + dt.timedelta(days=7), "stock"): (2, 1, 2, 0),
        (monday + dt.timedelta(days=28), "stock"): (1, 1, 0, 1),
    }
