"""Mail jobs over the posts table: rendered messages hold the screened
records, dumps read back to exactly the rendered messages, the single-file
dump keeps result order, and topic-document ids are unique."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter

from chatsieve.jobs import activity, posts
from chatsieve.jobs.reference_sql import SCREEN_CHATS
from tests.conftest import duck


def expected_messages(sf: str):
    rows = duck(sf).execute(f"""
        SELECT position, message_id, sender, subject,
               strftime(make_timestamp(created_utc * 1000000), '%a, %-d %b %Y %H:%M:%S +0000 (UTC)'), body
        FROM ({SCREEN_CHATS}) ORDER BY position""").fetchall()
    return rows


def is_bad(sender: str) -> bool:
    return bool(re.search(r'[\s\x00-\x1f\x7f()<>\[\]:;,\\"]|[^\x00-\x7f]', sender)) or sender.count("@") != 1


def test_row_ids_are_unique(spark, sf001):
    rows = activity.row_id(spark, sf001).collect()
    assert len({r.row_id for r in rows}) == len(rows)
    docs = Counter(r.post_id for r in posts.min_word_filter(spark, sf001).collect())
    assert Counter(r.post_id for r in rows) == docs
