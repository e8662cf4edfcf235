"""Histories, daily mail, transcripts, mentions and missed posts on small rows
that the tests make up, odd ones included."""

from __future__ import annotations

import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from chatsieve.jobs.common import DEFAULT_MATCHABLE
from chatsieve.operators import history, mentions, missed
from chatsieve.operators.edits import hidden_keywords
from chatsieve.plans import daily, transcripts
from tests.conftest import rows_of_spark

POSTS = "post_id string, retrieved_on bigint, domain string, author string, title string, selftext string, created_utc bigint"
LONG = "word " * 55
DAY = 86400


def captures(spark, rows):
    return spark.createDataFrame([(i, at, "self.x", author, "t", text, 5) for i, at, author, text in rows], POSTS)


def test_history_is_the_same_however_captures_arrive(spark):
    rng = random.Random(3)
    texts = ["a", "b", None, LONG + "stock"]
    rows = [(f"p{rng.randrange(6)}", t, "[deleted]" if t % 7 == 0 else "me", rng.choice(texts)) for t in range(60)]
    want = rows_of_spark(history.add_captures(None, captures(spark, rows), tempfile.mkdtemp() + "/all"))
    for seed in range(2):
        shuffled, root, current = random.Random(seed).sample(rows, len(rows)), tempfile.mkdtemp(), None
        for k, batch in enumerate((shuffled[:30], shuffled[20:45], shuffled[40:])):
            found = history.add_captures(current, captures(spark, batch), f"{root}/{k}")
            current = f"{root}/{k}"
        assert rows_of_spark(found) == want


def test_a_return_to_an_earlier_state_is_a_new_version(spark):
    rows = [("p", 1, "me", "a"), ("p", 1, "me", "a"), ("p", 2, "me", "a"), ("p", 3, "me", "b"), ("p", 9, "me", "a")]
    found = history.add_captures(None, captures(spark, rows), tempfile.mkdtemp() + "/h").orderBy("version").collect()
    assert [(r.version, r.selftext, r.valid_from, r.valid_to, r.captures) for r in found] == [
        (1, "a", 1, 3, 2), (2, "b", 3, 9, 1), (3, "a", 9, None, 1)]


def test_one_shuffle_drops_copies_and_numbers_versions(spark, capsys):
    rng = random.Random(6)
    times = [None, *range(1, 40)]
    states = {at: rng.choice("ab") for at in times}  # rows of one post and time are copies
    rows = [(rng.choice(["p", "q", "r", None]), at, states[at]) for at in rng.choices(times, k=150)]
    numbered = history._numbered(spark.createDataFrame(rows, "post_id string, retrieved_on bigint, state string"))
    capsys.readouterr()
    numbered.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    want = set()
    for post in {post for post, _, _ in rows}:
        own = sorted({(at or 0, state) for p, at, state in rows if p == post})
        starts = [k for k in range(len(own)) if k == 0 or own[k][1] != own[k - 1][1]]
        for k, (at, state) in enumerate(own):
            ends = next((s for s in starts if s > k), None)
            about = (starts.index(k) + 1, ends and own[ends][0], (ends or len(own)) - k) if k in starts else (None, None, None)
            want.add((post, at or None, state, *about))
    got = [tuple(r) for r in numbered.collect()]
    assert set(got) == want and len(got) == len(want)


def test_withdrawn_posts_come_from_the_last_capture_that_qualified(spark):
    rows = [("gone", 1, "me", LONG + "gold"), ("gone", 2, "me", LONG + "Gold"), ("gone", 2, "me", LONG + "Gold"),
            ("gone", 5, "me", "[removed]"), ("gone", 7, "[deleted]", LONG + "gold"),
            ("back", 1, "me", LONG + "gold"), ("back", 2, "me", None), ("back", 3, "me", LONG + "gold")]
    found = history.withdrawn_posts(captures(spark, rows)).collect()
    assert [(r.post_id, r.body, r.last_seen, r.gone_by) for r in found] == [("gone", LONG + "gold", 2, 5)]


def test_daily_mail_is_sent_once(spark):
    rng = random.Random(5)
    rows = [(f"p{k}", DAY * rng.randrange(6), f"a{rng.randrange(3)}", "x " * rng.choice([60, 61, 70]) + "gold") for k in range(50)]
    df = captures(spark, rows)
    together, apart = tempfile.mkdtemp() + "/mail", tempfile.mkdtemp() + "/mail"
    daily.send_due_mails(df, together)
    for day in (0, 1, 2, 2, 3, 4, 5, 5):  # two days are run again
        daily.send_due_mails(df.where(F.col("retrieved_on") == day * DAY), apart)
    got = rows_of_spark(daily.sent_mails(spark, together))
    assert got == rows_of_spark(daily.sent_mails(spark, apart)) and max(got.values()) == 1
    daily.send_due_mails(df.limit(0), apart)
    assert rows_of_spark(daily.sent_mails(spark, apart)) == got


def test_edits_that_hide_keywords(spark):
    sent = "timestamp'2020-01-01 10:00:00'"
    messages = spark.sql(f"""select * from values (1, 'r', 's', {sent}, 'all fine'), (2, 'r', 's', {sent}, null),
        (3, 'r', '[deleted]', {sent}, ''), (4, 'r', 's', {sent}, 'GOLD, hedge!') as t(message_id, room, sender, sent_at, body)""")
    edits = spark.sql("""select message_id, timestamp_seconds(at) as edited_at, body_before from values
        (1, 5, 'sell gold'), (1, 5, 'sell gold'), (1, 9, 'stock'), (2, 1, 'Hedge gold'), (3, 1, 'gold'), (4, 1, 'hedge gold'),
        (8, 1, 'gold') as t(message_id, at, body_before)""")
    found = hidden_keywords(messages, edits)
    assert {r.message_id: r.removed for r in found.collect()} == {1: ["gold"], 2: ["gold", "hedge"]}


def test_mentions_equal_a_plain_search(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(["Buy", "the", "DIP", "a", "b"]) + rng.choice([" ", "_", "-", "\n", ", "]) for _ in range(40))
             for _ in range(20)] + ["", "??", "buy the dip"]
    phrases = [("one", ["buy", "the"]), ("two", ["buy", "the"]), ("one", ["a", "a"]), ("one", ["dip"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, selftext string")
    want = set()
    for i, text in enumerate(texts):
        at = list(re.finditer("[a-z0-9]+", text.lower()))
        for name, words in phrases:
            for k in range(len(at)):
                if [m.group() for m in at[k:k + len(words)]] == words:
                    last = at[min(k + len(words) - 1 + 3, len(at) - 1)]
                    want.add((name, i, " ".join(words), k + 1, text.lower()[at[max(k - 3, 0)].start():last.end()]))
    got = [tuple(r) for r in mentions.mentions(docs, phrases, ["id"], around=3).collect()]
    assert set(got) == want and len(got) == len(want)
    assert mentions.mentions(docs, [], ["id"]).count() == 0


def test_no_label_of_a_post_tells_its_own_score(spark):
    rng = random.Random(2)
    def text(topic):
        return " ".join(rng.choice(["fund", "price", "a"] if topic else ["cat", "dog", "a"]) for _ in range(8))
    rows = [(f"p{k // 2}", text(k % 4 < 2) + (" gold" if k % 4 < 2 and k != 0 else "")) for k in range(200)]
    def scored(rows):
        docs = spark.createDataFrame(rows, "post_id string, text string").select("post_id", F.split("text", " ").alias("tokens"))
        return [tuple(r) for r in missed.likeness_scores(docs, DEFAULT_MATCHABLE).collect()]
    before = scored(rows)
    assert min(s for _, on, s in before if on) > 0.5 > max(s for i, on, s in before if not on and i != "p0")
    assert min(s for i, on, s in before if i == "p0") > 0.5  # reads on topic, one capture without a keyword
    flipped = scored([(i, t.replace(" gold", "") if i == "p0" else t) for i, t in rows])
    assert [s for i, _, s in flipped if i == "p0"] == [s for i, _, s in before if i == "p0"]
    assert scored([]) == []


def test_documents_are_not_broadcast_to_be_scored(spark, capsys):
    # Made-up posts that look tiny to Spark and hold many terms.
    docs = spark.range(300).select(F.col("id").cast("string").alias("post_id"), F.transform(
        F.sequence(F.lit(1), F.lit(200)), lambda x: F.when(x % 50 == F.col("id") % 90, "gold").otherwise(F.concat(F.lit("t"), x % 70))).alias("tokens"))

    def plan():
        found = missed.likeness_scores(docs, DEFAULT_MATCHABLE)
        assert found.count() == 300
        capsys.readouterr()
        found.explain()
        return capsys.readouterr().out

    few = plan()
    assert "SortMergeJoin [_row" in few and few.count("BroadcastExchange") == 1 and "BuildRight" in few
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000b")
    try:
        assert "BroadcastExchange" not in plan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
