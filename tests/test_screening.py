"""Screening on small built chats, the ranking operators against brute
force, and the shape of the flagship plan."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from chatsieve.config import ScreenParams
from chatsieve.operators.rank import number_rows, rank_by_sender
from chatsieve.plans.screening import funnel_counts, screen, screen_numbered

SCHEMA = "post_id string, domain string, author string, title string, selftext string, created_utc long"


def words(n: int, keyword: str = "gold") -> str:
    return " ".join([keyword] + ["filler"] * (n - 1))


def chats(spark):
    """Made-up posts for the test: one rule per row."""
    rows = [
        ("p1", "self.a", "ann", "T1", words(51), 10),       # exactly 51 tokens: passes
        ("p2", "self.a", "ann", "T2", words(50), 11),       # 50 tokens: too short
        ("p3", "self.a", "ann", "T3", words(60), 12),       # ann's longest
        ("p4", "self.b", "ann", "T4", words(55), 13),       # same author, other domain: other sender
        ("p5", "self.a", "bob", "T5", words(70), 14),       # bob: tie at 70
        ("p6", "self.a", "bob", "T6", words(70), 9),
        ("p6", "self.a", "bob", "T6", words(70), 9),        # repeated row stays
        ("p7", "self.a", "[deleted]", "T7", words(90), 15), # deleted author
        ("p8", "self.a", "[Deleted]", "T8", words(80), 16), # a real author
        ("p9", "self.a", "cat", "T9", words(80, "trader"), 17),  # no whole keyword
        ("p10", "self.a", "dan", "T10", "", 18),            # empty text
        ("p11", None, "eve", "T11", words(99), 19),         # incomplete
        ("p12", "self.a", "fay", "T12", words(52, "the") + " stock", 20),  # keyword after stop words
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_flagship_rules(spark):
    got = screen(chats(spark), ScreenParams(), keep=["post_id"]).collect()
    assert [(r.position, r.post_id, r.sender, r.word_count) for r in got] == [
        (1, "p8", "[Deleted]@self.a", 80),
        (2, "p6", "bob@self.a", 70),
        (3, "p6", "bob@self.a", 70),
        (4, "p5", "bob@self.a", 70),
        (5, "p3", "ann@self.a", 60),
        (6, "p4", "ann@self.b", 55),
        (7, "p12", "fay@self.a", 53),
    ]
    first = got[0]
    assert first.message_id == "16@self.a" and first.subject == "T8" and first.body == words(80)


def test_variants(spark):
    df = chats(spark)
    shortest = screen(df, ScreenParams(pick="shortest"), keep=["post_id"]).collect()
    assert {r.post_id for r in shortest if r.sender == "ann@self.a"} == {"p1"}
    one = screen(df, ScreenParams(ties="first"), keep=["post_id"]).collect()
    assert [r.post_id for r in one if r.sender == "bob@self.a"] == ["p6"]
    capped = screen(df, ScreenParams(k=2), keep=["post_id"]).collect()
    assert [r.position for r in capped] == [1, 2]
    assert screen(df, ScreenParams(keywords=()), keep=["post_id"]).count() == 0
    assert screen(df, ScreenParams(keywords=("the", "two words")), keep=["post_id"]).count() == 0


def test_numbered_equals_capped_order(spark):
    df = chats(spark)
    a = [tuple(r) for r in screen(df, ScreenParams()).collect()]
    b = [tuple(r) for r in screen_numbered(df, ScreenParams()).orderBy("position").collect()]
    assert a == b


def test_funnel(spark):
    got = {r.stage: r.row_count for r in funnel_counts(chats(spark)).collect()}
    assert got == {"input": 13, "complete": 12, "not_deleted": 11, "not_empty": 10, "over_min_words": 9,
                   "keyword_hit": 8, "best_per_sender": 7, "result": 7}


def test_rank_by_sender_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"s{rng.randint(0, 5)}", rng.randint(51, 60), i) for i in range(300)]
    df = spark.createDataFrame(rows, "sender string, word_count int, i int")
    got = {r.i: r.sender_rank for r in rank_by_sender(df).collect()}
    for s, wc, i in rows:
        assert got[i] == 1 + sum(1 for s2, wc2, _ in rows if s2 == s and wc2 > wc)


def test_number_rows_is_a_total_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), f"k{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    got = [(r.position, r.a, r.b) for r in number_rows(df, [F.col("a").desc(), F.col("b")]).collect()]
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(got) == [(i + 1, a, b) for i, (a, b) in enumerate(want)]


def test_flagship_plan_shape(spark, sf0001):
    from chatsieve.jobs.posts import screen_chats

    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        screen_chats(spark, sf0001).explain("formatted")
    plan = out.getvalue()
    assert len(re.findall(r"regexp_extract_all\(lower", plan)) == 1
    assert "WindowGroupLimit" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert re.search(r"PushedFilters: \[IsNotNull\(domain\)", plan)


def test_keyword_lists_uncapped_extends_capped(spark, sf001):
    from chatsieve.plans.screening import screen_by_keyword_lists
    from chatsieve.sources.tables import read_table

    posts = read_table(spark, sf001, "posts")
    lists = read_table(spark, sf001, "keyword_lists")
    full = sorted(map(tuple, screen_by_keyword_lists(posts, lists, ScreenParams(k=None)).collect()))
    capped = sorted(map(tuple, screen_by_keyword_lists(posts, lists, ScreenParams(k=20)).collect()))
    assert capped == [r for r in full if r[1] <= 20]
    per_list = {}
    for r in full:
        per_list.setdefault(r[0], []).append(r[1])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_list.values())


def test_many_keywords_give_the_same_posts(spark, sf001):
    from chatsieve.plans.screening import screen_by_keyword_lists
    from chatsieve.sources.tables import read_table

    chats_, lists = read_table(spark, sf001, "posts"), read_table(spark, sf001, "keyword_lists")
    # 6,000 made-up keywords that no post has.
    unused = spark.range(6000).select(F.lit("unused").alias("list_name"), F.concat(F.lit("zzqx"), "id").alias("keyword"))
    both = lists.select("list_name", "keyword").unionByName(unused)
    want = sorted(map(tuple, screen_by_keyword_lists(chats_, lists).collect()))
    assert want and sorted(map(tuple, screen_by_keyword_lists(chats_, both).collect())) == want


def test_funnel_reads_the_posts_once(spark, sf0001):
    from chatsieve.jobs.posts import screen_funnel_counts

    plan = screen_funnel_counts(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation ", plan)) == 1
