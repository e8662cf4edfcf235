"""Tokens, stop words, keyword matching and word counts on small rows."""

from __future__ import annotations


from chatsieve.config import DEFAULT_STOP_WORDS, ENGLISH_STOP_WORDS
from chatsieve.functions.text import (
    keyword_hit, matchable_keywords, matched_keywords, normalize_keywords, remove_stop_words, tokenize,
    word_count,
)


def one_column(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_stop_word_list_sizes():
    assert len(ENGLISH_STOP_WORDS) == 153
    assert len(set(DEFAULT_STOP_WORDS)) == 211
    for kept in ("cannot", "could", "ought", "would", "51", "05"):
        assert kept not in DEFAULT_STOP_WORDS


def test_tokenize_edge_cases(spark):
    # Made-up snippets for the test, one per tokenizer rule.
    cases = {
        "don't": ["don", "t"],
        "$1.25": ["1", "25"],
        "a_b": ["a", "b"],
        "Café": ["caf"],
        "&amp; &gt;": ["amp", "gt"],
        "https://www.example.com/x?y=1": ["https", "www", "example", "com", "x", "y", "1"],
        "MiXeD CASE": ["mixed", "case"],
        "": [],
        "   ": [],
        "\U0001F600 emoji": ["emoji"],
        "日本 text": ["text"],
    }
    df = one_column(spark, list(cases)).select("t", tokenize("t").alias("tok"), word_count(tokenize("t")).alias("n"))
    got = {r.t: (r.tok, r.n) for r in df.collect()}
    for text, want in cases.items():
        assert got[text] == (want, len(want))
    nulls = one_column(spark, [None]).select(tokenize("t").alias("tok"), word_count(tokenize("t")).alias("n")).first()
    assert nulls.tok is None and nulls.n is None


def test_remove_stop_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "gold", "51", "gold", "50", "would", "05", "http"],)], "tok array<string>")
    assert df.select(remove_stop_words("tok").alias("t")).first().t == ["gold", "51", "gold", "would", "05"]


def test_keyword_normalization():
    raw = ["  Stock", "stock\t", "", None, "GOLD", "two words", "the", "gold"]
    assert normalize_keywords(raw) == ["stock", "gold", "two words", "the"]
    assert matchable_keywords(raw) == ["stock", "gold"]
    assert matchable_keywords([]) == []


def test_keyword_hit_whole_terms_only(spark):
    rows = [("i trade gold",), ("trader shares golden",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(tokenize("t").alias("tok"))
    kws = matchable_keywords(["trade", "gold", "share"])
    got = df.select(keyword_hit("tok", kws).alias("hit"), matched_keywords("tok", kws).alias("m")).collect()
    assert [r.hit for r in got] == [True, False, False, False]
    assert got[0].m == ["gold", "trade"]
    assert df.select(keyword_hit("tok", []).alias("h")).first().h is False


def test_stop_word_keyword_never_matches(spark):
    df = spark.createDataFrame([("that thing",)], "t string").select(tokenize("t").alias("tok"))
    assert df.select(keyword_hit("tok", matchable_keywords(["that"])).alias("h")).first().h is False
