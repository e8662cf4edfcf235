"""Line-first quality rules in SQL functions only: judge every line, drop the
failing ones, and reject a document that loses too much of its text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

BOILERPLATE = (
    r"(?i)\b(licensed under|all rights reserved|copyright|public license|privacy policy|terms of (use|service)"
    r"|cookie policy|accept cookies|enable javascript|subscribe now|sign up|log in|click here|read more)\b"
)


@dataclass(frozen=True)
class LineRules:
    """``max_marks``: largest share of a line's characters that may be
    punctuation, once it has ``few_marks`` of them; ``separators``: a line
    with that many menu separators, one per ``words_per_separator`` words or
    more, is navigation; ``boilerplate``: phrases that fail a line of up to
    ``short_line`` words, and a longer one if they make up ``boilerplate_share``
    of its characters or more; ``max_loss``: largest share of a document's words
    that failing lines may hold; ``min_words`` and ``max_repeat_pct`` are
    floor rules for the whole text."""

    max_marks: float = 0.15
    few_marks: int = 4
    separators: int = 2
    words_per_separator: int = 4
    boilerplate: str = BOILERPLATE
    short_line: int = 20
    boilerplate_share: float = 0.2
    max_loss: float = 0.3
    min_words: int = 50
    max_repeat_pct: int = 50


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read and never copy: a one-row
    generator keeps the optimizer from pasting its definition into them."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _fails(line: Column, n_words: Column, rules: LineRules) -> Column:
    marks = F.length(line) - F.length(F.regexp_replace(line, r"\p{Punct}+", ""))
    bars = F.length(F.regexp_replace(line, r"[^|»•·>]+", ""))
    punctuation = (marks >= rules.few_marks) & (marks > rules.max_marks * F.length(line))
    navigation = (bars >= rules.separators) & (bars * (rules.words_per_separator + 1) >= n_words)
    phrases = F.length(line) - F.length(F.regexp_replace(line, rules.boilerplate, ""))
    boilerplate = line.rlike(rules.boilerplate) & (
        (n_words <= rules.short_line) | (phrases >= rules.boilerplate_share * F.length(line)))
    return punctuation | navigation | boilerplate


def with_line_quality(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text",
                      into: str = "quality") -> DataFrame:
    """``docs`` with one struct column ``into`` (a column of that name is
    replaced) holding, per row:

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (words
    are runs without ASCII white space; repeated words are those inside a
    three-word window that the text holds twice), ``n_lost_words`` (words of
    failing lines), ``base_failed`` (too short or too repetitive), ``kept``
    and ``clean_text`` (the text without its failing lines).

    A null text counts as empty: it has no words, so it is not kept. Other
    columns pass through; row order and repeated rows do not matter.
    """
    out = docs.drop(into)
    df = _once(out.select(F.struct(*[F.col(f"`{c}`") for c in out.columns]).alias("_row"),
                          F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text")),
               "_cut", F.struct(_words(F.col("_text")).alias("words"), F.split("_text", "\n").alias("lines")))
    words, n = F.col("_cut.words"), F.size("_cut.words")
    # A window's key is its hash over its position, so that one sort of plain
    # numbers brings equal windows together; full hashes then confirm them.
    room = F.length(F.bin(n))
    threes = F.slice(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(n, F.lit(1))).alias("b"),
                                  F.slice(words, 3, F.greatest(n, F.lit(1))).alias("c")), 1, F.greatest(n - 2, F.lit(0)))
    keys = F.transform(threes, lambda w, i: F.coalesce(
        F.call_function("shiftleft", F.xxhash64(w), room).bitwiseOR(i.cast("bigint")), F.lit(0).cast("bigint")))
    judged = F.transform("_cut.lines", lambda line: F.struct(line.alias("line"), F.size(_words(line)).alias("n")))
    df = _once(df, "_sorted", F.struct(F.sort_array(keys).alias("keys"), judged.alias("lines"),
                                       F.call_function("shiftleft", F.lit(1).cast("bigint"), room).alias("positions")))
    keys, positions = F.col("_sorted.keys"), F.col("_sorted.positions")
    neighbours = F.arrays_zip(keys.alias("a"), F.slice(keys, 2, F.greatest(n, F.lit(1))).alias("b"))
    alike = F.filter(neighbours, lambda p: p["a"].bitwiseXOR(p["b"]).between(F.lit(0), positions - 1))
    at = F.array_distinct(F.flatten(F.transform(alike, lambda p: F.array(
        p["a"].bitwiseAND(positions - 1).cast("int"), p["b"].bitwiseAND(positions - 1).cast("int")))))
    df = _once(df, "_near", F.sort_array(F.transform(at, lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at")))))
    near = F.col("_near")
    twice = F.filter(near, lambda x, i: (x["h"] == F.get(near, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(near, i - 1)["h"])))
    df = _once(df, "_twice", F.sort_array(F.transform(twice, lambda x: x["at"])))
    # Each repeated window adds the words that the one before it does not cover.
    covered = F.aggregate("_twice", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("at")), lambda s, at: F.struct(
        (s["n"] + F.least(at - s["at"], F.lit(3))).alias("n"), at.alias("at")))["n"]
    df = _once(df, "_judged", F.transform("_sorted.lines", lambda x: F.struct(
        x["line"].alias("line"), x["n"].alias("n"), _fails(x["line"], x["n"], rules).alias("fails"))))
    worded = F.transform(F.filter("_judged", lambda x: x["n"] > 0), lambda x: x["line"])
    good = F.filter("_judged", lambda x: ~x["fails"])
    counts = F.struct(
        n.cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size(worded) - F.size(F.array_distinct(worded))).cast("bigint").alias("n_dup_lines"),
        covered.cast("bigint").alias("n_repeat_words"),
        F.aggregate("_judged", F.lit(0), lambda s, x: s + F.when(x["fails"], x["n"]).otherwise(0))
        .cast("bigint").alias("n_lost_words"),
        F.array_join(F.transform(good, lambda x: x["line"]), "\n").alias("clean_text"),
    )
    df = _once(df, "_counts", counts)
    c = F.col("_counts")
    failed = (c["n_words"] < rules.min_words) | (100 * c["n_repeat_words"] > rules.max_repeat_pct * c["n_words"])
    verdict = F.struct(
        *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")],
        failed.alias("base_failed"), (~failed & (c["n_lost_words"] <= rules.max_loss * c["n_words"])).alias("kept"),
        c["clean_text"].alias("clean_text"))
    return df.select("_row.*", verdict.alias(into))
