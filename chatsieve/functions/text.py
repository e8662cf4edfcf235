"""Text columns: tokens, word counts, stop-word removal and keyword matching.

All functions return Spark Column expressions built from built-in functions,
so they stay inside whole-stage code generation (higher-order functions such as
``filter`` are interpreted, but still run in the JVM).
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsieve.config import DEFAULT_STOP_WORDS, TOKEN_PATTERN


def lowercase(text: Column | str) -> Column:
    """Lower case character by character: a capital sigma at the end of a word
    becomes the same letter as elsewhere."""
    return F.lower(F.translate(F.col(text) if isinstance(text, str) else text, "Σ", "σ"))


def string_array(values: Iterable[str]) -> Column:
    """A literal array<string>; an empty input gives a typed empty array."""
    values = list(values)
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def normalize_keywords(keywords: Iterable[str | None]) -> list[str]:
    """Trim white space, lower-case, drop null and empty entries and repeats."""
    seen: dict[str, None] = {}
    for kw in keywords:
        if kw is None:
            continue
        kw = kw.strip().lower()
        if kw:
            seen.setdefault(kw, None)
    return list(seen)


def matchable_keywords(
    keywords: Iterable[str | None],
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
    token_pattern: str = TOKEN_PATTERN,
) -> list[str]:
    """Keywords that can equal a term: normalized, not a stop word, one token.

    A post matches when one of its terms (tokens minus stop words) equals a
    keyword. A keyword that is a stop word or a phrase can never equal a term, so
    dropping those up front lets the match run on the raw tokens and skip
    building the stop-word-free array altogether.
    """
    stop = set(stop_words)
    whole = re.compile(token_pattern)
    return [
        kw for kw in normalize_keywords(keywords)
        if kw not in stop and whole.fullmatch(kw)
    ]


def tokenize(text: Column | str, token_pattern: str = TOKEN_PATTERN) -> Column:
    """Maximal runs of the token pattern in the lower-cased text, in order.

    Null text gives null; text without a token gives an empty array.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(text), F.lit(token_pattern), 0)


def word_count(tokens: Column | str) -> Column:
    """Number of tokens, stop words included; null for null tokens."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.when(tokens.isNotNull(), F.size(tokens))


def remove_stop_words(
    tokens: Column | str, stop_words: Iterable[str] = DEFAULT_STOP_WORDS
) -> Column:
    """Tokens that are not stop words, order and repeats kept.

    The comparison ignores case, like Spark ML's StopWordsRemover; the
    tokens produced by ``tokenize`` are already lower-case.
    """
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    words = sorted({w.lower() for w in stop_words})
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~F.lower(t).isin(words))


def keyword_hit(tokens: Column | str, keywords: Iterable[str]) -> Column:
    """True when some token equals one of the (already matchable) keywords."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    keywords = list(keywords)
    if not keywords:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(tokens, string_array(keywords)), F.lit(False))


def matched_keywords(tokens: Column | str, keywords: Iterable[str]) -> Column:
    """The distinct keywords found among the tokens, ascending."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.array_sort(F.array_intersect(string_array(keywords), tokens))


def run_ends(sorted_terms: Column | str) -> Column:
    """1-based positions where a run of equal values ends in a sorted array.

    ``sorted_terms`` must be a column reference: lambdas re-evaluate any
    expression they mention once per element.
    """
    s = F.col(sorted_terms) if isinstance(sorted_terms, str) else sorted_terms
    n = F.size(s)
    return F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n) & ((i == n) | (F.try_element_at(s, i) != F.try_element_at(s, i + 1))),
    )


def run_counts(sorted_terms: Column | str, ends: Column | str) -> Column:
    """array<struct<term, count>> from a sorted array and its run ends (both
    column references)."""
    s = F.col(sorted_terms) if isinstance(sorted_terms, str) else sorted_terms
    e_col = F.col(ends) if isinstance(ends, str) else ends
    return F.transform(
        e_col,
        lambda e, j: F.struct(
            F.element_at(s, e).alias("term"),
            (e - F.when(j == 0, F.lit(0)).otherwise(F.try_element_at(e_col, j))).alias("count"),
        ),
    )
