"""Token columns on DataFrames.

``with_tokens`` produces the token array through a one-element generator
(``explode(array(...))``). Without it, Catalyst pushes the length and keyword
filters below the projection and copies the tokenizer regex into each of them,
so the text is scanned several times; the generator is a barrier that makes
the regex run once per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.config import DEFAULT_STOP_WORDS, TOKEN_PATTERN
from chatsieve.functions.text import remove_stop_words, tokenize, word_count


def with_tokens(
    df: DataFrame, text: str = "selftext", out: str = "tokens", token_pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Adds ``out``: the tokens of ``text`` (null for null text)."""
    return df.select("*", F.explode(F.array(tokenize(text, token_pattern))).alias(out))


def with_word_count(df: DataFrame, tokens: str = "tokens", out: str = "word_count") -> DataFrame:
    """Adds ``out``: the number of tokens."""
    return df.withColumn(out, word_count(tokens))


def with_terms(
    df: DataFrame, tokens: str = "tokens", out: str = "terms",
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Adds ``out``: the tokens without stop words."""
    return df.withColumn(out, remove_stop_words(tokens, stop_words))
