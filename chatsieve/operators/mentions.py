"""Where texts mention words and phrases, with the words around them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.config import TOKEN_PATTERN
from chatsieve.functions.text import lowercase

#: A token and all that stands between it and the next one.
TOKEN_WITH_GAP = "[a-z0-9]+[^a-z0-9]*"


def mentions(docs: DataFrame, phrases: Iterable[tuple[str, Sequence[str]]], keep: Sequence[str],
             text: str = "selftext", around: int = 10) -> DataFrame:
    """Every place where a phrase's tokens follow one another in the text.

    ``phrases`` are (list name, tokens) pairs, a configuration that becomes
    literals. Only places whose token begins a phrase are looked at further,
    and excerpts are cut before rows multiply, so texts are never copied.
    Columns: list_name, ``keep``, phrase, token_no (from 1) and excerpt, the
    lower-cased text from ``around`` tokens before the mention to as many after.
    """
    starting: dict[str, dict[tuple[str, ...], set[str]]] = {}
    for name, words in phrases:
        starting.setdefault(words[0], {}).setdefault(tuple(words), set()).add(name)
    if not starting:
        return docs.select(F.lit("").alias("list_name"), *keep, F.lit("").alias("phrase"), F.lit(1).alias("token_no"),
                           F.col(text).alias("excerpt")).where(F.lit(False))
    table = F.create_map(*[x for first, own in sorted(starting.items()) for x in (F.lit(first), F.array(*[
        F.struct(F.array(*map(F.lit, words)).alias("words"), F.array(*map(F.lit, sorted(names))).alias("names"))
        for words, names in sorted(own.items())]))])

    # One-row generators keep the regular expressions from running once per use.
    lower = lowercase(text)
    cut = docs.select(*keep, F.explode(F.array(F.struct(
        F.regexp_extract_all(lower, F.lit(TOKEN_PATTERN), 0).alias("tokens"),
        F.regexp_extract_all(lower, F.lit(TOKEN_WITH_GAP), 0).alias("pieces"),
    ))).alias("_t")).select(*keep, "_t.tokens", "_t.pieces")
    places = F.filter(F.transform("tokens", lambda t, i: F.struct(t.alias("token"), (i + 1).alias("at"))),
                      lambda x: x["token"].isin(list(starting)))
    placed = cut.select(*keep, "tokens", "pieces", F.explode(F.array(places)).alias("_places")).where(F.size("_places") > 0)

    def excerpt(at: Column, length: Column) -> Column:
        begin = F.greatest(at - around, F.lit(1))
        end = F.least(at + length - 1 + around, F.size("tokens"))
        return F.concat(F.array_join(F.slice("pieces", begin, end - begin), ""), F.element_at("tokens", end))

    def found(place: Column) -> Column:
        fitting = F.filter(F.element_at(table, place["token"]),
                           lambda p: F.slice("tokens", place["at"], F.size(p["words"])) == p["words"])
        return F.transform(fitting, lambda p: F.struct(
            p["names"].alias("names"), F.array_join(p["words"], " ").alias("phrase"), place["at"].alias("token_no"),
            excerpt(place["at"], F.size(p["words"])).alias("excerpt")))

    each = placed.select(*keep, F.inline(F.flatten(F.transform("_places", found))))
    return each.select(F.explode("names").alias("list_name"), *keep, "phrase", "token_no", "excerpt")
