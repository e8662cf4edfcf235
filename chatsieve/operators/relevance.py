"""How terms and posts relate to keyword lists: terms that go with on-topic
posts, and the relevance of each post to each list (Okapi BM25)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import keyword_hit, string_array
from chatsieve.session import checkpoint_dir


def associated_terms(docs: DataFrame, keywords: Sequence[str], min_doc_freq: int = 5, terms: str = "terms") -> DataFrame:
    """How much more often each term occurs in on-topic documents than documents are on topic.

    A document is on topic if one of its terms is a keyword. Columns: term,
    posts (documents with the term), on_topic_posts, lift (null if no document
    is on topic). Keywords themselves, and terms of fewer than ``min_doc_freq``
    documents, are left out. The documents are read once: each also counts
    under a null term, whose row holds the totals.
    """
    checkpoint_dir(docs.sparkSession)
    others = F.array_except(terms, string_array(keywords))
    tagged = docs.select(keyword_hit(terms, keywords).alias("_hit"), others.alias("_others")).select(
        "_hit", F.explode(F.concat("_others", F.array(F.lit(None).cast("string")))).alias("term"))
    counts = tagged.groupBy("term").agg(
        F.count("*").alias("posts"), F.count_if("_hit").alias("on_topic_posts")
    ).where((F.col("posts") >= min_doc_freq) | F.col("term").isNull()).checkpoint(eager=True)
    total = counts.where("term is null").first()
    lift = F.lit(None).cast("double")
    if total is not None and total["on_topic_posts"]:
        lift = (F.col("on_topic_posts") / F.col("posts")) / (total["on_topic_posts"] / total["posts"])
    return counts.where("term is not null").select("term", "posts", "on_topic_posts", lift.alias("lift"))


def relevance(docs: DataFrame, lists: Mapping[str, Sequence[str]], keep: Sequence[str], tokens: str = "tokens",
              k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """BM25 score of every document for every keyword list it matches.

    ``lists`` maps names to keywords that can equal a token; like all keyword
    tables here they are configuration and become literals. Occurrences are
    counted within the row; only one row per keyword and one of totals reach
    Spark's driver. Columns: list_name, ``keep``, matched (ascending), score.
    """
    checkpoint_dir(docs.sparkSession)
    every = sorted({k for words in lists.values() for k in words})
    hits = F.filter(tokens, lambda t: t.isin(every)) if every else F.array().cast("array<string>")
    narrow = docs.select(*keep, F.size(tokens).alias("_len"), F.explode(F.array(hits)).alias("_hits"))
    found = F.transform(F.array_sort(F.array_distinct("_hits")), lambda k: F.struct(
        k.alias("keyword"), F.size(F.filter("_hits", lambda t: t == k)).alias("n")))
    counted = narrow.select(*keep, "_len", found.alias("_found")).checkpoint(eager=True)
    total = counted.agg(F.count("*").alias("docs"), F.sum("_len").alias("words")).first()
    if not total["docs"] or not every:
        return counted.select(F.lit("").alias("list_name"), *keep, F.array().cast("array<string>").alias("matched"),
                              F.lit(0.0).alias("score")).where(F.lit(False))
    holding = dict(counted.select(F.explode("_found.keyword").alias("keyword")).groupBy("keyword").count().collect())
    weights = {k: math.log(1 + (total["docs"] - n + 0.5) / (n + 0.5)) for k, n in holding.items()}
    weight = F.create_map(*[F.lit(x) for item in (weights or {"": 0.0}).items() for x in item])
    own_length = k1 * (1 - b + b * F.col("_len") / (total["words"] / total["docs"]))

    def part(x: Column) -> Column:
        return F.element_at(weight, x["keyword"]) * (k1 + 1) * x["n"] / (x["n"] + own_length)

    def found_in(words: Sequence[str]) -> Column:
        return F.filter("_found", lambda x: x["keyword"].isin(list(words)))

    named = [F.struct(F.lit(name).alias("list_name"), found_in(words).alias("own"))
             for name, words in sorted(lists.items()) if words]
    per_list = counted.where(F.size("_found") > 0).select(*keep, "_len", F.inline(F.array(*named))).where(F.size("own") > 0)
    return per_list.select("list_name", *keep, F.col("own.keyword").alias("matched"),
                           F.aggregate("own", F.lit(0.0), lambda sum_, x: sum_ + part(x)).alias("score"))
