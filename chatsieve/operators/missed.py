"""Posts that read like on-topic ones although no keyword occurs in them.

A naive Bayes classifier (multinomial, with Laplace smoothing) is trained with
the keywords as labels and all other terms as evidence. It is cross-fitted:
posts are dealt to folds by id, and each post is scored from the counts of the
other folds, so that no capture of a post tells the score of another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import keyword_hit, string_array
from chatsieve.operators.threads import broadcast_row_limit
from chatsieve.session import checkpoint_dir


def likeness_scores(docs: DataFrame, keywords: Sequence[str], key: str = "post_id", keep: Sequence[str] = (),
                    folds: int = 5, min_doc_freq: int = 5, tokens: str = "tokens") -> DataFrame:
    """``key``, ``keep``, ``on_topic`` and ``score`` (0 to 1, higher the more a
    document's other terms are those of on-topic documents).

    Each distinct term of a document counts once. The log odds are averaged
    over a document's terms and scaled by the square root of their number, so
    that long documents don't all end at 0 or 1. A document without known terms,
    or whose other folds have only one class, scores 0.5.
    """
    checkpoint_dir(docs.sparkSession)
    fold = F.pmod(F.xxhash64(key), F.lit(folds)).cast("int")
    evidence = F.array_except(tokens, string_array(keywords))
    bags = docs.select(F.monotonically_increasing_id().alias("_row"), key, *keep, fold.alias("fold"),
                       keyword_hit(tokens, keywords).alias("on_topic"), evidence.alias("_terms")).checkpoint(eager=True)

    def by_fold(condition: Column) -> list[Column]:
        return [F.count_if(condition & (F.col("fold") == i)) for i in range(folds)]

    # Counts of the *other* folds: all less one's own.
    def others(condition: Column, name: str) -> Column:
        own = F.array(*by_fold(condition))
        return F.transform(own, lambda n: F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a + x) - n).alias(name)

    on, off = F.col("on_topic"), ~F.col("on_topic")
    totals = bags.agg(others(on, "on_docs"), others(off, "off_docs")).first()
    counts = bags.select("fold", "on_topic", F.explode("_terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("_all"), others(on, "_on"), others(off, "_off")).where(F.col("_all") >= min_doc_freq)
    odds = []
    for i, (n_on, n_off) in enumerate(zip(totals["on_docs"], totals["off_docs"], strict=True)):
        share_on = (F.col("_on")[i] + 0.5) / F.lit(n_on + 1.0)
        share_off = (F.col("_off")[i] + 0.5) / F.lit(n_off + 1.0)
        odds.append(F.log(share_on / share_off) if n_on and n_off else F.lit(0.0))
    # Spark guesses the size of the documents from their compressed files, which can be far too
    # low to broadcast them. Only the terms are broadcast, if their measured size allows it.
    weights = counts.select("term", F.array(*odds).alias("_by_fold")).checkpoint(eager=True)
    size = weights.agg(F.sum(F.length("term") + 100)).first()[0] or 0
    weights = weights.hint("broadcast" if size <= broadcast_row_limit(docs.sparkSession, row_bytes=1) else "merge")
    sums = bags.select("_row", "fold", F.explode("_terms").alias("term")).join(weights, "term").groupBy(
        "_row").agg((F.sum(F.get("_by_fold", F.col("fold"))) / F.sqrt(F.count("*"))).alias("_odds"))
    score = 1 / (1 + F.exp(-F.coalesce(F.col("_odds"), F.lit(0.0))))
    return bags.drop("_terms").join(sums.hint("merge"), "_row", "left").select(key, *keep, "on_topic", score.alias("score"))
