"""Corpus term statistics: term and document frequency, vocabulary, bags of
words and per-group top terms.

A corpus statistic is one aggregation on the term, combined map-side before
its shuffle. Bags of words are counted inside the row (sort the terms, find
where runs of equal terms end, take run lengths) and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import run_counts, run_ends

# Largest vocabulary that is broadcast to every task; a bigger one is joined
# with a shuffle instead.
BROADCAST_VOCABULARY_LIMIT = 1_000_000


def exploded_term_counts(docs: DataFrame, keep: Sequence[str] = (), terms: str = "terms") -> DataFrame:
    """One row per (document, distinct term): ``keep`` columns, term, count.

    The sorted terms and the run ends are produced by one-row generators so
    that the lambdas below read them as columns instead of recomputing them
    for every element.
    """
    keep = list(keep)
    sorted_ = docs.select(*keep, F.explode(F.array(F.array_sort(terms))).alias("_sorted"))
    ends = sorted_.select(*keep, "_sorted", F.explode(F.array(run_ends("_sorted"))).alias("_ends"))
    return ends.select(*keep, F.inline(run_counts("_sorted", "_ends")))


def term_stats(docs: DataFrame, terms: str = "terms") -> DataFrame:
    """term, term_freq (occurrences) and doc_freq (documents containing it)."""
    twice = docs.select(F.inline(F.array(
        F.struct(F.lit(True).alias("_every"), F.col(terms).alias("_terms")),
        F.struct(F.lit(False).alias("_every"), F.array_distinct(terms).alias("_terms")),
    )))
    return twice.select("_every", F.explode("_terms").alias("term")).groupBy("term").agg(
        F.count_if("_every").alias("term_freq"), F.count_if(~F.col("_every")).alias("doc_freq")
    )


def vocabulary(docs: DataFrame, min_doc_freq: int = 5, size: int = 10_000, terms: str = "terms") -> DataFrame:
    """Terms in at least ``min_doc_freq`` documents, the ``size`` most frequent
    (ties by term), numbered from 0 in that order.

    The cut is a distributed top-k, so only ``size`` rows ever meet in one
    task.
    """
    order = [F.col("term_freq").desc(), F.col("term").asc()]
    top = term_stats(docs, terms).where(F.col("doc_freq") >= min_doc_freq).orderBy(*order).limit(size)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"),
        "term", "term_freq", "doc_freq",
    )


def vocabulary_join(rows: DataFrame, vocab: DataFrame, size_bound: int) -> DataFrame:
    """Inner join on term; the vocabulary is broadcast when its size bound is
    small enough, otherwise both sides shuffle on the term."""
    if size_bound <= BROADCAST_VOCABULARY_LIMIT:
        vocab = F.broadcast(vocab)
    return rows.join(vocab, "term")


def term_counts(
    docs: DataFrame, vocab: DataFrame, keep: Sequence[str], size_bound: int, terms: str = "terms"
) -> DataFrame:
    """Bag of words: one row per (document, vocabulary term in it)."""
    counted = exploded_term_counts(docs, keep, terms)
    joined = vocabulary_join(counted, vocab.select("term", "term_index"), size_bound)
    return joined.select(*keep, "term_index", "term", F.col("count").cast("int").alias("count"))


def top_terms_per_group(docs: DataFrame, group: str, n: int = 20, terms: str = "terms") -> DataFrame:
    """Per group, the n terms with the largest frequency (ties by term).

    The ``row_number() <= n`` filter runs as a partial group limit before the
    shuffle, so a busy group never sends more than n rows per task.
    """
    freq = docs.select(group, F.explode(terms).alias("term")).groupBy(group, "term").agg(
        F.count(F.lit(1)).alias("term_freq")
    )
    w = Window.partitionBy(group).orderBy(F.col("term_freq").desc(), F.col("term").asc())
    return (
        freq.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(group, F.col("rank").cast("int").alias("rank"), "term", "term_freq")
    )


def top_terms(docs: DataFrame, n: int = 100, terms: str = "terms") -> DataFrame:
    """The n most frequent terms of the corpus with their counts.

    Counts are exact (a map-side combined word count), which is well within
    any approximation bound; the top-n is a distributed top-k.
    """
    order = [F.col("est_freq").desc(), F.col("term").asc()]
    freq = docs.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("est_freq"))
    top = freq.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "est_freq")
