"""Topic discovery with LDA (online variational Bayes, Hoffman, Blei and
Bach, 2010) on bags of vocabulary terms.

Only the vocabulary (at most its size cap) and the topic-term matrix
(topics x vocabulary) live on the driver; documents stay distributed and are
persisted for the fit's repeated passes, no longer.

Nearly all the time goes into finding each document's topics, so documents are
worked on many at a time, and their turns are extrapolated (SQUAREM, Varadhan
and Roland, 2008): about 20 turns settle what takes well over 100 plain ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

# Python workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A document is settled when a turn changes its topic weights by less, on average.
TOLERANCE = 1e-3
#: Turns of a document that are extrapolated, and how far; plain turns follow, which always settle.
FAST_TURNS, REACH = 200, 64.0
#: (document, term) pairs worked on at once: their topic weights fit a core's cache.
PAIRS = 4096
#: How fast later mini-batches lose weight: (OFFSET + iteration) ** -DECAY.
OFFSET, DECAY = 1024, 0.51
#: Expected counts are summed as whole numbers of this part, so that their order does not matter.
UNIT = 2.0 ** -24


@dataclass
class TopicModel:
    """A fitted model (``term_weights``: vocabulary x topics) with its
    vocabulary and its document features."""

    term_weights: np.ndarray | None
    vocabulary: DataFrame
    features: DataFrame
    vocab_size: int
    k: int
    keep: tuple[str, ...]

    def topic_weights(self) -> DataFrame:
        """One row per (topic, vocabulary term): topic, term_index, term,
        weight = the topic's probability of the term."""
        spark = self.vocabulary.sparkSession
        if self.term_weights is None:
            return spark.createDataFrame([], "topic int, term_index int, term string, weight double")
        return self.vocabulary.select(F.posexplode("weights").alias("topic", "weight"), "term_index", "term").select(
            "topic", "term_index", "term", "weight")

    def document_topics(self) -> DataFrame:
        """One row per (document, topic): ``keep`` columns, topic, weight.

        A document without vocabulary terms carries no evidence, so it gets
        the prior mean, an even share of every topic.
        """
        spark = self.vocabulary.sparkSession
        if self.term_weights is None:
            return _empty_mix(spark, self.features, self.keep, self.k)
        keep, prior, likely = list(self.keep), 1.0 / self.k, _likely(self.term_weights)

        def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shares = np.zeros((batch.num_rows, likely.shape[1]))
                for rows, terms, counts in _bags(batch.column("features")):
                    found = settled_topics(likely[terms], counts, prior)
                    shares[rows] = found / found.sum(axis=1, keepdims=True)
                ends = np.arange(len(shares) + 1, dtype=np.int32) * shares.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*map(batch.column, keep), pa.ListArray.from_arrays(pa.array(ends), pa.array(shares.reshape(-1)))], [*keep, "_shares"])

        schema = StructType([*self.features.select(*keep).schema.fields]).add("_shares", ArrayType(DoubleType()))
        return self.features.mapInArrow(mix, schema).select(*keep, F.posexplode("_shares").alias("topic", "weight"))


def _empty_mix(spark: SparkSession, features: DataFrame, keep: Sequence[str], k: int) -> DataFrame:
    even = F.array_repeat(F.lit(1.0 / k), k)
    return features.select(*keep, F.posexplode(even).alias("topic", "weight")).select(
        *keep, F.col("topic").cast("int"), "weight"
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Of positive numbers: the asymptotic series at ``x + 6``, and six steps down."""
    y = x + 6.0
    r = 1.0 / (y * y)
    series = np.log(y) - 0.5 / y - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r / 240)))
    return series - (3 * x * x + 6 * x + 2) / (x * (x + 1) * (x + 2)) - (3 * x * x + 24 * x + 47) / ((x + 3) * (x + 4) * (x + 5))


def _likely(weights: np.ndarray) -> np.ndarray:
    """exp(E[log p]) of each topic's terms under its Dirichlet weights (terms x topics)."""
    return np.exp(_digamma(weights) - _digamma(weights.sum(axis=0)))


def _shares(topics: np.ndarray) -> np.ndarray:
    """exp(E[log p]) of each document's topics under its Dirichlet weights."""
    return np.exp(_digamma(topics) - _digamma(topics.sum(axis=1, keepdims=True)))


def _per_use(likely: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    return counts / (np.matmul(likely, shares[:, :, None])[:, :, 0] + 1e-100)


def next_topics(likely: np.ndarray, counts: np.ndarray, topics: np.ndarray, prior: float) -> np.ndarray:
    """One plain turn: each document's topic weights, given the ones before."""
    shares = _shares(topics)
    return prior + shares * np.matmul(_per_use(likely, counts, shares)[:, None, :], likely)[:, 0, :]


def settled_topics(likely: np.ndarray, counts: np.ndarray, prior: float) -> np.ndarray:
    """The topic weights of each document (documents x topics) where turns no
    longer change them. ``likely`` is documents x terms x topics, ``counts``
    documents x terms. No document's result depends on the others."""
    k = likely.shape[2]
    out = np.repeat(prior + counts.sum(axis=1, keepdims=True) / k, k, axis=1)
    open_, now, turn = np.arange(len(out)), out, 0
    while len(open_):
        one = next_topics(likely, counts, now, prior)
        two = next_topics(likely, counts, one, prior)
        change, bend = one - now, two - 2 * one + now
        done = np.abs(two - one).mean(axis=1) < TOLERANCE
        turn += 2
        reach = np.sqrt((change ** 2).sum(axis=1) / np.maximum((bend ** 2).sum(axis=1), 1e-300))
        reach = np.clip(reach, 1.0, REACH if turn < FAST_TURNS else 1.0)[:, None]
        now = np.where(done[:, None], two, np.maximum(now + 2 * reach * change + reach ** 2 * bend, prior))
        out[open_] = now
        if done.any():
            open_, likely, counts, now = open_[~done], likely[~done], counts[~done], now[~done]
    return out


def _bags(features: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse vectors as rows, term indices and counts (both rows x terms),
    about ``PAIRS`` at a time. Bags of like size go together, filled up with
    counts of 0 to a width that depends on the own size only."""
    indices, values = features.field("indices"), features.field("values")
    sizes = indices.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    indices, values = indices.flatten().to_numpy(), values.flatten().to_numpy()
    widths = np.maximum(-(-sizes // 8), 1) * 8
    order = np.argsort(widths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(widths[order])) + 1):
        width = int(widths[group].max(initial=8))
        step = max(PAIRS // width, 1)
        for a in range(0, len(group), step):
            rows = group[a:a + step]
            filled = np.arange(width) < sizes[rows][:, None]
            at = (starts[rows][:, None] + np.arange(width))[filled]
            terms, counts = np.zeros(filled.shape, np.int64), np.zeros(filled.shape)
            terms[filled], counts[filled] = indices[at], values[at]
            yield rows, terms, counts


def _expected_counts(features: DataFrame, weights: np.ndarray, prior: float) -> np.ndarray:
    """How often each topic is expected to have given each term (terms x topics)."""
    likely = _likely(weights)
    size, k = likely.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, k))
        for batch in batches:
            for _, terms, counts in _bags(batch.column("features")):
                shares = _shares(settled_topics(likely[terms], counts, prior))
                given = (_per_use(likely[terms], counts, shares)[:, :, None] * shares[:, None, :]).reshape(-1, k)
                order = np.argsort(terms, axis=None, kind="stable")
                own = terms.reshape(-1)[order]
                heads = np.flatnonzero(np.diff(own, prepend=-1))
                total[own[heads]] += np.add.reduceat(given[order], heads)
        seen = np.flatnonzero(total.any(axis=1))
        whole = np.rint(total[seen] * likely[seen] / UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, whole.T)], ["term", *[f"t{i}" for i in range(k)]])

    names = [f"t{i}" for i in range(k)]
    found = features.select("features").mapInArrow(count, "term bigint, " + ", ".join(f"{c} bigint" for c in names)).groupBy(
        "term").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    total = np.zeros((size, k))
    total[found.column("term").to_numpy()] = np.stack([found.column(c).to_numpy() for c in names], axis=1) * UNIT
    return total


def fit_topics(
    docs: DataFrame,
    vocab: DataFrame,
    keep: Sequence[str],
    k: int = 40,
    max_iter: int = 3,
    subsampling_rate: float = 0.8,
    seed: int = 20200101,
    terms: str = "terms",
) -> TopicModel:
    """Fit LDA on the vocabulary counts of ``docs``.

    Document and topic concentration are both 1/k and are not optimized
    during the fit. The vocabulary is collected once (it is bounded by its
    size cap) to build the vectorizer and to label the topics.
    """
    spark = docs.sparkSession
    vocab_rows = vocab.orderBy("term_index").select("term_index", "term").collect()
    vocab_terms = [r["term"] for r in vocab_rows]
    if not vocab_terms:
        labels = spark.createDataFrame([], "term_index int, term string, weights array<double>")
        return TopicModel(None, labels, docs.select(*keep), 0, k, tuple(keep))
    vectorizer = CountVectorizerModel.from_vocabulary(vocab_terms, inputCol=terms, outputCol="features")
    features = vectorizer.transform(docs.select(*keep, terms)).select(*keep, "features")
    # The fit reads the features many times, so they are dealt evenly to all cores; sorted,
    # because the sampled documents depend on their order.
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    features = features.repartition(parts, *keep).sortWithinPartitions(*keep).persist()
    prior = 1.0 / k
    try:
        n = features.count()
        # Spark ML's random start for this seed, so that topics keep the numbers they have there.
        start = LDA(k=k, maxIter=0, optimizer="online", seed=seed, featuresCol="features").fit(features.limit(1))
        weights = start.topicsMatrix().toArray()
        for turn in range(1, max_iter + 1):
            batch = features.sample(withReplacement=True, fraction=subsampling_rate, seed=seed + turn)
            found = _expected_counts(batch, weights, prior) * (n / max(np.ceil(subsampling_rate * n), 1))
            rate = (OFFSET + turn) ** -DECAY
            weights = (1 - rate) * weights + rate * (found + prior)
    finally:
        features.unpersist()
    labels = spark.createDataFrame(pa.table({
        "term_index": pa.array([r["term_index"] for r in vocab_rows], pa.int32()), "term": pa.array(vocab_terms, pa.string()),
        "weights": pa.array(list(weights / weights.sum(axis=0)), pa.list_(pa.float64()))}))
    return TopicModel(weights, labels, features, len(vocab_terms), k, tuple(keep))


def top_topic_terms(weights: DataFrame, n: int = 20) -> DataFrame:
    """Each topic's n heaviest terms (ties by term_index): topic, position,
    term, weight."""
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term_index").asc())
    return (
        weights.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("topic", F.col("position").cast("int"), "term", "weight")
    )


def distinct_topic_terms(top_terms: DataFrame) -> DataFrame:
    """Every term of ``top_terms`` once, in first-seen order (topic, then
    position): seq, term, first_topic, first_position. The input has at most
    topics x n rows, so the final numbering is small."""
    first = top_terms.groupBy("term").agg(F.min(F.struct("topic", "position")).alias("f"))
    order = [F.col("f.topic"), F.col("f.position")]
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("seq"),
        "term",
        F.col("f.topic").cast("int").alias("first_topic"),
        F.col("f.position").cast("int").alias("first_position"),
    )
