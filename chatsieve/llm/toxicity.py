"""Toxicity of texts from two language models, one of toxic and one of
ordinary texts. Each backs off from a word to its stem, and from there to
counts of the whole corpus that both share, so rare words are judged by the
words they resemble."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.arrays import Texts, texts_of
from chatsieve.llm.tables import stored

#: Bytes of a word that make its stem.
STEM = 5


@dataclass(frozen=True)
class ToxicityRules:
    """``rows_per_class``: labelled texts to learn from, at most, of each
    class; ``discount``: taken from each count of texts with a word, so that a
    word of few texts says nothing by itself; ``backoff``: weight of the next
    level; ``passage``: words over which the likelihoods are
    compared. A text is as toxic as its most toxic passage."""

    rows_per_class: int = 10_000
    discount: int = 3
    backoff: float = 0.3
    passage: int = 2


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word in lower case and of its stem, and the words before
    each text."""
    plain = texts.plain()
    starts, ends, first = plain.words()
    hasher = plain.byte_hasher()
    stems = hasher.of(starts, np.minimum(starts + STEM, ends))
    return hasher.of(starts, ends).view(np.int64), stems.view(np.int64), first


def _found(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return at, words[at] == hashes


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of words and of stems, the log of each one's likelihood in
    toxic over ordinary texts, and the line that turns a passage's mean into
    odds. A word that is not listed has the ratio of its stem."""

    words: np.ndarray
    word_ratios: np.ndarray
    stems: np.ndarray
    stem_ratios: np.ndarray
    slope: float
    offset: float
    passage: int

    def passages(self, texts: Texts) -> np.ndarray:
        """The highest mean ratio of a passage in each text (0 without words)."""
        words, stems, first = _word_hashes(texts)
        if not len(self.stems) or not len(words):
            return np.zeros(len(first) - 1)
        at, known = _found(self.stems, stems)
        ratio = np.where(known, self.stem_ratios[at], 0.0)
        if len(self.words):
            at, known = _found(self.words, words)
            ratio = np.where(known, self.word_ratios[at], ratio)
        total = np.cumsum(np.concatenate((ratio, np.zeros(self.passage))))
        mean = (total[self.passage - 1:-1] - np.concatenate(([0.0], total[:-self.passage - 1]))) / self.passage
        # The last passages of a text are short: what follows it does not count.
        for k in range(1, self.passage):
            near = first[1:][np.diff(first) >= k] - k
            mean[near] = [ratio[i:i + k].sum() / self.passage for i in near.tolist()]
        best = np.zeros(len(first) - 1)
        full = np.diff(first) > 0
        best[full] = np.maximum.reduceat(mean[:len(ratio)], first[:-1][full])
        return best

    def score(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.passages(texts) + self.offset)))


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression, slightly held towards 0."""
    both, beta = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(both @ beta, -30, 30)))
        curve = (both * (p * (1 - p))[:, None]).T @ both + 1e-2 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, both.T @ (y - p) - 1e-2 * beta), -5, 5)
    return float(max(beta[0], 0.0)), float(beta[1])


def fit_toxicity(docs: DataFrame, labelled: DataFrame, rules: ToxicityRules = ToxicityRules()) -> ToxicityModel:
    """A model of ``labelled`` (``doc_id``, ``toxic`` 0 or 1; others are left
    out) over the texts of ``docs``.

    Counts are numbers of different texts with a word. A word's likelihood in
    a class is its discounted count, plus a share of what the whole corpus
    says about it. Of equal texts the one with the smallest id gives the label. A quarter of the labelled texts is kept from the counts and
    sets the odds. Without labels of both classes every score is alike.
    """
    ids = labelled.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = None
    for label in (0, 1):
        some = ids.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rules.rows_per_class)
        sample = some if sample is None else sample.unionByName(some)
    # At most two classes of rows_per_class ids.
    first = F.min(F.struct("doc_id", "toxic")).alias("first")
    texts = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("text").agg(first)
             .select("first.*", "text").withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0))
    texts = stored(texts, "labelled-texts")

    def counted(level: int) -> pd.DataFrame:
        """Texts with each word (level 0) or stem (1), by class, in hash order."""

        def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in texts_of(batches):
                *keys, first = _word_hashes(part)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                order = np.lexsort((keys[level], row))
                fresh = np.ones(len(order), bool)
                fresh[1:] = (np.diff(row[order]) != 0) | (np.diff(keys[level][order]) != 0)
                once = order[fresh]
                toxic = part.rows.column("toxic").to_numpy(zero_copy_only=False)[row[once]]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(keys[level][once]), "stem": pa.array(keys[1][once]), "toxic": pa.array(toxic.astype(np.int32))})

        found = texts.where("not held").mapInArrow(keys_of, "key bigint, stem bigint, toxic int").groupBy("key").agg(
            F.min("stem").alias("stem"), F.sum("toxic").alias("toxic"), (F.count("*") - F.sum("toxic")).alias("ordinary"))
        return found.where(F.greatest("toxic", "ordinary") > rules.discount).toPandas().sort_values("key")

    words, stems = counted(0), counted(1)
    known = docs.sparkSession.sparkContext.broadcast((words["key"].to_numpy(np.int64), stems["key"].to_numpy(np.int64)))

    def corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(len(keys), np.int64) for keys in known.value]
        for part in texts_of(batches):
            for level, (keys, hashes) in enumerate(zip(known.value, _word_hashes(part)[:2], strict=True)):
                if len(keys):
                    at, there = _found(keys, hashes)
                    total[level] += np.bincount(at[there], minlength=len(keys))
        for level, n in enumerate(total):
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({
                "level": pa.array(np.full(len(seen), level, np.int32)), "at": pa.array(seen), "n": pa.array(n[seen])})

    # One row per word and stem of the model, whatever the corpus holds.
    shared = docs.select("text").mapInArrow(corpus_counts, "level int, at bigint, n bigint").groupBy("level", "at").agg(
        F.sum("n").alias("n")).toPandas()
    corpus = [np.ones(len(words)), np.ones(len(stems))]
    for level in (0, 1):
        own = shared[shared["level"] == level]
        corpus[level][own["at"].to_numpy(np.int64)] += own["n"].to_numpy(float)

    def likelihood(level: pd.DataFrame, label: str, backoff: np.ndarray) -> np.ndarray:
        count = level[label].to_numpy(float)
        left = np.maximum(count - rules.discount, 0)
        return (1 - rules.backoff) * left / max(count.sum(), 1.0) + rules.backoff * backoff

    rare = np.log1p(corpus[1])
    rare /= max(rare.sum(), 1.0)
    own_stem, listed = _found(stems["key"].to_numpy(np.int64), words["stem"].to_numpy(np.int64)) if len(stems) else (0, 0)
    ratios = [np.zeros(len(words)), np.zeros(len(stems))]
    if len(stems) and stems["toxic"].sum() and stems["ordinary"].sum():
        by_stem = {label: likelihood(stems, label, rare) for label in ("toxic", "ordinary")}
        share = np.where(listed, np.minimum(corpus[0] / corpus[1][own_stem], 1.0), 0.0)
        by_word = {label: likelihood(words, label, by_stem[label][own_stem] * share) for label in by_stem}
        ratios = [np.log(by["toxic"] / by["ordinary"]) for by in (by_word, by_stem)]
    draft = ToxicityModel(*known.value[:1], ratios[0], known.value[1], ratios[1], 1.0, 0.0, rules.passage)
    sent = docs.sparkSession.sparkContext.broadcast(draft)

    def held_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts_of(batches):
            yield pa.RecordBatch.from_pydict({"x": pa.array(sent.value.passages(part)), "y": part.rows.column("toxic")})

    held = texts.where("held").select("text", "toxic").mapInArrow(held_scores, "x double, y int").toPandas()
    slope, offset = _fit_line(held["x"].to_numpy(float), held["y"].to_numpy(float)) if len(held) else (0.0, 0.0)
    return replace(draft, slope=slope, offset=offset)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for more toxic) of every row of
    ``docs``. Null and empty texts get the score of a text without known words."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts_of(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part.rows.column("doc_id"), "score": pa.array(sent.value.score(part))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
