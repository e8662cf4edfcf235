"""Phrases whose words go together, mined from a weighted de Bruijn graph.

The graph's edges are the longest word sequences of interest, one from each
word on; its nodes are the sequences shorter by a word, which neighbouring
edges share. Only words and edges are counted in the texts. How often a shorter sequence
occurs follows from them: it is the flow out of its node, that is the sum of the
edges that begin with it, plus the pieces of text that end with it. Where most of
a phrase's flow goes on along one edge, the two are compacted into the longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.llm.arrays import Texts, binary_column, mixed, spread, texts_of
from chatsieve.llm.tables import stored

#: Kinds of bytes: part of a word (0), between words (1), end of a piece, which no phrase crosses (2).
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")], KIND[list(b".,;:!?\n\v\f\r")] = 1, 2
#: Capital letters A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass(frozen=True)
class PhraseRules:
    """Phrases have 2 to ``max_words`` words and ``min_count`` occurrences or
    more. A phrase is dropped if a longer one around it has at least
    ``absorbed`` percent of its occurrences. ``top``: phrases per language. ``short_codes``:
    words, the most frequent ones, that travel in fewer bytes."""

    max_words: int = 3
    min_count: int = 10
    absorbed: int = 50
    top: int = 2000
    short_codes: int = 1 << 19


@dataclass(frozen=True)
class _Words:
    """The words of some texts in order: their bytes in lower case (A-Z), where
    each starts and ends, its language and piece (both as numbers), and an id, a
    63-bit hash of language and word."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    lang: pa.Array
    text: np.ndarray
    piece: np.ndarray
    ids: np.ndarray


def _words(texts: Texts) -> _Words:
    kinds = KIND[texts.data]
    edge = np.ones(len(kinds) + 1, bool)
    edge[1:-1] = (kinds[1:] != 0) | (kinds[:-1] != 0)
    edge[texts.bounds] = True
    starts = np.flatnonzero(edge[:-1] & (kinds == 0))
    ends = np.flatnonzero(edge[1:] & (kinds == 0)) + 1
    text = np.searchsorted(texts.bounds, starts, "right") - 1
    lower = Texts(texts.rows, LOWER[texts.data], texts.bounds)
    lang = texts.rows.column("lang").dictionary_encode()
    seeds = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in lang.dictionary.to_pylist()]
    own = np.array(seeds, np.uint64)[lang.indices.to_numpy()][text]
    ids = mixed(lower.byte_hasher().of(starts, ends) ^ own) >> np.uint64(1)
    return _Words(lower, starts, ends, lang, text, np.cumsum(kinds == 2)[starts] + text, np.maximum(ids, 1).astype(np.int64))


class _Packing:
    """Edges as few numbers. The most frequent words have short codes from 1 on, and an edge or
    node of such words alone is one number; any other word's code is its id made negative, and an
    edge with one takes a number per word. 0 stands behind the end of a piece.

    ``ids``: the words with short codes, ascending. How many there are changes
    the size of the shuffles, never the counts.
    """

    def __init__(self, ids: np.ndarray, width: int) -> None:
        self.ids, self.width, self.bits = ids, width, 63 // width
        self.columns = [f"e{k}" for k in range(width)]

    def codes(self, ids: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.ids, ids)
        known = np.append(self.ids, 0)[at] == ids
        return np.where(known, at + 1, ids | np.iinfo(np.int64).min)

    def packed(self, codes: list[np.ndarray]) -> pa.RecordBatch:
        short = np.logical_and.reduce([c >= 0 for c in codes])
        one = sum(np.where(short, c, 0) << self.bits * (self.width - 1 - k) for k, c in enumerate(codes))
        columns = [np.where(short, 0 if k else one, c) for k, c in enumerate(codes)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], self.columns)

    def words(self) -> list[Column]:
        """The codes of a packed edge's words."""
        short = F.lit(True)
        for k, e in enumerate(self.columns):
            short = short & (F.col(e) == 0 if k else F.col(e) >= 0)
        mask = F.lit((1 << self.bits) - 1).cast("bigint")
        return [F.when(short, F.shiftright("e0", self.bits * (self.width - 1 - k)).bitwiseAND(mask)).otherwise(F.col(e)).alias(f"w{k}")
                for k, e in enumerate(self.columns)]

    def node(self, length: int) -> list[Column]:
        """The first ``length`` words ``w0``, ``w1``, ... packed as a node."""
        own = [F.col(f"w{k}") for k in range(length)]
        short, one = F.lit(True), F.lit(0).cast("bigint")
        for k, w in enumerate(own):
            short, one = short & (w >= 0), one + F.shiftleft(w, self.bits * (self.width - 1 - k))
        rest = [F.lit(0).cast("bigint")] * (self.width - length)
        return [F.when(short, F.lit(0) if k else one).otherwise(w).alias(e) for k, (w, e) in enumerate(zip([*own, *rest], self.columns, strict=True))]


def _edges(docs: DataFrame, packing: _Packing) -> DataFrame:
    """Every word with those after it in its piece, packed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches, size=1 << 20):
            words = _words(texts)
            own = packing.codes(words.ids)
            codes = [own]
            for k in range(1, packing.width):
                after = np.zeros(len(own), np.int64)
                after[:-k] = np.where(words.piece[k:] == words.piece[:-k], own[k:], 0)
                codes.append(after)
            yield packing.packed(codes)

    return docs.mapInArrow(cut, ", ".join(f"{e} bigint" for e in packing.columns))


def _frequent(vocabulary: DataFrame, most: int) -> np.ndarray:
    """The ids of the words with at least 2^x occurrences, for the least x that leaves at most ``most`` words."""
    sizes = dict(vocabulary.groupBy(F.floor(F.log2("n")).alias("x")).count().collect())
    least, total = 64, 0
    for x in sorted(sizes, reverse=True):
        total += sizes[x]
        if total > most:
            break
        least = x
    found = vocabulary.where(F.floor(F.log2("n")) >= least).select("id").toArrow()
    return np.sort(found.column("id").to_numpy().astype(np.int64))


def _vocabulary(docs: DataFrame) -> DataFrame:
    """``id``, ``lang``, ``word`` and ``n`` (occurrences) of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches, size=1 << 20):
            words = _words(texts)
            ids, at, n = np.unique(words.ids, return_index=True, return_counts=True)
            lengths = words.ends[at] - words.starts[at]
            strings = binary_column(words.texts.data[spread(words.starts[at], lengths)], np.concatenate(([0], np.cumsum(lengths))))
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids), "lang": words.lang.take(pa.array(words.text[at])).cast(pa.string()),
                "word": strings.cast(pa.string()), "n": pa.array(n)})

    found = docs.mapInArrow(count, "id bigint, lang string, word string, n bigint")
    return found.groupBy("id").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """``lang``, ``phrase``, ``n``: the occurrences of every phrase of 1 to
    ``max_words`` words that has ``min_count`` or more, and of all words under
    the phrase ''.

    Words travel as numbers and get their text back at the end, when few
    phrases are left. Equal edges, and equal nodes, are combined before each
    shuffle, so that a frequent one weighs no more than others.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    vocabulary = stored(_vocabulary(docs), "phrase-words")
    width = rules.max_words
    packing = _Packing(_frequent(vocabulary, min(rules.short_codes, (1 << 63 // width) - 1)), width)
    edges = _edges(docs, packing).groupBy(*packing.columns).agg(F.count("*").alias("n")).select("n", *packing.words())

    def begin(length: int) -> Column:
        """The node of an edge's first words; null if its piece ends before, or an edge that is rare."""
        worth = F.col("n") >= rules.min_count if length == width else F.lit(True)
        return F.when((F.col(f"w{length - 1}") != 0) & worth, F.struct(*packing.node(length), "n"))

    flow = edges.select(F.explode(F.array(*[begin(k) for k in range(2, width + 1)])).alias("node")).where("node is not null")
    counts = flow.select("node.*").groupBy(*packing.columns).agg(F.sum("n").alias("n")).where(F.col("n") >= rules.min_count)
    phrases = stored(counts.select("n", *packing.words()), "phrase-codes").select(
        "*", F.lit("").alias("phrase"), F.lit(None).cast("string").alias("lang"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array(packing.codes(batch.column("id").to_numpy()))
            yield pa.RecordBatch.from_arrays([codes, *batch.columns[1:]], ["code", *batch.schema.names[1:]])

    names = vocabulary.where(F.col("n") >= rules.min_count).mapInArrow(coded, "code bigint, lang string, word string, n bigint")
    names = stored(names, "phrase-names")
    for k in range(width):
        own = names.select(F.col("code").alias(f"w{k}"), F.col("word").alias("_word"), F.col("lang").alias("_lang"))
        phrases = phrases.join(own, f"w{k}", "left").withColumn("phrase", F.concat_ws(" ", "phrase", "_word") if k else F.col("_word"))
        phrases = phrases.withColumn("lang", F.coalesce("lang", "_lang")).drop("_word", "_lang")
    single = names.select("lang", F.col("word").alias("phrase"), "n")
    every = vocabulary.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.lit("").alias("phrase"), "n")
    return phrases.select("lang", "phrase", "n").unionByName(single).unionByName(every)


def mine_phrases(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Each language's phrases whose words most often stand together:
    ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut,
    ``n`` all words of the language; ``score`` is 1,000,000 * a * a / (l * r),
    rounded down, exact while a * a stays below 10^32. Best scores come first,
    then frequent phrases, then the order of their bytes.

    ``docs`` has the columns ``text`` (null: no words) and ``lang`` (null:
    ``und``); others are ignored. Repeated rows count each time.
    """
    counts = stored(phrase_counts(docs, rules), "phrase-counts")
    words = F.split("phrase", " ")

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    halves = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(cast(a as decimal(19)) * a * 1000000) div (cast(l as decimal(19)) * r)")
    weakest = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Sequences inside longer phrases, with the most frequent phrase around each.
    places = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: part(start, length))))
    around = phrases.where(size > 2).select("lang", F.explode(places).alias("phrase"), F.col("a").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    free = weakest.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < rules.absorbed * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.select("*", F.row_number().over(order).cast("bigint").alias("rank")).where(F.col("rank") <= rules.top)
    total = counts.where("phrase = ''").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
