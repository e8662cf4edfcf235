"""Documents whose sets of word n-grams are alike, found with MinHash values
that are compared a few at a time and confirmed on the whole sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.arrays import Hasher, Texts, binary_column, mixed, texts_of
from chatsieve.llm.groups import classes, in_blocks, meetings, pairs, roots
from chatsieve.llm.tables import stored


@dataclass(frozen=True)
class SimilarityRules:
    """Documents are linked if the Jaccard similarity of their sets of
    ``words``-word n-grams is ``threshold`` or more.

    Candidates agree in all ``rows`` values of one of ``bands`` bands: a pair
    at 0.8 is missed with a chance of 5 in 100,000, one at 0.9 practically
    never. Their values are then compared ``step`` at a time, and a pair is
    dropped once the chance that it reaches the threshold is below
    ``tolerance``.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5
    step: int = 25
    tolerance: float = 1e-4
    block: int = 256


def fewest_matches(n: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``n`` values that leave a similarity of
    ``threshold`` or more a chance of ``tolerance``, all similarities being
    equally likely beforehand."""
    x = (np.arange(20_000) + 0.5) / 20_000
    for matches in range(n + 1):
        density = matches * np.log(x) + (n - matches) * np.log1p(-x)
        density = np.exp(density - density.max())
        if density[x >= threshold].sum() >= tolerance * density.sum():
            return matches
    return n


def _shingles(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray, Hasher, np.ndarray]:
    """Hashes of the n-grams of all texts (of all words together where a text
    has fewer), the n-grams before each text, a hasher of words and the words
    before each text."""
    starts, ends, first = texts.words()
    hasher = Hasher(texts.byte_hasher().of(starts, ends))
    sizes = np.diff(first)
    counts = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    return hasher.of(at, np.minimum(at + words, np.repeat(first[1:], counts))), bounds, hasher, first


def _signatures(rules: SimilarityRules):
    factors = np.random.default_rng(5).integers(1, 1 << 31, rules.bands * rules.rows, np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches, size=1 << 18):
            shingles, bounds, hasher, first = _shingles(texts, rules.words)
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            least = np.empty((len(full), len(factors)), np.uint32)
            for k, factor in enumerate(factors):
                x = short * factor
                x ^= x >> np.uint32(15)
                x *= np.uint32(0x2C1B3C6D)
                least[:, k] = np.minimum.reduceat(x, bounds[:-1][full])
            ids = texts.rows.column("doc_id").to_numpy(zero_copy_only=False)[full]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids), "words": pa.array(hasher.of(first[:-1][full], first[1:][full]).view(np.int64)),
                "signature": binary_column(least.reshape(-1), np.arange(len(full) + 1) * len(factors))})

    return sign


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Binary values of one length as the rows of an array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def similar_classes(docs: DataFrame, rules: SimilarityRules = SimilarityRules(),
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, class_id`` (the smallest id among all
    documents linked to it, directly or through others) and ``n_links`` (the
    documents it is directly linked to).

    Documents with the same words are copies: they are linked, and stand as one
    in all comparisons. Those without words have no links. Texts of fewer words
    than an n-gram are alike only if all their words are. Document ids must be
    unique; other columns are ignored.
    """
    docs = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].cast("string").alias("text"))
    signed = stored(docs.mapInArrow(_signatures(rules), "doc_id bigint, words bigint, signature binary"), "signatures")
    copies = stored(signed.groupBy("words").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "copies")
    chosen = signed.join(copies, (signed["words"] == copies["words"]) & (signed["doc_id"] == copies["first"])).select(
        "doc_id", "signature")

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(rules.bands, dtype=np.uint64)
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column("signature"), np.uint32).reshape(-1, rules.bands, rules.rows).astype(np.uint64)
                key = np.broadcast_to(salt, values.shape[:2])
                for k in range(rules.rows):
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
                yield pa.RecordBatch.from_pydict({
                    "band": pa.array(key.reshape(-1).view(np.int64)),
                    "doc_id": pa.array(np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), rules.bands))})

    bands = chosen.mapInArrow(banded, "band bigint, doc_id bigint")
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    met = in_blocks(bands.join(shared, "band").join(chosen, "doc_id"), "band", "doc_id", rules.block)
    steps = range(rules.step, rules.bands * rules.rows + 1, rules.step)
    needed = {n: fewest_matches(n, rules.threshold, rules.tolerance) for n in steps}

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in meetings(batches):
            values, ids = _matrix(table.column("signature"), np.uint32), table.column("doc_id").to_numpy()
            root = np.arange(len(ids))
            for left, right in pairs(table, 1 << 18):
                matches = np.zeros(len(left), np.int64)
                for n, fewest in needed.items():
                    part = slice(n - rules.step, n)
                    matches += (values[left, part] == values[right, part]).sum(axis=1)
                    alive = matches >= fewest
                    left, right, matches = left[alive], right[alive], matches[alive]
                # What earlier pairs have linked stays linked.
                every = np.arange(len(ids))
                root = roots(len(ids), np.concatenate((left, every)), np.concatenate((right, root)))
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_pydict({"a": pa.array(ids[linked]), "b": pa.array(ids[root[linked]])})

    candidates = stored(classes(met.select("meeting", "side", "doc_id", "signature").mapInArrow(likely, "a bigint, b bigint")), "candidates")
    weighed = candidates.join(copies.select(F.col("first").alias("member"), "copies"), "member")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches):
            shingles, bounds, _, _ = _shingles(texts, rules.words)
            own = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in own])))
            yield pa.RecordBatch.from_pydict({
                **{c: texts.rows.column(c) for c in ("doc_id", "class_id", "copies")},
                "shingles": binary_column(np.concatenate(own), ends)})

    whole = docs.join(weighed.withColumnRenamed("member", "doc_id"), "doc_id").mapInArrow(
        sets, "doc_id bigint, class_id bigint, copies bigint, shingles binary")
    met = in_blocks(stored(whole, "shingle-sets"), "class_id", "doc_id", rules.block)

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in meetings(batches, 1):
            keys = table.column("meeting").to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                part = table.slice(a, b - a)
                ids, side = part.column("doc_id").to_numpy(), part.column("side").to_numpy()
                links, root = _confirm([np.frombuffer(x, np.uint64) for x in part.column("shingles").to_pylist()],
                                       side, part.column("copies").to_numpy(), rules.threshold)
                yield pa.RecordBatch.from_pydict({"a": pa.array(ids), "b": pa.array(ids[root]), "links": pa.array(links)})

    links = stored(met.select("meeting", "side", "doc_id", "copies", "shingles").mapInArrow(
        confirmed, "a bigint, b bigint, links bigint"), "confirmed-links")
    found = classes(links.select("a", "b")).withColumnRenamed("member", "first")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    by_words = copies.join(found, "first", "left").join(counts, "first", "left").select(
        "words", F.coalesce("class_id", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    worded = signed.select("doc_id", "words").join(by_words, "words").drop("words")
    return docs.select("doc_id").join(worded, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))


def _confirm(sets: list[np.ndarray], side: np.ndarray, copies: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Documents linked to each one of a meeting, and the roots of its links."""
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    wide = 1 << 13
    for low in range(0, int(column[-1]) + 1, wide):
        a, b = np.searchsorted(column, (low, low + wide))
        holds = np.zeros((len(sets), min(wide, int(column[-1]) + 1 - low)), np.float32)
        holds[row[a:b], column[a:b] - low] = 1
        shared += holds @ holds.T
    union = sizes[:, None] + sizes[None, :] - shared
    linked = (shared >= threshold * union - 1e-6) & ((side[:, None] < 0) | (side[:, None] != side[None, :]))
    np.fill_diagonal(linked, False)
    return (linked * copies[None, :]).sum(axis=1).astype(np.int64), roots(len(sets), *np.nonzero(np.triu(linked)))
