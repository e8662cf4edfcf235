"""Passages of benchmark items in a corpus, also paraphrased ones: candidates
by cosine in a latent space of words, confirmed by the words in common."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.arrays import Texts, spread, texts_of
from chatsieve.llm.tables import stored


@dataclass(frozen=True)
class LeakRules:
    """Texts are cut into passages of ``words`` words, every ``step`` words.
    ``dimensions`` of the latent space; ``sample``: documents that it is fitted
    on, about; ``cosine``: least cosine of a candidate; ``overlap``: least share
    of an item's words that a passage has in order, or ``loose`` if it also has
    ``answer`` of the item's last sentence; ``weight``: least share of an item's
    squared word weights that a passage must have to be compared; ``short``:
    items of fewer words are only found word for word, since other texts have
    most of their words by chance; ``items``: items searched at once (more are
    searched in turns)."""

    words: int = 32
    step: int = 12
    dimensions: int = 256
    sample: int = 1000
    cosine: float = 0.4
    overlap: float = 0.7
    loose: float = 0.6
    weight: float = 0.35
    answer: float = 0.8
    short: int = 8
    items: int = 2000


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a row of the table at a time
    as the bits of one whole number."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        hit = row & where.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    plain = texts.plain(digits=True)
    starts, ends, first = plain.words()
    return plain.byte_hasher().of(starts, ends).view(np.int64), first


def _hashes_of(text: str) -> np.ndarray:
    batch = pa.RecordBatch.from_pydict({"text": pa.array([text], pa.string())})
    return next(_word_hashes(t)[0] for t in texts_of(iter([batch])))


@dataclass(frozen=True)
class _Space:
    """Known words with their weights and latent directions, and the items."""

    words: np.ndarray
    weights: np.ndarray
    axes: np.ndarray
    ids: list
    items: list[list[int]]
    answers: list[list[int]]
    vectors: np.ndarray
    masses: np.ndarray
    least: float

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, or the number of words for others."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))


def _passages(first: np.ndarray, rules: LeakRules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and end word of every passage."""
    sizes = np.diff(first)
    counts = np.where(sizes > 0, 1 + -(-np.maximum(sizes - rules.words, 0) // rules.step), 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    start = first[row] + rules.step * spread(np.zeros(len(counts), np.int64), counts)
    return row, start, np.minimum(start + rules.words, first[row + 1])


def _rich_passages(first: np.ndarray, weights: np.ndarray, least: float, rules: LeakRules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages whose known words weigh enough to hold part of an item;
    words that every text has weigh next to nothing."""
    row, start, end = _passages(first, rules)
    mass = np.concatenate(([0.0], np.cumsum(weights ** 2)))
    rich = mass[end] - mass[start] >= least
    return row[rich], start[rich], end[rich]


def _units(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _fit(docs: DataFrame, items: list, rules: LeakRules, n_docs: int) -> _Space:
    """Weights from all documents, and axes from a randomised singular value
    decomposition of the weighted passages of a sample."""
    own = [_hashes_of(row["text"] or "") for row in items]
    words = np.unique(np.concatenate([*own, np.zeros(0, np.int64)]))
    session = docs.sparkSession.sparkContext
    sent = session.broadcast(words)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = sent.value, np.zeros(len(sent.value), np.int64)
        for texts in texts_of(batches):
            hashes, first = _word_hashes(texts)
            at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            there = words[at] == hashes
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))[there]
            total += np.bincount(np.unique(row * len(words) + at[there]) % len(words), minlength=len(words))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": pa.array(seen), "n": pa.array(total[seen])})

    # One row per word of the items.
    counted = docs.select("text").mapInArrow(frequencies, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(len(words))
    frequency[counted["at"].to_numpy(np.int64)] = counted["n"].to_numpy(float)
    weights = np.append(np.log((n_docs + 1) / (frequency + 1)) + 0.1, 0.0)

    size = min(rules.dimensions, len(words))
    space = _Space(words, weights, np.zeros((len(words) + 1, size)), [], [], [], np.zeros((0, size)), np.zeros(0), 0.0)
    numbered = [space.known(x) for x in own]
    masses = np.array([(weights[x] ** 2).sum() for x in numbered])
    least = rules.weight * masses.min()
    # The items are passages of the matrix too, so that their directions are in it.
    item_rows = np.repeat(np.arange(len(own)), [len(x) for x in own])
    item_words = np.concatenate([*numbered, np.zeros(0, np.int64)]).astype(np.int64)
    every = max(1, n_docs // rules.sample)
    sample = stored(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text"), "passage-sample")
    axes = np.random.default_rng(3).standard_normal((len(words) + 1, size))
    for _ in range(3):
        axes, _ = np.linalg.qr(axes * (np.arange(len(axes)) < len(words))[:, None])
        turned = session.broadcast(axes * weights[:, None])

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """This task's share of the matrix, transposed, times its image."""
            total = np.zeros(turned.value.shape)
            for texts in texts_of(batches, size=1 << 19):
                hashes, first = _word_hashes(texts)
                at = space.known(hashes)
                _, start, end = _rich_passages(first, weights[at], least, rules)
                _add_image(total, np.repeat(np.arange(len(start)), end - start), at[spread(start, end - start)], turned.value)
            yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

        # As many numbers as the items have words times the dimensions, from a bounded sample.
        parts = sample.coalesce(8).mapInArrow(gather, "total binary").toLocalIterator()
        axes = sum((np.frombuffer(part["total"]).reshape(axes.shape) for part in parts), np.zeros(axes.shape))
        _add_image(axes, item_rows, item_words, turned.value)
        axes *= weights[:, None]
    axes, _ = np.linalg.qr(axes)
    axes = axes * weights[:, None]
    vectors = np.array([axes[x].sum(axis=0) for x in numbered]).reshape(len(items), -1)
    last = [_hashes_of(re.split(r"(?<=[.!?])\s+", row["text"].strip())[-1]) for row in items]
    answers = [(x if len(x) >= 4 else whole[-4:]).tolist() for x, whole in zip(last, own, strict=True)]
    return _Space(words, weights, axes.astype(np.float32), [row["item_id"] for row in items], [x.tolist() for x in own],
                  answers, _units(vectors).astype(np.float32), masses, least)


def _add_image(total: np.ndarray, row: np.ndarray, at: np.ndarray, turned: np.ndarray, most: int = 4096) -> None:
    """Add to each word's row the sums of the passages that hold it, a few
    passages at a time so that they stay in the processor's cache."""
    inside = at < len(turned) - 1
    row, at = row[inside], at[inside]
    heads = np.append(np.flatnonzero(np.diff(row, prepend=-1)), len(row))
    start = 0
    while start < len(heads) - 1:
        stop = max(start + 1, int(np.searchsorted(heads, heads[start] + most, "right")) - 1)
        own = at[heads[start]:heads[stop]]
        image = np.add.reduceat(turned[own], heads[start:stop] - heads[start], axis=0)
        order = np.argsort(own, kind="stable")
        back = image[np.repeat(np.arange(stop - start), np.diff(heads[start:stop + 1]))[order]]
        cuts = np.flatnonzero(np.diff(own[order], prepend=-1))
        total[own[order][cuts]] += np.add.reduceat(back, cuts, axis=0)
        start = stop


def find_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """``doc_id, item_id, overlap`` (share of the item's words that the document
    has close together and in order) and ``cosine``, one row per document and
    benchmark item found in it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; items and documents without words are never found. The case of
    ASCII letters and ASCII punctuation do not count; numbers are words.
    """
    docs = docs.select("doc_id", "text").where("text is not null")
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    n_docs, turns = docs.count(), max(1, -(-benchmark.count() // rules.items))
    found = None
    for turn in range(turns):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect()
        items = [row for row in items if len(_hashes_of(row["text"]))]
        part = docs.select("doc_id", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"),
                           F.lit(0.0).alias("overlap"), F.lit(0.0).alias("cosine")).limit(0)
        if items:
            part = _search(docs, _fit(docs, items, rules, n_docs), benchmark.schema["item_id"].dataType.simpleString(), rules)
        found = part if found is None else found.unionByName(part)
    return found


def _search(docs: DataFrame, space: _Space, id_type: str, rules: LeakRules) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(space)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = sent.value
        lengths = np.array([len(x) for x in space.items])
        # What a passage must weigh for each item, which may be longer than it.
        needed = rules.weight * space.masses * np.minimum(1, rules.words / lengths)
        for texts in texts_of(batches):
            hashes, first = _word_hashes(texts)
            at = space.known(hashes)
            row, start, end = _rich_passages(first, space.weights[at], min(space.least, needed.min()), rules)
            best: dict[tuple[int, int], tuple[float, float]] = {}
            at, squares = np.append(at, len(space.words)), space.weights ** 2
            for a in range(0, len(row), 512):
                part = slice(a, a + 512)
                place = start[part, None] + np.arange(rules.words)
                inside = at[np.where(place < end[part, None], place, len(at) - 1)]  # short passages end in a word without weight
                vectors = np.zeros((len(inside), space.axes.shape[1]), np.float32)
                taken = np.empty_like(vectors)
                for own in inside.T:
                    vectors += np.take(space.axes, own, axis=0, out=taken, mode="clip")
                mass = squares[inside].sum(axis=1)
                cosines = _units(vectors) @ space.vectors.T
                p, k = np.divmod(np.flatnonzero(cosines.reshape(-1) >= rules.cosine), len(space.items))
                heavy = mass[p] >= needed[k]
                for p, k in zip(p[heavy].tolist(), k[heavy].tolist(), strict=True):
                    r, item = int(row[a + p]), space.items[k]
                    # The item may begin before the passage or end behind it.
                    low = max(int(start[a + p]) - len(item), int(first[r]))
                    near = hashes[low:min(int(end[a + p]) + len(item), int(first[r + 1]))].tolist()
                    if len(item) < rules.short and not any(near[i:i + len(item)] == item for i in range(len(near))):
                        continue
                    overlap = common_words(item, near) / len(item)
                    answer = space.answers[k]
                    if overlap >= rules.overlap or overlap >= rules.loose and answer and (
                            common_words(answer, near) >= rules.answer * len(answer)):
                        best[r, k] = max(best.get((r, k), (0.0, 0.0)), (overlap, float(cosines[p, k])))
            if best:
                ids = texts.rows.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([ids[r] for r, _ in best], pa.int64()), "item_id": pa.array([space.ids[k] for _, k in best]),
                    "overlap": pa.array([v[0] for v in best.values()]), "cosine": pa.array([v[1] for v in best.values()])})

    return docs.mapInArrow(search, f"doc_id bigint, item_id {id_type}, overlap double, cosine double")

