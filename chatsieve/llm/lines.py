"""Lines that a corpus repeats, word for word or nearly so."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.llm.arrays import Hasher, Texts, mixed, spread, texts_of
from chatsieve.llm.groups import classes, in_blocks, meetings, pairs
from chatsieve.llm.tables import stored

#: Letters are told apart by so many bits where only a lower bound of edits is wanted.
LETTER_BITS = 5
#: Pieces of lines that are looked for at once: their bits fit a core's cache.
PIECES = 2048
#: Lines of up to so many letters are compared many at a time.
BRIEF = 8192


@dataclass(frozen=True)
class LineRules:
    """Lines are compared in lower case, with one space for any white space.
    Equal ones are always alike. Lines of at least ``min_words`` words or
    ``min_chars`` characters are also alike if their edit similarity (1 less
    the edits per character of the longer one) is ``similarity`` or more.

    Candidates share a key: each line's stretches of ``stretch`` bytes are
    dealt to twice ``keys`` bins by their hash, and the smallest hashes of two
    neighbouring bins make a key. Of lines with a fifth of their text in other
    words this finds 99 in 100, and 94 in 100 with a tenth of all letters
    changed, one by one.
    """

    min_words: int = 5
    min_chars: int = 20
    similarity: float = 0.8
    stretch: int = 8
    keys: int = 32
    block: int = 512


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.utf8_lower(batch.column("text"))], ["doc_id", "text"])


def _cut_lines(texts: Texts) -> dict[str, pa.Array]:
    """The lines with words: their document, number in it, number of words,
    text with one space between words, and its hash."""
    starts, ends, _ = texts.words()
    heads = np.unique(np.concatenate((texts.bounds[:-1], np.flatnonzero(texts.data == 10) + 1)))
    heads = heads[heads < len(texts.data)]
    word = np.searchsorted(starts, np.append(heads, len(texts.data)))
    row = np.searchsorted(texts.bounds, heads, "right") - 1
    number = np.arange(len(heads)) - np.searchsorted(heads, texts.bounds)[row]
    full = np.diff(word) > 0
    first, last = word[:-1][full], word[1:][full]
    # Each word but the last of a line takes the white space after it along, as one space.
    inner = np.ones(len(starts), bool)
    inner[last - 1] = False
    sizes = ends - starts + inner
    after = np.cumsum(sizes)
    data = texts.data[spread(starts, sizes)]
    data[after[inner] - 1] = 32
    bounds = np.concatenate(([0], after))[np.append(first, len(starts))]
    ids = texts.rows.column("doc_id").to_numpy(zero_copy_only=False)
    return {"line": pa.array(Texts(texts.rows, data, bounds).byte_hasher().of(bounds[:-1], bounds[1:]).view(np.int64)),
            "doc_id": pa.array(ids[row[full]]), "number": pa.array(number[full].astype(np.int32)),
            "words": pa.array((last - first).astype(np.int32)),
            "text": pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())}


def line_keys(texts: Texts, rules: LineRules) -> np.ndarray:
    """The keys of each text, one row per text; none may be empty."""
    bins, none = 2 * rules.keys, np.uint64(2**64 - 1)
    counts = np.maximum(np.diff(texts.bounds) - rules.stretch + 1, 1)
    at = spread(texts.bounds[:-1], counts)
    found = texts.byte_hasher().of(at, np.minimum(at + rules.stretch, np.repeat(texts.bounds[1:], counts)))
    least = np.full(len(counts) * bins, none)
    np.minimum.at(least, np.repeat(np.arange(len(counts)) * bins, counts) + (found % np.uint64(bins)).astype(np.int64), found)
    # An empty bin takes the hash of the next full one, beginning again after the last.
    least = np.tile(least.reshape(-1, bins), 2)
    full = np.where(least != none, np.arange(2 * bins), 2 * bins)
    least = np.take_along_axis(least, np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1][:, :bins], axis=1)
    return mixed(mixed(least[:, ::2] + np.arange(rules.keys, dtype=np.uint64)) + least[:, 1::2])


def edit_distance(a: str, b: str, most: float = float("inf")) -> int:
    """Insertions, deletions and replacements that turn one text into the
    other, or some number above ``most`` if they are more; one column of the
    table at a time, as the bits of whole numbers."""
    # Like lines mostly agree at both ends, however long they are.
    start = len(commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return len(a) or len(b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b, strict=True):
        same = where.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(across | up)), up & across
        distance += bool(more & top) - bool(less & top)
        if distance - left > most:
            return distance - left
        more, less = more << 1 | 1, less << 1
        up, down = (less | (full & ~((same | down) | more))) & full, more & (same | down) & full
    return distance


def least_edits(letters: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For each pair of texts a number of edits that they differ by at least;
    for texts with little in common it is above ``most``.

    ``letters`` holds all texts back to back, by the lowest ``LETTER_BITS`` bits
    of each character, and text ``i`` lies between ``bounds[i]`` and
    ``bounds[i + 1]``. Some pieces of up to 64 letters are cut from the left
    text, and each is looked for, as the bits of one number, in that part of
    the right text where it can be after ``most`` edits. ``PIECES`` of them are
    looked for at once.
    """
    sizes, room = np.diff(bounds), most.astype(np.int64)
    n, width = sizes[left], np.minimum(sizes[left], 64)
    # Unlike texts differ in 24 or more of 64 letters, so this many pieces tell.
    count = np.minimum(room // 24 + 1, n // np.maximum(width, 1))
    pair = np.repeat(np.arange(len(left)), count)
    step = (n - width) // np.maximum(count - 1, 1)
    at = spread(np.zeros(len(left), np.int64), count) * step[pair]
    # What is shifted further than this needs more edits, before and after.
    shift = ((room + np.abs(n - sizes[right])) // 2)[pair]
    width, start = width[pair], np.maximum(at - shift, 0)
    columns = at + width + shift - start
    at, start = at + bounds[left][pair], start + bounds[right][pair]
    # Pieces may be looked for a little too far: that only lowers the bound.
    letters = np.append(letters, np.zeros(int(columns.max(initial=0)) + 128, np.uint8))
    order, found, one, top = np.argsort(columns, kind="stable"), np.zeros(len(pair), np.int64), np.uint64(1), np.uint64(63)
    for some in np.split(order, np.arange(PIECES, len(order), PIECES)):
        own, blank = np.arange(len(some)) << LETTER_BITS, 64 - width[some]
        # Shorter pieces fill the highest bits; the bits below fit any letter.
        free = (one << blank.astype(np.uint64)) - one
        where = np.repeat(free, 1 << LETTER_BITS)
        piece = (letters[(at[some] - blank)[:, None] + np.arange(64)] + own[:, None]).T
        for k in range(64):
            where[piece[k] if k >= blank.max(initial=0) else piece[k][k >= blank]] |= one << np.uint64(k)
        up, down, now = ~free, np.zeros(len(some), np.uint64), width[some]
        best, last = now.copy(), int(columns[some].max(initial=0))
        for k in range(last):
            if k % 64 == 0:
                ahead = np.ascontiguousarray((letters[(start[some] + k)[:, None] + np.arange(64)] + own[:, None]).T)
            same = where.take(ahead[k % 64])
            less = same & up
            across = less + up
            across ^= up
            across |= same
            np.bitwise_and(up, across, out=less)
            across |= up
            more = np.invert(across, out=across)
            more |= down
            now += (more >> top).view(np.int64)
            now -= (less >> top).view(np.int64)
            np.minimum(best, now, out=best)
            more <<= one
            less <<= one
            same |= down
            np.bitwise_and(more, same, out=down)
            same |= more
            up = np.invert(same, out=same)
            up |= less
        found[some] = best
    return np.bincount(pair, found, len(left)).astype(np.int64)


def _linked(table: pa.Table, rules: LineRules) -> Iterator[tuple[int, int]]:
    """Pairs of alike lines that link all alike lines of each meeting. A pair
    is checked where it first shares a key, unless it is linked by then."""
    lines, own = np.unique(table.column("line").to_numpy(), return_inverse=True)
    part, texts = table.column("part").to_pylist(), table.column("text").to_pylist()
    parts = [set(x) for x in table.column("parts").to_pylist()]
    codes = [(np.frombuffer(t.encode("utf-32-le"), np.uint32) % (1 << LETTER_BITS)).astype(np.uint8) for t in texts]
    counts = np.array([np.bincount(x, minlength=1 << LETTER_BITS) for x in codes], np.int32)
    sizes, root = counts.sum(axis=1), np.arange(len(lines))
    letters, bounds = np.concatenate(codes), np.concatenate(([0], np.cumsum(sizes)))
    for left, right in pairs(table, 1 << 15):
        room = (1 - rules.similarity) * np.maximum(sizes[left], sizes[right]) + 1e-9
        near = (np.abs(sizes[left] - sizes[right]) <= room) & (root[own[left]] != root[own[right]])
        left, right, room = left[near], right[near], room[near]
        # Each edit changes the count of one letter at most, up or down.
        near = np.abs(counts[left] - counts[right]).sum(axis=1) + np.abs(sizes[left] - sizes[right]) <= 2 * room
        near[near] = [part[i] == min(parts[i] & parts[j]) for i, j in zip(left[near].tolist(), right[near].tolist(), strict=True)]
        # Most pairs that are left have little in common; very long lines are soon told apart one by one.
        brief = near & (np.maximum(sizes[left], sizes[right]) <= BRIEF)
        near[brief] = least_edits(letters, bounds, left[brief], right[brief], room[brief]) <= room[brief]
        for i, j, most in zip(left[near].tolist(), right[near].tolist(), room[near].tolist(), strict=True):
            a, b = root[own[i]], root[own[j]]
            if a != b and edit_distance(texts[i], texts[j], most) <= most:
                root[root == b] = a
                yield int(lines[own[i]]), int(lines[own[j]])


def similar_lines(docs: DataFrame, rules: LineRules = LineRules()) -> tuple[DataFrame, DataFrame]:
    """Every different line with words (``line`` hash, ``first`` place and
    ``copies``), and of those that are like another one ``line`` and ``group``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(_lower(batches)):
            yield pa.RecordBatch.from_pydict(_cut_lines(texts))

    found = docs.mapInArrow(find, "line bigint, doc_id bigint, number int, words int, text string")
    distinct = stored(found.groupBy("line").agg(
        F.min(F.struct("doc_id", "number", "words", "text")).alias("first"), F.count("*").alias("copies")).select(
        "line", F.struct("first.doc_id", "first.number").alias("first"), "copies", "first.words", "first.text"), "distinct-lines")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches):
            yield pa.RecordBatch.from_pydict({
                **{c: pa.array(np.repeat(texts.rows.column(c).to_numpy(), rules.keys)) for c in ("line", "size")},
                "part": pa.array(line_keys(texts, rules).reshape(-1).view(np.int64))})

    long = distinct.where((F.col("words") >= rules.min_words) | (F.length("text") >= rules.min_chars)).select(
        "line", "text", F.length("text").alias("size"))
    keyed = long.mapInArrow(sketch, "line bigint, size int, part bigint")
    shared = stored(keyed.withColumn("n", F.count("*").over(Window.partitionBy("part"))).where("n > 1").drop("n"), "shared-keys")

    def fitting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in meetings(batches):
            size, fits = table.column("size").to_numpy(), np.zeros(len(table), bool)
            for left, right in pairs(table):
                near = np.abs(size[left] - size[right]) <= (1 - rules.similarity) * np.maximum(size[left], size[right]) + 1e-9
                fits[left[near]] = fits[right[near]] = True
            yield from table.select(["meeting", "side", "line", "part"]).filter(pa.array(fits)).to_batches()

    # Texts travel only to meetings where some other line is of a like length.
    met = stored(in_blocks(shared, "part", "line", rules.block).select("meeting", "side", "line", "part", "size").mapInArrow(
        fitting, "meeting bigint, side int, line bigint, part bigint"), "line-meetings")
    parts = met.groupBy("line").agg(F.collect_set("part").alias("parts"))
    known = long.join(parts, "line").select("line", "parts", "text")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in meetings(batches):
            links = np.array(list(_linked(table, rules)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})

    # A line may have many meetings. They take turns, so that about one copy of the texts is under way at a time.
    sent, lines = met.agg(F.count("*"), F.approx_count_distinct("line")).first()
    turns = max(-(-sent // max(lines, 1)), 1)
    links = [stored(
        met.where(F.pmod("meeting", F.lit(turns)) == turn).join(known, "line").repartition("meeting").sortWithinPartitions("meeting")
        .select("meeting", "side", "line", "part", "parts", "text").mapInArrow(alike, "a bigint, b bigint"), "line-links") for turn in range(turns)]
    groups = classes(reduce(DataFrame.unionByName, links))
    return distinct.select("line", "first", "copies"), stored(
        groups.select(F.col("member").alias("line"), F.col("class_id").alias("group")), "line-groups")


def without_repeated_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``doc_id, text, n_lines`` and ``n_removed`` of every row of ``docs``
    (``doc_id`` unique, ``text``): of each group of like lines only the first
    one stays, by document and line.

    Lines without words stay. A null text counts as empty. Line ends stay as they are (``\\n``), and
    lines that go take theirs with them.
    """
    docs = docs.select("doc_id", "text")
    distinct, groups = similar_lines(docs.where("text is not null"), rules)
    grouped = distinct.join(groups, "line", "left").withColumn("group", F.coalesce("group", "line"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("keep"), F.sum("copies").alias("n")).where("n > 1")
    known = stored(grouped.join(firsts, "group").select("line", "keep"), "repeated-lines")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(_lower(batches)):
            cut = _cut_lines(texts)
            yield pa.RecordBatch.from_pydict({k: cut[k] for k in ("line", "doc_id", "number")})

    every = docs.mapInArrow(find, "line bigint, doc_id bigint, number int")
    gone = every.join(known, "line").where(F.struct("doc_id", "number") != F.col("keep")).groupBy("doc_id").agg(
        F.collect_list("number").alias("gone"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, numbers in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist(), strict=True):
                own, out = (text or "").split("\n"), set(numbers or ())
                texts.append("\n".join([line for i, line in enumerate(own) if i not in out]) if out else text or "")
                counts.append(len(own))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()),
                "n_removed": batch.column("gone").value_lengths().fill_null(0).cast(pa.int64())})

    return docs.join(gone, "doc_id", "left").mapInArrow(keep, "doc_id bigint, text string, n_lines bigint, n_removed bigint")
