"""Quality measures, personal data and repeated lines against plain loops over
awkward texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatsieve.llm import lines, pii, quality

PIECES = ["a", "b", "é", "same", "word", "#", "$5", "\n", "\n\n", "\t", "\x0b", "\r", "\xa0", "\x85", "\U0001f600", "a|b", "<i>", " ", ".", "12"]
PERSONAL = ["ann@site.org", "a.b+c@d", "@x.y", "ann@a..b", "1.2.3.4", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+1 (555) 010-9999", "+12", "+44 20 7946 0958 ", "é", " ", "-", "\n", "7", "word", "\U0001f600"]


def rows_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumns(
        {"words": F.lit("taken"), "_row": F.lit(1)}).repartition(4)


def made_up(pieces: list[str], seed: int, n: int = 300) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", " "] + ["".join(rng.choice(pieces) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(90))) for _ in range(n)]


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)})
    worded = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(worded) - len(set(worded)), repeated,
            len(words) < 50 or 100 * repeated > 50 * len(words))


def test_quality_measures_equal_plain_loops(spark):
    texts = made_up(PIECES, 1) + ["one two three " * 20_000]
    got = {r.doc_id: tuple(r.quality)[:5] + (r.quality.base_failed,) for r in quality.with_line_quality(rows_of(spark, texts)).select(
        "doc_id", F.struct(*[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")]).alias(
            "quality")).collect()}
    assert got == {k: measures(t) for k, t in enumerate(texts)}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal(text: str | None) -> list[tuple[str, int, int]]:
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(d := re.sub("[^0-9]", "", x)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(re.sub("[^0-9]", "", x)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text or "") if holds(m[0])]


def test_personal_data_equals_plain_loops(spark):
    texts = made_up(PERSONAL, 2)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in pii.BASE_KINDS]
           for r in pii.with_personal_data(rows_of(spark, texts)).collect()}
    assert got == {k: personal(t) for k, t in enumerate(texts)}


def test_repeated_lines_against_all_pairs(spark):
    rng = random.Random(3)
    own = [" ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(8, 25))) for _ in range(60)]
    texts = list(own)
    for line in own * 2:
        letters = list(line)
        for i in rng.sample(range(len(letters)), rng.randrange(len(letters) // 6)):
            letters[i] = rng.choice("abcdefghij")
        texts.append("".join(letters))
    group = list(range(len(texts)))
    for j, b in enumerate(texts):
        for i, a in enumerate(texts[:j]):
            most = 0.2 * max(len(a), len(b))
            if abs(len(a) - len(b)) <= most and group[i] != group[j] and lines.edit_distance(a, b) <= most:
                group = [group[i] if g == group[j] else g for g in group]
    want = {k for k, g in enumerate(group) if g in group[:k]}
    got = {r.doc_id for r in lines.without_repeated_lines(rows_of(spark, texts)).where("n_removed > 0").collect()}
    assert len(want) > 80 and got <= want and len(got) >= 0.9 * len(want)


@pytest.mark.parametrize("text", ["x" * 300_000, "long line of words " * 20_000])
def test_very_long_lines(spark, text):
    got = {r.doc_id: r.n_removed for r in lines.without_repeated_lines(rows_of(spark, [text, text + "y", "short"])).collect()}
    assert got == {0: 0, 1: 1, 2: 0}
