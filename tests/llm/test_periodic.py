"""Periodic runs against a plain search."""

from __future__ import annotations

import random

from chatsieve.llm.periodic import with_periodic_runs


def plain_runs(words: list[str], min_words: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """Runs by comparing the text with itself at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(min_words, min_periods * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def fibonacci(n: int) -> list[str]:
    a, b = ["a"], ["a", "b"]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \n", "x " * 23, "x " * 24, "x\t" * 5000, " ".join(fibonacci(700))]
    for _ in range(60):
        unit = [rng.choice("abcé") * rng.randrange(1, 3) for _ in range(rng.randrange(1, 90))]
        words = [unit[i % len(unit)] for i in range(rng.randrange(400))]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words) + 1):0] = ["odd"] * rng.randrange(3)
        texts.append("\n".join(words))
    return [*texts, *texts[-3:]]


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, runs int")
    got = {r.doc_id: r for r in with_periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        want = plain_runs(words)
        assert [tuple(r) for r in got[k].runs] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert got[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert got[k].n_words == len(words)
    assert with_periodic_runs(docs.limit(0)).collect() == []
