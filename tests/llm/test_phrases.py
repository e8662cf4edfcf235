"""Phrase mining against a plain count of every sequence."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from chatsieve.llm.phrases import PhraseRules, mine_phrases


def plain_phrases(rows, rules):
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            own[()] += len(words)
            own.update(words[i:i + k] for k in range(1, rules.max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= rules.min_count}
        kept = []
        for p, a in found.items():
            score, _, left, right = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                        for k in range(1, len(p)))
            if not any(len(q) > len(p) and 100 * b >= rules.absorbed * a and any(
                    q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in found.items()):
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, own[()], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(kept)[:rules.top])]
    return sorted(out)


@pytest.mark.parametrize("rules", [PhraseRules(), PhraseRules(top=5), PhraseRules(max_words=4, min_count=3, absorbed=80), PhraseRules(short_codes=6)])
def test_phrases_equal_a_plain_count(spark, rules):
    rng = random.Random(6)
    words = ["New", "york", "city", "É", "a", "of", "the", "x y", "�"]
    rows = [(None, None), ("en", ""), ("en", " . ;\t"), ("quiet", "hello")]
    for _ in range(150):
        text = "".join(rng.choice([*words, "new YORK city"]) + rng.choice([" ", " ", " ", "\t ", ". ", "\r\n"]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "de", None]), text))
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, *rows[-9:]]], "lang string, text string, phrase int")
    got = sorted(tuple(r) for r in mine_phrases(docs, rules).collect())
    assert got == plain_phrases([*rows, *rows[-9:]], rules) and got
    assert mine_phrases(docs.limit(0), rules).collect() == []
