"""Each corpus operator against plain loops, on small rows made up for the
tests: nulls, empty texts, copies, ties, empty tables and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatsieve.llm import leaks, lines, packing, pii, quality, repeats, similar, token_files, tokens, toxicity
from chatsieve.llm.arrays import texts_of
from chatsieve.llm.jobs import word_tokenizer
from chatsieve.session import fresh_work_dir
from tests.llm import brute_force

SCHEMA = "doc_id bigint, text string, ranges string, words int"


def made_up_text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, periodic and odd ones."""
    rng = random.Random(4)
    base, passage = made_up_text(rng, 300), made_up_text(rng, 70)
    near = base.split()
    near[100] = "changed"
    found = {0: None, 1: "", 2: " \n\t ", 3: base, 4: base, 5: " ".join(near), 6: "word " * 400, 7: "a",
             8: passage + " " + made_up_text(rng, 90), 9: made_up_text(rng, 90) + "\n" + passage, 10: "a"}
    return found | {k: made_up_text(rng, rng.randint(1, 200)) for k in range(20, 40)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], SCHEMA).repartition(3)


@pytest.mark.parametrize("kind", [repeats.Windows("words", 50, 8, True), repeats.Windows("bytes", 200, 64, False),
                                  repeats.Windows("words", 3, 2, False), repeats.Windows("bytes", 5, 3, True),
                                  repeats.Windows("bytes", 9, 4, False), repeats.Windows("bytes", 20, 6, False)])
def test_repeats_equal_plain_loops(docs, texts, kind):
    want = brute_force.repeats(texts, kind.unit, kind.length, kind.earlier)
    got = {r.doc_id: (r.n_units, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in repeats.without_repeats(docs, kind).collect()}
    assert got == want


def test_similar_classes_equal_plain_loops(docs, texts):
    sets = {}
    for k, t in texts.items():
        w = (t or "").split()
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    links = {a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar.similar_classes(docs).collect()}
    assert got == {k: (min({k} | links[k]), len(links[k])) for k in sets}
    assert got[5][0] == 3 and got[10][0] == 7


def test_large_groups_are_compared_in_blocks(spark):
    rng = random.Random(1)
    base = made_up_text(rng, 200).split()
    rows = [(k, " ".join(base[:50] + [f"v{k}"] + base[51:]), "", 0) for k in range(40)]
    small = similar.SimilarityRules(block=8)
    got = similar.similar_classes(spark.createDataFrame(rows, SCHEMA), small).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def test_new_words_reach_the_tokenizer_a_few_at_a_time(texts, monkeypatch):
    monkeypatch.setattr(tokens, "NEW_WORDS", 50)
    monkeypatch.setattr(tokens, "KEPT_WORDS", 1500)
    plain, sent = Tokenizer.from_file(word_tokenizer()), []

    class Counted:
        def encode_batch_fast(self, strings, **options):
            sent.append(len(strings))
            return plain.encode_batch_fast(strings, **options)

    encoder = tokens.WordEncoder(word_tokenizer())
    encoder.tokenizer = Counted()
    for _ in range(2):
        for some in (list(texts.values())[:12], list(texts.values())[9:]):
            for part in texts_of(iter([pa.RecordBatch.from_pydict({"text": pa.array(some, pa.string())})])):
                ids, bounds = encoder.encode(part)
                assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
                    plain.encode(t or "", add_special_tokens=False).ids for t in some]
    assert max(sent) == 50


def test_packing_holds_every_id_once(docs, texts):
    encode = Tokenizer.from_file(word_tokenizer()).encode
    rows = packing.pack_documents(docs, word_tokenizer(), size=64).collect()
    for k, t in texts.items():
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert b"".join(r.ids for r in own) == ids.tobytes()
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
    sizes: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes.get(r.sequence_id, 0)
        sizes[r.sequence_id] = r.offset + r.length
    assert max(sizes.values()) == 64 and sum(n < 64 for n in sizes.values()) <= 3


def test_token_files_round_trip(spark, docs, texts):
    path = fresh_work_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path, word_tokenizer())
    encode, at = Tokenizer.from_file(word_tokenizer()).encode, 0
    for r in sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id):
        ids = np.array([*encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)


@pytest.mark.parametrize("ids", [[0], [65535, 0, 1, 2], list(range(5000)), [7] * 9000])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (token_files.decode_blocks(token_files.encode_blocks(ids), len(ids)) == ids).all()


def test_blocks_are_small_and_checked():
    rng = np.random.default_rng(5)
    ids = rng.permutation(50_000)[np.minimum(rng.zipf(1.3, 60_000), 50_000) - 1].astype(np.uint32)
    data = token_files.encode_blocks(ids)
    assert len(data) < len(zlib.compress(ids.astype("<u2").tobytes(), 9))
    damaged = bytearray(data)
    damaged[-20_000] ^= 1
    with pytest.raises(ValueError, match="damaged block"):
        token_files.decode_blocks(bytes(damaged), len(ids))


def test_personal_data_spans(spark):
    # Invented addresses and numbers; only the card's and the account's checksums are valid.
    text = "é mail a.b@c.example.org, card 4111 1111 1111 1111 or 4111 1111 1111 1112, ip 10.0.0.256 1.2.3.4 " \
           "call +1 (555) 010-9999 iban GB82 WEST 1234 5698 7654 32 tax 123-45-6789"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "1" * 5000)], "doc_id bigint, text string")
    got = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.personal_data] for r in pii.with_personal_data(rows).collect()}
    assert got == {1: [("email", "a.b@c.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                       ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("tax_id", "123-45-6789")],
                   2: [], 3: []}


def test_quality_rules(spark):
    good = "\n".join(made_up_text(random.Random(k), 12) + "." for k in range(8))
    menu = "\n".join("home | news | shop | help | more" for _ in range(30))
    rows = [(1, good), (2, good + "\n" + menu), (3, None), (4, "same words again " * 40), (5, good + "\nAll rights reserved.")]
    got = {r.doc_id: r.quality for r in quality.with_line_quality(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {k: q.kept for k, q in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert got[5].clean_text == good and got[4].n_repeat_words == 120 and got[2].n_dup_lines == 29


def test_long_lines_may_name_boilerplate(spark):
    rng = random.Random(8)
    clean = made_up_text(rng, 60) + " the copyright of the book " + made_up_text(rng, 60)
    rows = [(1, clean), (2, clean + "\nAll rights reserved"), (3, "log in sign up read more " * 8)]
    got = {r.doc_id: r.quality for r in quality.with_line_quality(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(got[k].kept, got[k].clean_text) for k in (1, 2)] == [(True, clean)] * 2
    assert got[3].n_lost_words == 48


def test_lines_keep_the_first_of_a_group(spark):
    line = "a fairly long line of many plain words that two pages share with each other almost exactly today"
    rows = [(1, line + "\nshort"), (2, "short\n" + line.upper() + "!"), (3, None), (4, "own line of at least five words")]
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.without_repeated_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (line + "\nshort", 0), 2: ("", 2), 3: ("", 0), 4: ("own line of at least five words", 0)}


def removed_lines(spark, texts: list[str]) -> dict[int, int]:
    left = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    return {r.doc_id: r.n_removed for r in left.collect()}


def test_changed_lines_are_found(spark):
    rng = random.Random(4)
    own = [made_up_text(rng, 12) for _ in range(200)]
    changed = []
    for line in own:
        words = line.split()
        words[rng.randrange(12)] = "new"
        changed.append(" ".join(words))
    near = [k for k, (a, b) in enumerate(zip(own, changed)) if lines.edit_distance(a, b) <= 0.2 * max(len(a), len(b))]
    got = removed_lines(spark, own + changed)
    assert len(near) > 150 and sum(got[200 + k] for k in near) >= 0.97 * len(near)


def test_copies_of_short_lines_go(spark):
    assert removed_lines(spark, ["And so.\n\n12", "and  so.\n\n12", "And no.\n13", "\u4f60\u597d", "\u4f60\u597d"]) == {
        0: 0, 1: 2, 2: 0, 3: 0, 4: 1}


def test_every_partner_of_a_line_is_checked(spark):
    line = "plain words of one line that another page has in quite a different order"
    turned = " ".join(reversed(line.split()))
    assert removed_lines(spark, [line + " today", turned, line]) == {0: 0, 1: 0, 2: 1}
    # Numbers tell lines apart.
    assert removed_lines(spark, ["a b c d e 1234567890 1234567890", "a b c d e 9876501234 5550001112"]) == {0: 0, 1: 0}


def test_edit_distance():
    assert [lines.edit_distance(*x) for x in (("", "ab"), ("kitten", "sitting"), ("abc", "abc"), ("ab", "ba"))] == [2, 3, 0, 2]
    assert [lines.edit_distance(*x) for x in (("aXa", "aa"), ("aa", "aaa"), ("x" * 300_000 + "a" + "y" * 300_000, "x" * 300_000 + "y" * 300_000))] == [1, 1, 1]


def test_least_edits_never_exceed_the_distance():
    rng = random.Random(6)
    texts = [made_up_text(rng, n) for n in (1, 2, 5, 12, 20, 21, 60, 64, 200)] + ["a", "\u4f60\u597d" * 40, "x" * 64, "x" * 65]
    for text in texts[:9]:
        letters = list(text)
        for i in rng.sample(range(len(letters)), len(letters) // 8):
            letters[i] = rng.choice(["", "q", "zz"])
        texts.append("".join(letters) or "b")
    codes = [np.array([ord(c) % 32 for c in t], np.uint8) for t in texts]
    left, right = (x.reshape(-1) for x in np.indices((len(texts), len(texts))))
    most = np.array([0.2 * max(len(texts[i]), len(texts[j])) for i, j in zip(left, right)])
    least = lines.least_edits(np.concatenate(codes), np.cumsum([0, *map(len, texts)]), left, right, most)
    exact = np.array([lines.edit_distance(texts[i], texts[j]) for i, j in zip(left, right)])
    # The bound holds up to the limit, so what is alike is never ruled out.
    assert (least[exact <= most] <= exact[exact <= most]).all() and (exact <= most).sum() > len(texts)


def test_unlike_lines_of_the_same_words_are_not_compared_one_by_one(monkeypatch):
    rng, plain, compared = random.Random(2), lines.edit_distance, []
    words = made_up_text(rng, 60).split()
    texts = [" ".join(rng.sample(words, len(words))) for _ in range(50)]
    texts.append(texts[7] + " new")
    monkeypatch.setattr(lines, "edit_distance", lambda *x: compared.append(x) or plain(*x))
    n = len(texts)
    table = pa.table({"meeting": [1] * n, "side": [-1] * n, "line": range(n), "part": [5] * n, "parts": [[5]] * n, "text": texts})
    assert list(lines._linked(table, lines.LineRules())) == [(7, 50)]
    assert len(compared) < 10


def test_leaks_find_whole_and_changed_items(spark):
    rng = random.Random(9)
    items = [(k, made_up_text(rng, 30)) for k in range(6)]
    changed = items[1][1].split()
    changed[10:13] = ["other", "words"]
    rows = [(k, made_up_text(rng, 100)) for k in range(30)] + [
        (50, made_up_text(rng, 40) + " " + items[0][1].replace("a", "A")), (51, " ".join(changed)), (52, None), (53, "")]
    benchmark = spark.createDataFrame([*items, (9, None)], "item_id bigint, text string")
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(50, 0), (51, 1)}


def test_leaks_equal_a_search_of_all_pairs(spark):
    rng = random.Random(12)
    items = [(k, made_up_text(rng, rng.randrange(12, 40))) for k in range(30)] + [(99, "12 * 7 + 5 = 89")]
    rows = [(k, made_up_text(rng, 150)) for k in range(40)] + [(500, "so 12 * 7 + 5 = 89 it is"), (501, "12 monkeys, 7 days, 5 pm")]
    for k, text in items[:30]:
        words = text.split()
        for _ in range(k % 8):
            words[rng.randrange(len(words))] = "changed"
        rows.append((100 + k, made_up_text(rng, k * 4) + " " + " ".join(words) + " " + made_up_text(rng, 40)))
    plain = {k: re.findall("[a-z0-9]+", t.lower()) for k, t in items}
    want = set()
    for d, text in rows:
        own = re.findall("[a-z0-9]+", text.lower())
        for k, item in plain.items():
            if any(leaks.common_words(item, own[i:i + 2 * len(item)]) >= 0.7 * len(item) for i in range(0, len(own), 4)):
                want.add((d, k))
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(
        spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert (500, 99) in got and (501, 99) not in got
    assert len(want) > 20 and len(got & want) >= 0.9 * len(want) and all(d - 100 == k for d, k in got - {(500, 99)})


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels.where(~held)))
    both = scores.join(labels.where(held), "doc_id").select((F.col("score") >= 0.5).alias("found"), "toxic").collect()
    toxic = [r.found for r in both if r.toxic == 1]
    clean = [r.found for r in both if r.toxic == 0]
    assert sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.03 * len(clean)


def test_equal_texts_with_different_labels_score_the_same_each_time(spark):
    rng = random.Random(3)
    rows = [(k, f"{'rude' if k % 2 else 'kind'} {made_up_text(rng, 9)}" if k < 60 else "rude or kind") for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id bigint, toxic int")
    scores = [{r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(part, labels)).collect()}
              for part in (docs, docs.repartition(7).orderBy(F.desc("doc_id")))]
    assert scores[0] == pytest.approx(scores[1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for found in (quality.with_line_quality(none), pii.with_personal_data(none), lines.without_repeated_lines(none),
                  similar.similar_classes(none), packing.pack_documents(none, word_tokenizer()), leaks.find_leaks(none, benchmark),
                  repeats.without_repeats(none, repeats.Windows("words", 50, 8, True)),
                  toxicity.toxicity_scores(none, toxicity.fit_toxicity(none, labels))):
        assert found.count() == 0
