"""Topic models on planted vocabularies, model laws on the real tables, and
the error bounds of the approximate statistics."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from chatsieve.jobs import activity, terms, topics
from chatsieve.operators import terms as term_ops
from chatsieve.operators import topics as topic_ops
from tests.conftest import duck

A = [f"alpha{i}" for i in range(12)]
B = [f"beta{i}" for i in range(12)]


def planted_docs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(200):
        vocab = A if i % 2 == 0 else B
        rows.append((f"d{i}", [rng.choice(vocab) for _ in range(40)]))
    return spark.createDataFrame(rows, "post_id string, terms array<string>")


def test_planted_topics_fall_apart(spark):
    docs = planted_docs(spark)
    vocab = term_ops.vocabulary(docs, min_doc_freq=5, size=100)
    model = topic_ops.fit_topics(docs, vocab, ["post_id"], k=2, max_iter=40, subsampling_rate=1.0, seed=3)
    top = topic_ops.top_topic_terms(model.topic_weights(), 6).collect()
    by_topic = {}
    for r in top:
        by_topic.setdefault(r.topic, set()).add(r.term[:4])
    assert sorted(tuple(sorted(v)) for v in by_topic.values()) == [("alph",), ("beta",)]
    mix = model.document_topics().groupBy("post_id").agg(F.sum("weight").alias("s"), F.count("*").alias("n"))
    assert mix.where((F.abs(F.col("s") - 1) > 1e-6) | (F.col("n") != 2)).count() == 0
    assert not model.features.storageLevel.useMemory and not model.features.storageLevel.useDisk


def test_documents_settle_where_plain_turns_do_in_a_fraction_of_them(monkeypatch):
    rng, k = np.random.default_rng(8), 10
    likely = topic_ops._likely(rng.gamma(100.0, 0.01, (60, k)))[rng.integers(0, 60, (30, 24))]
    counts = rng.integers(0, 4, (30, 24)).astype(float)
    plain, plain_turns, change = np.repeat(0.1 + counts.sum(axis=1, keepdims=True) / k, k, axis=1), 0, 1.0
    while change > 1e-7:
        after = topic_ops.next_topics(likely, counts, plain, 0.1)
        plain, plain_turns, change = after, plain_turns + 1, np.abs(after - plain).mean(axis=1).max()
    turns, step = [], topic_ops.next_topics
    monkeypatch.setattr(topic_ops, "next_topics", lambda *args: turns.append(1) or step(*args))
    monkeypatch.setattr(topic_ops, "TOLERANCE", 1e-7)
    fast = topic_ops.settled_topics(likely, counts, 0.1)
    assert np.abs(fast - step(likely, counts, fast, 0.1)).max() < 1e-5
    assert (fast.argmax(axis=1) == plain.argmax(axis=1)).mean() > 0.8
    assert len(turns) < plain_turns / 3
    alone = topic_ops.settled_topics(likely[4:5], counts[4:5], 0.1)
    assert (alone[0] == fast[4]).all()


def test_lda_laws(spark, sf0001):
    weights = topics.lda_topics(spark, sf0001)
    vocab_size = terms.vocabulary(spark, sf0001).count()
    assert weights.count() == 40 * vocab_size
    sums = weights.groupBy("topic").agg(F.sum("weight").alias("s"), F.min("weight").alias("m")).collect()
    assert len(sums) == 40 and all(abs(r.s - 1) < 1e-6 and r.m > 0 for r in sums)
    again = topics.lda_topics(spark, sf0001)
    a = {(r.topic, r.term_index): r.weight for r in weights.collect()}
    b = {(r.topic, r.term_index): r.weight for r in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
    distinct = topics.distinct_topic_terms(spark, sf0001).orderBy("seq").collect()
    keys = [(r.first_topic, r.first_position) for r in distinct]
    assert keys == sorted(keys) and [r.seq for r in distinct] == list(range(1, len(distinct) + 1))
    assert len({r.term for r in distinct}) == len(distinct) <= 800


def test_approx_distinct_senders(spark, sf001):
    got = {r.domain: r.senders_est for r in activity.approx_distinct_senders_by_domain(spark, sf001).collect()}
    from chatsieve.jobs.reference_sql import VALID_CHAT

    exact = dict(duck(sf001).execute(
        f"SELECT domain, count(DISTINCT author) FROM posts WHERE {VALID_CHAT} GROUP BY domain").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles(spark, sf001):
    from chatsieve.jobs.reference_sql import LOADED

    con = duck(sf001)
    lengths = {}
    for domain, wc in con.execute(f"WITH {LOADED} SELECT domain, word_count FROM loaded").fetchall():
        lengths.setdefault(domain, []).append(wc)
    for r in activity.approx_word_count_quantiles(spark, sf001).collect():
        values = lengths[r.domain]
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(1 for x in values if x < v) <= q * n + 0.01 * n
            assert sum(1 for x in values if x <= v) >= q * n - 0.01 * n


def test_approx_top_terms(spark, sf001):
    from chatsieve.jobs.reference_sql import TERM_DOC_FREQ

    freq = dict((t, f) for t, f, _ in duck(sf001).execute(TERM_DOC_FREQ).fetchall())
    total = sum(freq.values())
    got = terms.approx_top_terms(spark, sf001).collect()
    assert [r.rank for r in got] == list(range(1, 101))
    cut = sorted(freq.values(), reverse=True)[99]
    returned = {r.term for r in got}
    assert all(abs(r.est_freq - freq[r.term]) <= 0.001 * total for r in got)
    assert all(freq[t] >= cut - 0.002 * total for t in returned)
    assert all(t in returned for t, f in freq.items() if f > cut + 0.002 * total)


def test_identical_documents_get_identical_mixtures(spark):
    docs = planted_docs(spark)
    twins = docs.unionByName(docs.limit(20).withColumn("post_id", F.concat(F.col("post_id"), F.lit("-copy"))))
    vocab = term_ops.vocabulary(twins, min_doc_freq=5, size=100)
    model = topic_ops.fit_topics(twins, vocab, ["post_id"], k=3, max_iter=5, seed=11)
    mix = {(r.post_id, r.topic): r.weight for r in model.document_topics().collect()}
    copies = {p[:-5] for p, _ in mix if p.endswith("-copy")}
    assert len(copies) == 20
    for p in copies:
        for t in range(3):
            assert abs(mix[(p, t)] - mix[(p + "-copy", t)]) < 1e-12


def test_screened_topics_list_frequent_terms_once(spark, sf001):
    from chatsieve.jobs.common import DEFAULT, posts
    from chatsieve.operators.tokens import with_terms
    from chatsieve.plans.screening import candidates

    got = topics.screened_topics(spark, sf001).orderBy("seq").collect()
    docs = with_terms(candidates(posts(spark, sf001), DEFAULT, keep_tokens=True), "tokens", "terms", DEFAULT.stop_words)
    frequent = {r.term for r in term_ops.term_stats(docs).where("doc_freq >= 5").collect()}
    assert 0 < len(got) <= 800 and [r.seq for r in got] == list(range(1, len(got) + 1))
    assert len({r.term for r in got}) == len(got) and {r.term for r in got} <= frequent
    assert topics.screened_topics(spark, sf001).orderBy("seq").collect() == got
