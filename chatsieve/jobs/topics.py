"""Jobs: topic discovery with LDA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsieve.jobs.common import DEFAULT, posts, topic_documents
from chatsieve.jobs.terms import MIN_DOC_FREQ, VOCABULARY_SIZE
from chatsieve.operators import terms, topics
from chatsieve.operators.tokens import with_terms
from chatsieve.plans import screening

TOPICS = 40
ITERATIONS = 3
SUBSAMPLING_RATE = 0.8
TERMS_PER_TOPIC = 20
SEED = 20200101


def fit(docs: DataFrame, keep=("post_id", "retrieved_on")) -> topics.TopicModel:
    """Vocabulary and a 40-topic LDA model of ``docs``."""
    vocab = terms.vocabulary(docs, MIN_DOC_FREQ, VOCABULARY_SIZE)
    return topics.fit_topics(docs, vocab, list(keep), TOPICS, ITERATIONS, SUBSAMPLING_RATE, SEED)


def lda_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's probability of every vocabulary term."""
    return fit(topic_documents(spark, tables_dir)).topic_weights()


def topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's 20 heaviest terms."""
    return topics.top_topic_terms(lda_topics(spark, tables_dir), TERMS_PER_TOPIC)


def distinct_topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct top terms of all topics in first-seen order."""
    return topics.distinct_topic_terms(topic_terms(spark, tables_dir))


def discover_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary, term counts, LDA and the distinct top terms of all topics."""
    return distinct_topic_terms(spark, tables_dir)


def post_topic_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic mixture of every topic document."""
    return fit(topic_documents(spark, tables_dir)).document_topics()


def screened_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics of the posts that pass keyword screening, before ranking."""
    cands = screening.candidates(
        posts(spark, tables_dir), DEFAULT, keep=["post_id", "retrieved_on"], keep_tokens=True
    )
    docs = with_terms(cands, "tokens", "terms", DEFAULT.stop_words)
    model = fit(docs)
    return topics.distinct_topic_terms(topics.top_topic_terms(model.topic_weights(), TERMS_PER_TOPIC))
