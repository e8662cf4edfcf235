"""Jobs: corpus term statistics and vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsieve.jobs.common import DEFAULT, loaded_tokens, topic_documents
from chatsieve.operators import terms
from chatsieve.operators.tokens import with_terms

VOCABULARY_SIZE = 10_000
MIN_DOC_FREQ = 5


def _all_terms(spark: SparkSession, tables_dir: str, keep=("post_id",)) -> DataFrame:
    return with_terms(loaded_tokens(spark, tables_dir, keep), "tokens", "terms", DEFAULT.stop_words)


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms in at least 5 topic documents, the 10,000 most frequent, numbered from 0."""
    return terms.vocabulary(topic_documents(spark, tables_dir), MIN_DOC_FREQ, VOCABULARY_SIZE)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag of words: occurrences of each vocabulary term in each topic document."""
    docs = topic_documents(spark, tables_dir)
    vocab = terms.vocabulary(docs, MIN_DOC_FREQ, VOCABULARY_SIZE)
    return terms.term_counts(docs, vocab, ["post_id", "retrieved_on"], VOCABULARY_SIZE)


def term_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and document frequency of every term of the loaded chats."""
    return terms.term_stats(_all_terms(spark, tables_dir))


def top_terms_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent terms of each domain."""
    return terms.top_terms_per_group(_all_terms(spark, tables_dir, keep=()), "domain", 20)


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent terms of the corpus with their counts."""
    return terms.top_terms(_all_terms(spark, tables_dir), 100)
