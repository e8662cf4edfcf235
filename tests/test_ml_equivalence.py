"""The column functions agree with Spark ML's transformers on real posts:
tokens with RegexTokenizer, stop-word removal with StopWordsRemover, and the
vocabulary with CountVectorizer below its size cap."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from chatsieve.config import DEFAULT_STOP_WORDS
from chatsieve.functions.text import remove_stop_words, tokenize
from chatsieve.jobs.common import topic_documents
from chatsieve.operators.terms import vocabulary


def test_tokens_and_stop_words_match_spark_ml(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").where(F.col("selftext").isNotNull())
    ours = posts.select("post_id", "retrieved_on", "selftext", tokenize("selftext").alias("ours"))
    ml = RegexTokenizer(inputCol="selftext", outputCol="ml", pattern="[\\W_]+", toLowercase=True).transform(ours)
    ml = StopWordsRemover(inputCol="ml", outputCol="ml_terms", stopWords=list(DEFAULT_STOP_WORDS)).transform(ml)
    ml = ml.withColumn("our_terms", remove_stop_words("ours"))
    # Java's \W is ASCII-only, so accented letters, CJK and emoji split
    # tokens there as they do here.
    assert ml.where(F.col("selftext").rlike("[^\\x00-\\x7F]")).count() > 0
    assert ml.where(F.col("ours") != F.col("ml")).count() == 0
    assert ml.where(F.col("our_terms") != F.col("ml_terms")).count() == 0


def test_vocabulary_matches_count_vectorizer(spark, sf001):
    docs = topic_documents(spark, sf001)
    ours = {r.term for r in vocabulary(docs, min_doc_freq=5, size=10_000).collect()}
    model = CountVectorizer(inputCol="terms", outputCol="v", minDF=5, vocabSize=10_000).fit(docs)
    assert len(ours) < 10_000
    assert ours == set(model.vocabulary)
