"""Jobs over the ``documents`` table: each applies one operator to every whole
text and reports per document, with checksums in place of long results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm import leaks, lines, packing, periodic, phrases, pii, quality, repeats, secrets, similar, token_files, toxicity as toxic_models
from chatsieve.session import fresh_work_dir
from chatsieve.sources.tables import read_table

#: Repeated passages: stretches of bytes that start anywhere else, and of words that an earlier document has.
REPEATED_BYTES = repeats.Windows("bytes", 200, 64, earlier=False)
REPEATED_WORDS = repeats.Windows("words", 50, 8, earlier=True)


def word_tokenizer() -> str:
    """Path of the word-level tokenizer file, the same on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the line rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality.with_line_quality(docs)
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("personal_data")
    base = F.filter(found, lambda x: x["kind"].isin(*pii.BASE_KINDS))

    def counted(kind: str) -> Column:
        return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    # One row in, one out: the generator keeps the spans from being worked out once per column.
    spans = pii.with_personal_data(docs).select("doc_id", F.explode(F.array("personal_data")).alias("personal_data"))
    return spans.select("doc_id", *map(counted, pii.BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(found).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids to compressed files and report what they hold."""
    path = fresh_work_dir(spark, "token-ids")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, word_tokenizer())
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that the corpus holds elsewhere."""
    left = repeats.without_repeats(read_table(spark, tables_dir, "documents"), REPEATED_BYTES)
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document has."""
    left = repeats.without_repeats(read_table(spark, tables_dir, "documents"), REPEATED_WORDS)
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxic_models.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxic_models.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document, and its number of links."""
    return similar.similar_classes(read_table(spark, tables_dir, "documents"))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, and
    what is left without them."""
    left = lines.without_repeated_lines(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold, whole or paraphrased."""
    return leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with the most periods (ties:
    the first, then the shortest period), and digests of all runs and of the
    text with only the first period of each."""
    best = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), lambda a, x: F.when(
        a.isNull() | (x["length"] * a["period"] > a["length"] * x["period"]), x).otherwise(a))
    listed = F.array_join(F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    # The one-row generator keeps the search for the best run from being repeated per column.
    found = periodic.with_periodic_runs(docs).select("*", F.explode(F.array(best)).alias("best"))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets and linked credentials in every document."""
    found = secrets.with_secrets(read_table(spark, tables_dir, "documents"))

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda x: x["kind"].isin(*secrets.BASE))
    return found.select("doc_id", *map(counted, secrets.BASE),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words most often stand together."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))
