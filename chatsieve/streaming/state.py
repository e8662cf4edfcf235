"""Stateful streams: each sender's current best post, and hourly keyword
counts.

Per-sender best posts keep every tie, so their state is a table rather than
a fixed-size value per key. It is kept as a log with snapshots: micro-batch
N writes only its own best rows per sender (delta N), and every
``COMPACT_EVERY`` batches the last snapshot and the deltas since are merged
into a new snapshot. The state after batch N is the best rows of the last
snapshot before N plus the deltas after it; this holds because a sender's
overall best rows are also best within their own batch. A batch therefore
costs its own size, and the whole state is rewritten only once per
``COMPACT_EVERY`` batches. A replayed batch rewrites its own delta (and
snapshot) from the same inputs, so a restart neither loses nor repeats
anything.

Hourly keyword counts are a streaming aggregation on (hour, keyword) in
update mode. Rows may arrive months late and must still count, so there is no
watermark; the state holds one counter per (hour, keyword), bounded by the
time span times the keyword list, not by the number of posts. The changed
counters of each batch go to the same kind of log, compacted the same way.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.config import ScreenParams
from chatsieve.functions.text import matchable_keywords, matched_keywords
from chatsieve.operators.rank import best_per_sender
from chatsieve.operators.tokens import with_tokens
from chatsieve.operators.validate import is_valid_chat
from chatsieve.plans.screening import candidates
from chatsieve.streaming.sources import run_available

BEST_COLUMNS = ("sender", "post_id", "created_utc", "word_count")
BEST_SCHEMA = "sender string, post_id string, created_utc bigint, word_count int"

# Batches between two snapshots of the per-sender state.
COMPACT_EVERY = 16


def _delta_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/delta/batch={batch_id}"


def _snapshot_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/snapshot/batch={batch_id}"


def _snapshot_before(batch_id: int, every: int) -> int | None:
    """The last batch before ``batch_id`` that wrote a snapshot."""
    prior = batch_id - 1
    snap = prior - (prior + 1) % every
    return snap if snap >= 0 else None


def state_paths(root: str, batch_id: int, every: int = COMPACT_EVERY) -> list[str]:
    """The snapshot and deltas whose union holds the state after
    ``batch_id``: at most ``every`` + 1 folders."""
    snap = _snapshot_before(batch_id, every)
    first = 0 if snap is None else snap + 1
    paths = [] if snap is None else [_snapshot_path(root, snap)]
    return paths + [_delta_path(root, i) for i in range(first, batch_id + 1)]


def merge_best(parts: DataFrame, pick: str = "longest") -> DataFrame:
    """Per-sender best rows of candidates or of a union of state parts
    (columns of BEST_COLUMNS). Ties keep every row."""
    return best_per_sender(parts.select(*BEST_COLUMNS), pick=pick)


def track_best_per_sender(posts: DataFrame, state_root: str, checkpoint: str,
                          params: ScreenParams = ScreenParams(),
                          every: int = COMPACT_EVERY) -> int | None:
    """Run the stream of ``posts`` until the available input is processed,
    keeping each sender's best candidates under ``state_root``. Returns the
    id of the last batch (None when nothing was ever processed)."""
    spark = posts.sparkSession
    found = candidates(posts, params, keep=["post_id"]).select(
        "sender", "post_id", "created_utc", F.col("word_count").cast("int")
    )
    last: list[int] = []

    def step(batch: DataFrame, batch_id: int) -> None:
        merge_best(batch, params.pick).write.mode("overwrite").parquet(_delta_path(state_root, batch_id))
        if batch_id % every == every - 1:
            paths = state_paths(state_root, batch_id, every)
            parts = batch.sparkSession.read.schema(BEST_SCHEMA).parquet(*paths)
            merge_best(parts, params.pick).write.mode("overwrite").parquet(_snapshot_path(state_root, batch_id))
        last.append(batch_id)

    run_available(found.writeStream.foreachBatch(step), checkpoint)
    if last:
        return last[-1]
    return latest_batch(spark, state_root)


def latest_batch(spark: SparkSession, state_root: str) -> int | None:
    """The newest batch that wrote a delta under ``state_root`` (None if none
    did yet; state that cannot be read is an error)."""
    try:
        batches = spark.read.parquet(f"{state_root.rstrip('/')}/delta").select("batch")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    top = batches.agg(F.max("batch")).first()[0]
    return None if top is None else int(top)


def read_best(spark: SparkSession, state_root: str, batch_id: int, pick: str = "longest",
              every: int = COMPACT_EVERY) -> DataFrame:
    """Each sender's best rows after batch ``batch_id``."""
    parts = spark.read.schema(BEST_SCHEMA).parquet(*state_paths(state_root, batch_id, every))
    return merge_best(parts, pick)


def hourly_keyword_counts(posts: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """Per (UTC hour of created_utc, keyword): loaded posts whose terms include
    the keyword. A streaming aggregation when ``posts`` is a stream."""
    kws = matchable_keywords(params.keywords, params.stop_words, params.token_pattern)
    valid = posts.where(is_valid_chat()).select("selftext", "created_utc")
    tokens = with_tokens(valid, "selftext", "tokens", params.token_pattern)
    hits = tokens.select(
        F.window(F.timestamp_seconds("created_utc"), "1 hour")["start"].alias("window_start"),
        F.explode(matched_keywords("tokens", kws)).alias("keyword"),
    )
    return hits.groupBy("window_start", "keyword").agg(F.count(F.lit(1)).alias("posts"))


def latest_counts(parts: DataFrame) -> DataFrame:
    """For each (window_start, keyword) its counter from the newest batch."""
    w = Window.partitionBy("window_start", "keyword").orderBy(F.col("_batch").desc())
    return (
        parts.withColumn("_latest", F.row_number().over(w))
        .where(F.col("_latest") == 1)
        .select("window_start", "keyword", F.col("posts").cast("long"), "_batch")
    )


COUNTS_SCHEMA = "window_start timestamp, keyword string, posts bigint, _batch bigint"


def track_hourly_keyword_counts(posts: DataFrame, updates_root: str, checkpoint: str,
                                params: ScreenParams = ScreenParams(),
                                every: int = COMPACT_EVERY) -> int | None:
    """Maintain the hourly counts from a stream. Every micro-batch writes the
    counters it changed as a delta, and every ``every`` batches the latest
    counters are compacted into a snapshot, as for the per-sender state.
    Returns the id of the last batch (None when nothing was ever processed)."""
    spark = posts.sparkSession
    counts = hourly_keyword_counts(posts, params)
    last: list[int] = []

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            _delta_path(updates_root, batch_id)
        )
        if batch_id % every == every - 1:
            paths = state_paths(updates_root, batch_id, every)
            parts = batch.sparkSession.read.schema(COUNTS_SCHEMA).parquet(*paths)
            latest_counts(parts).write.mode("overwrite").parquet(_snapshot_path(updates_root, batch_id))
        last.append(batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(step), checkpoint)
    if last:
        return last[-1]
    return latest_batch(spark, updates_root)


def read_hourly_counts(spark: SparkSession, updates_root: str, batch_id: int,
                       every: int = COMPACT_EVERY) -> DataFrame:
    """Current counters after batch ``batch_id``: window_start, keyword,
    posts."""
    parts = spark.read.schema(COUNTS_SCHEMA).parquet(*state_paths(updates_root, batch_id, every))
    return latest_counts(parts).drop("_batch")
