"""What repeated captures tell about a post over time: posts that were on
topic until they were withdrawn, and every version a post has had.

States are compared on narrow rows (post, capture time, digest or flag); texts
are fetched afterwards, only for the captures that the result names. Rows equal
in post and capture time are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.config import CHAT_COLUMNS, ScreenParams
from chatsieve.functions.mail import message_id, sender_address
from chatsieve.functions.text import lowercase
from chatsieve.plans.screening import with_on_topic
from chatsieve.session import checkpoint_dir


def withdrawn_posts(posts: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """Posts that once qualified for screening but do not in their latest
    capture, as mail records of the last capture that did.

    Columns: post_id, message_id, sender, subject, created_utc, body,
    last_seen (time of that capture) and gone_by (time of the next one).
    """
    checkpoint_dir(posts.sparkSession)
    judged = with_on_topic(posts, params, keep=["post_id", "retrieved_on"])
    captures = judged.select("post_id", "retrieved_on", "on_topic").checkpoint(eager=True)
    withdrawn = captures.groupBy("post_id").agg(
        F.max("retrieved_on").alias("_latest"), F.max(F.when(F.col("on_topic"), F.col("retrieved_on"))).alias("last_seen")
    ).where("last_seen < _latest")
    gone = captures.join(withdrawn, "post_id").where("retrieved_on > last_seen").groupBy("post_id", "last_seen").agg(
        F.min("retrieved_on").alias("gone_by"))
    last = posts.select("post_id", F.col("retrieved_on").alias("last_seen"), *CHAT_COLUMNS).join(
        gone, ["post_id", "last_seen"]).dropDuplicates(["post_id"])
    return last.select(
        "post_id", message_id().alias("message_id"), sender_address().alias("sender"), F.col("title").alias("subject"),
        "created_utc", lowercase("selftext").alias("body"), "last_seen", "gone_by",
    )


def _captures(posts: DataFrame) -> DataFrame:
    """Each capture with a digest of its five chat fields; nulls count as values."""
    fields = F.to_json(F.struct(*CHAT_COLUMNS), {"ignoreNullFields": "false"})
    return posts.select("post_id", "retrieved_on", *CHAT_COLUMNS, F.sha2(fields, 256).alias("state"))


def _numbered(log: DataFrame) -> DataFrame:
    """Each capture once. Where a stretch of equal states starts, ``version``,
    ``valid_to`` and ``captures`` (how many it has) tell about that version;
    they are null elsewhere.

    All of it follows from a post's captures in order of time, so one shuffle
    by post serves to drop copies and to number versions."""
    in_time = Window.partitionBy("post_id").orderBy("retrieved_on")
    same_time = F.lag("retrieved_on").over(in_time).eqNullSafe(F.col("retrieved_on"))
    once = log.select("*", (same_time & (F.row_number().over(in_time) > 1)).alias("_copy")).where("not _copy").drop("_copy")
    same_state = F.lag("state").over(in_time) == F.col("state")
    marked = once.select("*", F.when(~F.coalesce(same_state, F.lit(False)), True).alias("_starts"))
    back = Window.partitionBy("post_id").orderBy(F.desc("retrieved_on"))
    placed = marked.select("*", F.count("_starts").over(in_time).cast("int").alias("_version"),
                           F.row_number().over(back).cast("bigint").alias("_left"))
    start = F.when(F.col("_starts"), F.struct("retrieved_on", "_left"))
    following = F.last(start, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
    found = placed.select("*", following.alias("_next"))
    about = {"version": F.col("_version"), "valid_to": F.col("_next.retrieved_on"),
             "captures": F.col("_left") - F.coalesce("_next._left", F.lit(0))}
    return found.select(*log.columns, *[F.when(F.col("_starts"), value).alias(name) for name, value in about.items()])


def add_captures(current_path: str | None, batch: DataFrame, out_path: str,
                 params: ScreenParams = ScreenParams()) -> DataFrame:
    """Add a batch of captures to the history at ``current_path`` (None: there
    is none yet) and write the new history to ``out_path``, a new folder.

    The history is two tables: ``captures`` (post, time, digest of the state
    and what ``_numbered`` adds) and ``versions``. Versions are numbered anew from all captures, so a batch
    may hold captures older than those already there, or the same ones again.
    Returns the versions: post_id, version, the five chat fields, valid_from,
    valid_to (null for the last), captures and on_topic.
    """
    spark = batch.sparkSession
    new = _captures(batch)
    log = new.select("post_id", "retrieved_on", "state")
    texts = new.select("post_id", "state", *CHAT_COLUMNS)
    if current_path is not None:
        log = spark.read.parquet(f"{current_path}/captures").select(*log.columns).unionByName(log)
        texts = spark.read.parquet(f"{current_path}/versions").select(*texts.columns).unionByName(texts)
    _numbered(log).write.parquet(f"{out_path}/captures")
    versions = spark.read.parquet(f"{out_path}/captures").where("version is not null").withColumnRenamed("retrieved_on", "valid_from")
    found = versions.join(texts.dropDuplicates(["post_id", "state"]), ["post_id", "state"])
    judged = with_on_topic(found, params, keep=["post_id", "version", "state", "valid_from", "valid_to", "captures"])
    judged.write.parquet(f"{out_path}/versions")
    return read_history(spark, out_path)


def read_history(spark, path: str) -> DataFrame:
    """The versions of a history written by ``add_captures``."""
    return spark.read.parquet(f"{path}/versions").select(
        "post_id", "version", *CHAT_COLUMNS, "valid_from", "valid_to", "captures", "on_topic")
