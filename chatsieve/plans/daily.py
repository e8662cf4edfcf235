"""The screening as a daily job: each day's mail holds what earlier days have
not sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.config import ScreenParams
from chatsieve.plans.screening import as_mail, candidates
from chatsieve.session import checkpoint_dir

MAIL = ("sender", "created_utc", "subject", "body")
SCHEMA = ("message_id string, sender string, subject string, created_utc bigint, body string, "
          "word_count int, day date")


def _digest() -> Column:
    return F.sha2(F.to_json(F.struct(*MAIL)), 256)


def sent_mails(spark: SparkSession, folder: str) -> DataFrame:
    """All mails written so far, with the day each was sent."""
    return spark.read.schema(SCHEMA).parquet(folder)


def send_due_mails(posts: DataFrame, folder: str, params: ScreenParams = ScreenParams()) -> None:
    """Write the mails that the captured days in ``posts`` make due, one folder
    per day below ``folder``.

    A candidate is due on the day of its capture if no candidate of its sender
    up to that day is longer; equal mails go out once. What was sent is read
    from the mails of earlier days: they hold each sender's longest post so far.
    So running days one by one or together gives the same mails, and a repeated
    run replaces its own days with the same content. Days must not be older than
    days already sent, unless they are repeated with the same captures.
    """
    spark = posts.sparkSession
    checkpoint_dir(spark)
    day = F.date_from_unix_date(F.floor(F.col("retrieved_on") / 86400).cast("int"))
    found = candidates(posts, params, keep=["retrieved_on"]).withColumn("day", day)
    mails = as_mail(found, ["day"]).select("*", _digest().alias("_mail")).checkpoint(eager=True)
    first_day = posts.agg(F.min(day)).first()[0]
    if first_day is None:
        return
    # The folder is made here so that the first run can read it as empty.
    spark.createDataFrame([], SCHEMA).write.mode("append").partitionBy("day").parquet(folder)
    earlier = sent_mails(spark, folder).where(F.col("day") < F.lit(first_day))

    # The longest so far, from one narrow row per sender and day.
    best = mails.groupBy("sender", "day").agg(F.max("word_count").alias("_most")).unionByName(
        earlier.groupBy("sender", "day").agg(F.max("word_count").alias("_most")))
    so_far = best.groupBy("sender", "day").agg(F.max("_most").alias("_most")).select(
        "sender", "day", F.max("_most").over(Window.partitionBy("sender").orderBy("day")).alias("word_count"))
    due = mails.join(so_far, ["sender", "day", "word_count"])
    fresh = due.join(earlier.select(_digest().alias("_mail")), "_mail", "left_anti")
    once = fresh.groupBy("_mail").agg(F.min(F.struct("day", "message_id", *MAIL, "word_count")).alias("m"))
    once.select("m.*").write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)
