"""Intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chatsieve.session import fresh_work_dir

#: Spark then removes a query's shuffle files when the query ends, not when its memory is next cleaned up.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the session's checkpoint folder and read
    back, so that later steps neither repeat the work before it nor need the
    executors that did it. The folder stays until the checkpoint folder is
    emptied, because results may still be read from it; the shuffle files of
    the work are of no more use and go at once."""
    path = fresh_work_dir(df.sparkSession, purpose)
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
