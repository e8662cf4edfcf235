"""Merging repeated captures: the current-state table does not depend on
how captures are split into batches or in which order batches arrive."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from chatsieve.jobs.reference_sql import LATEST_POSTS
from chatsieve.operators.captures import upsert_captures
from tests.conftest import duck, rows_of_duck, rows_of_spark


def test_batches_in_any_order_give_the_latest_captures(spark, sf001):
    posts = spark.read.parquet(os.path.join(sf001, "posts.parquet"))
    # Three batches cut by capture time, plus the exact repeats in a fourth.
    bounds = posts.approxQuantile("retrieved_on", [0.33, 0.66], 0.0)
    batches = [
        posts.where(F.col("retrieved_on") <= bounds[0]),
        posts.where((F.col("retrieved_on") > bounds[0]) & (F.col("retrieved_on") <= bounds[1])),
        posts.where(F.col("retrieved_on") > bounds[1]),
        posts.limit(50),
    ]
    want = rows_of_duck(duck(sf001), LATEST_POSTS)
    for order in ([0, 1, 2, 3], [2, 0, 3, 1], [3, 2, 1, 0]):
        root = tempfile.mkdtemp(prefix="captures-")
        current = None
        for step, i in enumerate(order):
            out = f"{root}/v{step}"
            upsert_captures(current, batches[i], out)
            current = out
        assert rows_of_spark(spark.read.parquet(current)) == want
