"""Rare characters and lines that once were handled wrongly. All text is made
up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chatsieve.functions.mail import wrap_text
from chatsieve.functions.text import lowercase
from chatsieve.streaming.state import latest_batch


def test_final_sigma_is_lowered_like_any_other(spark):
    assert spark.createDataFrame([("ΟΔΟΣ",)], "t string").select(lowercase("t")).first()[0] == "οδοσ"


def test_wrapping_keeps_the_last_code_point_of_the_plane(spark):
    text = "a￿b 😀￿ c"
    assert spark.createDataFrame([(text,)], "t string").select(wrap_text(F.col("t"))).first()[0] == text


def test_damaged_state_is_an_error(spark, tmp_path):
    assert latest_batch(spark, str(tmp_path / "none")) is None
    os.makedirs(tmp_path / "delta")
    (tmp_path / "delta" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="part-0"):
        latest_batch(spark, str(tmp_path))
