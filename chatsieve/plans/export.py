"""End-to-end mail export: JSON-lines dump files in, a folder of MIME
messages out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.config import DEFAULT_RECIPIENT, WRAP_WIDTH, ScreenParams
from chatsieve.functions.mail import bad_address
from chatsieve.plans.screening import screen, screen_numbered
from chatsieve.session import checkpoint_dir
from chatsieve.sinks import eml
from chatsieve.sources.jsonl import scan_json


def chats_to_eml(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    params: ScreenParams = ScreenParams(),
    recipient: str = DEFAULT_RECIPIENT,
    width: int = WRAP_WIDTH,
    replace: bool = False,
    glob: str | None = "*.jsonl",
) -> DataFrame:
    """Screen the posts of the JSON-lines files under ``input_path`` and write
    one MIME message per result row to ``output_folder``.

    An existing output folder is replaced only when ``replace`` is true.
    Returns one row per screening result: position, message_id, sender,
    subject, created_utc, body, error (why no message was written) and
    wrapped_body (the text part read back from the written folder).
    """
    chats = scan_json(spark, input_path, glob, line_numbers=False)
    screened = screen(chats, params) if params.k is not None else screen_numbered(chats, params)
    # Materialized once: the same rows feed the messages and the report.
    checkpoint_dir(spark)
    screened = screened.select(
        "position", "message_id", "sender", "subject", "created_utc", "body"
    ).checkpoint(eager=True)
    if params.k is not None:
        # A capped result is one partition; all cores render it.
        screened = screened.repartition(spark.sparkContext.defaultParallelism, "position")
    rendered = eml.render_mime(screened, recipient, width)
    eml.write_eml_folder(rendered, output_folder, replace=replace)
    written = eml.read_eml_dump(spark, output_folder).select(
        F.col("position").cast("int").alias("position"), "wrapped_body"
    )
    error = F.when(bad_address("sender"), F.lit("bad_address")).alias("error")
    return (
        screened.select("*", error)
        .join(written, "position", "left")
        .select("position", "message_id", "sender", "subject", "created_utc", "body", "error", "wrapped_body")
    )
