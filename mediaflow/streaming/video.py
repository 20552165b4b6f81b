"""Video comments as a stream: extract each micro-batch and insert comments not stored yet.

The extraction is the batch job's (``operators.video.comment_rows``), all JVM expressions. Each
micro-batch keeps the lowest (seq, position) capture of each comment id and appends only ids
absent from the table, so a comment written once is never written again or changed - not when
it comes back in a later batch, and not when a batch is replayed after a restart from the
checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow import schemas
from mediaflow.operators import video
from mediaflow.operators.sinks import read_stored
from mediaflow.streaming.ingest import run_ingest_stream

COMMENT_COLUMNS = ["comment_id", "video_id", "body", "date", "is_reply"]


def run_comment_stream(
    spark: SparkSession, responses_path: str, out_dir: str, max_files: int | None = None
) -> None:
    """Process every available response file in the folder ``responses_path`` once
    (``availableNow``) into ``out_dir/video_comment``. Running
    again with the same ``out_dir`` resumes from its checkpoint."""

    def comments(captured: DataFrame) -> DataFrame:
        ok = captured.where(
            (F.col("source") == "video") & (F.col("kind") == "comments") & F.col("status").between(200, 299)
        )
        return video.comment_rows(ok)

    run_ingest_stream(
        spark, responses_path, schemas.RESPONSES, comments, out_dir, "video_comment", "comment_id",
        ["seq", "pos"], COMMENT_COLUMNS, max_files,
    )


def stored_comments(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The comment table the stream has written so far."""
    return read_stored(spark, os.path.join(out_dir, "video_comment"))
