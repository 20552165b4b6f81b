"""Streaming jobs run to completion over the captured tables (``availableNow``), returning what
their sinks hold afterwards. Each run uses a fresh folder for its checkpoint and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mediaflow.session import new_run_dir
from mediaflow.sources.tables import table_pattern
from mediaflow.streaming import logs as log_stream
from mediaflow.streaming import video as video_stream

# Files per micro-batch: bounds what a failed batch has to do again.
FILES_PER_BATCH = 64


def video_comment_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the captured responses into the comment table, each comment inserted once."""
    out_dir = out_dir or new_run_dir(spark, "comment-stream")
    video_stream.run_comment_stream(spark, table_pattern(data_dir, "responses"), out_dir, FILES_PER_BATCH)
    return video_stream.stored_comments(spark, out_dir)


def log_record_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the log lines into records, each emitted once complete (open ones at the end)."""
    out_dir = out_dir or new_run_dir(spark, "record-stream")
    log_stream.run_record_stream(spark, table_pattern(data_dir, "log_lines"), out_dir, FILES_PER_BATCH)
    return log_stream.stream_records(spark, out_dir)


def log_stats_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the log lines into running statistics; the latest row of each log."""
    out_dir = out_dir or new_run_dir(spark, "stats-stream")
    log_stream.run_stats_stream(spark, table_pattern(data_dir, "log_lines"), out_dir, FILES_PER_BATCH)
    return log_stream.stream_stats(spark, out_dir)
