"""Crawl logs as a stream: records emitted once complete, and running statistics per log.

Lines may arrive in any order, spread over any number of files and batches. What has been seen of a
log is kept as pieces: runs of neighbouring lines that belong to one record. A piece without a header
waits for the line before it, and a record is complete when all lines up to the next header have
arrived. Pieces never cross a chunk of line numbers, so each batch joins them chunk by chunk and no
task holds a whole log; only the pieces at the ends of chunks are then looked at log by log. Records
that are complete leave up to three pieces a chunk behind, which tell copies of their lines from new ones.

All tables are written in ``foreachBatch`` and are safe to replay: a batch starts from what the batch
before it left, and writes only what its earlier attempt has not written yet. What is left is kept in
two folders in turn, so it does not grow with the number of batches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaflow import schemas
from mediaflow.operators import logs
from mediaflow.operators.common import lowest_per_key
from mediaflow.operators.sinks import read_stored

RECORD_COLUMNS = ["log_id", "line_no", "time", "location", "level", "msg", "content"]
STATS_COLUMNS = [
    "log_id", "status", "start_time", "finish_time", "last_time", "items", "level_counts",
    "response_counts", "error_counts",
]

_HEADER = "struct<time timestamp_ntz, location string, level string, msg string>"
_RECORDS = "log_id string, line_no bigint, time timestamp_ntz, location string, level string, msg string, content string"
# ``ended``: the next line is a header; ``done``: all records in the piece have been emitted.
_PIECES = f"log_id string, start bigint, stop bigint, header {_HEADER}, content string, ended boolean, done boolean"
_TIME = "struct<line_no bigint, value timestamp_ntz>"
_PARTS = (
    "log_id string, name string, count bigint, items bigint, status struct<line_no bigint, value string>, "
    f"start {_TIME}, finish {_TIME}, last {_TIME}"
)


def line_pieces(lines: DataFrame) -> DataFrame:
    """Each line as a piece of its own. Lines without a log or a number are left out."""
    header = F.struct("time", "location", "level", "msg")
    parsed = logs.parse_lines(lines.select("log_id", "line_no", "line").where("log_id is not null and line_no is not null"))
    return parsed.select(
        "log_id", F.col("line_no").alias("start"), F.col("line_no").alias("stop"),
        F.when(F.col("is_header"), header).alias("header"),
        F.when(F.col("is_header"), "").otherwise(F.coalesce(F.concat(F.lit("\n"), "line"), F.lit(""))).alias("content"),
        F.lit(False).alias("ended"), F.lit(False).alias("done"),
    )


def _follows(order: Window) -> Column:
    """Whether the piece before this one ends at the line before it."""
    return F.coalesce(F.lag("stop").over(order) + 1 == F.col("start"), F.lit(False))


def _joined() -> list[Column]:
    """The pieces of a group as one."""
    texts = F.array_sort(F.collect_list(F.struct("start", "content")))
    return [
        F.min("start").alias("first"), F.max("stop").alias("stop"), F.max("header").alias("header"),
        F.array_join(F.transform(texts, lambda t: t["content"]), "").alias("content"),
        F.max_by("ended", "start").alias("ended"), F.bool_or("done").alias("done"),
    ]


def join_pieces(pieces: DataFrame, chunk_lines: int) -> DataFrame:
    """Join the neighbouring pieces of every chunk that belong to one record; copies count once."""
    chunk = F.floor(F.col("start") / chunk_lines).cast("bigint")
    whole = Window.partitionBy("log_id", "chunk")
    longest = whole.orderBy("start", F.desc("stop"), F.desc("done"), F.desc("ended"))
    seen = F.max("stop").over(longest.rowsBetween(Window.unboundedPreceding, -1))
    order = whole.orderBy("start")
    begins = F.col("header").isNotNull() | F.col("done") | ~_follows(order)
    return (
        pieces.withColumn("chunk", chunk)
        .repartition("log_id", "chunk")
        .withColumn("seen", seen)
        .where("seen is null or start > seen")
        .withColumn("begins", begins)
        .withColumn("group", F.max(F.when(F.col("begins"), F.col("start"))).over(order))
        .groupBy("log_id", "chunk", "group").agg(*_joined())
        .withColumnRenamed("first", "start").drop("group")
        .withColumn("ended", F.col("ended") | F.coalesce(F.lead("start").over(order) == F.col("stop") + 1, F.lit(False)))
    )


def _records(pieces: DataFrame, line_no: str = "start") -> DataFrame:
    return pieces.select("log_id", F.col(line_no).alias("line_no"), "header.*", "content")


_COMPLETE = "header is not null and ended and not done"


def _emitted(pieces: DataFrame, emitted: Column) -> DataFrame:
    """Pieces whose records have been emitted keep nothing but their lines."""
    return pieces.withColumns({
        "header": F.when(~emitted, F.col("header")), "content": F.when(emitted, "").otherwise(F.col("content")), "done": emitted,
    })


def _join_done(pieces: DataFrame) -> DataFrame:
    """Join the neighbouring pieces of every chunk whose records have been emitted: the last one of such a
    run stays and takes the start of the first. The pieces hold no text, so nothing has to be gathered."""
    order = Window.partitionBy("log_id", "chunk").orderBy("start")
    again = F.col("done") & F.coalesce(F.lag("done").over(order), F.lit(False)) & _follows(order)
    return (
        pieces.withColumn("again", again)
        .withColumns({
            "first": F.max(F.when(~F.col("again"), F.col("start"))).over(order),
            "last": ~F.coalesce(F.lead("again").over(order), F.lit(False)),
        })
        .where("last").drop("start", "again", "last")
        .withColumnRenamed("first", "start")
    )


def fold_batch(lines: DataFrame, before: DataFrame, chunk_lines: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(records, pieces, joined)``: records that a batch of lines completes, and the pieces left.

    ``joined`` is cached; unpersist it when the other two are written.
    """
    joined = join_pieces(line_pieces(lines).unionByName(before), chunk_lines).persist()
    # Several parts of one plan read the cache at the same time, and each would start to fill it.
    joined.count()
    marked = _emitted(joined, F.col("done") | F.expr(_COMPLETE))
    at_end = (F.col("start") % chunk_lines == 0) | ((F.col("stop") + 1) % chunk_lines == 0)
    inside = _join_done(marked.where(~at_end)).drop("chunk")
    # A record that crosses the end of a chunk: a header's last piece and the pieces that follow it.
    along = Window.partitionBy("log_id").orderBy("start")
    opens = F.col("header").isNotNull() | F.col("done") | ~_follows(along)
    ends = (
        marked.where(at_end).drop("chunk")
        .withColumn("opens", opens)
        .withColumn("record", F.max(F.when(F.col("opens"), F.col("start"))).over(along))
        .withColumn("next_opens", F.lead("opens").over(along) & (F.lead("start").over(along) == F.col("stop") + 1))
        .withColumn("ended", F.col("ended") | F.coalesce("next_opens", F.lit(False)))
    )
    record = Window.partitionBy("log_id", "record")
    complete = F.max("header").over(record).isNotNull() & F.bool_or("ended").over(record) & ~F.col("done")
    ends = ends.withColumn("complete", complete)
    crossing = ends.where("complete").groupBy("log_id", "record").agg(*_joined())
    records = _records(joined.where(_COMPLETE)).unionByName(_records(crossing, "record"))
    kept = _emitted(ends, F.col("done") | F.col("complete")).select(inside.columns)
    return records, inside.unionByName(kept), joined


def open_records(pieces: DataFrame, chunk_lines: int) -> DataFrame:
    """The records of ``pieces`` that are not complete, with the lines that have arrived.

    Lines that never arrive do not matter: a piece without a header belongs to the nearest earlier one.
    """
    waiting = pieces.where("not done").withColumns({"line_no": F.col("start"), "is_header": F.col("header").isNotNull()})
    assigned = logs.assign_records(waiting, chunk_lines).where("record_no is not null")
    return _records(assigned.groupBy("log_id", "record_no").agg(*_joined()), "record_no")


def _left_by(spark: SparkSession, path: str, batch_id: int, schema: str, keys: list[str]) -> DataFrame:
    """What batch ``batch_id`` left for the next one. An attempt cut short may have left it twice."""
    stored = read_stored(spark, path, f"{schema}, batch_id bigint, slot int")
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.where((F.col("slot") == batch_id % 2) & (F.col("batch_id") == batch_id)).dropDuplicates(keys).drop(
        "batch_id", "slot", "run"
    )


def _last_batch(spark: SparkSession, path: str) -> int:
    stored = read_stored(spark, path, "batch_id bigint")
    return -1 if stored is None else stored.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]


def _leave(rows: DataFrame, path: str, batch_id: int, run: str) -> None:
    """Keep ``rows`` for the next batch, in place of what this run left two batches ago."""
    folder = os.path.join(path, f"run={run}", f"slot={batch_id % 2}")
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(folder)


def _run(
    spark: SparkSession, lines_path: str, out_dir: str, max_files: int | None, write: Callable[[DataFrame, int], None]
) -> None:
    reader = spark.readStream.schema(schemas.LOG_LINES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(lines_path).writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def run_record_stream(
    spark: SparkSession, lines_path: str, out_dir: str, max_files: int | None = None, chunk_lines: int = logs.CHUNK_LINES
) -> None:
    """Process every available log-line file in the folder ``lines_path`` once (``availableNow``)
    and stop.

    ``out_dir`` holds the checkpoint, the ``records`` table and the ``open`` pieces; running again with
    the same ``out_dir`` resumes from the checkpoint. A record is complete once, so a batch only
    compares its records with those that an earlier attempt of the same batch has written.
    """
    open_path, records_path, run = os.path.join(out_dir, "open"), os.path.join(out_dir, "records"), uuid.uuid4().hex

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        records, pieces, joined = fold_batch(batch, _left_by(session, open_path, batch_id - 1, _PIECES, ["log_id", "start"]), chunk_lines)
        path = os.path.join(records_path, f"batch_id={batch_id}")
        attempt = read_stored(session, path, _RECORDS)
        if attempt is not None:
            records = records.join(attempt.select("log_id", "line_no"), ["log_id", "line_no"], "left_anti")
        records.write.mode("append").parquet(path)
        _leave(pieces, open_path, batch_id, run)
        joined.unpersist()

    _run(spark, lines_path, out_dir, max_files, write)


def stream_records(spark: SparkSession, out_dir: str, chunk_lines: int = logs.CHUNK_LINES) -> DataFrame:
    """Records emitted so far: complete ones, and those still open."""
    path = os.path.join(out_dir, "open")
    pieces = _left_by(spark, path, _last_batch(spark, path), _PIECES, ["log_id", "start"])
    still_open = open_records(pieces, chunk_lines).select(RECORD_COLUMNS)
    done = read_stored(spark, os.path.join(out_dir, "records"), _RECORDS)
    return still_open if done is None else done.select(RECORD_COLUMNS).unionByName(still_open)


def run_stats_stream(
    spark: SparkSession, lines_path: str, out_dir: str, max_files: int | None = None, chunk_lines: int = logs.CHUNK_LINES
) -> None:
    """Fold every available log-line file into running statistics (``availableNow``), writing
    one updated row per touched log after each batch.

    The counts of complete records are kept as parts that add up in any order (``parts``), and the
    open records are counted anew after each batch.
    """
    open_path, parts_path, run = os.path.join(out_dir, "open"), os.path.join(out_dir, "parts"), uuid.uuid4().hex

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        records, pieces, joined = fold_batch(batch, _left_by(session, open_path, batch_id - 1, _PIECES, ["log_id", "start"]), chunk_lines)
        earlier = _left_by(session, parts_path, batch_id - 1, _PARTS, ["log_id", "name"])
        _leave(logs.add_parts(earlier, logs.report_parts(records)), parts_path, batch_id, run)
        _leave(pieces, open_path, batch_id, run)
        joined.unpersist()
        parts = _left_by(session, parts_path, batch_id, _PARTS, ["log_id", "name"])
        pieces = _left_by(session, open_path, batch_id, _PIECES, ["log_id", "start"])
        report = logs.report_of_parts(logs.add_parts(parts, logs.report_parts(open_records(pieces, chunk_lines))))
        touched = batch.select("log_id").distinct()
        report = report.join(touched, "log_id", "left_semi")
        report.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(os.path.join(out_dir, "stats"))

    _run(spark, lines_path, out_dir, max_files, write)


def stream_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest statistics row of every log."""
    rows = read_stored(spark, os.path.join(out_dir, "stats"))
    return lowest_per_key(
        rows.withColumn("_neg", -F.col("batch_id")), ["log_id"], ["_neg"], STATS_COLUMNS[1:]
    ).select(STATS_COLUMNS)
