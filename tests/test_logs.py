"""Crawl-log folding against a plain sequential model, on log lines made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from mediaflow.operators import logs
from mediaflow.plans import streams
from mediaflow.sources.tables import read_table
from mediaflow.streaming import logs as log_stream

# Made-up crawl logs: an orphan first line, a false header, a traceback, a CRITICAL record,
# two runs in one file, runs of spaces and a log without a closing line.
LOGS = {
    "a.log": [
        "  orphan continuation",
        "2021-03-01 10:00:00 [scrapy.utils.log] INFO: Scrapy 2.5 started (bot: x)",
        "2021-03-01 10:00:01 [scrapy.core.engine] DEBUG: Crawled (200) <GET https://h.example/1>",
        "2021-03-01 10:00:02 [scrapy.core.scraper] DEBUG: Scraped from <200 https://h.example/1>",
        "{'title': 'x'}",
        "2021-03-xx 10:00:03 not a header",
        "2021-03-01 10:00:04 [scrapy.core.scraper] ERROR: Spider error",
        "Traceback (most recent call last):",
        "  File \"x.py\", line 1",
        "KeyError: 'k'",
        "",
        "2021-03-01 10:00:05 [x] CRITICAL:    many    spaces   here",
        "2021-03-01 10:00:06 [scrapy.core.engine] ERROR: no traceback",
        "2021-03-01 10:00:07 [scrapy.core.engine] INFO: Spider closed (finished)",
        "2021-03-02 09:00:00 [scrapy.utils.log] INFO: Scrapy 2.5 started again",
        "2021-03-02 09:00:01 [scrapy.core.engine] DEBUG: Crawled (404) <GET https://h.example/2>",
    ],
    "b.log": [
        "2021-04-01 00:00:00 [s] WARNING: only one",
        "ValueError without colon",
    ],
    "c.log": ["no header at all"],
}


def lines_df(spark):
    rows = [(log_id, i + 1, line) for log_id, lines in LOGS.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "log_id string, line_no long, line string")


def model_records():
    """A sequential fold of the same rules, one line at a time."""
    out = []
    for log_id, lines in LOGS.items():
        current = None
        for no, line in enumerate(lines, 1):
            fields = line.split()
            header = False
            if len(line) > 10 and line[4] == "-" and line[7] == "-" and len(fields) >= 2:
                try:
                    time = dt.datetime.strptime(fields[0] + " " + fields[1], "%Y-%m-%d %H:%M:%S")
                    header = True
                except ValueError:
                    header = False
            if header:
                if current:
                    out.append(tuple(current))
                current = [log_id, no, time, fields[2][1:-1] if len(fields) > 2 else None,
                           fields[3][:-1] if len(fields) > 3 else None, " ".join(fields[4:]), ""]
            elif current:
                current[6] += "\n" + line
        if current:
            out.append(tuple(current))
    return sorted(out)


@pytest.mark.parametrize("chunk", [2, 3, logs.CHUNK_LINES])
def test_records_equal_sequential_model(spark, chunk):
    got = sorted(tuple(r) for r in logs.log_records(lines_df(spark), chunk_lines=chunk).collect())
    assert got == model_records()


def test_report(spark):
    report = {r["log_id"]: r for r in logs.log_report(logs.log_records(lines_df(spark))).collect()}
    a = report["a.log"]
    assert a["status"] == "run"
    assert a["start_time"] == dt.datetime(2021, 3, 2, 9, 0, 0)
    assert a["finish_time"] == dt.datetime(2021, 3, 1, 10, 0, 7)
    assert a["items"] == 1
    assert a["level_counts"] == {"INFO": 3, "DEBUG": 3, "ERROR": 2, "CRITICAL": 1, "WARNING": 0}
    assert a["response_counts"] == {"200": 1, "404": 1}
    assert a["error_counts"] == {"KeyError": 1, "": 1}
    b = report["b.log"]
    assert b["status"] == "ready" and b["start_time"] is None
    assert b["error_counts"] == {}
    assert "c.log" not in report


def test_error_groups_keep_tracebacks_in_order(spark):
    groups = {(r["log_id"], r["error_type"]): r for r in logs.error_groups(logs.log_records(lines_df(spark))).collect()}
    assert groups[("a.log", "KeyError")]["tracebacks"] == [
        "\nTraceback (most recent call last):\n  File \"x.py\", line 1\nKeyError: 'k'\n"
    ]
    assert groups[("a.log", "")]["errors"] == 1


def test_summary_reads_and_shuffles_the_lines_once(spark, scratch):
    """All statistics share one scan, one shuffle of the lines and one of the records."""
    lines_df(spark).write.parquet(os.path.join(scratch, "lines"))
    summary = logs.log_summary(logs.log_records(spark.read.parquet(os.path.join(scratch, "lines"))))
    summary.collect()
    plan = summary._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "ReusedExchange" not in line]
    assert plan.count("FileScan parquet") == 1
    assert len([line for line in shuffles if "REPARTITION_BY_COL" in line]) == 1
    assert len([line for line in shuffles if "record_no" in line]) == 1


def test_summary_of_odd_lines(spark):
    """Copies count once, lines without a log or a number not at all; a header may lack its level."""
    rows = [
        ("d.log", 1, "2021-05-01 00:00:00"), ("d.log", 1, "2021-05-01 00:00:00"), ("d.log", 2, None),
        ("d.log", None, "2021-05-01 00:00:01 [s] INFO: no number"), (None, 3, "2021-05-01 00:00:02 [s] INFO: no log"),
    ]
    records = logs.log_records(spark.createDataFrame(rows, "log_id string, line_no long, line string"))
    assert [tuple(r) for r in records.collect()] == [("d.log", 1, dt.datetime(2021, 5, 1), None, None, "", "")]
    assert {tuple(r) for r in logs.log_summary(records).collect()} == {("d.log", name, value) for name, value in {
        "status": "ready", "start_time": None, "finish_time": None, "last_time": "2021-05-01 00:00:00", "items": "0",
        "level.ERROR": "0", "level.WARNING": "0", "level.INFO": "0", "level.DEBUG": "0",
    }.items()}
    report, = logs.log_report(records).collect()
    assert (report["status"], report["start_time"], report["last_time"]) == ("ready", None, dt.datetime(2021, 5, 1))
    assert report["level_counts"] == dict.fromkeys(logs.MAIN_LEVELS, 0) and report["error_counts"] == {}


def test_report_counts_records_without_sorting_them(spark):
    plan = logs.log_report(logs.log_records(lines_df(spark)))._jdf.queryExecution().executedPlan().toString()
    by_kind = [line for line in plan.splitlines() if "Aggregate(key" in line and "level#" in line.split("]")[0]]
    assert by_kind and all(" HashAggregate(" in line for line in by_kind)


def _write_split(spark, folder, cut):
    """The made-up lines as two files, the second starting at line ``cut`` of every log."""
    df = lines_df(spark)
    df.where(df.line_no < cut).coalesce(1).write.parquet(os.path.join(folder, "part1"))
    df.where(df.line_no >= cut).coalesce(1).write.parquet(os.path.join(folder, "part2"))


@pytest.mark.parametrize("cut", [4, 9])
def test_record_stream_equals_batch_across_split_and_restart(spark, scratch, cut):
    src = os.path.join(scratch, "src")
    _write_split(spark, src, cut)
    out = os.path.join(scratch, "out")
    files = [os.path.join(src, "part1"), os.path.join(src, "part2")]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, part in enumerate(files):
        # One file arrives per run; each run restarts from the same checkpoint.
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(landing, f"{i}-{name}"))
        log_stream.run_record_stream(spark, landing, out, max_files=1)
    got = sorted(tuple(r) for r in log_stream.stream_records(spark, out).collect())
    assert got == model_records()
    stats = {r["log_id"]: r for r in log_stream.stream_stats(spark, _stats(spark, landing, scratch)).collect()}
    batch = {r["log_id"]: r for r in logs.log_report(logs.log_records(lines_df(spark))).collect()}
    assert stats == batch


def _stats(spark, landing, scratch):
    out = os.path.join(scratch, "stats")
    log_stream.run_stats_stream(spark, landing, out, max_files=1)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_lines_in_any_order_give_each_record_once(spark, scratch, seed):
    """Lines dealt at random over batches, some of them twice, with chunks of three lines."""
    r = random.Random(seed)
    lines = [tuple(row) for row in lines_df(spark).select("log_id", "line_no", "line").collect()]
    lines += r.sample(lines, 8)
    r.shuffle(lines)
    schema = "log_id string, line_no bigint, line string"
    pieces, records = spark.createDataFrame([], log_stream._PIECES), []
    for i in range(5):
        batch = spark.createDataFrame(lines[i::5], schema)
        done, pieces, joined = log_stream.fold_batch(batch, pieces, chunk_lines=3)
        records += done.select(log_stream.RECORD_COLUMNS).collect()
        pieces.write.parquet(os.path.join(scratch, str(i)))
        pieces = spark.read.parquet(os.path.join(scratch, str(i)))
        joined.unpersist()
        partial = records + log_stream.open_records(pieces, chunk_lines=3).select(log_stream.RECORD_COLUMNS).collect()
        assert len({row[:2] for row in partial}) == len(partial)
    assert sorted(map(tuple, partial)) == model_records()
    assert len(records) == len(partial) - 2  # only the last record of each log with a header is open


def test_streams_over_many_shuffled_files_equal_the_batch_jobs(spark, data_root, scratch):
    """More files than a batch takes, and every log spread over most of them; half arrive later."""
    data_dir = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, data_dir, "log_lines")
    folder = os.path.join(scratch, "log_lines.parquet")
    lines.repartition(100, F.xxhash64("log_id", "line_no")).write.parquet(os.path.join(scratch, "all"))
    names = sorted(name for name in os.listdir(os.path.join(scratch, "all")) if name.endswith(".parquet"))
    assert len(names) > streams.FILES_PER_BATCH
    os.makedirs(folder)
    for part in (names[::2], names[1::2]):
        for name in part:
            os.link(os.path.join(scratch, "all", name), os.path.join(folder, name))
        records = streams.log_record_stream(spark, scratch, os.path.join(scratch, "records"))
        stats = streams.log_stats_stream(spark, scratch, os.path.join(scratch, "stats"))
    want = logs.log_records(lines)
    assert spark_rows(records) == spark_rows(want)
    assert spark_rows(stats) == spark_rows(logs.log_report(want))


def test_what_is_kept_does_not_grow_with_the_batches(spark, scratch):
    landing, kept = os.path.join(scratch, "landing"), {}
    lines_df(spark).repartition(5, "line_no").write.parquet(landing)
    for files in (3, 1):
        out = os.path.join(scratch, f"out{files}")
        log_stream.run_stats_stream(spark, landing, out, max_files=files)
        batches = len([name for name in os.listdir(os.path.join(out, "checkpoint", "commits")) if name.isdigit()])
        slots = [len(folders) for _, folders, _ in os.walk(os.path.join(out, "open")) if "slot=0" in folders]
        kept[batches] = slots
    assert len(kept) == 2 and set(map(tuple, kept.values())) == {(2,)}


def test_a_repeated_attempt_of_a_batch_adds_nothing(spark, scratch):
    """The commit of the last batch is lost, as when a run stops just before it."""
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    lines_df(spark).repartition(4, "line_no").write.parquet(landing)
    for _ in range(2):
        log_stream.run_record_stream(spark, landing, out, max_files=1)
        commits = os.path.join(out, "checkpoint", "commits")
        last = max(int(name) for name in os.listdir(commits) if name.isdigit())
        for name in (str(last), f".{last}.crc"):
            if os.path.exists(os.path.join(commits, name)):
                os.remove(os.path.join(commits, name))
    assert sorted(map(tuple, log_stream.stream_records(spark, out).collect())) == model_records()


def test_streams_fold_without_python(spark):
    """No task is handed all lines of a log: a batch is folded by Spark's own operators."""
    none = spark.createDataFrame([], log_stream._PIECES)
    records, _, joined = log_stream.fold_batch(lines_df(spark), none, logs.CHUNK_LINES)
    plan = joined._jdf.queryExecution().toString() + records._jdf.queryExecution().toString()
    joined.unpersist()
    assert "Python" not in plan and "Pandas" not in plan
    assert "hashpartitioning(log_id" in plan and "chunk" in plan


def _windows_by_chunk(df):
    """Windows over whole chunks that a plan computes beside those whose result is cached."""
    def walk(node):
        spec = node.nodeName() == "Window" and "chunk" in node.partitionSpec().toString()
        children = node.children()
        return spec + sum(walk(children.apply(i)) for i in range(children.size()))

    return walk(df._jdf.queryExecution().optimizedPlan())


def test_a_batch_is_sorted_into_pieces_once(spark):
    """Complete records come straight from the cached pieces; only what is left is looked at by chunk, once."""
    none = spark.createDataFrame([], log_stream._PIECES)
    records, pieces, joined = log_stream.fold_batch(lines_df(spark), none, chunk_lines=3)
    assert _windows_by_chunk(records) == 0
    assert _windows_by_chunk(pieces) == 2  # whether a piece goes on, then where its run starts and ends
    joined.unpersist()


def test_records_of_a_batch_that_was_cut_short_are_not_repeated(spark, scratch):
    """Some of a batch's records were written before it stopped; the next attempt adds only the others."""
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    lines_df(spark).coalesce(1).write.parquet(landing)
    early = spark.createDataFrame([r for r in model_records() if r[1] == 2], log_stream._RECORDS)
    assert early.count() == 1
    early.write.parquet(os.path.join(out, "records", "batch_id=0"))
    log_stream.run_record_stream(spark, landing, out)
    assert sorted(map(tuple, log_stream.stream_records(spark, out).collect())) == model_records()
