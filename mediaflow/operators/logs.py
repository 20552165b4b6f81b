"""Crawl logs: fold lines into records, then report run status and counts per log.

A record starts at a header line (``yyyy-MM-dd HH:mm:ss [location] LEVEL: message``); every other
line continues the nearest earlier header. Finding that header is a fill-forward over line
numbers. A window over a whole log would put one log - possibly a third of all lines - into a
single task, so the fill-forward is done in fixed-size chunks of line numbers instead:

1. per (log, chunk), the last header line (a partial aggregate, one row per chunk);
2. per log, the last header of all earlier chunks, a running max over that small chunk table;
3. per (log, chunk), a running max over the chunk's own lines, falling back to step 2.

Every window partition is then at most one chunk of lines, whatever the size of a log. Records
are assembled by one aggregation keyed by (log, header line), and all counters of a report come
from one more aggregation over narrow (log, metric name) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaflow.functions import text

# Time format of a header's first two fields.
HEADER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Levels that every log's level counts list, with zero when absent.
MAIN_LEVELS = ["ERROR", "WARNING", "INFO", "DEBUG"]
# Lines per fill-forward chunk; bounds the size of every window partition.
CHUNK_LINES = 1 << 16

_FIELD_SPLIT = r"(?U)[\s\x{1c}-\x{1f}]+"


def header_words(line: Column) -> Column:
    """The white-space-separated fields of a ``line`` that has the shape of a header, else null.

    A header is longer than 10 characters and has '-' at offsets 4 and 7. This cheap test runs
    first; only lines that pass it are split.
    """
    shape = (
        (F.length(line) > 10)
        & (F.substring(line, 5, 1) == "-")
        & (F.substring(line, 8, 1) == "-")
    )
    return F.when(shape, F.split(text.ustrip(line), _FIELD_SPLIT))


def header_fields(fields: Column) -> Column:
    """A struct of the header that ``fields`` make (``is_header``, time, location, level, msg).

    The first two fields of a header form a valid time. Pass the fields as a column that is
    computed already: they are used many times here.
    """
    stamp = F.when(
        F.size(fields) >= 2,
        F.concat_ws(" ", F.try_element_at(fields, F.lit(1)), F.try_element_at(fields, F.lit(2))),
    )
    is_header = F.coalesce(F.try_to_timestamp(stamp, F.lit(HEADER_TIME_FORMAT)).isNotNull(), F.lit(False))
    loc = F.try_element_at(fields, F.lit(3))
    lvl = F.try_element_at(fields, F.lit(4))
    return F.struct(
        is_header.alias("is_header"),
        F.to_timestamp_ntz(F.when(is_header, stamp), F.lit(HEADER_TIME_FORMAT)).alias("time"),
        F.substring(loc, F.lit(2), F.greatest(F.length(loc) - 2, F.lit(0))).alias("location"),
        F.substring(lvl, F.lit(1), F.greatest(F.length(lvl) - 1, F.lit(0))).alias("level"),
        F.array_join(F.slice(fields, 5, F.greatest(F.size(fields) - 4, F.lit(1))), " ").alias("msg"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with their header flag and header fields (null fields on continuation lines);
    every input column is kept."""
    split = lines.select("*", header_words(F.col("line")).alias("_fields"))
    parsed = split.select(*lines.columns, header_fields(F.col("_fields")).alias("_h"))
    h = F.col("_h")
    return parsed.select(
        *lines.columns,
        h["is_header"].alias("is_header"),
        F.when(h["is_header"], h["time"]).alias("time"),
        F.when(h["is_header"], h["location"]).alias("location"),
        F.when(h["is_header"], h["level"]).alias("level"),
        F.when(h["is_header"], h["msg"]).alias("msg"),
    )


def chunk_lines_of(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Lines with their chunk number, shuffled once by (log, chunk).

    Lines without a log or a number belong to no record. They are left out here, before the
    shuffle: a plan that left them out later, for some of its parts, would shuffle once for each.
    """
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("bigint")
    numbered = lines.withColumn("_chunk", chunk).where("log_id is not null and _chunk is not null")
    return numbered.repartition("log_id", "_chunk")


def assign_records(parsed: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add ``record_no``: the line number of the header each line belongs to (its own for a
    header); null for lines before a log's first header.

    Lines are shuffled once, by (log, chunk) (already done when ``_chunk`` is present). Both
    the per-chunk summary and the per-chunk running max read that one shuffle, so the lines
    are moved once.
    """
    with_chunk = parsed if "_chunk" in parsed.columns else chunk_lines_of(parsed, chunk_lines)
    head_line = F.when(F.col("is_header"), F.col("line_no"))
    chunks = with_chunk.groupBy("log_id", "_chunk").agg(F.max(head_line).alias("_last_head"))
    earlier = Window.partitionBy("log_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("log_id", "_chunk", F.max("_last_head").over(earlier).alias("_carry"))
    inner = (
        Window.partitionBy("log_id", "_chunk").orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    own = with_chunk.withColumn("_own", F.max(head_line).over(inner))
    return (
        own.join(carry, ["log_id", "_chunk"])
        .withColumn("record_no", F.coalesce(F.col("_own"), F.col("_carry")))
        .drop("_chunk", "_carry", "_own")
    )


def log_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Records of many logs: (log_id, line_no, time, location, level, msg, content).

    ``content`` is each continuation line prefixed with a newline, in line order ('' when none).
    Orphan lines before a log's first header are rejected. Whole copies of a line count once.
    """
    # Shuffle the raw lines, then parse: the parse runs spread over all (log, chunk) tasks.
    chunked = chunk_lines_of(lines.select("log_id", "line_no", "line"), chunk_lines)
    assigned = assign_records(parse_lines(chunked), chunk_lines).where(F.col("record_no").isNotNull())
    # All of a record is gathered as one value, header last, so that jobs which use different
    # columns of the records share this shuffle too.
    header = F.when(F.col("is_header"), F.struct("time", "location", "level", "msg"))
    part = F.struct(header.alias("header"), "line_no", F.when(~F.col("is_header"), F.col("line")).alias("line"))
    grouped = assigned.groupBy("log_id", "record_no").agg(F.array_sort(F.collect_set(part)).alias("parts"))
    content = F.array_join(F.transform("parts", lambda p: F.concat(F.lit("\n"), p["line"])), "")
    return grouped.select(
        "log_id", F.col("record_no").alias("line_no"), F.element_at("parts", -1)["header"].alias("h"), content.alias("content"),
    ).select("log_id", "line_no", "h.time", "h.location", "h.level", "h.msg", "content")


def error_type(content: Column) -> Column:
    """The last non-blank content line up to its first ':' (whole if none); '' if no line."""
    lines = F.filter(F.split(content, "\n"), lambda l: text.ustrip(l) != "")
    last = F.try_element_at(lines, F.lit(-1))
    return F.coalesce(F.substring_index(last, ":", 1), F.lit(""))


_RESPONSE = r"^Crawled \((\d{3})\)"


def _marker(msg: Column) -> Column:
    return (
        F.when(msg.startswith("Scrapy") & msg.contains("started"), F.lit("run"))
        .when(msg.startswith("Spider closed"), F.lit("finish"))
    )


def run_status(records: DataFrame) -> DataFrame:
    """Per log: status (the last marker, 'ready' if none), start, finish and last record times,
    and the number of scraped items."""
    marker = _marker(F.col("msg"))
    at = F.col("line_no")
    return records.groupBy("log_id").agg(
        F.coalesce(F.max_by(marker, F.when(marker.isNotNull(), at)), F.lit("ready")).alias("status"),
        F.max_by("time", F.when(marker == "run", at)).alias("start_time"),
        F.max_by("time", F.when(marker == "finish", at)).alias("finish_time"),
        F.max_by("time", at).alias("last_time"),
        F.count_if(F.coalesce(F.col("msg").startswith("Scraped from"), F.lit(False))).alias("items"),
    )


def _kind() -> list[Column]:
    """What a record is counted by: its level, response status and error type."""
    msg = F.col("msg")
    return [
        F.col("level"),
        F.when(msg.rlike(_RESPONSE), F.regexp_extract(msg, _RESPONSE, 1)).alias("response"),
        F.when(F.col("level") == "ERROR", error_type(F.col("content"))).alias("error"),
    ]


def _kind_names() -> Column:
    """The names that a kind of record is counted under: 'level.X', 'response.NNN' and 'error.TYPE'."""
    names = F.array(*[F.concat(F.lit(f"{name}."), F.col(name)) for name in ("level", "response", "error")])
    return F.filter(names, lambda n: n.isNotNull())


def metric_counts(records: DataFrame) -> DataFrame:
    """(log_id, name, count) for 'level.X', 'response.NNN' and 'error.TYPE', zero-filled for
    the main levels of every log with a record."""
    kinds = records.groupBy("log_id", *_kind()).agg(F.count(F.lit(1)).alias("n"))
    # The zeros are added to the few kinds of records, which takes no second pass over the records.
    counted = F.transform(_kind_names(), lambda n: F.struct(n.alias("name"), F.col("n").alias("n")))
    zeros = F.array(*[F.struct(F.lit(f"level.{lv}").alias("name"), F.lit(0).cast("bigint").alias("n")) for lv in MAIN_LEVELS])
    return (
        kinds.select("log_id", F.inline(F.concat(counted, zeros)))
        .groupBy("log_id", "name").agg(F.sum("n").alias("count"))
    )


def _prefixed(metrics: DataFrame, prefix: str, key: str, value: str) -> DataFrame:
    return metrics.where(F.col("name").startswith(prefix)).select(
        "log_id", F.substring("name", len(prefix) + 1, 1 << 30).alias(key), F.col("count").alias(value)
    )


def level_counts(records: DataFrame) -> DataFrame:
    """(log_id, level, records), the main levels always listed."""
    return _prefixed(metric_counts(records), "level.", "level", "records")


def response_counts(records: DataFrame) -> DataFrame:
    """(log_id, status, responses) for messages starting 'Crawled (NNN)'."""
    return _prefixed(metric_counts(records), "response.", "status", "responses")


def error_groups(records: DataFrame) -> DataFrame:
    """ERROR records grouped by error type: count and tracebacks in line order."""
    errors = records.where(F.col("level") == "ERROR").select(
        "log_id", "line_no", "content", error_type(F.col("content")).alias("error_type")
    )
    return errors.groupBy("log_id", "error_type").agg(
        F.count(F.lit(1)).alias("errors"),
        F.array_sort(F.collect_list(F.struct("line_no", "content"))).alias("_tb"),
    ).select("log_id", "error_type", "errors", F.col("_tb.content").alias("tracebacks"))


def _as_map(entries: Column, prefix: str) -> Column:
    chosen = F.filter(entries, lambda e: e["name"].startswith(prefix))
    return F.map_from_entries(
        F.transform(chosen, lambda e: F.struct(F.substring(e["name"], len(prefix) + 1, 1 << 30), e["count"]))
    ).cast("map<string,bigint>")


def report_parts(records: DataFrame) -> DataFrame:
    """``(log_id, name, count, items, status, start, finish, last)``: what a report is made of.

    One row per log and counted name; the name ``_run`` counts all records. Times and the status come
    with the line that they are from, so the parts of any records can be put together in any order.
    """
    marker, latest = _marker(F.col("msg")), {}
    for name, condition in (("start", marker == "run"), ("finish", marker == "finish"), ("last", F.lit(True))):
        line = F.when(condition, F.col("line_no"))
        latest |= {f"{name}_line": F.max(line), f"{name}_time": F.max_by("time", line)}
    # Numbers and times only, so the records are counted in a hash table and not sorted.
    kinds = records.groupBy("log_id", *_kind()).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("msg").startswith("Scraped from")).alias("items"),
        *[value.alias(name) for name, value in latest.items()],
    )

    def at(name: str, value: Column) -> Column:
        line = F.col(f"{name}_line")
        return F.when(line.isNotNull(), F.struct(line.alias("line_no"), value.alias("value")))

    parts = kinds.select(
        "log_id", "count", "items",
        F.greatest(at("start", F.lit("run")), at("finish", F.lit("finish"))).alias("status"),
        *[at(name, F.col(f"{name}_time")).alias(name) for name in ("start", "finish", "last")],
        F.explode(F.concat(F.array(F.lit("_run")), _kind_names())).alias("name"),
    )
    return _summed(parts)


def _summed(parts: DataFrame) -> DataFrame:
    sums, latest = ("count", "items"), ("status", "start", "finish", "last")
    return parts.groupBy("log_id", "name").agg(
        *[F.sum(name).alias(name) for name in sums], *[F.max(name).alias(name) for name in latest]
    )


def add_parts(parts: DataFrame, more: DataFrame) -> DataFrame:
    """The parts of two sets of records together."""
    return _summed(parts.unionByName(more))


def report_of_parts(parts: DataFrame) -> DataFrame:
    """One row per log: status and times, items, and the level, response and error count maps."""
    run = F.struct("status", "start", "finish", "last", "items")
    per_log = parts.groupBy("log_id").agg(
        F.max(F.when(F.col("name") == "_run", run)).alias("run"),
        F.collect_list(F.struct("name", "count")).alias("_m"),
    )
    zeros = F.create_map(*[x for lv in MAIN_LEVELS for x in (F.lit(lv), F.lit(0).cast("bigint"))])
    levels = _as_map(F.col("_m"), "level.")
    missing = F.map_filter(zeros, lambda k, v: ~F.array_contains(F.map_keys(levels), k))
    return per_log.select(
        "log_id",
        F.coalesce(F.col("run.status.value"), F.lit("ready")).alias("status"),
        F.col("run.start.value").alias("start_time"), F.col("run.finish.value").alias("finish_time"),
        F.col("run.last.value").alias("last_time"), "run.items",
        F.map_concat(levels, missing).alias("level_counts"),
        _as_map(F.col("_m"), "response.").alias("response_counts"),
        _as_map(F.col("_m"), "error.").alias("error_counts"),
    )


def log_report(records: DataFrame) -> DataFrame:
    """One row per log: status and times, items, and the level, response and error count maps.

    The records are counted by kind, then per (log, counted name), then one row is made per log; the
    main levels are zero-filled by map expressions, so the records are read once and not joined.
    """
    return report_of_parts(report_parts(records))


def log_summary(records: DataFrame) -> DataFrame:
    """All statistics as (log_id, name, value) text rows."""
    fmt = HEADER_TIME_FORMAT
    run = run_status(records).select(
        "log_id",
        F.explode(F.array(
            F.struct(F.lit("status").alias("name"), F.col("status").alias("value")),
            F.struct(F.lit("start_time").alias("name"), F.date_format("start_time", fmt).alias("value")),
            F.struct(F.lit("finish_time").alias("name"), F.date_format("finish_time", fmt).alias("value")),
            F.struct(F.lit("last_time").alias("name"), F.date_format("last_time", fmt).alias("value")),
            F.struct(F.lit("items").alias("name"), F.col("items").cast("string").alias("value")),
        )).alias("kv"),
    ).select("log_id", "kv.name", "kv.value")
    counts = metric_counts(records).select("log_id", "name", F.col("count").cast("string").alias("value"))
    return run.unionByName(counts)
