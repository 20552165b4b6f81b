"""Crawl-log jobs: records and run statistics per log file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mediaflow.operators import logs
from mediaflow.plans import sql_text
from mediaflow.session import new_run_dir
from mediaflow.sources import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_records(read_table(spark, data_dir, "log_lines"))


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every log folded into records."""
    return _records(spark, data_dir)


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per level and log, the four main levels always listed."""
    return logs.level_counts(_records(spark, data_dir))


def log_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped items per log."""
    return logs.run_status(_records(spark, data_dir)).select("log_id", "items")


def log_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched responses per HTTP status and log."""
    return logs.response_counts(_records(spark, data_dir))


def log_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERROR records per error type and log, with their tracebacks."""
    return logs.error_groups(_records(spark, data_dir))


def log_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run status and start, finish and last record times per log."""
    return logs.run_status(_records(spark, data_dir)).drop("items")


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All log statistics as (log_id, name, value) rows."""
    return logs.log_summary(_records(spark, data_dir))


def crawl_log_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-log report table, written and read back."""
    out_dir = out_dir or new_run_dir(spark, "log-report")
    path = os.path.join(out_dir, "log_report")
    logs.log_report(_records(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- Reference SQL (DuckDB, tables as views under their names), stated for the tests ---------

_RECORDS = f"""
WITH l AS (SELECT DISTINCT log_id, line_no, line FROM log_lines),
p AS (SELECT *, string_split_regex({sql_text.ustrip('line')}, '{sql_text.WHITE_SPACE_CLASS}+') AS f FROM l),
h AS (
  SELECT *, coalesce(length(line) > 10 AND substr(line, 5, 1) = '-' AND substr(line, 8, 1) = '-' AND len(f) >= 2
         AND try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS is_header
  FROM p),
a AS (
  SELECT *, max(CASE WHEN is_header THEN line_no END)
            OVER (PARTITION BY log_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec
  FROM h),
records AS (
  SELECT log_id, rec AS line_no,
         any_value(try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S')) FILTER (WHERE is_header) AS time,
         any_value(f[3][2:-2]) FILTER (WHERE is_header) AS location,
         any_value(f[4][1:-2]) FILTER (WHERE is_header) AS level,
         any_value(array_to_string(f[5:], ' ')) FILTER (WHERE is_header) AS msg,
         coalesce(string_agg(chr(10) || line, '' ORDER BY line_no) FILTER (WHERE NOT is_header), '') AS content
  FROM a WHERE rec IS NOT NULL GROUP BY log_id, rec),
typed AS (
  SELECT *,
    coalesce(list_filter(string_split(content, chr(10)), lambda x: {sql_text.ustrip('x')} <> '')[-1], NULL) AS last_line,
    CASE WHEN starts_with(msg, 'Scrapy') AND contains(msg, 'started') THEN 'run'
         WHEN starts_with(msg, 'Spider closed') THEN 'finish' END AS marker
  FROM records),
errs AS (SELECT *, coalesce(split_part(last_line, ':', 1), '') AS error_type FROM typed WHERE level = 'ERROR')
"""

LOG_RECORDS_SQL = _RECORDS + "SELECT log_id, line_no, time, location, level, msg, content FROM records"

LOG_LEVEL_COUNTS_SQL = _RECORDS + """,
main AS (SELECT DISTINCT log_id, unnest(['ERROR', 'WARNING', 'INFO', 'DEBUG']) AS level FROM records),
counted AS (SELECT log_id, level, count(*) AS n FROM records GROUP BY ALL)
SELECT log_id, level, sum(n)::BIGINT AS records FROM (
  SELECT * FROM counted UNION ALL SELECT log_id, level, 0 FROM main) GROUP BY ALL
"""

LOG_ITEM_COUNTS_SQL = _RECORDS + """
SELECT log_id, count(*) FILTER (WHERE starts_with(msg, 'Scraped from')) AS items FROM records GROUP BY log_id
"""

LOG_RESPONSE_COUNTS_SQL = _RECORDS + r"""
SELECT log_id, regexp_extract(msg, '^Crawled \((\d{3})\)', 1) AS status, count(*) AS responses
FROM records WHERE regexp_matches(msg, '^Crawled \(\d{3}\)') GROUP BY ALL
"""

LOG_ERROR_GROUPS_SQL = _RECORDS + """
SELECT log_id, error_type, count(*) AS errors, list(content ORDER BY line_no) AS tracebacks FROM errs GROUP BY ALL
"""

LOG_RUN_STATUS_SQL = _RECORDS + """
SELECT log_id,
       coalesce(arg_max(marker, line_no) FILTER (WHERE marker IS NOT NULL), 'ready') AS status,
       arg_max(time, line_no) FILTER (WHERE marker = 'run') AS start_time,
       arg_max(time, line_no) FILTER (WHERE marker = 'finish') AS finish_time,
       arg_max(time, line_no) AS last_time
FROM typed GROUP BY log_id
"""

_RUN = _RECORDS + """,
run AS (
  SELECT log_id,
         coalesce(arg_max(marker, line_no) FILTER (WHERE marker IS NOT NULL), 'ready') AS status,
         arg_max(time, line_no) FILTER (WHERE marker = 'run') AS start_time,
         arg_max(time, line_no) FILTER (WHERE marker = 'finish') AS finish_time,
         arg_max(time, line_no) AS last_time,
         count(*) FILTER (WHERE starts_with(msg, 'Scraped from')) AS items
  FROM typed GROUP BY log_id),
metrics AS (
  SELECT log_id, 'level.' || level AS name, count(*) AS n FROM records GROUP BY ALL
  UNION ALL SELECT DISTINCT log_id, 'level.' || unnest(['ERROR', 'WARNING', 'INFO', 'DEBUG']), 0 FROM records
  UNION ALL SELECT log_id, 'response.' || regexp_extract(msg, '^Crawled \\((\\d{3})\\)', 1), count(*) FROM records
            WHERE regexp_matches(msg, '^Crawled \\(\\d{3}\\)') GROUP BY ALL
  UNION ALL SELECT log_id, 'error.' || error_type, count(*) FROM errs GROUP BY ALL),
counted AS (SELECT log_id, name, sum(n)::BIGINT AS n FROM metrics GROUP BY ALL)
"""

LOG_SUMMARY_SQL = _RUN + """
SELECT log_id, 'status' AS name, status AS value FROM run
UNION ALL SELECT log_id, 'start_time', strftime(start_time, '%Y-%m-%d %H:%M:%S') FROM run
UNION ALL SELECT log_id, 'finish_time', strftime(finish_time, '%Y-%m-%d %H:%M:%S') FROM run
UNION ALL SELECT log_id, 'last_time', strftime(last_time, '%Y-%m-%d %H:%M:%S') FROM run
UNION ALL SELECT log_id, 'items', items::VARCHAR FROM run
UNION ALL SELECT log_id, name, n::VARCHAR FROM counted
"""

CRAWL_LOG_REPORT_SQL = _RUN + """
SELECT r.log_id, r.status, r.start_time, r.finish_time, r.last_time, r.items,
  map_from_entries(coalesce(list((substr(c.name, 7), c.n)) FILTER (WHERE starts_with(c.name, 'level.')), [])) AS level_counts,
  map_from_entries(coalesce(list((substr(c.name, 10), c.n)) FILTER (WHERE starts_with(c.name, 'response.')), [])) AS response_counts,
  map_from_entries(coalesce(list((substr(c.name, 7), c.n)) FILTER (WHERE starts_with(c.name, 'error.')), [])) AS error_counts
FROM run r JOIN counted c USING (log_id)
GROUP BY ALL
"""
