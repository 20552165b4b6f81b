"""Jobs over the captured responses as a whole: the scan every extraction starts from,
first-arrival choice per request and crawl-health counts; plus text cleaning of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.functions import text
from mediaflow.operators.common import distinct_by, lowest_per_key
from mediaflow.plans import sql_text
from mediaflow.sources import read_table, scan_responses as scan


def scan_responses(spark: SparkSession, data_dir: str, source: str = "uk_herald", kind: str = "article") -> DataFrame:
    """The successful responses of one source and kind, each capture once."""
    rows = scan(spark, data_dir, source, kind).select("seq", "request_url", "url", "status", "fetched_at", "body")
    return distinct_by(rows, "seq")


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One captured response per requested URL: the earliest arrival by seq."""
    rows = read_table(spark, data_dir, "responses").select("request_url", "seq", "status", "fetched_at")
    return lowest_per_key(rows, ["request_url"], ["seq"], ["status", "fetched_at"])


def response_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl health: responses per source, kind and status, empty bodies, first and last fetch.

    The body is reduced to an "is empty" flag before anything is shuffled, and replayed copies
    (same seq) are removed on those narrow rows.
    """
    rows = read_table(spark, data_dir, "responses").select(
        "seq", "source", "kind", "status", "fetched_at",
        (F.col("body").isNull() | (F.col("body") == "")).alias("empty"),
    )
    return distinct_by(rows, "seq").groupBy("source", "kind", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("empty").alias("empty_bodies"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document text cleaned the way news articles are: quotes and newlines to spaces, ends
    stripped of Unicode white space."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", text.clean_text("text").alias("clean"))


# --- Reference SQL (DuckDB, tables as views under their names), stated for the tests ---------

SCAN_RESPONSES_SQL = """
SELECT DISTINCT seq, request_url, url, status, fetched_at, body FROM responses
WHERE source = 'uk_herald' AND kind = 'article' AND status BETWEEN 200 AND 299
"""

DEDUP_FIRST_SQL = """
SELECT request_url, min(seq) AS seq, arg_min(status, seq) AS status, arg_min(fetched_at, seq) AS fetched_at
FROM responses GROUP BY request_url
"""

RESPONSE_STATUS_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT seq, source, kind, status, fetched_at, (body IS NULL OR body = '') AS empty FROM responses)
SELECT source, kind, status, count(*) AS responses, count(*) FILTER (WHERE empty) AS empty_bodies,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM d GROUP BY ALL
"""

CLEAN_TEXT_SQL = f"""
SELECT doc_id, {sql_text.ustrip("replace(replace(text, chr(10), ' '), '\"', ' ')")} AS clean FROM documents
"""
