"""News jobs: listings to hits, hits to counts and filters, pages to deduplicated articles."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.functions import dates, text
from mediaflow.functions.html import Field, html_extract
from mediaflow.functions.urls import host_of
from mediaflow.operators import frontier, news, sinks
from mediaflow.operators.common import lowest_per_key
from mediaflow.session import new_run_dir
from mediaflow.sources import read_table, scan_responses

# Keywords counted on the shared web pages (common words of three of their languages).
PAGE_KEYWORDS = ["the", "und", "pour"]

# Start of the period for newest-first listings.
LISTING_BEGIN = dt.date(2020, 6, 1)


def news_hits_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of the seven outlets whose search listings are JSON, with the reported total."""
    hits = news.news_hits_json(scan_responses(spark, data_dir, news.JSON_LISTING_SOURCES, "listing"))
    return hits.select(
        "seq", "source", "keyword", "pos", "url", "title", "date", "hit_type", "api_status", "total"
    )


def news_hits_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of the two outlets whose result pages are HTML, in document order."""
    hits = news.news_hits_html(scan_responses(spark, data_dir, news.HTML_LISTING_SOURCES, "listing"))
    return hits.select("seq", "source", "keyword", "pos", "url", "date", "total")


def _all_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = scan_responses(spark, data_dir, news.NEWS_SOURCES, "listing")
    return news.news_hits(listings)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits that pass their outlet's URL require/reject rules."""
    return news.filter_urls(_all_hits(spark, data_dir)).select("seq", "pos", "source", "url")


def filter_valid_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON hits the search API marked usable."""
    hits = news.news_hits_json(scan_responses(spark, data_dir, news.JSON_LISTING_SOURCES, "listing"))
    return news.filter_valid_hits(hits).select("seq", "pos", "source", "keyword", "url", "date")


def take_until_older(spark: SparkSession, data_dir: str) -> DataFrame:
    """us_coast hits kept until the first hit dated before the period start."""
    hits = news.news_hits_html(scan_responses(spark, data_dir, "us_coast", "listing"))
    kept = news.take_until_older(hits, LISTING_BEGIN)
    return kept.select("seq", "pos", "keyword", "url", "date")


def keyword_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported result total per outlet and keyword."""
    hits = _all_hits(spark, data_dir).select("seq", "source", "keyword", "total")
    return news.keyword_hit_counts(hits)


def attach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """us_record and jp_morning articles with the keyword, headline and date of their hit."""
    sources = ["us_record", "jp_morning"]
    articles = scan_responses(spark, data_dir, sources, "article")
    hits = news.news_hits_json(scan_responses(spark, data_dir, sources, "listing"))
    return news.attach_context(articles, hits)


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted articles of the ten outlets, before deduplication."""
    return news.news_articles(scan_responses(spark, data_dir, news.NEWS_SOURCES, "article"))


# --- Shared web pages ------------------------------------------------------------------------

PAGE_RULES = {"title": Field("h1"), "body": Field("article")}


def page_articles(pages: DataFrame) -> DataFrame:
    """Title (first h1) and body (first article element) of each page; pages lacking one drop."""
    parsed = pages.select("page_id", "url", html_extract("html", PAGE_RULES).alias("x"))
    return parsed.where(F.col("x.title").isNotNull() & F.col("x.body").isNotNull()).select(
        "page_id", "url", F.col("x.title").alias("title"), F.col("x.body").alias("body")
    )


def dedup_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned article per content hash on the shared web pages, lowest page_id winning."""
    articles = page_articles(read_table(spark, data_dir, "pages"))
    out = news.dedup_articles(articles, order_by="page_id")
    return out.select("hash", "page_id", "url", "title", "body")


def keyword_article_counts(
    spark: SparkSession, data_dir: str, keywords: list[str] | None = None
) -> DataFrame:
    """How many distinct articles mention each keyword, per site, on the shared web pages.

    Keyword matches and the host are computed before the dedup shuffle, so only
    (hash, page_id, host, matched) cross the network, never the article text.
    """
    keywords = PAGE_KEYWORDS if keywords is None else keywords
    articles = page_articles(read_table(spark, data_dir, "pages"))
    title = text.clean_text("title")
    body = text.clean_text("body")
    kws = F.array(*[F.lit(k) for k in keywords])
    narrow = articles.select(
        "page_id",
        text.content_hash(title, body).alias("hash"),
        host_of("url").alias("host"),
        F.filter(kws, lambda k: F.contains(title, k) | F.contains(body, k)).alias("matched"),
    )
    winners = lowest_per_key(narrow, ["hash"], ["page_id"], ["host", "matched"])
    return (
        winners.select("host", F.explode("matched").alias("keyword"))
        .groupBy("host", "keyword")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


# --- Single-rule jobs over article pages -----------------------------------------------------

HERALD_DATE_RULES = {"raw": Field(("label[for=dateToggle]", "div.dcr-18svo86"))}
MUNDO_BODY_RULES = {"body": news.ARTICLE_RULES["sa_mundo"]["body"]}
RECORD_REQUIRED_RULES = {
    "headline": Field("h1[data-testid=headline]"),
    "body": Field("section[name=articleBody]"),
}


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """uk_herald display dates cut and parsed to calendar dates."""
    pages = scan_responses(spark, data_dir, "uk_herald", "article")
    raw = pages.select("seq", html_extract("body", HERALD_DATE_RULES)["raw"].alias("raw"))
    return raw.select("seq", "raw", dates.herald_date("raw").alias("date")).dropDuplicates(["seq"])


def join_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """sa_mundo bodies: every paragraph block followed by a newline, joined."""
    pages = scan_responses(spark, data_dir, "sa_mundo", "article")
    # A page without any paragraph block, or without a body at all, joins to ''.
    body = F.coalesce(html_extract("body", MUNDO_BODY_RULES)["body"], F.lit(""))
    return pages.select("seq", body.alias("body")).dropDuplicates(["seq"])


def split_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """us_record article pages split into accepted ones and rejects lacking a required element.

    One pass parses each page once and writes both branches, partitioned by ``accepted`` into
    ``accepted=true`` and ``accepted=false`` folders; the returned rows are both read back.
    """
    out_dir = out_dir or new_run_dir(spark, "split-rejects")
    pages = scan_responses(spark, data_dir, "us_record", "article").select("seq", "url", "body")
    found = pages.select("seq", "url", html_extract("body", RECORD_REQUIRED_RULES).alias("x"))
    tagged = news.tag_rejects(
        found.select("seq", "url", "x.headline", "x.body"),
        [("headline", "missing headline"), ("body", "missing body")],
    ).select("seq", "url", "accepted", "reason").dropDuplicates(["seq"])
    path = os.path.join(out_dir, "us_record_pages")
    tagged.write.mode("errorifexists").partitionBy("accepted").parquet(path)
    # A folder name has no type, so the column read from it is declared.
    return spark.read.schema("seq long, url string, accepted boolean, reason string").parquet(path).select(
        "seq", "url", "accepted", "reason"
    )


# Period that a news job covers when it names no dates, both ends included.
DEFAULT_PERIOD = (dt.date(2018, 1, 1), dt.date(2021, 6, 30))
NEWS_ARTICLE_COLUMNS = ["hash", "outlet_id", "keyword", "date", "title", "body", "url"]


def news_article_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listings and article pages of the ten outlets to the deduplicated news article table.

    Only pages a usable hit asked for are read (status, type and URL rules of the listing); an
    article must be dated within the range of a job that searched its outlet and keyword (both
    ends included); title and body are cleaned and hashed, and the first capture of each hash
    is appended when the hash is not stored yet. Returns the table as stored.
    """
    out_dir = out_dir or new_run_dir(spark, "news")
    listings = scan_responses(spark, data_dir, news.NEWS_SOURCES, "listing")
    hits = news.filter_urls(
        news.filter_valid_hits(news.news_hits_json(listings)).unionByName(news.news_hits_html(listings))
    )
    wanted = hits.select(F.col("url").alias("request_url")).distinct()
    # The wanted URLs are few next to the pages, so adaptive execution broadcasts them and the
    # pages keep their scan tasks for the parse.
    scan = scan_responses(spark, data_dir, news.NEWS_SOURCES, "article")
    pages = scan.join(wanted, "request_url", "left_semi")
    articles = news.news_articles(pages)
    jobs = read_table(spark, data_dir, "jobs")
    seeds = frontier.expand_seeds(jobs).where(F.col("seed_type") == "keyword").select(
        "job_id", F.col("source").alias("_source"), F.col("seed").alias("_keyword")
    )
    periods = frontier.job_ranges(jobs).select(
        "job_id",
        F.when(F.col("begin_date").isNull(), F.lit(DEFAULT_PERIOD[0])).otherwise(F.col("begin")).alias("_begin"),
        F.when(F.col("end_date").isNull(), F.lit(DEFAULT_PERIOD[1])).otherwise(F.col("end")).alias("_end"),
    )
    searched = (
        (F.col("source") == F.col("_source"))
        & (F.col("keyword") == F.col("_keyword"))
        & F.col("date").between(F.col("_begin"), F.col("_end"))
    )
    in_range = articles.join(seeds.join(periods, "job_id"), searched, "left_semi")
    unique = news.dedup_articles(in_range)
    path = os.path.join(out_dir, "news_article")
    sinks.append_new(unique, path, "hash", "seq", NEWS_ARTICLE_COLUMNS)
    return sinks.read_stored(spark, path)


# --- Reference SQL (DuckDB, tables as views under their names), stated for the tests ---------

_JSON_LISTINGS = """
WITH l AS (
  SELECT DISTINCT seq, source, meta['keyword'] AS keyword, body FROM responses
  WHERE kind = 'listing' AND status BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body)
    AND source IN ('cn_global', 'sa_mundo', 'es_diario', 'us_record', 'uk_herald', 'sg_strait', 'jp_morning', 'jp_sun')),
h AS (
  SELECT seq, source, keyword, unnest(CASE
           WHEN source IN ('cn_global', 'sa_mundo', 'es_diario') THEN json_extract(body, '$.items[*]')
           WHEN source = 'us_record' THEN json_extract(body, '$.response.docs[*]')
           WHEN source = 'uk_herald' THEN json_extract(body, '$.response.results[*]')
           WHEN source = 'sg_strait' THEN json_extract(body, '$.items[*]')
           WHEN source = 'jp_morning' THEN json_extract(body, '$.goo.docs[*]')
           WHEN source = 'jp_sun' THEN json_extract(body, '$.content_elements[*]') END) AS x,
         generate_subscripts(CASE
           WHEN source IN ('cn_global', 'sa_mundo', 'es_diario') THEN json_extract(body, '$.items[*]')
           WHEN source = 'us_record' THEN json_extract(body, '$.response.docs[*]')
           WHEN source = 'uk_herald' THEN json_extract(body, '$.response.results[*]')
           WHEN source = 'sg_strait' THEN json_extract(body, '$.items[*]')
           WHEN source = 'jp_morning' THEN json_extract(body, '$.goo.docs[*]')
           WHEN source = 'jp_sun' THEN json_extract(body, '$.content_elements[*]') END, 1) - 1 AS pos,
         CASE
           WHEN source IN ('cn_global', 'sa_mundo', 'es_diario') THEN json_extract_string(body, '$.queries.request[0].totalResults')
           WHEN source = 'us_record' THEN json_extract_string(body, '$.response.meta.hits')
           WHEN source = 'uk_herald' THEN json_extract_string(body, '$.response.total')
           WHEN source = 'sg_strait' THEN json_extract_string(body, '$.metadata.total')
           WHEN source = 'jp_morning' THEN json_extract_string(body, '$.goo.hit_num.num')
           WHEN source = 'jp_sun' THEN json_extract_string(body, '$.total_count') END AS total_text,
         CASE WHEN source = 'us_record' THEN json_extract_string(body, '$.status') END AS api_status
  FROM l),
hits AS (
  SELECT seq, source, keyword, pos::INT AS pos,
    CASE WHEN source IN ('cn_global', 'sa_mundo', 'es_diario', 'sg_strait') THEN x ->> 'link'
         WHEN source = 'us_record' THEN x ->> 'web_url'
         WHEN source = 'uk_herald' THEN x ->> 'webUrl'
         WHEN source = 'jp_morning' THEN x ->> 'URL'
         WHEN source = 'jp_sun' THEN 'https://www.jpsun.example' || (x ->> 'website_url') END AS url,
    CASE WHEN source = 'us_record' THEN x -> 'headline' ->> 'main' END AS title,
    CASE WHEN source = 'us_record' THEN TRY_CAST(substr(x ->> 'pub_date', 1, 10) AS DATE)
         WHEN source = 'sg_strait' THEN try_strptime(x ->> 'pubdate', '%b %-d, %Y')::DATE
         WHEN source = 'jp_morning' THEN try_strptime(substr(x ->> 'ReleaseDate', 1, 8), '%Y%m%d')::DATE
         WHEN source = 'jp_sun' THEN TRY_CAST(substr(x ->> 'display_date', 1, 10) AS DATE) END AS date,
    CASE WHEN source = 'uk_herald' THEN x ->> 'type' END AS hit_type,
    api_status, TRY_CAST(total_text AS BIGINT) AS total
  FROM h)
"""

NEWS_HITS_JSON_SQL = _JSON_LISTINGS + """
SELECT seq, source, keyword, pos, url, title, date, hit_type, api_status, total FROM hits
"""

FILTER_VALID_HITS_SQL = _JSON_LISTINGS + """
SELECT seq, pos, source, keyword, url, date FROM hits
WHERE url IS NOT NULL AND CASE
  WHEN source = 'us_record' THEN api_status IS NOT DISTINCT FROM 'OK' AND date IS NOT NULL
  WHEN source = 'uk_herald' THEN hit_type IS NOT DISTINCT FROM 'article'
  WHEN source IN ('sg_strait', 'jp_morning', 'jp_sun') THEN date IS NOT NULL
  ELSE true END
"""

ATTACH_CONTEXT_SQL = _JSON_LISTINGS + """,
best AS (
  SELECT url, keyword, arg_min(title, (seq, pos)) AS listing_title, arg_min(date, (seq, pos)) AS listing_date
  FROM hits WHERE source IN ('us_record', 'jp_morning') AND url IS NOT NULL GROUP BY url, keyword),
arts AS (
  SELECT DISTINCT seq, source, request_url, url FROM responses
  WHERE kind = 'article' AND status BETWEEN 200 AND 299 AND source IN ('us_record', 'jp_morning'))
SELECT a.seq, a.source, a.url, b.keyword, b.listing_title, b.listing_date
FROM arts a JOIN best b ON b.url = a.request_url
"""
