"""Microblog jobs over the client dump of timeline, mention and keyword searches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.functions import dates, text
from mediaflow.operators import microblog as mb
from mediaflow.operators.common import distinct_by, lowest_per_key, only_new
from mediaflow.operators.sinks import append_new, read_stored
from mediaflow.plans import sql_text
from mediaflow.session import new_run_dir
from mediaflow.sources import read_table

# Period collected by the timeline and mention jobs: [begin, end) in UTC.
PERIOD = (dt.datetime(2020, 8, 1), dt.datetime(2020, 9, 1))

TWEET_COLUMNS = ["tweet_id", "user_id", "body", "lang", "geo", "date", "hashtags"]
MENTION_COLUMNS = ["rt_id", "user_id", "body_id", "body", "lang", "geo", "date", "hashtags"]
USER_COLUMNS = ["user_id", "username", "name"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_tweets")


def tweet_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three feeds as one typed tweet table, one row per captured row."""
    return distinct_by(mb.tweet_feeds(_raw(spark, data_dir)), "seq")


def drop_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-search rows that are not retweets."""
    rows = _raw(spark, data_dir).where(F.col("feed") == "keyword")
    return distinct_by(mb.drop_retweets(rows).select("seq", "id", "user_id"), "seq")


def strip_astral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet text with characters outside the Basic Multilingual Plane removed."""
    raw = _raw(spark, data_dir)
    return distinct_by(raw.select("seq", text.strip_astral("tweet").alias("body")), "seq")


def tag_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of the author (timeline) or of the searched handle (mentions), else ''."""
    rows = _raw(spark, data_dir).where(F.col("feed").isin("timeline", "mentions"))
    handle = F.when(F.col("feed") == "timeline", F.col("username")).otherwise(F.col("search"))
    tagged = mb.tag_region(rows.select("seq", "feed", "username", "search"), read_table(spark, data_dir, "hubs"), handle)
    return distinct_by(tagged.select("seq", "feed", "geo"), "seq")


def mentions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub accounts each tweet mentions by @handle (first capture of each tweet)."""
    first = mb.first_per_tweet(_raw(spark, data_dir).select("seq", "id", "tweet"))
    out = mb.mentions_of(first, read_table(spark, data_dir, "hubs"))
    return out.select(F.col("id").alias("tweet_id"), "handle", "region")


def within_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located rows inside a named search circle, with the distance to its centre."""
    located = _raw(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    rows = distinct_by(located.select("seq", "lat", "lon"), "seq")
    return mb.within_regions(rows, read_table(spark, data_dir, "circles")).select("seq", "region", "distance_km")


def distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table from timeline and keyword tweets."""
    return mb.distinct_authors(_raw(spark, data_dir))


def _ingest(df: DataFrame, out_dir: str, table: str, key: str, columns: list[str]) -> DataFrame:
    path = os.path.join(out_dir, table)
    append_new(df, path, key, "seq", columns)
    return read_stored(df.sparkSession, path)


def _users(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("user_id").cast("string").alias("user_id"), "username", "name", "seq")


def tweet_timeline_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hub timelines in the period to the tweet table (region of the author) and the user table.

    Returns the tweet table as stored after the write.
    """
    out_dir = out_dir or new_run_dir(spark, "timeline")
    raw = _raw(spark, data_dir).where(F.col("feed") == "timeline")
    first = mb.in_period(mb.first_per_tweet(raw), *PERIOD)
    tagged = mb.tag_region(first, read_table(spark, data_dir, "hubs"), F.col("username"))
    stored = mb.stored_tweet_columns(tagged)
    tweets = _ingest(stored, out_dir, "tweet", "tweet_id", TWEET_COLUMNS)
    _ingest(_users(first), out_dir, "tweet_user", "user_id", USER_COLUMNS)
    return tweets


def tweet_mention_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Searches for hub mentions in the period to the mention table (region of the searched
    handle). Mentions never feed the user table."""
    out_dir = out_dir or new_run_dir(spark, "mentions")
    raw = _raw(spark, data_dir).where(F.col("feed") == "mentions")
    first = mb.in_period(mb.first_per_tweet(raw), *PERIOD)
    tagged = mb.tag_region(first, read_table(spark, data_dir, "hubs"), F.col("search"))
    stored = mb.stored_tweet_columns(tagged, body_id=True)
    return _ingest(stored, out_dir, "tweet_mention", "rt_id", MENTION_COLUMNS)


def tweet_keyword_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Located, non-retweet keyword tweets to the tweet table (region of the containing circle),
    the tweet-keyword links of newly written tweets, and the user table."""
    out_dir = out_dir or new_run_dir(spark, "keyword")
    located = mb.located_keyword_tweets(_raw(spark, data_dir), read_table(spark, data_dir, "circles"))
    # Three tables are built from the located rows; a reliable checkpoint in the shared folder
    # computes them once and lets a lost executor's work be read back instead of recomputed.
    located = located.checkpoint(eager=True)
    first = mb.first_per_tweet(located)
    stored = mb.stored_tweet_columns(first)
    tweet_path = os.path.join(out_dir, "tweet")
    # Links go first: if the job stops between the two writes, the rerun still finds the tweets
    # missing, and adds both what is left of the links and the tweets.
    links = located.select(
        F.col("id").cast("string").alias("tweet_id"), F.col("search").alias("keyword"),
        dates.parse_utc_timestamp("datestamp").alias("date"),
        "seq",
    )
    before = read_stored(spark, tweet_path)
    if before is not None:
        links = only_new(links, before, "tweet_id")
    append_new(links, os.path.join(out_dir, "tweet_keyword"), ["tweet_id", "keyword"], "seq", ["tweet_id", "keyword", "date"])
    tweets = _ingest(stored, out_dir, "tweet", "tweet_id", TWEET_COLUMNS)
    _ingest(_users(first), out_dir, "tweet_user", "user_id", USER_COLUMNS)
    return tweets


def region_keyword_tweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located non-retweet keyword tweets per region, keyword and UTC day: tweets and users."""
    located = mb.located_keyword_tweets(_raw(spark, data_dir), read_table(spark, data_dir, "circles"))
    first = mb.first_per_tweet(located)
    day = dates.utc_date(dates.parse_utc_timestamp("datestamp"))
    return (
        first.select(F.col("geo").alias("region"), F.col("search").alias("keyword"), day.alias("day"), "id", "user_id")
        .where(F.col("day").isNotNull())
        .groupBy("region", "keyword", "day")
        .agg(F.count(F.lit(1)).alias("tweets"), F.countDistinct("user_id").alias("users"))
    )


# --- Reference SQL (DuckDB, tables as views under their names), stated for the tests ---------

_TS = sql_text.utc_ts("datestamp")
_HUBS = "(SELECT DISTINCT lower(handle) AS k, handle, region FROM hubs)"
_DISTANCE = (
    "2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(c.lat - t.lat) / 2), 2)"
    " + cos(radians(t.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - t.lon) / 2), 2))))"
)
_LOCATED = f"""
SELECT t.*, c.region AS geo FROM raw_tweets t JOIN circles c ON {_DISTANCE} <= c.radius_km
WHERE t.feed = 'keyword' AND NOT coalesce(t.is_retweet, false) AND t.lat IS NOT NULL AND t.lon IS NOT NULL
"""

DROP_RETWEETS_SQL = (
    "SELECT DISTINCT seq, id, user_id FROM raw_tweets WHERE feed = 'keyword' AND NOT coalesce(is_retweet, false)"
)

STRIP_ASTRAL_SQL = f"SELECT DISTINCT seq, {sql_text.strip_astral('tweet')} AS body FROM raw_tweets"

TWEET_FEEDS_SQL = f"""
SELECT DISTINCT seq, feed, search, id::VARCHAR AS tweet_id, user_id::VARCHAR AS user_id,
       conversation_id AS body_id, tweet AS body, {_TS} AS date, lang, hashtags
FROM raw_tweets
"""

TAG_REGION_SQL = f"""
SELECT DISTINCT t.seq, t.feed, coalesce(h.region, '') AS geo
FROM raw_tweets t LEFT JOIN {_HUBS} h
  ON h.k = lower(CASE WHEN t.feed = 'timeline' THEN t.username ELSE t.search END)
WHERE t.feed IN ('timeline', 'mentions')
"""

DISTINCT_AUTHORS_SQL = """
SELECT user_id::VARCHAR AS user_id, arg_min(username, seq) AS username, arg_min(name, seq) AS name
FROM raw_tweets WHERE feed IN ('timeline', 'keyword') GROUP BY user_id
"""

MENTIONS_OF_SQL = f"""
WITH first AS (SELECT * FROM raw_tweets QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
m AS (SELECT id, lower(unnest(regexp_extract_all(tweet, '@([A-Za-z0-9_]+)', 1))) AS k FROM first)
SELECT DISTINCT m.id AS tweet_id, h.handle, h.region FROM m JOIN {_HUBS} h USING (k)
"""

WITHIN_REGIONS_SQL = f"""
WITH t AS (SELECT DISTINCT seq, lat, lon FROM raw_tweets WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT t.seq, c.region, {_DISTANCE} AS distance_km FROM t JOIN circles c ON {_DISTANCE} <= c.radius_km
"""

REGION_KEYWORD_TWEET_COUNTS_SQL = f"""
WITH f AS (SELECT * FROM ({_LOCATED}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT geo AS region, search AS keyword, CAST({_TS} AS DATE) AS day,
       count(DISTINCT id) AS tweets, count(DISTINCT user_id) AS users
FROM f WHERE {_TS} IS NOT NULL GROUP BY ALL
"""


def _ingest_sql(feed: str, handle: str, mention: bool) -> str:
    ids = "id::VARCHAR AS rt_id, user_id::VARCHAR AS user_id, conversation_id AS body_id" if mention else (
        "id::VARCHAR AS tweet_id, user_id::VARCHAR AS user_id"
    )
    return f"""
WITH f AS (SELECT * FROM raw_tweets WHERE feed = '{feed}' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT {ids}, {sql_text.strip_astral('tweet')} AS body, lang, coalesce(h.region, '') AS geo,
       {_TS} AS date, hashtags
FROM f LEFT JOIN {_HUBS} h ON h.k = lower(f.{handle})
WHERE {_TS} >= TIMESTAMP '2020-08-01' AND {_TS} < TIMESTAMP '2020-09-01'
"""


TWEET_TIMELINE_INGEST_SQL = _ingest_sql("timeline", "username", False)
TWEET_MENTION_INGEST_SQL = _ingest_sql("mentions", "search", True)

TWEET_KEYWORD_INGEST_SQL = f"""
WITH f AS (SELECT * FROM ({_LOCATED}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT id::VARCHAR AS tweet_id, user_id::VARCHAR AS user_id, {sql_text.strip_astral('tweet')} AS body, lang, geo,
       {_TS} AS date, hashtags
FROM f
"""
