"""Report jobs: crawl coverage, audiences, responses and trends, each written as a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.functions import dates
from mediaflow.operators import forum, frontier, media, microblog, reports
from mediaflow.operators import news as news_ops
from mediaflow.operators.common import lowest_per_key
from mediaflow.plans import news, sql_text, video
from mediaflow.session import new_run_dir
from mediaflow.sources import read_table, scan_responses


def _written(report: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a report as table ``name`` of ``out_dir`` (a new folder if None) and read it back."""
    spark = report.sparkSession
    path = os.path.join(out_dir or new_run_dir(spark, name), name)
    report.write.mode("errorifexists").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def news_coverage_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much of what each outlet's search reported was listed, fetched, failed or is missing."""
    hits = news_ops.news_hits(scan_responses(spark, data_dir, news_ops.NEWS_SOURCES, "listing"))
    articles = read_table(spark, data_dir, "responses").where(F.col("kind") == "article")
    return _written(reports.news_coverage(hits, articles), "news_coverage", out_dir)


def hub_tweet_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response to each hub account's tweets: captured mentions in the tweet's conversation."""
    return reports.hub_responses(read_table(spark, data_dir, "raw_tweets"), read_table(spark, data_dir, "hubs"))


def retry_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests to issue again, since all attempts failed and the last one for a passing reason."""
    return _written(reports.retry_requests(read_table(spark, data_dir, "responses")), "retry_request", out_dir)


def channel_audience_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Video channels compared by subscribers and by views, likes and comments of their videos."""
    responses = scan_responses(spark, data_dir, "video", ["video", "channel", "comments"])
    return _written(reports.channel_audience(responses), "channel_audience", out_dir)


def video_counter_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of each video's view and like counts, which the insert-only video table lacks."""
    return _written(reports.counter_history(scan_responses(spark, data_dir, "video", "video")), "video_counter", out_dir)


def comic_readership_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which countries each series' commenting readers come from, and how far they read."""
    responses = scan_responses(spark, data_dir, ["comic_a", "comic_b"], ["series", "comments"])
    comments = lowest_per_key(
        media.comment_rows(responses), ["webtoon_id", "comment_id"], ["seq", "pos"], ["episode_no", "date", "country"]
    )
    return _written(reports.readership(comments, media.comic_series(responses)), "comic_readership", out_dir)


def keyword_media_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Month by month, how often news, forum and microblog take up each keyword that jobs search.

    Articles and tweets count under the keyword that found them, posts under each keyword they
    contain. Case never matters.
    """
    seeds = frontier.expand_seeds(read_table(spark, data_dir, "jobs")).where(F.col("seed_type") == "keyword")
    keywords = seeds.select(F.lower("seed").alias("keyword")).distinct()
    articles = news.news_article_ingest(spark, data_dir).select(
        F.lit("news").alias("medium"), F.col("hash").alias("item"), F.lower("keyword").alias("keyword"), "date"
    )
    raw = read_table(spark, data_dir, "raw_submissions").select("id", "seq", "title", "selftext", "created_utc")
    posts = forum.drop_deleted_posts(forum.first_capture(raw), "selftext")
    taken_up = reports.keyword_items(posts.select(F.col("id").alias("item"), F.array("title", "selftext").alias("texts")), keywords)
    posted = posts.select(F.col("id").alias("item"), dates.utc_date(dates.epoch_seconds("created_utc")).alias("date"))
    tweets = microblog.drop_retweets(read_table(spark, data_dir, "raw_tweets").where(F.col("feed") == "keyword")).select(
        "id", F.lower("search").alias("keyword"), "seq", dates.utc_date(dates.parse_utc_timestamp("datestamp")).alias("date")
    )
    first = lowest_per_key(tweets, ["id", "keyword"], ["seq"])
    items = articles.unionByName(
        taken_up.join(posted, "item").select(F.lit("forum").alias("medium"), "item", "keyword", "date")
    ).unionByName(first.select(F.lit("microblog").alias("medium"), F.col("id").cast("string").alias("item"), "keyword", "date"))
    return _written(reports.keyword_trend(items.join(keywords, "keyword", "left_semi")), "keyword_trend", out_dir)


# --- Reference SQL (DuckDB, tables as views under their names), stated for the tests ---------

HUB_TWEET_RESPONSES_SQL = f"""
WITH first AS (
  SELECT *, {sql_text.utc_ts('datestamp')} AS at FROM raw_tweets WHERE feed IN ('timeline', 'mentions')
  QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY seq) = 1)
SELECT t.id::VARCHAR AS tweet_id, any_value(t.user_id)::VARCHAR AS user_id,
       coalesce(any_value((SELECT min(region) FROM hubs WHERE lower(handle) = lower(t.username))), '') AS geo,
       any_value(t.at) AS date, count(m.id) AS responses, count(DISTINCT m.user_id) AS users, max(m.at) AS last_response
FROM first t LEFT JOIN first m ON m.feed = 'mentions' AND m.conversation_id = t.id::VARCHAR AND m.id <> t.id
WHERE t.feed = 'timeline' GROUP BY t.id
"""

CHANNEL_AUDIENCE_REPORT_SQL = f"""
WITH videos AS (SELECT * FROM ({video.CAPTURED_VIDEOS_SQL}) WHERE channel_id IS NOT NULL),
comments AS ({video.VIDEO_COMMENTS_SQL}),
channels AS ({video.VIDEO_CHANNELS_SQL}),
v AS (SELECT channel_id, count(*) AS videos, sum(view_count) AS views, sum(like_count) AS likes FROM videos GROUP BY 1),
c AS (SELECT channel_id, count(*) AS comments, count(DISTINCT video_id) AS commented_videos, max(comments.date) AS last_comment
      FROM comments JOIN videos USING (video_id) GROUP BY 1)
SELECT channel_id, title, subscriber_count, video_count AS reported_videos, coalesce(videos, 0) AS videos, views, likes,
       coalesce(comments, 0) AS comments, coalesce(commented_videos, 0) AS commented_videos, last_comment
FROM channels FULL JOIN v USING (channel_id) LEFT JOIN c USING (channel_id)
"""

VIDEO_COUNTER_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT seq, fetched_at, video_id, view_count, like_count FROM ({video.ALL_CAPTURES_SQL})),
f AS (SELECT *, row_number() OVER w = 1 OR view_count IS DISTINCT FROM lag(view_count) OVER w
             OR like_count IS DISTINCT FROM lag(like_count) OVER w AS starts
      FROM c WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at, seq)),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY video_id ORDER BY fetched_at, seq) AS version FROM f),
v AS (SELECT video_id, version::INT AS version, any_value(view_count) AS view_count, any_value(like_count) AS like_count,
             min(fetched_at) AS valid_from, count(*) AS captures FROM n GROUP BY video_id, version)
SELECT *, lead(valid_from) OVER w AS valid_to, view_count - lag(view_count) OVER w AS views_added
FROM v WINDOW w AS (PARTITION BY video_id ORDER BY version)
"""
