"""Frontier jobs: seeds, date slices, search grids and the requests still to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.functions import urls
from mediaflow.operators import frontier, paging, video
from mediaflow.operators import news as news_ops
from mediaflow.operators.common import lowest_per_key
from mediaflow.plans import sql_text
from mediaflow.plans.news import DEFAULT_PERIOD
from mediaflow.sources import read_table, scan_responses

# Domains the request filter lets through.
ALLOWED_DOMAINS = ["ukherald.example", "jpsun.example", "search.api.example"]
# Result pages requested at most per outlet and keyword.
MAX_PAGES = 100


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "jobs")


def expand_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed seed rows of every crawl job, defaults applied."""
    return frontier.expand_seeds(_jobs(spark, data_dir))


def date_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day slices of each job's [begin, end) range."""
    return frontier.date_slices(frontier.job_ranges(_jobs(spark, data_dir)), "day")


def region_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles each timeline or mention job covers."""
    return frontier.region_hubs(_jobs(spark, data_dir), read_table(spark, data_dir, "hubs"))


def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword x region x day and handle x day search grid."""
    return frontier.search_grid(
        _jobs(spark, data_dir), read_table(spark, data_dir, "hubs"), read_table(spark, data_dir, "circles")
    )


def video_owners(responses: DataFrame) -> DataFrame:
    """(video_id, channel_id) from each captured video's lowest-seq payload."""
    return video.videos(responses).select("video_id", "channel_id")


def resolve_video_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel, playlist and video seeds to their videos and owning channels."""
    responses = scan_responses(spark, data_dir, "video", ["playlist_items", "channel_search", "video"])
    return frontier.resolve_video_seeds(
        frontier.video_seeds(_jobs(spark, data_dir)), video.video_listings(responses), video_owners(responses)
    )


REQUEST_COLUMNS = ["seq", "source", "kind", "url", "page", "force"]


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued requests with no captured response yet, plus forced ones."""
    requests = read_table(spark, data_dir, "requests").select(REQUEST_COLUMNS)
    fetched = read_table(spark, data_dir, "responses").select("request_url")
    return frontier.pending_requests(requests, fetched)


def limit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 100 listing requests per outlet and keyword, lowest pages first."""
    listings = read_table(spark, data_dir, "requests").where(F.col("kind") == "listing").select(
        "seq", "source", F.col("meta")["keyword"].alias("keyword"), "page", "url"
    )
    return frontier.limit_pages(listings, MAX_PAGES)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to allowed domains and their subdomains."""
    requests = read_table(spark, data_dir, "requests").select("seq", "source", "url")
    return frontier.filter_domains(requests, ALLOWED_DOMAINS)




# --- Reference SQL (DuckDB, tables as views under their names), stated for the tests ---------

_NEWS = "'cn_global', 'us_record', 'uk_herald', 'us_coast', 'sg_strait', 'jp_morning', 'jp_sun', 'sa_mundo', 'fr_soir', 'es_diario'"

EXPAND_SEEDS_SQL = f"""
WITH cols AS (
  SELECT job_id, source, 'keyword' AS seed_type,
         coalesce(keywords, CASE WHEN source = 'fr_soir' THEN 'K-Pop' WHEN source IN ({_NEWS}) THEN 'K-pop' END) AS v FROM jobs
  UNION ALL SELECT job_id, source, 'user', users FROM jobs
  UNION ALL SELECT job_id, source, 'region', geo FROM jobs
  UNION ALL SELECT job_id, source, 'subreddit', coalesce(subreddit, CASE WHEN source = 'forum' THEN 'kpop' END) FROM jobs
  UNION ALL SELECT job_id, source, 'channel', channel_ids FROM jobs
  UNION ALL SELECT job_id, source, 'playlist', playlist_ids FROM jobs
  UNION ALL SELECT job_id, source, 'video', video_ids FROM jobs
  UNION ALL SELECT job_id, source, 'id', ids FROM jobs
  UNION ALL SELECT job_id, source, 'url', urls FROM jobs
  UNION ALL SELECT job_id, source, 'webtoon', coalesce(webtoons, CASE WHEN source = 'comic_a' THEN '2550' END) FROM jobs
), lists AS (SELECT job_id, source, seed_type, {sql_text.items('v')} AS l FROM cols WHERE v IS NOT NULL)
SELECT job_id, source, seed_type, (generate_subscripts(l, 1) - 1)::INT AS pos, unnest(l) AS seed FROM lists
"""

_DAYS = """
WITH r AS (SELECT job_id, try_strptime(begin_date, '%Y%m%d')::DATE AS b, try_strptime(end_date, '%Y%m%d')::DATE AS e FROM jobs),
days AS (
  SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY d) - 1)::INT AS slice_no,
         d::DATE AS slice_start, least((d + INTERVAL 1 DAY)::DATE, e) AS slice_end
  FROM r, generate_series(b::TIMESTAMP, (e - 1)::TIMESTAMP, INTERVAL 1 DAY) AS g(d) WHERE b < e
)"""

DATE_SLICES_SQL = _DAYS + "\nSELECT job_id, slice_no, slice_start, slice_end FROM days"

_HANDLES = f"""
SELECT DISTINCT j.job_id, h.handle FROM jobs j JOIN hubs h ON h.region = {sql_text.ustrip('j.geo')}
WHERE j.source IN ('twitter_user', 'twitter_user_rt') AND j.geo IS NOT NULL
UNION
SELECT DISTINCT job_id, unnest({sql_text.items('users')}) AS handle FROM jobs
WHERE source IN ('twitter_user', 'twitter_user_rt') AND geo IS NULL
"""

REGION_HUBS_SQL = _HANDLES

SEARCH_GRID_SQL = _DAYS + f""",
geo AS (
  SELECT DISTINCT job_id, source, term, region FROM (
    SELECT job_id, source, unnest({sql_text.items('keywords')}) AS term, geo FROM jobs WHERE source = 'twitter_geo')
  , LATERAL (SELECT unnest({sql_text.items('geo')}) AS region)
  WHERE region IN (SELECT region FROM circles)
),
users AS (SELECT DISTINCT u.job_id, j.source, u.handle AS term, NULL::VARCHAR AS region FROM ({_HANDLES}) u JOIN jobs j USING (job_id)),
terms AS (SELECT * FROM geo UNION SELECT * FROM users)
SELECT t.job_id, t.source, t.term, t.region, d.slice_start AS day_start, d.slice_end AS day_end
FROM terms t JOIN days d USING (job_id)
"""

LIMIT_PAGES_SQL = """
SELECT seq, source, meta['keyword'] AS keyword, page, url FROM requests WHERE kind = 'listing'
QUALIFY row_number() OVER (PARTITION BY source, meta['keyword'] ORDER BY page ASC NULLS LAST, seq) <= 100
"""

FILTER_DOMAINS_SQL = """
SELECT seq, source, url FROM (
  SELECT seq, source, url, CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END AS h
  FROM requests)
WHERE h IN ('ukherald.example', 'jpsun.example', 'search.api.example')
   OR h LIKE '%.ukherald.example' OR h LIKE '%.jpsun.example' OR h LIKE '%.search.api.example'
"""


# --- Requests still to fetch -----------------------------------------------------------------


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """First requests of every job's seeds, and of the videos, movies, series and episodes found in
    the captured responses, with the parent carried in ``meta``."""
    jobs = _jobs(spark, data_dir)
    periods = frontier.job_ranges(jobs).select(
        "job_id",
        F.when(F.col("begin_date").isNull(), F.lit(DEFAULT_PERIOD[0])).otherwise(F.col("begin")).alias("begin"),
        F.when(F.col("end_date").isNull(), F.lit(DEFAULT_PERIOD[1])).otherwise(F.col("end")).alias("end"),
    )
    seeds = paging.seed_parents(frontier.expand_seeds(jobs).join(periods, "job_id"))
    found = paging.found_parents(scan_responses(spark, data_dir, ["video", "movie", "comic_a", "comic_b"]))
    return paging.build_requests(seeds.unionByName(found), read_table(spark, data_dir, "request_templates"))


def next_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next-page request of every captured listing that has one."""
    listings = scan_responses(spark, data_dir, None, paging.LISTING_KINDS)
    return paging.next_page_requests(listings)


# Where a request still to fetch comes from; the first wins when several ask for one URL.
ORIGINS = ["seed", "next_page", "hit", "found"]


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests still to fetch: first requests of the seeds, next pages of captured listings,
    the article pages of usable hits and first requests of found items, minus every URL identity
    already requested or fetched; one row per identity (in this order of origins, then by seq).
    """
    first = build_requests(spark, data_dir).select(
        F.when(F.col("job_id").isNotNull(), 0).otherwise(3).alias("origin"), F.lit(None).cast("bigint").alias("parent_seq"), "source", "kind", "url", "page", "meta"
    )
    nxt = next_page_requests(spark, data_dir).select(
        F.lit(1).alias("origin"), F.col("seq").alias("parent_seq"), "source", "kind", "url", "page", "meta"
    )
    listings = scan_responses(spark, data_dir, news_ops.NEWS_SOURCES, "listing")
    hits = news_ops.filter_urls(news_ops.filter_valid_hits(news_ops.news_hits_json(listings)).unionByName(
        news_ops.news_hits_html(listings)
    ))
    articles = hits.select(
        F.lit(2).alias("origin"), F.col("seq").alias("parent_seq"), "source", F.lit("article").alias("kind"),
        "url", F.lit(None).cast("int").alias("page"),
        F.map_from_entries(F.filter(F.array(
            F.struct(F.lit("keyword").alias("k"), F.col("keyword").alias("v")),
            F.struct(F.lit("title").alias("k"), F.col("title").alias("v")),
            F.struct(F.lit("date").alias("k"), F.col("date").cast("string").alias("v")),
        ), lambda e: e["v"].isNotNull())).alias("meta"),
        F.col("pos").alias("_pos"),
    )
    candidates = first.withColumn("_pos", F.lit(0)).unionByName(nxt.withColumn("_pos", F.lit(0))).unionByName(articles)
    ident = urls.url_key(F.col("url"))
    issued = read_table(spark, data_dir, "requests").select(F.col("url").alias("_u"))
    fetched = read_table(spark, data_dir, "responses").select(F.col("request_url").alias("_u"))
    known = issued.unionByName(fetched).select(urls.url_key(F.col("_u")).alias("_id")).distinct()
    fresh = candidates.withColumn("_id", ident).join(known, "_id", "left_anti")
    best = lowest_per_key(fresh.withColumn("_order", F.coalesce(F.col("parent_seq"), F.lit(-1))), ["_id"],
                          ["origin", "_order", "_pos"], ["parent_seq", "source", "kind", "url", "page", "meta"])
    return best.select(
        F.element_at(F.array(*map(F.lit, ORIGINS)), F.col("origin") + 1).alias("origin"),
        "parent_seq", "source", "kind", "url", "page", "meta",
    )

RESOLVE_VIDEO_SEEDS_SQL = f"""
WITH seeds AS (
  SELECT DISTINCT job_id, seed_type, seed FROM (
    SELECT job_id, 'channel' AS seed_type, unnest({sql_text.items('channel_ids')}) AS seed FROM jobs WHERE source = 'video'
    UNION ALL SELECT job_id, 'playlist', unnest({sql_text.items('playlist_ids')}) FROM jobs WHERE source = 'video'
    UNION ALL SELECT job_id, 'video', unnest({sql_text.items('video_ids')}) FROM jobs WHERE source = 'video')),
ok AS (SELECT * FROM responses WHERE source = 'video' AND status BETWEEN 200 AND 299),
listed AS (
  SELECT 'playlist' AS t, meta['playlist'] AS parent, unnest(json_extract_string(body, '$.items[*].snippet.resourceId.videoId')) AS video_id
  FROM ok WHERE kind = 'playlist_items'
  UNION ALL
  SELECT 'channel', meta['channel'], unnest(json_extract_string(body, '$.items[*].id.videoId')) FROM ok WHERE kind = 'channel_search'),
owners AS (
  SELECT json_extract_string(body, '$.items[0].id') AS video_id, arg_min(json_extract_string(body, '$.items[0].snippet.channelId'), seq) AS channel_id
  FROM ok WHERE kind = 'video' AND json_valid(body) AND json_extract_string(body, '$.items[0].id') IS NOT NULL GROUP BY 1),
covered AS (
  SELECT job_id, seed_type, seed, seed AS video_id FROM seeds WHERE seed_type = 'video'
  UNION
  SELECT s.job_id, s.seed_type, s.seed, l.video_id FROM seeds s JOIN listed l ON l.t = s.seed_type AND l.parent = s.seed
  WHERE l.video_id IS NOT NULL)
SELECT c.job_id, c.seed_type, c.seed, c.video_id, o.channel_id FROM covered c LEFT JOIN owners o USING (video_id)
"""
