"""First requests from seeds and captured items, and next-page requests from captured listings.

Templates are data: rows per source and kind of parent with a URL pattern whose placeholders are
filled by column expressions, joined to the parents as a size-checked broadcast. The next-page
decision is one ``CASE`` over the source and kind of each captured listing, reading only the
fields it needs (JSON paths, or one HTML parse for the HTML listings).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaflow.functions import urls
from mediaflow.functions.html import Field, Records, html_extract
from mediaflow.operators import media, video

# Items per page of the second comic platform; a full page means another may follow.
COMIC_B_EPISODES_PER_PAGE, COMIC_B_COMMENTS_PER_PAGE = 20, 10

# A place in a URL pattern that a value is filled into.
_PLACEHOLDER = r"\{[a-z_]+\}"


def seed_ids(seeds: DataFrame) -> DataFrame:
    """Seeds given as URLs become ids where the id says as much: a movie URL gives its id, a video
    URL its ``v`` parameter, a series URL of the second comic platform its name. Other URLs of
    movies and of the first platform, whose URLs name the language, are asked for as they stand."""
    seed, source = F.col("seed"), F.col("source")
    is_url = (F.col("seed_type") == "url") | seed.contains("://")
    movie = F.regexp_extract(seed, r"/title/tt([^/?#]*)", 1)
    series = F.regexp_extract(seed, r"/series/([^/?#]+)", 1)

    def typed(seed_type: str, value: Column) -> Column:
        return F.struct(F.lit(seed_type).alias("t"), value.alias("v"))

    by_source = (
        F.when((source == "movie") & (movie != ""), typed("id", movie))
        .when(source == "video", typed("video", urls.query_param(seed, "v")))
        .when((source == "comic_b") & (series != ""), typed("webtoon", series))
        .when(source.isin("movie", "comic_a"), typed("url", seed))
    )
    chosen = F.coalesce(F.when(is_url, by_source), typed(F.col("seed_type"), seed))
    return seeds.withColumn("_u", chosen).withColumns({"seed_type": F.col("_u.t"), "seed": F.col("_u.v")}).drop(
        "_u").where(F.col("seed") != "")


def _filled_map(**entries: Column) -> Column:
    """A map of the entries that are not null."""
    pairs = [x for name, value in entries.items() for x in (F.lit(name), value)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def seed_parents(seeds: DataFrame) -> DataFrame:
    """The seeds of jobs, with the job's period (``begin``, ``end``), as parents of requests.

    A movie seed is an id already, so the requests of a found movie start from it too.
    """
    found = F.when(F.col("seed_type") == "id", F.array(F.lit("id"), F.lit("found_movie")))
    return seed_ids(seeds).select(
        "job_id", "source", F.explode(F.coalesce(found, F.array("seed_type"))).alias("parent"),
        F.col("seed").alias("key"), _filled_map(seed=F.col("seed"), id=F.col("seed")).alias("values"),
        _filled_map(episode=F.lit(None).cast("string")).alias("context"), "begin", "end",
    )


def found_parents(responses: DataFrame) -> DataFrame:
    """Videos, movies, series and episodes in captured responses as parents of requests.

    They belong to no single job, so ``job_id`` and the period are null.
    """
    videos = responses.where(F.col("source") == "video")
    movies = responses.where((F.col("source") == "movie") & (F.col("kind") == "movie"))
    series = media.comic_series(responses).select("webtoon_id", "lang")
    episodes = media.comic_episodes(responses).join(series, "webtoon_id", "left")
    platform = F.when(F.col("webtoon_id").startswith("N"), "comic_a").otherwise("comic_b")
    series_id = F.substring("webtoon_id", 2, 1 << 30)

    def parents(rows: DataFrame, source: Column, parent: str, key: str, episode: Column | None = None, **values: Column) -> DataFrame:
        return rows.where(F.col(key).isNotNull()).select(
            F.lit(None).cast("bigint").alias("job_id"), source.alias("source"), F.lit(parent).alias("parent"),
            F.col(key).alias("key"), _filled_map(**values).alias("values"),
            _filled_map(episode=F.lit(None).cast("string") if episode is None else episode).alias("context"),
            F.lit(None).cast("date").alias("begin"), F.lit(None).cast("date").alias("end"),
        )

    found_videos = video.video_listings(videos).select("video_id").union(video.video_ids(videos)).distinct()
    found_movies = movies.select(media.movie_id_of(F.col("request_url")).alias("movie_id")).distinct()
    lang, number = F.col("lang"), F.col("episode_no")
    return (
        parents(found_videos, F.lit("video"), "found_video", "video_id", id=F.col("video_id"))
        .unionByName(parents(found_movies, F.lit("movie"), "found_movie", "movie_id", id=F.col("movie_id")))
        .unionByName(parents(series, platform, "found_series", "webtoon_id", id=series_id))
        .unionByName(parents(
            episodes, platform, "found_episode", "webtoon_id", number, id=series_id, episode_no=number,
            episode_id=F.col("episode_id"), lang=lang, locale=F.when(lang == "zh", "tw").otherwise(lang),
        ))
    )


def _filled_url(pattern: Column, values: Column) -> Column:
    """``pattern`` with its placeholders filled; null if one outside the query has no value.

    Values are URL-encoded, and escaped first where the pattern puts them into a JSON string. A
    pattern that is one placeholder takes a whole URL. A query parameter without a value is left out.
    """

    def fill(url: Column, entry: Column) -> Column:
        name, value = F.concat(F.lit("{"), entry["key"], F.lit("}")), entry["value"]
        quoted = F.concat(F.lit('"'), name, F.lit('"'))
        escaped = F.when(pattern.contains(quoted), F.regexp_replace(value, r'(["\\\\])', r"\\$1")).otherwise(value)
        return F.replace(url, name, F.when(pattern == name, value).otherwise(F.url_encode(escaped)))

    url = F.aggregate(F.map_entries(values), pattern, fill)
    short = F.regexp_replace(F.regexp_replace(url, rf"(?<=[?&])[^?&]*{_PLACEHOLDER}[^&]*(&|$)", ""), "[?&]$", "")
    return F.when(~url.rlike(_PLACEHOLDER), url).when(~short.rlike(_PLACEHOLDER), short)


def build_requests(parents: DataFrame, templates: DataFrame) -> DataFrame:
    """First requests of every parent: (job_id, source, kind, url, page, meta).

    ``parents`` come from ``seed_parents`` and ``found_parents``; each takes the templates of its
    source and kind of parent. Only listings have pages, and a template may ask for several.
    """
    is_listing = F.col("kind") == "listing"
    pages = F.when(is_listing, F.sequence(F.lit(1), F.col("pages"))).otherwise(F.array(F.lit(None).cast("int")))
    rows = parents.join(templates, ["source", "parent"]).withColumn("page", F.explode(pages))

    def date(name: str) -> Column:
        return F.call_function("date_format", F.col(name), F.col("date_format"))

    page = F.col("page").cast("string")
    values = F.map_concat("values", _filled_map(begin=date("begin"), end=date("end"), page=page))
    meta = F.map_concat(F.create_map("meta_key", "key"), "context", _filled_map(page=page))
    out = rows.select("job_id", "source", "kind", _filled_url(F.col("url"), values).alias("url"), "page", meta.alias("meta"))
    return out.where(F.col("url").isNotNull()).dropDuplicates(["job_id", "source", "kind", "url"])


# --- Next pages -----------------------------------------------------------------------------

_NEXT_JSON = (
    "queries struct<nextPage:array<struct<startIndex:string>>>, "
    "response struct<docs:array<string>,results:array<string>>, "
    "metadata struct<total:string,endindex:string>, "
    "goo struct<hit_num:struct<num:string>,range:struct<to:string>>, "
    "total_count string, content_elements array<string>, nextPageToken string, "
    "result struct<pageModel:struct<lastPage:string>>, "
    "data struct<body:string,html:string>"
)

_NEXT_HTML = {
    "us_coast": {"next_link": Field("a[rel=next]", attr="href")},
    "fr_soir": {
        "last_page": Field("a.river__pagination", which="last", strip=True),
        "focus_page": Field("a.river__pagination--focus-search", strip=True),
    },
    "movie": {"next_key": Field("div.load-more-data", attr="data-key")},
}
_COUNT_HTML = {
    "episodes": {"items": Records("li.body__item", {"id": Field(":scope", attr="data-id")})},
    "comments": {"items": Records("div.body__row", {"id": Field("a.info__button", attr="data-id")})},
}

# The jp_sun search carries its page inside a JSON query value.
_JSON_PAGE = r'"p":\s*\d+'
# Result pages the us_record API serves per keyword at most.
US_RECORD_MAX_PAGES = 100
# Hits per page of the jp_sun API; more pages follow while the total exceeds pages x size.
JP_SUN_PAGE_SIZE = 10


def _n(col: Column) -> Column:
    return col.try_cast("bigint")


def _needs_html(src: Column, kind: Column) -> Column:
    return ((src.isin("us_coast", "fr_soir")) & (kind == "listing")) | ((src == "movie") & (kind == "reviews")) | (
        (src == "comic_b") & kind.isin("episodes", "comments")
    )


def _json_text(src: Column, kind: Column) -> Column:
    """The JSON text of a listing: JSONP comment payloads lose their wrapper."""
    return F.when((src == "comic_a") & (kind == "comments"), media.payload(src, kind, F.col("body"))).otherwise(
        F.col("body")
    )


def _json_decisions(listings: DataFrame) -> DataFrame:
    """(numbered next exists, page token) of listings read from JSON only."""
    src, kind = F.col("source"), F.col("kind")
    j = F.from_json(_json_text(src, kind), _NEXT_JSON)
    page = F.col("_page")
    numbered = (
        F.when(src.isin("cn_global", "sa_mundo", "es_diario"),
               F.try_element_at(j["queries"]["nextPage"], F.lit(1))["startIndex"].isNotNull())
        .when(src == "us_record", (F.size(j["response"]["docs"]) > 0) & (page < US_RECORD_MAX_PAGES))
        .when(src == "uk_herald", F.size(j["response"]["results"]) > 0)
        .when(src == "sg_strait", _n(j["metadata"]["total"]) > _n(j["metadata"]["endindex"]))
        .when(src == "jp_morning", _n(j["goo"]["hit_num"]["num"]) > _n(j["goo"]["range"]["to"]))
        .when(src == "jp_sun", _n(j["total_count"]) > page * JP_SUN_PAGE_SIZE)
        .when((src == "comic_a") & (kind == "comments"), page < _n(j["result"]["pageModel"]["lastPage"]))
    )
    return listings.select(
        "*", numbered.alias("_numbered"), F.when(src == "video", j["nextPageToken"]).alias("_token"),
        F.lit(None).cast("string").alias("_key"), F.lit(None).cast("string").alias("_link"),
    )


def _html_decisions(listings: DataFrame) -> DataFrame:
    """(numbered next exists, pagination key) of listings that need one HTML parse each."""
    src, kind = F.col("source"), F.col("kind")
    envelope = F.from_json(F.col("body"), "data struct<body:string,html:string>")["data"]
    is_b = src == "comic_b"
    html = F.when(is_b, F.coalesce(envelope["body"], envelope["html"])).otherwise(F.col("body"))
    layout = F.when(is_b, kind).when(src == "movie", F.lit("movie")).otherwise(src)
    x = html_extract(html, {**_NEXT_HTML, **_COUNT_HTML}, layout=layout)
    numbered = (
        F.when(src == "us_coast", x["next_link"].isNotNull())
        .when(src == "fr_soir", _n(x["focus_page"]) < _n(x["last_page"]))
        .when(is_b & (kind == "episodes"), F.size(x["items"]) == COMIC_B_EPISODES_PER_PAGE)
        .when(is_b & (kind == "comments"), F.size(x["items"]) == COMIC_B_COMMENTS_PER_PAGE)
    )
    return listings.select(
        "*", numbered.alias("_numbered"), F.lit(None).cast("string").alias("_token"),
        F.when(src == "movie", x["next_key"]).alias("_key"), F.when(src == "us_coast", x["next_link"]).alias("_link"),
    )


def next_page_requests(listings: DataFrame) -> DataFrame:
    """For each captured listing page, whether a next page exists and its request.

    Input: successful responses of listing kinds. Output: (seq, source, kind, url, page, meta)
    of the next request, for listings that have one. Numbered pages step the ``page``
    parameter; token pages set ``pageToken`` or ``paginationKey``; us_coast pages name their next
    page in a link, which is followed as it stands. JSON listings are decided
    in the JVM; only the HTML listings are handed to the parser.
    """
    src, kind = F.col("source"), F.col("kind")
    page = F.coalesce(_n(F.col("meta")["page"]), _n(urls.query_param(F.col("request_url"), "page")))
    rows = listings.select("seq", "source", "kind", "request_url", "meta", "body", page.alias("_page"))
    html_rows = rows.where(_needs_html(src, kind))
    decided = _json_decisions(rows.where(~_needs_html(src, kind))).unionByName(_html_decisions(html_rows))
    page = F.col("_page")
    numbered = F.coalesce(F.col("_numbered"), F.lit(False)) & page.isNotNull()
    base = F.regexp_replace(F.col("request_url"), r"#.*$", "")
    next_url = (
        F.when(F.col("_token").isNotNull(), _set_param(base, "pageToken", F.col("_token")))
        .when(F.col("_key").isNotNull(), _set_param(base, "paginationKey", F.col("_key")))
        .when(F.col("_link").startswith("/"), F.concat(F.regexp_extract(base, "^[^:]+://[^/?]+", 0), "_link"))
        .when(F.col("_link").startswith("?"), F.concat(F.regexp_extract(base, r"^[^?]+", 0), "_link"))
        .when(F.col("_link").isNotNull(), F.col("_link"))
        .when(numbered & (src == "jp_sun") & base.rlike(_JSON_PAGE),
              F.regexp_replace(base, _JSON_PAGE, F.concat(F.lit('"p": '), (page + 1).cast("string"))))
        .when(numbered, _set_param(base, "page", (page + 1).cast("string")))
    )
    next_page = F.when(numbered, page + 1)
    meta = F.when(
        next_page.isNotNull(),
        F.map_concat(F.map_filter(F.col("meta"), lambda k, v: k != "page"),
                     F.create_map(F.lit("page"), next_page.cast("string"))),
    ).otherwise(F.col("meta"))
    out = decided.select(
        "seq", "source", "kind", next_url.alias("url"), next_page.cast("int").alias("page"), meta.alias("meta")
    )
    return out.where(F.col("url").isNotNull())


def _set_param(url: Column, name: str, value: Column) -> Column:
    """``url`` with query parameter ``name`` set to ``value`` (URL-encoded), others kept."""
    query = F.regexp_extract(url, r"\?(.*)$", 1)
    path = F.regexp_replace(url, r"\?.*$", "")
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & (F.split_part(p, F.lit("="), F.lit(1)) != name))
    pairs = F.array_append(kept, F.concat(F.lit(name + "="), F.url_encode(value)))
    return F.concat(path, F.lit("?"), F.array_join(pairs, "&"))


LISTING_KINDS = ["listing", "playlist_items", "channel_search", "comments", "reviews", "episodes"]
