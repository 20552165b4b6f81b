"""Movie pages and reviews, and the webcomic series, episodes and comments of two platforms.

HTML is read by one parse per page with declarative rules (``functions.html``); JSONP and JSON
envelopes are unwrapped with string and ``from_json`` expressions in the JVM first, so Python only
ever sees the HTML it has to parse. Ids, dates and counters are derived afterwards with built-in
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaflow import schemas
from mediaflow.functions import counts, dates, text, urls
from mediaflow.functions.html import SCOPE, Field, Records, html_extract
from mediaflow.operators.common import lowest_per_key

# --- Movies ---------------------------------------------------------------------------------

MOVIE_RULES = {
    "title": Field("h1", strip=True),
    "plot": Field("p[data-testid=plot] > span", strip=True),
    "storyline": Field("div[data-testid=storyline-plot-summary]", strip=True),
}

REVIEW_RULES = {
    "reviews": Records("div.lister-item-content", {
        "href": Field("a", attr="href"),
        "title": Field("a.title", strip=True),
        "body": Field("div.show-more__control", strip=True),
        "date_text": Field("span.review-date", strip=True),
        "rating": Field("div.ipl-ratings-bar"),
    }),
    "next_key": Field("div.load-more-data", attr="data-key"),
}


def movie_id_of(url: Column) -> Column:
    """The id after '/title/tt' up to the next '/', '?' or the end, leading zeros kept."""
    return F.when(url.contains("/title/tt"), F.regexp_extract(url, r"/title/tt([^/?]*)", 1))


def movies(responses: DataFrame) -> DataFrame:
    """Movie pages to (movie_id, title, plot, storyline); a page without ``h1`` gives no row;
    the lowest seq of each movie id wins."""
    pages = responses.where(F.col("kind") == "movie").select(
        "seq", movie_id_of(F.col("request_url")).alias("movie_id"),
        html_extract("body", MOVIE_RULES).alias("x"),
    )
    rows = pages.where(F.col("x.title").isNotNull() & F.col("movie_id").isNotNull()).select(
        "seq", "movie_id", "x.title", "x.plot", "x.storyline"
    )
    return lowest_per_key(rows, ["movie_id"], ["seq"]).select("movie_id", "title", "plot", "storyline")


def _second_path_segment(href: Column) -> Column:
    path = F.regexp_extract(href, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/]*)?([^?#]*)", 1)
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.try_element_at(segments, F.lit(2))


def review_rows(responses: DataFrame) -> DataFrame:
    """Every review candidate of the review pages, with its page ``seq`` and position."""
    pages = responses.where(F.col("kind") == "reviews").select(
        "seq", F.col("meta")["movie"].alias("movie_id"),
        html_extract("body", REVIEW_RULES)["reviews"].alias("reviews"),
    )
    rows = pages.select("seq", "movie_id", F.posexplode("reviews").alias("pos", "r"))
    seg = _second_path_segment(F.col("r.href"))
    rating = text.ustrip(F.substring_index(F.col("r.rating"), "/", 1))
    return rows.select(
        "seq", "pos",
        F.when(seg.isNotNull(), F.substring(seg, 3, 1 << 30)).alias("review_id"),
        "movie_id",
        text.strip_astral("r.title").alias("title"),
        text.strip_astral("r.body").alias("body"),
        dates.parse_date("r.date_text", "d MMMM yyyy").alias("date"),
        rating.try_cast("int").alias("rate"),
    ).where(F.col("review_id").isNotNull())


def movie_reviews(responses: DataFrame) -> DataFrame:
    """One row per review id; the lowest page seq, then position, wins."""
    return lowest_per_key(
        review_rows(responses), ["review_id"], ["seq", "pos"],
        ["movie_id", "title", "body", "date", "rate"],
    ).select("review_id", "movie_id", "title", "body", "date", "rate")


def rating_summary(reviews: DataFrame) -> DataFrame:
    """Per movie: reviews, rated reviews, mean rating of the rated ones, last review date."""
    return reviews.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rate").alias("rated"),
        F.avg("rate").alias("mean_rate"),
        F.max("date").alias("last_review"),
    )


# --- Webcomics ------------------------------------------------------------------------------

SERIES_RULES = {
    "comic_a": {
        "title": Field("h1.subj"),
        "author": Field("a.author", own=True, strip=True),
        "count_text": Field("em.cnt", strip=True),
        "latest": Field("span.tx"),
    },
    "comic_b": {
        "title": Field("a.title", strip=True),
        "author": Field("ul.creator-section a.name", which="all", strip=True, sep=" / "),
        "count_text": Field("a.js-subscribe-cnt", attr="data-cnt"),
        "subscribe_href": Field("a.js-subscribe-cnt", attr="href"),
    },
}

EPISODE_RULES = {
    "episodes": Records("li.body__item", {
        "episode_id": Field(SCOPE, attr="data-id"),
        "label": Field("a.info__label"),
    }),
}

TAP_COMMENT_RULES = {
    "comments": Records("div.body__row", {
        "comment_id": Field("a.info__button", attr="data-id"),
        "body": Field("div.body__comment"),
        "date_text": Field("p.writer__date", strip=True),
    }),
}

# Episode numbers generated per block when a series lists episodes 1 to n.
EPISODE_BLOCK = 10_000

# Language and country the second platform serves its comments in.
TAP_LANG, TAP_COUNTRY = "en", "US"


def lang_of(url: Column) -> Column:
    """The two characters after '.example/' in a series URL ('zh-hant' gives 'zh')."""
    return F.when(url.contains(".example/"), F.substring(F.substring_index(url, ".example/", -1), 1, 2))


def series_id_a(url: Column) -> Column:
    """First platform: 'N' followed by the ``title_no`` query value."""
    return F.concat(F.lit("N"), urls.query_param(url, "title_no"))


def payload(source: Column, kind: Column, body: Column) -> Column:
    """The plain payload of a comment or episode response: JSONP comment payloads lose their
    two-character wrapper on each side; JSON envelopes give the string under ``data.body``
    (episodes) or ``data.html`` (comments), null when the key is absent or the body not JSON."""
    envelope = F.from_json(body, schemas.TAP_ENVELOPE)["data"]
    jsonp = F.substring(body, F.lit(3), F.greatest(F.length(body) - 4, F.lit(0)))
    return (
        F.when((source == "comic_a") & (kind == "comments"), jsonp)
        .when((source == "comic_b") & (kind == "episodes"), envelope["body"])
        .when((source == "comic_b") & (kind == "comments"), envelope["html"])
    )


def unwrap_payloads(responses: DataFrame) -> DataFrame:
    """(seq, source, kind, payload) of the wrapped comment and episode responses."""
    src, kind, body = F.col("source"), F.col("kind"), F.col("body")
    keep = ((src == "comic_a") & (kind == "comments")) | (
        (src == "comic_b") & kind.isin("episodes", "comments")
    )
    return responses.where(keep & body.isNotNull()).select(
        "seq", "source", "kind", payload(src, kind, body).alias("payload")
    )


def comic_series(responses: DataFrame) -> DataFrame:
    """Series of both platforms: id, platform, title, author, subscribers, language, latest
    episode number (first platform only). The lowest seq of each id wins."""
    pages = responses.where(
        (F.col("kind") == "series") & F.col("source").isin("comic_a", "comic_b")
    ).select("seq", "source", "url", html_extract("body", SERIES_RULES, layout="source").alias("x"))
    is_a = F.col("source") == "comic_a"
    href = F.col("x.subscribe_href")
    rows = pages.select(
        "seq",
        F.when(is_a, series_id_a(F.col("url")))
        .otherwise(F.when(href.isNotNull(), F.concat(F.lit("T"), F.substring_index(href, "=", -1))))
        .alias("webtoon_id"),
        F.when(is_a, F.lit("a")).otherwise(F.lit("b")).alias("platform"),
        F.col("x.title").alias("title"),
        F.col("x.author").alias("author"),
        F.when(is_a, counts.normalize_count(F.col("x.count_text")))
        .otherwise(F.col("x.count_text").try_cast("bigint")).alias("subscriber"),
        F.when(is_a, lang_of(F.col("url"))).otherwise(F.lit(TAP_LANG)).alias("lang"),
        F.when(is_a, F.substring(F.col("x.latest"), 2, 1 << 30).try_cast("int")).alias("latest_episode"),
    ).where(F.col("webtoon_id").isNotNull())
    return lowest_per_key(rows, ["webtoon_id"], ["seq"]).drop("seq")


def comic_episodes(responses: DataFrame) -> DataFrame:
    """Episodes of both platforms: 1 to the latest number for the first; listed items for the
    second (the lowest seq wins when captures disagree)."""
    pages = responses.where((F.col("source") == "comic_a") & (F.col("kind") == "series")).select(
        series_id_a(F.col("url")).alias("webtoon_id"),
        F.substring(html_extract("body", {"latest": Field("span.tx")})["latest"], 2, 1 << 30)
        .try_cast("int").alias("latest"),
    )
    # Every capture lists episodes 1 to its latest number; together that is 1 to the largest.
    latest = pages.where(F.col("webtoon_id").isNotNull()).groupBy("webtoon_id").agg(F.max("latest").alias("n"))
    # Numbers are generated in blocks, so no single array grows with a (possibly dirty) count.
    block = F.lit(EPISODE_BLOCK).cast("bigint")
    blocks = latest.where(F.col("n") >= 1).select(
        "webtoon_id", F.col("n").cast("bigint").alias("n"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / block))).alias("b"),
    )
    numbered = blocks.select(
        "webtoon_id",
        F.explode(F.sequence(F.col("b") * block + 1, F.least((F.col("b") + 1) * block, F.col("n")))).alias("n"),
    ).select(
        "webtoon_id", F.col("n").cast("string").alias("episode_no"),
        F.lit(None).cast("string").alias("episode_id"),
        F.lit(-1).cast("bigint").alias("seq"), F.lit(0).alias("pos"),
    )
    listed = responses.where(
        (F.col("source") == "comic_b") & (F.col("kind") == "episodes") & F.col("body").isNotNull()
    ).select(
        "seq", F.col("meta")["webtoon"].alias("webtoon_id"),
        payload(F.col("source"), F.col("kind"), F.col("body")).alias("payload"),
    )
    items = listed.select(
        "seq", "webtoon_id", F.posexplode(html_extract("payload", EPISODE_RULES)["episodes"]).alias("pos", "e")
    ).select(
        "webtoon_id",
        text.ustrip(F.substring(F.col("e.label"), 9, 1 << 30)).alias("episode_no"),
        F.col("e.episode_id").alias("episode_id"),
        "seq", "pos",
    )
    both = numbered.unionByName(items)
    return lowest_per_key(both, ["webtoon_id", "episode_no"], ["seq", "pos"], ["episode_id"]).select(
        "webtoon_id", "episode_no", "episode_id"
    )


def comment_rows(responses: DataFrame) -> DataFrame:
    """Every comment of both platforms' comment payloads with its page ``seq`` and position."""
    comments = responses.where(
        (F.col("kind") == "comments") & F.col("source").isin("comic_a", "comic_b")
        & F.col("body").isNotNull()
    ).select(
        "seq", "source",
        F.col("meta")["webtoon"].alias("webtoon_id"), F.col("meta")["episode"].alias("episode_no"),
        payload(F.col("source"), F.col("kind"), F.col("body")).alias("payload"),
    )
    a = (
        comments.where(F.col("source") == "comic_a")
        .select(
            "seq", "webtoon_id", "episode_no",
            F.posexplode(F.from_json("payload", schemas.TOON_COMMENTS)["result"]["commentList"]).alias("pos", "c"),
        )
        .select(
            "seq", "pos", "webtoon_id", "episode_no",
            F.col("c.commentNo").alias("comment_id"),
            F.col("c.contents").alias("body"),
            dates.first_chars_date("c.regTime").alias("date"),
            F.col("c.lang").alias("lang"), F.col("c.country").alias("country"),
        )
    )
    b = (
        comments.where(F.col("source") == "comic_b")
        .select(
            "seq", "webtoon_id", "episode_no",
            F.posexplode(html_extract("payload", TAP_COMMENT_RULES)["comments"]).alias("pos", "c"),
        )
        .select(
            "seq", "pos", "webtoon_id", "episode_no",
            F.col("c.comment_id").alias("comment_id"),
            F.col("c.body").alias("body"),
            dates.parse_date("c.date_text", "MMM d, yyyy").alias("date"),
            F.lit(TAP_LANG).alias("lang"), F.lit(TAP_COUNTRY).alias("country"),
        )
    )
    rows = a.unionByName(b).withColumn("body", text.strip_astral("body"))
    return rows.where(F.col("comment_id").isNotNull())


def comic_comments(responses: DataFrame) -> DataFrame:
    """One row per (series, comment id); the lowest page seq, then position, wins."""
    return lowest_per_key(
        comment_rows(responses), ["webtoon_id", "comment_id"], ["seq", "pos"],
        ["episode_no", "body", "date", "lang", "country"],
    ).select("webtoon_id", "comment_id", "episode_no", "body", "date", "lang", "country")
