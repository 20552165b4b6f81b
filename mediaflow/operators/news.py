"""News outlets: search listings to hits, article pages to articles, and their filters.

Ten outlets are handled by rule tables rather than ten code paths: JSON listings are decoded with
one ``from_json`` per payload shape inside a ``CASE`` on the source, and HTML pages are read by
one parse per page with the rules chosen by a layout column. Every extraction is narrow (no
shuffle); deduplication happens afterwards on the small extracted rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaflow import schemas
from mediaflow.functions import dates, text
from mediaflow.functions.html import Field, Records, html_extract
from mediaflow.operators.common import lowest_per_key

# Outlet number of each source, in the order the outlets were added to the crawler.
OUTLETS = {
    "cn_global": 1, "us_record": 2, "uk_herald": 3, "us_coast": 4, "sg_strait": 5,
    "jp_morning": 6, "jp_sun": 7, "sa_mundo": 8, "fr_soir": 9, "es_diario": 10,
}
NEWS_SOURCES = list(OUTLETS)

# Listings served as JSON by a search API, and those that are HTML result pages.
JSON_LISTING_SOURCES = [
    "cn_global", "sa_mundo", "es_diario", "us_record", "uk_herald", "sg_strait", "jp_morning",
    "jp_sun",
]
HTML_LISTING_SOURCES = ["us_coast", "fr_soir"]
CUSTOM_SEARCH_SOURCES = ["cn_global", "sa_mundo", "es_diario"]

# Site origin that the jp_sun search API leaves off its relative article paths.
JP_SUN_ORIGIN = "https://www.jpsun.example"

# Result-page size that fr_soir's page count is multiplied by to estimate its total.
FR_SOIR_PAGE_SIZE = 40

# Per-outlet URL rules for hits: keep when the URL holds any "require" substring (if given)
# and none of the "reject" substrings. Outlets without rules keep every hit.
URL_RULES = {
    "sa_mundo": {"require": [], "reject": ["/topics/"]},
    "es_diario": {"require": [".html", "smoda."], "reject": ["/tag/", "/pag/", "/album/"]},
    "us_coast": {"require": [], "reject": ["/entertainment-arts/gallery/", "/liveblog/"]},
    "fr_soir": {"require": [], "reject": ["/live/"]},
}

HIT_COLUMNS = [
    "seq", "source", "keyword", "page", "pos", "url", "title", "date", "hit_type", "api_status",
    "total",
]


def _hit(url, title=None, date=None, hit_type=None) -> Column:
    none = F.lit(None).cast("string")
    return F.struct(
        url.alias("url"),
        (title if title is not None else none).alias("title"),
        (date if date is not None else F.lit(None).cast("date")).alias("date"),
        (hit_type if hit_type is not None else none).alias("hit_type"),
    )


def _json_listing(source: str, body: Column) -> tuple[Column, Column, Column]:
    """(hits array, reported total text, API status) for one outlet's JSON listing."""
    none = F.lit(None).cast("string")
    if source in CUSTOM_SEARCH_SOURCES:
        j = F.from_json(body, schemas.CUSTOM_SEARCH)
        hits = F.transform(j["items"], lambda x: _hit(x["link"]))
        total = F.try_element_at(j["queries"]["request"], F.lit(1))["totalResults"]
        return hits, total, none
    if source == "us_record":
        j = F.from_json(body, schemas.RECORD_SEARCH)
        hits = F.transform(
            j["response"]["docs"],
            lambda x: _hit(x["web_url"], x["headline"]["main"], dates.first_chars_date(x["pub_date"])),
        )
        return hits, j["response"]["meta"]["hits"], j["status"]
    if source == "uk_herald":
        j = F.from_json(body, schemas.HERALD_SEARCH)
        hits = F.transform(j["response"]["results"], lambda x: _hit(x["webUrl"], hit_type=x["type"]))
        return hits, j["response"]["total"], none
    if source == "sg_strait":
        j = F.from_json(body, schemas.STRAIT_SEARCH)
        hits = F.transform(
            j["items"], lambda x: _hit(x["link"], date=dates.parse_date(x["pubdate"], "MMM d, yyyy"))
        )
        return hits, j["metadata"]["total"], none
    if source == "jp_morning":
        j = F.from_json(body, schemas.MORNING_SEARCH)
        hits = F.transform(
            j["goo"]["docs"],
            lambda x: _hit(x["URL"], date=dates.first_chars_date(x["ReleaseDate"], 8, "yyyyMMdd")),
        )
        return hits, j["goo"]["hit_num"]["num"], none
    if source == "jp_sun":
        j = F.from_json(body, schemas.SUN_SEARCH)
        hits = F.transform(
            j["content_elements"],
            lambda x: _hit(
                F.concat(F.lit(JP_SUN_ORIGIN), x["website_url"]),
                date=dates.first_chars_date(x["display_date"]),
            ),
        )
        return hits, j["total_count"], none
    raise ValueError(f"no JSON listing rules for {source}")


def _listing_context(df: DataFrame) -> DataFrame:
    return df.withColumn("keyword", F.col("meta")["keyword"]).withColumn(
        "page", F.col("meta")["page"].try_cast("int")
    )


def news_hits_json(responses: DataFrame) -> DataFrame:
    """One row per hit of every JSON search listing: position, URL and the reported total.

    Input: captured responses (any sources). Absent fields give null; nothing is filtered.
    """
    df = responses.where(
        (F.col("kind") == "listing") & F.col("source").isin(JSON_LISTING_SOURCES)
    ).select("seq", "source", "meta", "body")
    # One CASE yields (hits, total, status) together, so each body is decoded once.
    parsed_listing = None
    for source in JSON_LISTING_SOURCES:
        h, t, st = _json_listing(source, F.col("body"))
        value = F.struct(h.alias("hits"), t.alias("total"), st.alias("api_status"))
        cond = F.col("source") == source
        parsed_listing = F.when(cond, value) if parsed_listing is None else parsed_listing.when(cond, value)
    parsed = _listing_context(df).select(
        "seq", "source", "keyword", "page", parsed_listing.alias("x"),
    ).select(
        "seq", "source", "keyword", "page", "x.hits",
        F.col("x.total").try_cast("bigint").alias("total"), "x.api_status",
    )
    out = parsed.select(
        "seq", "source", "keyword", "page", F.posexplode("hits").alias("pos", "hit"),
        "total", "api_status",
    ).select(
        "seq", "source", "keyword", "page", "pos", "hit.url", "hit.title", "hit.date",
        "hit.hit_type", "api_status", "total",
    )
    return out.dropDuplicates(["seq", "pos"]).select(HIT_COLUMNS)


# HTML result pages: a records rule for the hits and a page rule for the reported total.
HTML_LISTING_RULES = {
    "us_coast": {
        "hits": Records("div.promo-wrapper", {
            "url": Field("a", attr="href"),
            "date_text": Field("p.promo-timestamp", attr="data-date"),
        }),
        "total_text": Field("span.search-results-module-count-desktop > b"),
    },
    "fr_soir": {
        "hits": Records("section.teaser--inline-picture", {
            "url": Field("a.teaser__link", attr="href"),
            "date_text": Field("time", attr="datetime"),
        }),
        "total_text": Field("a.river__pagination", which="last", strip=True),
    },
}


def news_hits_html(responses: DataFrame) -> DataFrame:
    """One row per hit of the HTML result pages of us_coast and fr_soir, in document order."""
    df = _listing_context(
        responses.where(
            (F.col("kind") == "listing") & F.col("source").isin(HTML_LISTING_SOURCES)
        ).select("seq", "source", "meta", "body")
    )
    parsed = df.select(
        "seq", "source", "keyword", "page",
        html_extract("body", HTML_LISTING_RULES, layout="source").alias("x"),
    )
    total = (
        F.when(
            F.col("source") == "us_coast",
            F.regexp_replace(F.col("x.total_text"), ",", "").try_cast("bigint"),
        ).when(
            F.col("source") == "fr_soir",
            F.col("x.total_text").try_cast("bigint") * FR_SOIR_PAGE_SIZE,
        )
    )
    out = parsed.select(
        "seq", "source", "keyword", "page", total.alias("total"),
        F.posexplode("x.hits").alias("pos", "hit"),
    ).select(
        "seq", "source", "keyword", "page", "pos", "hit.url",
        F.lit(None).cast("string").alias("title"),
        F.when(F.col("source") == "us_coast", dates.month_dot_day_year("hit.date_text"))
        .alias("date"),
        F.lit(None).cast("string").alias("hit_type"),
        F.lit(None).cast("string").alias("api_status"),
        "total",
    )
    return out.dropDuplicates(["seq", "pos"]).select(HIT_COLUMNS)


def news_hits(responses: DataFrame) -> DataFrame:
    """Hits of all ten outlets' listings, JSON and HTML, in one table."""
    return news_hits_json(responses).unionByName(news_hits_html(responses))


def url_allowed(rules: dict | None = None) -> Column:
    """The hit's URL has one of its outlet's required substrings and no rejected one."""
    rules = URL_RULES if rules is None else rules
    keep = F.lit(True)
    for source, rule in rules.items():
        cond = F.lit(True)
        if rule.get("require"):
            any_req = F.lit(False)
            for s in rule["require"]:
                any_req = any_req | F.col("url").contains(s)
            cond = cond & any_req
        for s in rule.get("reject", []):
            cond = cond & ~F.col("url").contains(s)
        keep = F.when(F.col("source") == source, cond).otherwise(keep)
    return F.col("url").isNotNull() & keep


def filter_urls(hits: DataFrame, rules: dict | None = None) -> DataFrame:
    """Apply each outlet's required and rejected URL substrings (case-sensitive)."""
    return hits.where(url_allowed(rules))


def hit_valid() -> Column:
    """The API marked the hit usable: per outlet, status OK, type article, a date and a URL."""
    src = F.col("source")
    cond = (
        F.when(src == "us_record", (F.col("api_status") == "OK") & F.col("date").isNotNull())
        .when(src == "uk_herald", F.col("hit_type") == "article")
        .when(src.isin("sg_strait", "jp_morning", "jp_sun"), F.col("date").isNotNull())
        .otherwise(F.lit(True))
    )
    return F.col("url").isNotNull() & F.coalesce(cond, F.lit(False))


def filter_valid_hits(hits: DataFrame) -> DataFrame:
    """Keep hits the API marked usable (``hit_valid``)."""
    return hits.where(hit_valid())


def filter_date_range(
    df: DataFrame, col: str, begin: dt.date | dt.datetime, end: dt.date | dt.datetime,
    closed: bool = False,
) -> DataFrame:
    """Keep rows with ``col`` in [begin, end) (or [begin, end] when ``closed``); nulls drop.

    For a timestamp column the bounds are instants of UTC wall-clock times; for a date column
    they are calendar days.
    """
    c = F.col(col)
    is_ts = isinstance(df.schema[col].dataType, T.TimestampType)
    lo = dates.utc_instant(begin) if is_ts else F.lit(begin)
    hi = dates.utc_instant(end) if is_ts else F.lit(end)
    upper = (c <= hi) if closed else (c < hi)
    return df.where(c.isNotNull() & (c >= lo) & upper)


def take_until_older(hits: DataFrame, begin: dt.date, group: list[str] | None = None) -> DataFrame:
    """In newest-first listings, keep hits until the first one dated before ``begin``.

    Groups are (source, keyword) by default; order within a group is (page, seq, pos); a null
    date counts as older. Instead of a running
    window over each group (one task per keyword, however hot), the first older hit of each group
    is found with a partial aggregate and the hits before it are kept by a join on the
    one-row-per-group cutoff table.
    """
    group = ["source", "keyword"] if group is None else group
    order = F.struct(
        F.coalesce(F.col("page"), F.lit(2**31 - 1)).alias("page"), F.col("seq"), F.col("pos")
    )
    ordered = hits.withColumn("_order", order)
    older = F.col("date").isNull() | (F.col("date") < F.lit(begin))
    cutoff = (
        ordered.where(older)
        .groupBy(*[F.col(g).alias(f"_k_{g}") for g in group])
        .agg(F.min("_order").alias("_cutoff"))
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in group]
    joined = ordered.join(cutoff, cond, "left")
    keep = joined.where(F.col("_cutoff").isNull() | (F.col("_order") < F.col("_cutoff")))
    return keep.select(*hits.columns)


def keyword_hit_counts(hits: DataFrame) -> DataFrame:
    """Each outlet's reported result total per keyword, from its latest listing (not a sum)."""
    return (
        hits.where(F.col("total").isNotNull())
        .groupBy("source", "keyword")
        .agg(F.max_by("total", "seq").alias("total"))
    )


def attach_context(articles: DataFrame, hits: DataFrame) -> DataFrame:
    """Carry each hit's keyword, headline and date onto the article fetched for it.

    Articles join on their ``request_url`` (the URL asked for, before redirects). Per
    (URL, keyword) the hit with the lowest (seq, pos) gives the title and date.
    """
    best = lowest_per_key(
        hits.where(F.col("url").isNotNull()),
        ["url", "keyword"],
        ["seq", "pos"],
        ["title", "date"],
    ).select(
        F.col("url").alias("_hit_url"), "keyword",
        F.col("title").alias("listing_title"), F.col("date").alias("listing_date"),
    )
    arts = articles.select("seq", "source", "request_url", "url").dropDuplicates(["seq"])
    joined = arts.join(best, arts["request_url"] == best["_hit_url"], "inner")
    return joined.select(
        "seq", "source", "url", "keyword", "listing_title", "listing_date"
    ).dropDuplicates(["seq", "keyword"])


# --- Article pages ---------------------------------------------------------------------------

# Extraction rules per page layout. A layout is a source, or a source and URL variant.
# "text" fields of titles and bodies are kept as on the page where the outlet is cleaned later.
ARTICLE_RULES = {
    "cn_global_3w": {
        "title": Field("h1.a-title"), "body": Field("div.a-con"), "date_text": Field("span.time"),
    },
    "cn_global": {
        "title": Field("div.t-container-title"), "body": Field("section"),
        "date_text": Field("p.time"),
    },
    "us_record": {
        "title": Field("h1[data-testid=headline]"), "body": Field("section[name=articleBody]"),
    },
    "uk_herald": {
        "title": Field("h1"), "body": Field("div.article-body-viewer-selector"),
        "date_text": Field(("label[for=dateToggle]", "div.dcr-18svo86")),
    },
    "us_coast": {
        "title": Field("h1.headline", strip=True),
        "body": Field(("div.rich-text-article-body", "div.rich-text-body"), strip=True),
        "date_text": Field("span.published-date-day", strip=True),
    },
    "sg_strait": {
        "title": Field("h1.headline", strip=True),
        "body": Field("div[itemprop=articleBody]", strip=True),
        "date_text": Field("li.story-postdate", strip=True),
    },
    "jp_morning_webronza": {"title": Field("h1", strip=True), "body": Field("div.entryBody", strip=True)},
    "jp_morning_book": {"title": Field("h1", strip=True), "body": Field("section.module-body", strip=True)},
    "jp_morning": {
        "title": Field("h1", which=1, strip=True),
        "body": Field(("div._3YqJ1", "div.ArticleBody"), strip=True),
    },
    "jp_sun": {
        "title": Field("h3.article-headline", strip=True),
        "body": Field("div.article-body", strip=True),
        "date_text": Field("time", attr="datetime"),
    },
    "sa_mundo": {
        "title": Field("h1#content", strip=True),
        "body": Field("div.bbc-19j92fr", which="all", sep="\n", trailing=True),
        "date_text": Field("time", attr="datetime"),
    },
    "fr_soir": {
        "title": Field("h1.article__title", strip=True),
        "body": Field(".article__content", strip=True),
        "date_text": Field('meta[property="og:article:published_time"]', attr="content"),
    },
    "es_diario_smoda": {
        "title": Field("h1"), "body": Field("div.entry-content__texto", strip=True),
        "date_text": Field("time[itemprop=datePublished]", attr="datetime"),
    },
    "es_diario": {
        "title": Field("h1"),
        "body": Field(
            ("#ctn_article_body", "#cuerpo_noticia", "div.atom.atom_single_excerpt"), strip=True
        ),
        "date_text": Field('meta[property="article:published_time"]', attr="content"),
    },
}


def article_layout(source: Column, url: Column) -> Column:
    """Which rule set reads a page: the source, refined by URL for outlets with several layouts."""
    return (
        F.when((source == "cn_global") & url.contains("3w."), F.lit("cn_global_3w"))
        .when((source == "jp_morning") & url.contains("webronza"), F.lit("jp_morning_webronza"))
        .when((source == "jp_morning") & url.contains("book"), F.lit("jp_morning_book"))
        .when((source == "es_diario") & url.contains("smoda."), F.lit("es_diario_smoda"))
        .otherwise(source)
    )


def _article_date(source: Column, raw: Column, meta: Column) -> Column:
    return (
        F.when(source.isin("cn_global", "jp_sun", "sa_mundo", "fr_soir", "es_diario"),
               dates.first_chars_date(raw))
        .when(source == "uk_herald", dates.herald_date(raw))
        .when(source == "us_coast", dates.month_dot_day_year(raw))
        .when(source == "sg_strait", dates.strait_article_date(raw))
        .when(source.isin("us_record", "jp_morning"), dates.first_chars_date(meta["date"]))
    )


def news_articles(responses: DataFrame) -> DataFrame:
    """Title, body, date, keyword, outlet id and URL of every captured article page.

    One parse per page, rules chosen by layout. The listing supplies the title (us_record) and
    the date (us_record, jp_morning) through the request context in ``meta``. Pages missing a
    required element give null there; ``split_rejects`` separates them. Not deduplicated.
    """
    df = responses.where(
        (F.col("kind") == "article") & F.col("source").isin(NEWS_SOURCES)
    ).select("seq", "source", "url", "meta", "body")
    layout = article_layout(F.col("source"), F.col("url"))
    parsed = df.select(
        "seq", "source", "url", "meta",
        html_extract("body", ARTICLE_RULES, layout=layout).alias("x"),
    )
    outlet = F.create_map(*[v for k, n in OUTLETS.items() for v in (F.lit(k), F.lit(n))])
    title = F.when(
        F.col("source") == "us_record",
        F.when(F.col("x.title").isNotNull(), F.col("meta")["title"]),
    ).otherwise(F.col("x.title"))
    return parsed.select(
        "seq",
        F.col("source"),
        outlet[F.col("source")].alias("outlet_id"),
        F.col("meta")["keyword"].alias("keyword"),
        _article_date(F.col("source"), F.col("x.date_text"), F.col("meta")).alias("date"),
        title.alias("title"),
        F.col("x.body").alias("body"),
        "url",
    )


def dedup_articles(articles: DataFrame, order_by: str = "seq") -> DataFrame:
    """Clean title and body, hash them, and keep one article per content hash (lowest order)."""
    cleaned = (
        articles.where(F.col("title").isNotNull() & F.col("body").isNotNull())
        .withColumn("title", text.clean_text("title"))
        .withColumn("body", text.clean_text("body"))
        .withColumn("hash", text.content_hash("title", "body"))
    )
    others = [c for c in cleaned.columns if c not in ("hash", order_by)]
    return lowest_per_key(cleaned, ["hash"], [order_by], others)


def tag_rejects(df: DataFrame, required: list[tuple[str, str]]) -> DataFrame:
    """Add ``reason`` (the first missing required field's reason, else null) and ``accepted``.

    ``required`` lists (column, reason) pairs in test order; a null column is missing.
    """
    reason = None
    for col, why in required:
        cond = F.col(col).isNull()
        reason = F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why))
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def split_rejects(df: DataFrame, required: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Split rows on required fields: (accepted, rejects), each with ``accepted`` and ``reason``.
    Every input row lands in exactly one branch. To compute the input once for both branches,
    write ``tag_rejects`` partitioned by ``accepted`` instead."""
    tagged = tag_rejects(df, required)
    return tagged.where(F.col("accepted")), tagged.where(~F.col("accepted"))
