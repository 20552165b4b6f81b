"""Reports that join what the crawls captured across listings, pages, media and repeated captures.

Each report first reduces its inputs to narrow rows and aggregates them partially before the
shuffle, so a keyword, channel or conversation that holds a large share of all rows stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaflow.functions import dates, urls
from mediaflow.operators import microblog, news, video
from mediaflow.operators.common import distinct_by, in_order, lowest_per_key
from mediaflow.sources.tables import ok_status


def news_coverage(hits: DataFrame, articles: DataFrame) -> DataFrame:
    """Per (source, keyword): results reported and listed, and the usable ones by what became of them.

    ``hits`` are search hits; ``articles`` the article responses of any status. A usable URL is
    fetched if any response for it succeeded, failed if all responses failed, else missing.
    """
    usable = F.coalesce(news.url_allowed() & news.hit_valid(), F.lit(False))
    found = hits.groupBy("source", "keyword", "url").agg(
        F.bool_or(usable).alias("usable"),
        F.max(F.when(F.col("total").isNotNull(), F.struct("seq", "total"))).alias("latest"),
    )
    answers = articles.groupBy("source", F.col("request_url").alias("url")).agg(F.bool_or(ok_status()).alias("ok"))
    answered = found.join(answers, ["source", "url"], "left")
    return (
        answered.groupBy("source", "keyword")
        .agg(
            F.max("latest")["total"].alias("reported"),
            F.count("url").alias("listed"),
            F.count_if("usable").alias("usable"),
            F.count_if(F.col("usable") & F.col("ok")).alias("fetched"),
            F.count_if(F.col("usable") & ~F.col("ok")).alias("failed"),
            F.count_if(F.col("usable") & F.col("ok").isNull()).alias("missing"),
        )
        .where(F.col("listed") > 0)
    )


def hub_responses(raw: DataFrame, hubs: DataFrame) -> DataFrame:
    """Each hub account's tweet with the number, users and latest time of the captured mentions in
    its conversation."""
    date = dates.parse_utc_timestamp("datestamp")
    rows = raw.select("seq", "feed", "id", "user_id", "username", "conversation_id", date.alias("date"))
    tweets = microblog.first_per_tweet(rows.where(F.col("feed") == "timeline"))
    mentions = microblog.first_per_tweet(rows.where(F.col("feed") == "mentions"))
    # The first tweet of a conversation gives it its id and is no response to itself.
    responses = (
        mentions.where(F.col("conversation_id") != F.col("id").cast("string"))
        .groupBy(F.col("conversation_id").alias("tweet_id"))
        .agg(
            F.count(F.lit(1)).alias("responses"), F.countDistinct("user_id").alias("users"),
            F.max("date").alias("last_response"),
        )
    )
    tagged = microblog.tag_region(tweets, hubs, F.col("username")).select(
        F.col("id").cast("string").alias("tweet_id"), F.col("user_id").cast("string").alias("user_id"), "geo", "date"
    )
    return tagged.join(responses, "tweet_id", "left").fillna(0, ["responses", "users"])


def passing_failure(status: Column) -> Column:
    """A status that a later attempt may well not meet: timeouts, rate limits, server errors."""
    return status.isin(408, 429) | status.between(500, 599)


def retry_requests(responses: DataFrame) -> DataFrame:
    """Requests that never succeeded and whose last attempt (highest ``seq``) failed for a passing
    reason, as that attempt gives them. URLs that ask for the same thing are one request.

    Requests are chosen on narrow rows; only the last attempts of failed ones bring their context.
    """
    by_request = responses.groupBy(urls.url_key("request_url").alias("_id")).agg(
        F.countDistinct("seq").alias("attempts"), F.max("seq").alias("seq"),
        F.min("fetched_at").alias("first_attempt"), F.max("fetched_at").alias("last_attempt"),
        F.bool_or(F.col("status").between(200, 399)).alias("_done"),
    )
    last = responses.where(passing_failure(F.col("status"))).select("seq", "source", "kind", "request_url", "status", "meta")
    return by_request.where(~F.col("_done")).join(distinct_by(last, "seq"), "seq").select(
        "source", "kind", "request_url", "status", "attempts", "first_attempt", "last_attempt", "meta"
    )


def channel_audience(responses: DataFrame) -> DataFrame:
    """Per video channel: what its page reports, and the counters and comments of its captured videos."""
    captured = video.video_captures(responses).select("seq", "video_id", "channel_id", "view_count", "like_count")
    videos = lowest_per_key(captured, ["video_id"], ["seq"]).where(F.col("channel_id").isNotNull())
    comments = lowest_per_key(video.comment_rows(responses), ["comment_id"], ["seq", "pos"], ["video_id", "date"])
    per_video = comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("comments"), F.max("date").alias("last_comment"))
    audience = videos.join(per_video, "video_id", "left").groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("views"), F.sum("like_count").alias("likes"),
        F.sum("comments").alias("comments"), F.count("comments").alias("commented_videos"),
        F.max("last_comment").alias("last_comment"),
    )
    channels = video.video_channels(responses).select(
        "channel_id", "title", "subscriber_count", F.col("video_count").alias("reported_videos")
    )
    return channels.join(audience, "channel_id", "full").fillna(0, ["videos", "comments", "commented_videos"])


def counter_history(responses: DataFrame) -> DataFrame:
    """Versions of each video's view and like counts: runs of captures, by time, with equal counts."""
    counts = ["view_count", "like_count"]
    captures = distinct_by(video.video_captures(responses, "fetched_at").select("video_id", "fetched_at", "seq", *counts), "seq")
    ordered = in_order(captures, "video_id", ["fetched_at", "seq"], counts)
    same = F.col("previous").isNotNull()
    for name in counts:
        same = same & F.col(name).eqNullSafe(F.col("previous")[name])
    starts = ordered.where(~same).select(
        "video_id", *counts, F.col("place").alias("start"), (F.col("rows") + 1).alias("end"), "fetched_at"
    )
    versions = in_order(starts, "video_id", ["start"], ["start", "fetched_at", "view_count"])
    return versions.select(
        "video_id", F.col("place").cast("int").alias("version"), *counts,
        F.col("fetched_at").alias("valid_from"), F.col("next.fetched_at").alias("valid_to"),
        (F.coalesce("next.start", "end") - F.col("start")).alias("captures"),
        (F.col("view_count") - F.col("previous.view_count")).alias("views_added"),
    )


def readership(comments: DataFrame, series: DataFrame) -> DataFrame:
    """Per webcomic series and country of its commenting readers: comments, their share of the
    series' comments, and how far into the series they reach."""
    groups = comments.where(F.col("webtoon_id").isNotNull()).groupBy(
        "webtoon_id", F.coalesce("country", F.lit("")).alias("country")
    ).agg(
        F.count(F.lit(1)).alias("comments"), F.countDistinct("episode_no").alias("episodes"),
        F.max(F.col("episode_no").try_cast("int")).alias("last_episode"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )
    share = F.col("comments") / F.sum("comments").over(Window.partitionBy("webtoon_id"))
    titles = series.select("webtoon_id", "title", "subscriber")
    return groups.withColumn("share", share).join(titles, "webtoon_id", "left").select(
        "webtoon_id", "country", "title", "subscriber", "comments", "share",
        "episodes", "last_episode", "first_date", "last_date",
    )


# Length of the piece of a keyword that is looked up before the whole keyword is compared.
PIECE = 3


def keyword_items(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(item, keyword)`` for each of ``keywords(keyword)`` that a text of ``texts(item, texts)``
    contains, ignoring case. Keywords are lower case and of any number.

    Items meet only the keywords whose first characters occur in them: an equi-join on short pieces.
    """
    lower = F.transform("texts", lambda t: F.lower(F.coalesce(t, F.lit(""))))
    pieces = F.flatten(F.transform(lower, lambda t: F.regexp_extract_all(t, F.lit(f"(?s)(?=(.{{1,{PIECE}}}))"), F.lit(1))))
    starts = F.flatten(F.transform(F.array_distinct(pieces), lambda p: F.array(*[F.substring(p, 1, n + 1) for n in range(PIECE)])))
    present = texts.select("item", F.explode(F.array_distinct(starts)).alias("piece"))
    likely = present.join(keywords.select("keyword", F.substring("keyword", 1, PIECE).alias("piece")), "piece")
    return (
        likely.join(texts.select("item", lower.alias("texts")), "item")
        .where(F.exists("texts", lambda t: F.contains(t, F.col("keyword"))))
        .select("item", "keyword")
    )


def keyword_trend(items: DataFrame) -> DataFrame:
    """Per month, keyword and medium of ``items(medium, item, keyword, date)``: how many items, and
    their share of the medium's items of that month. Undated items drop."""
    dated = items.select("medium", "item", "keyword", F.trunc("date", "month").alias("month")).dropna(subset=["month"])
    by_item = dated.groupBy("month", "medium", "item").agg(F.collect_set("keyword").alias("keywords"))
    # Each item also counts once under a null keyword, which gives the month's total in the same pass.
    counts = by_item.select("month", "medium", F.explode(F.array_append("keywords", F.lit(None))).alias("keyword")).groupBy(
        "month", "keyword", "medium"
    ).agg(F.count(F.lit(1)).alias("items"))
    total = F.max(F.when(F.col("keyword").isNull(), F.col("items"))).over(Window.partitionBy("month", "medium"))
    return counts.withColumn("share", F.col("items") / total).where(F.col("keyword").isNotNull())
