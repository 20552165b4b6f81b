"""Microblog feeds: typed tweets, region tags, hub mentions and located keyword tweets.

The client dump holds three feeds in one table (``timeline`` of hub accounts, ``mentions`` of
them, and ``keyword`` searches). One hub account writes about a tenth of all rows, so nothing here
groups or partitions by user: first-arrival choices are keyed by tweet id and reduced with partial
``min_by`` aggregates, and the lookups (hub accounts, search circles) are size-checked broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaflow.functions import dates, geo, text
from mediaflow.operators.common import lowest_per_key

# A mention is '@' followed by a maximal run of ASCII letters, digits and underscores.
MENTION_PATTERN = r"@([A-Za-z0-9_]+)"

# Width in degrees of the latitude bands used to join points to circles.
_BAND_DEG = 1.0
# Kilometres per degree of latitude on the sphere used for distances.
_KM_PER_DEG = geo.EARTH_RADIUS_KM * 3.141592653589793 / 180.0


def tweet_feeds(raw: DataFrame) -> DataFrame:
    """All feeds as one typed table; ids as decimal text, the time read as UTC."""
    return raw.select(
        "seq", "feed", "search",
        F.col("id").cast("string").alias("tweet_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("conversation_id").alias("body_id"),
        F.col("tweet").alias("body"),
        dates.parse_utc_timestamp("datestamp").alias("date"),
        "lang", "hashtags",
    )


def drop_retweets(tweets: DataFrame, col: str = "is_retweet") -> DataFrame:
    """Remove retweets; an unknown flag counts as not a retweet."""
    return tweets.where(~F.coalesce(F.col(col), F.lit(False)))


def hub_lookup(hubs: DataFrame) -> DataFrame:
    """Hub accounts keyed by lower-cased handle (copies of a handle collapse to one row)."""
    return hubs.select(
        F.lower("handle").alias("_handle_key"), "handle", "region"
    ).dropDuplicates(["_handle_key"])


def tag_region(df: DataFrame, hubs: DataFrame, handle: Column, default: str = "") -> DataFrame:
    """Add ``geo``: the region of the hub whose handle equals ``handle`` without case, else
    ``default``. The hub table is broadcast after a size check, so no side is shuffled."""
    lookup = (
        hub_lookup(hubs).select("_handle_key", F.col("region").alias("_hub_region"))
    )
    keyed = df.withColumn("_handle_key", F.lower(handle))
    joined = keyed.join(lookup, "_handle_key", "left")
    return joined.withColumn("geo", F.coalesce(F.col("_hub_region"), F.lit(default))).drop(
        "_handle_key", "_hub_region"
    )


def mentions_of(tweets: DataFrame, hubs: DataFrame, text_col: str = "tweet") -> DataFrame:
    """One row per (tweet id, hub handle) the tweet mentions by @handle, matched without case.

    Output: ``id``, ``handle`` as written in the hub table, ``region``.
    """
    mentioned = tweets.select(
        "id",
        F.explode(F.regexp_extract_all(F.col(text_col), F.lit(MENTION_PATTERN), F.lit(1))).alias("m"),
    ).select("id", F.lower("m").alias("_handle_key"))
    lookup = hub_lookup(hubs)
    return mentioned.join(lookup, "_handle_key").select("id", "handle", "region").dropDuplicates(
        ["id", "handle"]
    )


def _circle_bands(circles: DataFrame) -> DataFrame:
    """Each circle once per latitude band it can reach; a point farther in latitude than the
    radius is farther in distance too, so no containing circle is missed."""
    reach = F.col("radius_km") / F.lit(_KM_PER_DEG) + F.lit(1e-9)
    low = F.floor((F.greatest(F.col("lat") - reach, F.lit(-90.0))) / _BAND_DEG).cast("int")
    high = F.floor((F.least(F.col("lat") + reach, F.lit(90.0))) / _BAND_DEG).cast("int")
    return circles.select(
        F.col("region").alias("_region"), F.col("lat").alias("_c_lat"),
        F.col("lon").alias("_c_lon"), F.col("radius_km").alias("_radius"),
        F.explode(F.sequence(low, high)).alias("_band"),
    )


def within_regions(points: DataFrame, circles: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows whose point lies inside a named circle, with ``region`` and ``distance_km``.

    Circles are joined by latitude band (an equi-join) and then
    tested by great-circle distance, so each point meets only the few circles of its band
    instead of every circle. Rows without both coordinates drop.
    """
    usable = ~F.isnan(lat) & ~F.isnan(lon) & F.col(lat).isNotNull() & F.col(lon).isNotNull()
    located = points.where(F.coalesce(usable, F.lit(False))).withColumn(
        "_band", F.floor(F.col(lat) / _BAND_DEG).cast("int")
    )
    bands = _circle_bands(circles)
    joined = located.join(bands, "_band")
    dist = geo.haversine_km(F.col(lat), F.col(lon), F.col("_c_lat"), F.col("_c_lon"))
    return (
        joined.withColumn("distance_km", dist)
        .where(F.col("distance_km") <= F.col("_radius"))
        .withColumnRenamed("_region", "region")
        .drop("_band", "_c_lat", "_c_lon", "_radius")
    )


def stored_tweet_columns(df: DataFrame, body_id: bool = False) -> DataFrame:
    """Tweet rows as stored: ids as text, astral characters removed from the body."""
    cols = [
        F.col("id").cast("string").alias("rt_id" if body_id else "tweet_id"),
        F.col("user_id").cast("string").alias("user_id"),
    ]
    if body_id:
        cols.append(F.col("conversation_id").alias("body_id"))
    cols += [
        text.strip_astral("tweet").alias("body"), "lang", "geo",
        dates.parse_utc_timestamp("datestamp").alias("date"), "hashtags",
    ]
    return df.select("seq", *cols, "username", "name")


def first_per_tweet(rows: DataFrame) -> DataFrame:
    """The lowest-seq row of each tweet id, every column kept."""
    return lowest_per_key(rows, ["id"], ["seq"]).select(rows.columns)


def in_period(df: DataFrame, begin, end) -> DataFrame:
    """Rows whose ``datestamp`` read as UTC lies in [begin, end); unreadable times drop."""
    ts = dates.parse_utc_timestamp("datestamp")
    return df.where(ts.isNotNull() & (ts >= dates.utc_instant(begin)) & (ts < dates.utc_instant(end)))


def located_keyword_tweets(raw: DataFrame, circles: DataFrame) -> DataFrame:
    """Keyword-search rows that are not retweets and lie inside a circle (``geo`` its region)."""
    rows = drop_retweets(raw.where(F.col("feed") == "keyword"))
    inside = within_regions(rows, circles)
    return inside.withColumnRenamed("region", "geo").drop("distance_km")


def distinct_authors(raw: DataFrame) -> DataFrame:
    """Users of the timeline and keyword feeds (not mentions), named by their first row."""
    rows = raw.where(F.col("feed").isin("timeline", "keyword"))
    first = lowest_per_key(rows, ["user_id"], ["seq"], ["username", "name"])
    return first.select(F.col("user_id").cast("string").alias("user_id"), "username", "name")
