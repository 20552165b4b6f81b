"""Extraction entry points over whole tables, and the split of items into storage tables.

``extract_fields`` and ``extract_records`` are the table-level forms of the HTML rule
extractor; ``to_storage_tables`` renames and splits extracted items into the tables they are
stored in, one ``select`` (and for children one ``explode``) per table over the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaflow.functions import dates, text
from mediaflow.functions.html import Records, html_extract


def extract_fields(pages: DataFrame, rules: dict, html_col: str = "body", layout: str | None = None) -> DataFrame:
    """Add one column per rule, read from each page with one parse per page.

    ``rules`` maps output names to ``Field`` rules, or, with ``layout`` naming a column, maps
    each layout value to its own rules. Pages keep all their other columns.
    """
    parsed = pages.withColumn("_x", html_extract(html_col, rules, layout=F.col(layout) if layout else None))
    names = sorted({n for spec in (rules.values() if layout else [rules]) for n in spec})
    return parsed.select(*pages.columns, *[F.col(f"_x.{n}").alias(n) for n in names])


def extract_records(pages: DataFrame, row_selector: str, rules: dict, html_col: str = "body") -> DataFrame:
    """One row per element matching ``row_selector``, with its 0-based position ``pos`` and
    one column per rule, read relative to that element."""
    spec = {"_records": Records(row_selector, rules)}
    exploded = pages.select(
        *pages.columns, F.posexplode(html_extract(html_col, spec)["_records"]).alias("pos", "_r")
    )
    return exploded.select(*pages.columns, "pos", *[F.col(f"_r.{n}").alias(n) for n in rules])


def to_storage_tables(items: DataFrame, entity: str) -> dict[str, DataFrame]:
    """Split extracted items into the tables they are stored in.

    ``forum``: raw submissions (one row per post with its comment list) to ``forum_post`` and
    ``forum_comment``. ``tweet``: typed tweets (``tweet_id``, ``user_id``, ``username``,
    ``name``, ...) to ``tweet`` and ``tweet_user``. Other entities are stored as they are.
    Persist ``items`` first when it is expensive: every table is a projection of it.
    """
    if entity == "forum":
        posts = items.select(
            F.col("id").alias("post_id"), "title", text.strip_astral("selftext").alias("body"),
            dates.epoch_seconds("created_utc").alias("date"), "subreddit",
        )
        comments = items.select(
            F.col("id").alias("post_id"),
            F.explode(F.filter("comments", lambda c: ~F.coalesce(c["is_more"], F.lit(False)))).alias("c"),
        ).select(
            F.col("c.id").alias("comment_id"), "post_id",
            text.strip_astral(text.ustrip(F.col("c.body"))).alias("body"),
            dates.epoch_seconds(F.col("c.created_utc")).alias("date"),
        )
        return {"forum_post": posts, "forum_comment": comments}
    if entity == "tweet":
        tweets = items.select("tweet_id", "user_id", "body", "lang", "geo", "date", "hashtags")
        users = items.select("user_id", "username", "name")
        return {"tweet": tweets, "tweet_user": users}
    return {entity: items}
