"""Table-level extraction operators and the split of items into storage tables."""

from __future__ import annotations

import datetime as dt

from mediaflow.functions.html import Field
from mediaflow.operators import storage


def test_extract_fields_and_records(spark):
    # Made-up pages with a layout column.
    pages = spark.createDataFrame(
        [(1, "a", "<h1>A</h1><li class='i'>x</li><li class='i'>y</li>"), (2, "b", "<h2>B</h2>")],
        "id long, layout string, body string",
    )
    rules = {"a": {"title": Field("h1")}, "b": {"title": Field("h2")}}
    got = sorted(tuple(r) for r in storage.extract_fields(pages, rules, layout="layout").collect())
    assert [(r[0], r[3]) for r in got] == [(1, "A"), (2, "B")]
    recs = storage.extract_records(pages, "li.i", {"text": Field(":scope")})
    assert sorted((r["id"], r["pos"], r["text"]) for r in recs.collect()) == [(1, 0, "x"), (1, 1, "y")]


def test_forum_items_to_tables(spark):
    # A made-up submission with a stub, a padded body and an astral character.
    rows = [("p1", "t", "body \U0001F600", 1577947623.124, "kpop",
             [("c1", " hi ", 1577947624.0, False), ("c2", None, None, True)])]
    schema = ("id string, title string, selftext string, created_utc double, subreddit string, "
              "comments array<struct<id:string,body:string,created_utc:double,is_more:boolean>>")
    tables = storage.to_storage_tables(spark.createDataFrame(rows, schema), "forum")
    post = tables["forum_post"].collect()[0]
    assert (post["post_id"], post["body"], post["date"]) == ("p1", "body ", dt.datetime(2020, 1, 2, 6, 47, 3, 124000))
    assert [tuple(r)[:3] for r in tables["forum_comment"].collect()] == [("c1", "p1", "hi")]
