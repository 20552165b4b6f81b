"""Insert-if-absent sinks: replays add nothing, stored rows never change, feeds round-trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from mediaflow.operators import sinks


def test_append_new_twice_equals_once(spark, scratch):
    path = os.path.join(scratch, "t")
    first = spark.createDataFrame([(1, "a", 10), (2, "b", 11), (1, "a-later", 12)], "k int, v string, seq int")
    sinks.append_new(first, path, "k", "seq", ["k", "v"])
    sinks.append_new(first, path, "k", "seq", ["k", "v"])
    later = spark.createDataFrame([(1, "changed", 1), (3, "c", 2)], "k int, v string, seq int")
    sinks.append_new(later, path, "k", "seq", ["k", "v"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_ranges_of_text_cover_every_key_in_any_order(spark):
    names = [("b",), ("B",), ("a",), ("C",), ("c",), ("d1",), ("D2",), ("",), ("'",)]
    ranges = sinks.key_ranges(spark.createDataFrame(names, "key string"), "key", 5, "lower(key)")
    found = spark.createDataFrame(names, "key string").where(" OR ".join(f"({r})" for r in ranges))
    assert found.count() == len(names)


def test_feed_round_trip(spark, scratch):
    # A made-up post whose fields need quoting: commas, quotes, newlines and a null body.
    rows = [("p1", 'a, "quoted"\ntitle', [("c1", "x,\n\"y\"", dt.datetime(2020, 1, 1, 12)), ("c2", None, None)])]
    schema = "post_id string, title string, comments array<struct<comment_id:string,body:string,date:timestamp>>"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "feed")
    sinks.export_feed(df, path, "csv")
    back = sinks.read_feed(spark, path, "post_id string, title string, comments string", "csv")
    parsed = back.selectExpr("post_id", "title", f"from_json(comments, '{schema.split(', ', 2)[2].split(' ', 1)[1]}') AS comments")
    assert [tuple(r) for r in parsed.collect()] == [tuple(r) for r in df.collect()]


def test_json_and_xml_feeds_round_trip(spark, scratch):
    # A made-up post with a one-element comment list and a null body.
    rows = [("p1", "t", [("c1", None, dt.datetime(2020, 1, 1, 12))]), ("p2", "u", [])]
    schema = "post_id string, title string, comments array<struct<comment_id:string,body:string,date:timestamp>>"
    df = spark.createDataFrame(rows, schema)
    for fmt in ("json", "xml"):
        path = os.path.join(scratch, fmt)
        sinks.export_feed(df, path, fmt)
        back = sinks.read_feed(spark, path, schema, fmt)
        got = sorted((r["post_id"], r["title"], [tuple(c) for c in (r["comments"] or [])]) for r in back.collect())
        assert got == [("p1", "t", [("c1", None, dt.datetime(2020, 1, 1, 12))]), ("p2", "u", [])], fmt
