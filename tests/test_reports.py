"""Reports on small rows made here, and their laws on the captured tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from mediaflow import schemas
from mediaflow.operators import reports
from mediaflow.operators.common import in_order
from mediaflow.plans import news, reports as jobs


def test_news_coverage(spark):
    columns = "seq long, source string, keyword string, url string, total long, date date, api_status string, hit_type string"
    day = dt.date(2020, 1, 1)
    hits = [
        (1, "jp_morning", "k", "https://a/1", 10, day, None, None),
        (2, "jp_morning", "k", "https://a/1", 12, day, None, None),  # listed twice; the later total counts
        (2, "jp_morning", "k", "https://a/2", 12, day, None, None),
        (2, "jp_morning", "k", "https://a/3", 12, day, None, None),
        (2, "jp_morning", "k", "https://a/4", 12, None, None, None),  # undated, so not usable
        (3, "jp_morning", "K", "https://a/1", None, day, None, None),
        (4, "jp_morning", "none", None, 5, day, None, None),
    ]
    articles = [("jp_morning", "https://a/1", 500), ("jp_morning", "https://a/1", 200), ("jp_morning", "https://a/2", 404),
                ("jp_sun", "https://a/3", 200)]
    out = reports.news_coverage(
        spark.createDataFrame(hits, columns), spark.createDataFrame(articles, "source string, request_url string, status int")
    ).collect()
    assert {tuple(r) for r in out} == {("jp_morning", "k", 12, 4, 3, 1, 1, 1), ("jp_morning", "K", None, 1, 1, 1, 0, 0)}


def test_news_coverage_laws(spark, sf_small):
    rows = jobs.news_coverage_report(spark, sf_small).collect()
    totals = {(r.source, r.keyword): r.total for r in news.keyword_hit_counts(spark, sf_small).collect()}
    assert rows
    for r in rows:
        assert r.fetched + r.failed + r.missing == r.usable <= r.listed
        assert r.reported == totals.get((r.source, r.keyword))
    listed = news._all_hits(spark, sf_small).where("url is not null").select("source", "keyword", "url").distinct().count()
    assert sum(r.listed for r in rows) == listed


def test_retry_requests(spark):
    at = [dt.datetime(2020, 1, day) for day in range(1, 10)]
    rows = [
        (1, "s", "listing", "https://h/a?x=1&y=2", "u", 503, at[5], {"n": "1"}, None),
        (2, "s", "listing", "https://H/a?y=2&x=1#f", "u", 429, at[3], {"n": "2"}, None),
        (2, "s", "listing", "https://H/a?y=2&x=1#f", "u", 429, at[3], {"n": "2"}, None),  # a copy
        (3, "s", "article", "https://h/once-good", "u", 302, at[0], {}, None),
        (4, "s", "article", "https://h/once-good", "u", 500, at[1], {}, None),
        (5, "s", "article", "https://h/gone", "u", 500, at[0], {}, None),
        (6, "s", "article", "https://h/gone", "u", 404, at[1], {}, None),
    ]
    out = reports.retry_requests(spark.createDataFrame(rows, schemas.RESPONSES)).collect()
    assert [tuple(r) for r in out] == [("s", "listing", "https://H/a?y=2&x=1#f", 429, 2, at[3], at[5], {"n": "2"})]


def test_rows_in_order_across_ranges(spark):
    """One key holds most rows, so its rows lie in several ranges."""
    draw = random.Random(5)
    rows = [("hot", n, draw.choice([None, 1, 2])) for n in range(5000)] + [(f"k{n % 7}", n, n) for n in range(20)]
    df = spark.createDataFrame(draw.sample(rows, len(rows)), "key string, at int, value int").repartition(6)
    placed = in_order(df, "key", ["at"], ["at", "value"])
    got = {(r.key, r.at): (r.place, r.rows, r.previous and tuple(r.previous), r.next and tuple(r.next)) for r in placed.collect()}
    assert len(got) == len(rows)
    for key, group in itertools.groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0]):
        own = [None, *(r[1:] for r in group), None]
        for place in range(1, len(own) - 1):
            assert got[key, own[place][0]] == (place, len(own) - 2, own[place - 1], own[place + 1])


def test_readership(spark):
    day = dt.date(2020, 1, 1)
    comments = [("N1", "9", day, "KR"), ("N1", "10", None, "KR"), ("N1", "x", day, None), ("N1", "10", day, ""),
                ("T2", None, None, "US"), (None, "1", day, "US")]
    out = reports.readership(
        spark.createDataFrame(comments, "webtoon_id string, episode_no string, date date, country string"),
        spark.createDataFrame([("N1", "One", 5)], "webtoon_id string, title string, subscriber long"),
    ).collect()
    assert {tuple(r) for r in out} == {
        ("N1", "KR", "One", 5, 2, 0.5, 2, 10, day, day), ("N1", "", "One", 5, 2, 0.5, 2, 10, day, day),
        ("T2", "US", None, None, 1, 1.0, 0, None, None, None),
    }


def test_keyword_items_equal_a_plain_search(spark):
    draw = random.Random(3)
    texts = [(n, ["".join(draw.choices("aBc \n한", k=draw.choice([0, 2, 9, 40]))), draw.choice([None, "bca", ""])]) for n in range(200)]
    keywords = ["a", "bc", "c a", "abca", "한", "b\nc", "zzz"]
    found = reports.keyword_items(
        spark.createDataFrame(texts, "item int, texts array<string>"), spark.createDataFrame([(k,) for k in keywords], "keyword string")
    ).collect()
    wanted = [(n, k) for n, parts in texts for k in keywords if any(k in (p or "").lower() for p in parts)]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_keyword_trend_shares(spark):
    may, june = dt.date(2020, 5, 1), dt.date(2020, 6, 1)
    items = [("news", "1", "a", dt.date(2020, 5, 3)), ("news", "1", "b", dt.date(2020, 5, 3)), ("news", "1", "a", dt.date(2020, 5, 3)),
             ("news", "2", "a", dt.date(2020, 5, 31)), ("news", "3", "b", june), ("forum", "1", "b", may), ("forum", "2", "b", None)]
    out = reports.keyword_trend(spark.createDataFrame(items, "medium string, item string, keyword string, date date")).collect()
    assert {tuple(r) for r in out} == {(may, "a", "news", 2, 1.0), (may, "b", "news", 1, 0.5), (june, "b", "news", 1, 1.0),
                                       (may, "b", "forum", 1, 1.0)}


def test_keyword_trend_counts(spark, sf_small):
    trend = jobs.keyword_media_trend(spark, sf_small)
    assert {r.medium for r in trend.select("medium").distinct().collect()} == {"news", "forum", "microblog"}
    articles = news.news_article_ingest(spark, sf_small).where("date is not null").count()
    assert trend.where("medium = 'news'").agg(F.sum("items")).first()[0] == articles
    assert trend.where("share <= 0 or share > 1 or day(month) <> 1").isEmpty()
