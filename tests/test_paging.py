"""Next-page decisions and first requests on listings and seeds written for the test."""

from __future__ import annotations

import datetime as dt
import json

from mediaflow.operators import paging
from mediaflow.sources import read_table

SCHEMA = (
    "seq bigint, source string, kind string, request_url string, url string, status int, "
    "fetched_at timestamp, meta map<string,string>, body string"
)


def test_next_pages(spark):
    episodes = "".join(f"<li class='body__item' data-id='{i}'><a class='info__label'>Episode {i}</a></li>" for i in range(20))
    rows = [
        ("cn_global", "listing", "https://s.example/v1?q=k&page=1&src=1#x", {"keyword": "k", "page": "1"},
         json.dumps({"queries": {"nextPage": [{"startIndex": "11"}]}, "items": []})),
        ("cn_global", "listing", "https://s.example/v1?q=k&page=9&src=1", {"keyword": "k", "page": "9"},
         json.dumps({"queries": {"request": [{"totalResults": "5"}]}, "items": []})),
        ("uk_herald", "listing", "https://h.example/s?q=k&page=4", {"keyword": "k", "page": "4"},
         json.dumps({"response": {"total": "9", "results": []}})),
        ("video", "comments", "https://v.example/c?videoId=a&maxResults=100", {"video": "a"},
         json.dumps({"nextPageToken": "T/1", "items": []})),
        ("movie", "reviews", "https://m.example/title/tt1/reviews/_ajax", {"movie": "1"},
         "<div class='load-more-data' data-key='abc'></div>"),
        ("comic_b", "episodes", "https://t.example/series/2/episodes?page=1&sort=OLDEST", {"webtoon": "T2"},
         json.dumps({"data": {"body": f"<ul>{episodes}</ul>"}})),
        ("comic_a", "comments", "https://n.example/c?objectId=w_1_1&page=2", {"webtoon": "N1"},
         "_(" + json.dumps({"result": {"pageModel": {"lastPage": "3"}, "commentList": []}}) + ")_"),
    ]
    now = dt.datetime(2021, 1, 1)
    df = spark.createDataFrame([(i, s, k, u, u, 200, now, m, b) for i, (s, k, u, m, b) in enumerate(rows)], SCHEMA)
    got = {r["seq"]: (r["url"], r["page"]) for r in paging.next_page_requests(df).collect()}
    assert got == {
        0: ("https://s.example/v1?q=k&src=1&page=2", 2),
        3: ("https://v.example/c?videoId=a&maxResults=100&pageToken=T%2F1", None),
        4: ("https://m.example/title/tt1/reviews/_ajax?paginationKey=abc", None),
        5: ("https://t.example/series/2/episodes?sort=OLDEST&page=2", 2),
        6: ("https://n.example/c?objectId=w_1_1&page=3", 3),
    }


def test_first_requests(spark, sf_small):
    seeds = spark.createDataFrame(
        [(1, "uk_herald", "keyword", 0, "idol drama", None, None),
         (2, "movie", "url", 0, "https://m.example/title/tt0044556/?ref_=fn", None, None),
         (2, "movie", "id", 0, "0012345", None, None),
         (3, "video", "url", 0, "https://v.example/watch?v=vid003", None, None),
         (4, "fr_soir", "keyword", 0, "K-Pop", dt.date(2020, 1, 2), dt.date(2021, 6, 30)),
         (5, "jp_sun", "keyword", 0, 'the "best"', None, None),
         (6, "us_record", "keyword", 0, "K-pop", dt.date(2020, 1, 2), None),
         (7, "comic_a", "url", 0, "https://t.example/zh-hant/drama/x/list?title_no=7", None, None)],
        "job_id long, source string, seed_type string, pos int, seed string, begin date, end date",
    )
    templates = read_table(spark, sf_small, "request_templates")
    got = {(r["job_id"], r["kind"], r["url"]) for r in paging.build_requests(paging.seed_parents(seeds), templates).collect()}
    assert (1, "listing", "https://content.ukherald.example/search?q=idol+drama&page=1&src=3") in got
    assert (2, "movie", "https://www.moviedb.example/title/tt0044556") in got
    assert (2, "reviews", "https://www.moviedb.example/title/tt0012345/reviews/_ajax") in got
    assert (3, "video", "https://api.vidhub.example/v3/videos?part=snippet,statistics&id=vid003") in got
    assert (4, "listing", "https://www.lesoir-fr.example/recherche/?search_keywords=K-Pop&page=1"
            "&start_at=02%2F01%2F2020&end_at=30%2F06%2F2021") in got
    assert (5, "listing", 'https://api.jpsun.example/search?query={"kw": "the+%5C%22best%5C%22", "p": 1}') in got
    assert {url for job, _, url in got if job == 6} == {
        f"https://api.usrecord.example/svc/search/v2/articlesearch.json?q=K-pop&page={page}&src=2&begin_date=20200102"
        for page in range(1, 101)
    }
    assert (7, "series", "https://t.example/zh-hant/drama/x/list?title_no=7") in got


def test_first_requests_of_found_items(spark, sf_small):
    items = "<li class='body__item' data-id='63'><a class='info__label'>Episode 61 </a></li>"
    rows = [
        ("video", "channel_search", "https://v.example/search?channelId=c", {"channel": "c"},
         json.dumps({"items": [{"id": {"videoId": "vid1"}}]})),
        ("movie", "movie", "https://m.example/title/tt0000007/", {"movie": "0000007"}, "<h1>x</h1>"),
        ("comic_a", "series", "https://t.example/zh-hant/drama/3/list?title_no=3", {"webtoon": "N3"},
         "<h1 class='subj'>x</h1><span class='tx'>#1</span>"),
        ("comic_b", "series", "https://p.example/series/x/info", {"webtoon": "T2"},
         "<a class='js-subscribe-cnt' data-cnt='1' href='/series/subscribe?series_id=2'>+</a>"),
        ("comic_b", "episodes", "https://p.example/series/2/episodes?page=4", {"webtoon": "T2"},
         json.dumps({"data": {"body": f"<ul>{items}</ul>"}})),
    ]
    now = dt.datetime(2021, 1, 1)
    responses = spark.createDataFrame([(i, s, k, u, u, 200, now, m, b) for i, (s, k, u, m, b) in enumerate(rows)], SCHEMA)
    templates = read_table(spark, sf_small, "request_templates")
    built = paging.build_requests(paging.found_parents(responses), templates).collect()
    assert {(r["kind"], r["url"]): r["meta"] for r in built} == {
        ("video", "https://api.vidhub.example/v3/videos?part=snippet,statistics&id=vid1"): {"video": "vid1"},
        ("comments", "https://api.vidhub.example/v3/commentThreads?part=snippet,replies&videoId=vid1&maxResults=100"):
            {"video": "vid1"},
        ("reviews", "https://www.moviedb.example/title/tt0000007/reviews/_ajax"): {"movie": "0000007"},
        ("comments", "https://www.toonhub.example/comment/v1/list?objectId=w_3_1&templateId=or_tw&lang=zh&pageSize=100&page=1"):
            {"webtoon": "N3", "episode": "1"},
        ("episodes", "https://www.tapline.example/series/2/episodes?page=1&sort=OLDEST"): {"webtoon": "T2"},
        ("comments", "https://www.tapline.example/comment/63?page=1"): {"webtoon": "T2", "episode": "61"},
    }


def test_frontier_jobs_on_captured_tables(spark, sf_small):
    from mediaflow.functions import urls
    from mediaflow.plans import frontier

    built = frontier.build_requests(spark, sf_small)
    assert built.where("url IS NULL OR meta IS NULL").count() == 0
    todo = frontier.crawl_frontier(spark, sf_small)
    # Nothing already requested or fetched comes back, and every identity appears once.
    keys = todo.select(urls.url_key("url").alias("k"))
    assert keys.count() == keys.distinct().count()
    seen = (
        spark.read.parquet(f"{sf_small}/requests.parquet").select(urls.url_key("url").alias("k"))
        .unionByName(spark.read.parquet(f"{sf_small}/responses.parquet").select(urls.url_key("request_url").alias("k")))
    )
    assert keys.join(seen, "k", "left_semi").count() == 0
