"""Golden cases for the page rules of every outlet and source, on pages written for the test."""

from __future__ import annotations

import datetime as dt
import json

from mediaflow.operators import media, news

SCHEMA = (
    "seq bigint, source string, kind string, request_url string, url string, status int, "
    "fetched_at timestamp, meta map<string,string>, body string"
)


def responses(spark, rows):
    now = dt.datetime(2021, 1, 1)
    full = [(i, s, k, u, u, 200, now, m, b) for i, (s, k, u, m, b) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


# Made-up article pages, one per layout of the ten outlets.
ARTICLES = [
    ("cn_global", "https://3w.cn.example/a", {}, "<h1 class='a-title'> T1 </h1><div class='a-con'>B1</div><span class='time'>2020-05-01 10:00</span>"),
    ("cn_global", "https://www.cn.example/a", {}, "<div class='t-container-title'>T2</div><section>B2</section><p class='time'>2020-05-02</p>"),
    ("us_record", "https://rec.example/a", {"title": "Listing title", "date": "2020-05-03T00:00:00+0000"},
     "<h1 data-testid='headline'>Page title</h1><section name='articleBody'>B3</section>"),
    ("uk_herald", "https://herald.example/a", {}, "<h1>T4</h1><div class='article-body-viewer-selector'>B4</div><label for='dateToggle'>Mon 4 May 2020 10.00 BST</label>"),
    ("us_coast", "https://coast.example/a", {}, "<h1 class='headline'>T5</h1><div class='rich-text-body'>B5</div><span class='published-date-day'>May 5, 2020</span>"),
    ("sg_strait", "https://strait.example/a", {}, "<h1 class='headline'>T6</h1><div itemprop='articleBody'>B6</div><li class='story-postdate'>PublishedMay 6, 2020, 5:00 am SGT</li>"),
    ("jp_morning", "https://morning.example/webronza/a", {"date": "2020-05-07"}, "<h1>T7</h1><div class='entryBody'>B7</div>"),
    ("jp_morning", "https://morning.example/articles/a", {"date": "2020-05-08"}, "<h1>site</h1><h1>T8</h1><div class='ArticleBody'>B8</div>"),
    ("jp_sun", "https://sun.example/a", {}, "<h3 class='article-headline'>T9</h3><div class='article-body'>B9</div><time datetime='2020-05-09T01:00:00Z'>x</time>"),
    ("sa_mundo", "https://mundo.example/a", {}, "<h1 id='content'>T10</h1><div class='bbc-19j92fr'>p1</div><div class='bbc-19j92fr'>p2</div><time datetime='2020-05-10T00:00:00Z'>x</time>"),
    ("fr_soir", "https://soir.example/a", {}, "<h1 class='article__title'>T11</h1><div class='article__content'>B11</div><meta property='og:article:published_time' content='2020-05-11T00:00:00Z'>"),
    ("es_diario", "https://smoda.diario.example/a", {}, "<h1>T12</h1><div class='entry-content__texto'>B12</div><time itemprop='datePublished' datetime='2020-05-12T00:00:00Z'>x</time>"),
    ("es_diario", "https://elpais.diario.example/a.html", {}, "<h1>T13</h1><div id='cuerpo_noticia'>B13</div><meta property='article:published_time' content='2020-05-13T00:00:00Z'>"),
]


def test_article_rules(spark):
    rows = [(s, "article", u, {"keyword": "k", **m}, b) for s, u, m, b in ARTICLES]
    got = {r["seq"]: r for r in news.news_articles(responses(spark, rows)).collect()}
    expected = [
        (" T1 ", "B1", dt.date(2020, 5, 1)), ("T2", "B2", dt.date(2020, 5, 2)),
        ("Listing title", "B3", dt.date(2020, 5, 3)), ("T4", "B4", dt.date(2020, 5, 4)),
        ("T5", "B5", dt.date(2020, 5, 5)), ("T6", "B6", dt.date(2020, 5, 6)),
        ("T7", "B7", dt.date(2020, 5, 7)), ("T8", "B8", dt.date(2020, 5, 8)),
        ("T9", "B9", dt.date(2020, 5, 9)), ("T10", "p1\np2\n", dt.date(2020, 5, 10)),
        ("T11", "B11", dt.date(2020, 5, 11)), ("T12", "B12", dt.date(2020, 5, 12)),
        ("T13", "B13", dt.date(2020, 5, 13)),
    ]
    for seq, (title, body, date) in enumerate(expected):
        assert (got[seq]["title"], got[seq]["body"], got[seq]["date"]) == (title, body, date), seq
        assert got[seq]["keyword"] == "k"


def test_listing_hits(spark):
    coast = ("<span class='search-results-module-count-desktop'><b>1,234</b> results</span>"
             "<div class='promo-wrapper'><a href='https://c.example/x?a=1&amp;b=2'>t</a>"
             "<p class='promo-timestamp' data-date='Sept. 5, 2020'>x</p></div>"
             "<div class='promo-wrapper'><a href='https://c.example/y'>t</a><p class='promo-timestamp' data-date='June 7, 2020'>x</p></div>")
    soir = ("<section class='teaser teaser--inline-picture'><a class='teaser__link' href='https://s.example/1'>a</a></section>"
            "<a class='river__pagination'>1</a><a class='river__pagination'> 7 </a>")
    rows = [("us_coast", "listing", "https://c.example/s", {"keyword": "k", "page": "1"}, coast),
            ("fr_soir", "listing", "https://s.example/s", {"keyword": "k", "page": "2"}, soir)]
    got = sorted(tuple(r) for r in news.news_hits_html(responses(spark, rows)).collect())
    assert got == [
        (0, "us_coast", "k", 1, 0, "https://c.example/x?a=1&b=2", None, dt.date(2020, 9, 5), None, None, 1234),
        (0, "us_coast", "k", 1, 1, "https://c.example/y", None, dt.date(2020, 6, 7), None, None, 1234),
        (1, "fr_soir", "k", 2, 0, "https://s.example/1", None, None, None, None, 280),
    ]


def test_reviews_and_comics(spark):
    reviews = ("<div class='lister-item-content'><div class='ipl-ratings-bar'><span>7</span><span>/10</span></div>"
               "<a class='title' href='/review/rw0042/'> Good &amp; \U0001F600 </a><span class='review-date'>5 May 2020</span>"
               "<div class='text show-more__control'> Body </div></div>"
               "<div class='lister-item-content'><a class='title' href='/review/rw0043/'>No bar</a></div>")
    tap = json.dumps({"data": {"html": "<div class='body__row'><a class='info__button' data-id='9'></a>"
                               "<div class='body__comment'>hi \U0001F600</div><p class='writer__date'>Dec 12, 2020</p></div>"}})
    toon = "_(" + json.dumps({"result": {"commentList": [{"commentNo": "5", "regTime": "2020-10-06T15:57:28+0900",
                                                          "lang": "en", "country": "TH", "contents": "yo"}]}}) + ")_"
    rows = [
        ("movie", "reviews", "https://m.example/title/tt0001/reviews/_ajax", {"movie": "0001"}, reviews),
        ("comic_b", "comments", "https://t.example/comment/1?page=1", {"webtoon": "T1", "episode": "3"}, tap),
        ("comic_a", "comments", "https://n.example/c?page=1", {"webtoon": "N1", "episode": "4"}, toon),
    ]
    df = responses(spark, rows)
    got = sorted(tuple(r) for r in media.movie_reviews(df).collect())
    assert got == [("0042", "0001", "Good & ", "Body", dt.date(2020, 5, 5), 7), ("0043", "0001", "No bar", None, None, None)]
    got = sorted(tuple(r) for r in media.comic_comments(df).collect())
    assert got == [("N1", "5", "4", "yo", dt.date(2020, 10, 6), "en", "TH"), ("T1", "9", "3", "hi ", dt.date(2020, 12, 12), "en", "US")]
