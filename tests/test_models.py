"""Jobs without reference SQL against plain-Python versions of their rules, on the small scale
and the odd tables. Extraction itself is covered by the golden cases; these models start from
extracted rows or from the raw text and recompute the job's own logic."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import Counter, defaultdict

import pytest

from mediaflow.plans import logs, news
from mediaflow.sources import scan_responses

SCALES = ["sf0.01", "odd"]


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_take_until_older(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    hits = rows(news.news_hits_html(spark, sf).where("source = 'us_coast'"))
    groups = defaultdict(list)
    for h in hits:
        groups[h["keyword"]].append(h)
    begin = dt.date(2020, 6, 1)
    want = set()
    for group in groups.values():
        page = {}
        for h in group:
            page[h["seq"]] = h
        ordered = sorted(group, key=lambda h: (_page(spark, sf, h["seq"]), h["seq"], h["pos"]))
        for h in ordered:
            if h["date"] is None or h["date"] < begin:
                break
            want.add((h["seq"], h["pos"]))
    got = {(r["seq"], r["pos"]) for r in rows(news.take_until_older(spark, sf))}
    assert got == want


_PAGES = {}


def _page(spark, sf, seq):
    if sf not in _PAGES:
        df = spark.read.parquet(f"{sf}/responses.parquet").selectExpr("seq", "try_cast(meta['page'] AS INT) AS p")
        _PAGES[sf] = {r["seq"]: r["p"] for r in df.collect()}
    p = _PAGES[sf][seq]
    return p if p is not None else 2**31 - 1


@pytest.mark.parametrize("scale", SCALES)
def test_filter_urls_and_hit_counts(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    hits = rows(news.news_hits_json(spark, sf)) + rows(news.news_hits_html(spark, sf))
    rules = {
        "sa_mundo": lambda u: "/topics/" not in u,
        "es_diario": lambda u: (".html" in u or "smoda." in u) and not any(s in u for s in ["/tag/", "/pag/", "/album/"]),
        "us_coast": lambda u: "/entertainment-arts/gallery/" not in u and "/liveblog/" not in u,
        "fr_soir": lambda u: "/live/" not in u,
    }
    want = {(h["seq"], h["pos"]) for h in hits if h["url"] is not None and rules.get(h["source"], lambda u: True)(h["url"])}
    assert {(r["seq"], r["pos"]) for r in rows(news.filter_urls(spark, sf))} == want
    latest = {}
    for h in hits:
        if h["total"] is None:
            continue
        k = (h["source"], h["keyword"])
        if k not in latest or h["seq"] > latest[k][0]:
            latest[k] = (h["seq"], h["total"])
    assert {(r["source"], r["keyword"]): r["total"] for r in rows(news.keyword_hit_counts(spark, sf))} == {
        k: v[1] for k, v in latest.items()
    }


@pytest.mark.parametrize("scale", SCALES)
def test_attach_context(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    srcs = ["us_record", "jp_morning"]
    hits = [h for h in rows(news.news_hits_json(spark, sf)) if h["source"] in srcs]
    arts = {r["seq"]: r for r in rows(scan_responses(spark, sf, srcs, "article").select("seq", "source", "request_url", "url"))}
    best = {}
    for h in hits:
        k = (h["url"], h["keyword"])
        if h["url"] is not None and (k not in best or (h["seq"], h["pos"]) < best[k][0]):
            best[k] = ((h["seq"], h["pos"]), h)
    want = set()
    for a in arts.values():
        for (url, kw), (_, h) in best.items():
            if url == a["request_url"]:
                want.add((a["seq"], a["source"], a["url"], kw, h["title"], h["date"]))
    got = {tuple(r.values()) for r in rows(news.attach_context(spark, sf))}
    assert got == want


def _clean(s):
    return s.replace("\n", " ").replace('"', " ").strip()


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_and_keyword_counts(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    pages = rows(news.page_articles(spark.read.parquet(f"{sf}/pages.parquet")))
    best = {}
    for p in sorted(pages, key=lambda p: p["page_id"]):
        t, b = _clean(p["title"]), _clean(p["body"])
        h = hashlib.md5((t + b).encode("utf-8")).hexdigest()
        best.setdefault(h, (p["page_id"], p["url"], t, b))
    got = {r["hash"]: (r["page_id"], r["url"], r["title"], r["body"]) for r in rows(news.dedup_articles(spark, sf))}
    assert got == best
    counts = Counter()
    for page_id, url, t, b in best.values():
        m = re.search(r"://([^/?#:]*)", url or "")
        host = m.group(1).lower() if m else None
        for k in set(news.PAGE_KEYWORDS):
            if k in t or k in b:
                counts[(host, k)] += 1
    got = {(r["host"], r["keyword"]): r["articles"] for r in rows(news.keyword_article_counts(spark, sf))}
    assert got == dict(counts)


@pytest.mark.parametrize("scale", SCALES)
def test_split_rejects_by_text(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    pages = rows(scan_responses(spark, sf, "us_record", "article").select("seq", "body"))
    want = {}
    for p in pages:
        body = p["body"] or ""
        head = re.search(r"<h1[^>]*data-testid=['\"]headline['\"]", body)
        section = re.search(r"<section[^>]*name=['\"]articleBody['\"]", body)
        want[p["seq"]] = None if head and section else ("missing headline" if not head else "missing body")
    got = {r["seq"]: r["reason"] for r in rows(news.split_rejects(spark, sf))}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_log_summary_matches_report(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    want = set()
    fmt = "%Y-%m-%d %H:%M:%S"
    for r in rows(logs.crawl_log_report(spark, sf)):
        lid = r["log_id"]
        want.add((lid, "status", r["status"]))
        for k in ("start_time", "finish_time", "last_time"):
            want.add((lid, k, r[k].strftime(fmt) if r[k] else None))
        want.add((lid, "items", str(r["items"])))
        for prefix, col in (("level.", "level_counts"), ("response.", "response_counts"), ("error.", "error_counts")):
            for k, v in r[col].items():
                want.add((lid, prefix + k, str(v)))
    got = {(r["log_id"], r["name"], r["value"]) for r in rows(logs.log_summary(spark, sf))}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_herald_dates_by_text(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    pages = rows(scan_responses(spark, sf, "uk_herald", "article").select("seq", "body"))
    want = {}
    for p in pages:
        body = p["body"] or ""
        m = re.search(r"<label for='dateToggle'>([^<]*)</label>", body) or re.search(
            r"<div class='dcr-18svo86'>([^<]*)</div>", body)
        raw = m.group(1) if m else None
        date = None
        if raw is not None:
            try:
                date = dt.datetime.strptime(raw[4:-10], "%d %b %Y").date()
            except ValueError:
                date = None
        want[p["seq"]] = (raw, date)
    got = {r["seq"]: (r["raw"], r["date"]) for r in rows(news.normalize_dates(spark, sf))}
    assert got == want
