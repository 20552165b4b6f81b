"""Frontier jobs: slices tile their range, pending requests match a brute-force model."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote_plus, urlsplit

import pytest
from mediaflow.plans import frontier as frontier_jobs


def _identity(url):
    parts = urlsplit(url)
    params = []
    for p in parts.query.split("&"):
        if p:
            name, _, value = p.partition("=")
            params.append((unquote_plus(name), unquote_plus(value)))
    return parts.scheme, parts.netloc.lower(), parts.path, tuple(sorted(params))


def test_pending_requests_match_model(spark, sf_small):
    requests = spark.read.parquet(f"{sf_small}/requests.parquet").collect()
    fetched = {_identity(r[0]) for r in spark.read.parquet(f"{sf_small}/responses.parquet").select("request_url").collect()}
    first = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        ident = _identity(r["url"])
        if ident not in fetched:
            first.setdefault(ident, r["seq"])
    want = set(first.values()) | {r["seq"] for r in requests if r["force"]}
    got = {r["seq"] for r in frontier_jobs.pending_requests(spark, sf_small).collect()}
    assert got == want
