"""Column expressions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from mediaflow.functions import dates, text, urls


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    got = one_col(spark, [' A "B"\nC ', "　\x1cx ", None, "", '""'], text.clean_text)
    assert got == ["A  B  C", "x", None, "", ""]


def test_strip_astral_keeps_bmp(spark):
    got = one_col(spark, ["a\U0001F600❤한\U00020BB7b", "plain", None], text.strip_astral)
    assert got == ["a❤한b", "plain", None]


def test_content_hash_has_no_separator(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("t", None)], "t string, b string")
    got = [r[0] for r in df.select(text.content_hash("t", "b")).collect()]
    assert got[0] == got[1] == hashlib.md5(b"abc").hexdigest()
    assert got[2] == hashlib.md5(b"t").hexdigest()


def test_epoch_seconds(spark):
    got = one_col(spark, [1577947623.124, float("nan"), None], dates.epoch_seconds, "double")
    assert got[0] == dt.datetime(2020, 1, 2, 6, 47, 3, 124000)
    assert got[1:] == [None, None]


def test_herald_date(spark):
    got = one_col(spark, ["Fri 5 Jun 2020 10.00 BST", "Mon 14 Sep 2020 09.30 BST", "junk", None], dates.herald_date)
    assert got == [dt.date(2020, 6, 5), dt.date(2020, 9, 14), None, None]


def test_month_dot_day_year(spark):
    got = one_col(spark, ["Sept. 5, 2020", "Jan. 9, 2021", "March 5, 2020", "nope"], dates.month_dot_day_year)
    assert got == [dt.date(2020, 9, 5), dt.date(2021, 1, 9), dt.date(2020, 3, 5), None]


def test_increment_param(spark):
    values = [
        "https://h.example/c?objectId=w_1&page=3&lang=en#top",
        "https://h.example/c?objectId=w_1",
        "https://h.example/c",
        "https://h.example/c?page=x",
        "https://h.example/c?a=%20b&page=9",
    ]
    got = one_col(spark, values, lambda c: urls.increment_param(c, "page"))
    assert got == [
        "https://h.example/c?objectId=w_1&page=4&lang=en#top",
        "https://h.example/c?objectId=w_1&page=1",
        "https://h.example/c?page=1",
        None,
        "https://h.example/c?a=%20b&page=10",
    ]


def test_url_identity_ignores_order_encoding_and_fragment(spark):
    values = [
        "https://H.example/s?q=idol+drama&page=2",
        "https://h.example/s?page=2&q=idol%20drama#top",
        "https://h.example/s?page=3&q=idol%20drama",
    ]
    got = one_col(spark, values, lambda c: F.to_json(urls.url_identity(c)))
    assert got[0] == got[1] != got[2]


def test_host_in(spark):
    values = ["https://www.ukherald.example/x", "https://notukherald.example/x", "http://UKHERALD.example:80/",
              "no-scheme.example/x", None]
    got = one_col(spark, values, lambda c: urls.host_in(c, ["ukherald.example"]))
    assert got == [True, False, True, False, False]
