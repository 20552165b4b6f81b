"""Jobs that must give the same tables however their input is stored or a run was cut short.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mediaflow.functions import dates
from mediaflow.operators import paging
from mediaflow.plans import microblog, news, streams
from mediaflow.sources.tables import read_table


def table_rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def folder_dir(spark, sf_small, tmp_path_factory):
    """The streamed tables, each as a folder of part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("responses", "log_lines"):
        read_table(spark, sf_small, name).repartitionByRange(3, F.monotonically_increasing_id()).write.parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return root


def test_log_stream_reads_folders(spark, sf_small, folder_dir):
    want = table_rows(streams.log_stats_stream(spark, sf_small).select("log_id", "items"))
    assert want and table_rows(streams.log_stats_stream(spark, folder_dir).select("log_id", "items")) == want


def test_rejects_carry_a_boolean(spark, sf_small):
    split = news.split_rejects(spark, sf_small)
    assert dict(split.dtypes)["accepted"] == "boolean"
    assert {r.accepted for r in split.collect()} <= {True, False}


def test_far_times_are_null(spark):
    df = spark.createDataFrame([(1e14,), (float("nan"),), (0.5,), (None,)], "t double")
    found = [r[0] for r in df.select(F.unix_micros(dates.epoch_seconds("t"))).collect()]
    assert found == [None, None, 500_000, None]


def test_keyword_links_survive_a_stop_between_writes(spark, sf_small, scratch, monkeypatch):
    tables = ("tweet", "tweet_keyword", "tweet_user")
    microblog.tweet_keyword_ingest(spark, sf_small, f"{scratch}/clean")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(microblog, "_ingest", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            microblog.tweet_keyword_ingest(spark, sf_small, f"{scratch}/cut")
    for _ in range(2):
        microblog.tweet_keyword_ingest(spark, sf_small, f"{scratch}/cut")
    for name in tables:
        clean, cut = (spark.read.parquet(f"{scratch}/{run}/{name}") for run in ("clean", "cut"))
        assert table_rows(cut) == table_rows(clean) != []


def test_next_page_of_us_coast_is_its_own_link(spark):
    rows = [
        (1, '<div class="promo-wrapper"><a href="/x">x</a></div><a rel="next" href="https://c.example/s?q=a&p=3">n</a>'),
        (2, '<div class="promo-wrapper"><a href="/x">x</a></div>'),
        (3, '<a rel="next" href="/s?p=4">n</a>'),
    ]
    pages = spark.createDataFrame(rows, "seq long, body string").select(
        "seq", F.lit("us_coast").alias("source"), F.lit("listing").alias("kind"), "body",
        F.lit("https://c.example/s?q=a&p=2").alias("request_url"),
        F.create_map(F.lit("page"), F.lit("2")).alias("meta"),
    )
    found = {r.seq: r.url for r in paging.next_page_requests(pages).collect()}
    assert found == {1: "https://c.example/s?q=a&p=3", 3: "https://c.example/s?p=4"}
