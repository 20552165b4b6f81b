"""Physical-plan checks: filters reach the scan, lookups are broadcast, no cross products,
one Python step per extraction, and a map-side group limit."""

from __future__ import annotations

from mediaflow.plans import crawl, frontier, microblog, news


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_filters_reach_parquet(spark, sf_small):
    text = plan(crawl.scan_responses(spark, sf_small))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(source), IsNotNull(kind)" in text
    assert "EqualTo(source,uk_herald)" in text and "EqualTo(kind,article)" in text


def test_lookups_are_broadcast_without_cross_products(spark, sf_small):
    for df in (microblog.within_regions(spark, sf_small), microblog.tag_region(spark, sf_small),
               frontier.search_grid(spark, sf_small)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BroadcastHashJoin" in plan(microblog.within_regions(spark, sf_small))
    assert "BroadcastHashJoin" in plan(microblog.tag_region(spark, sf_small))


def test_one_python_step_per_extraction(spark, sf_small):
    assert plan(news.news_articles(spark, sf_small)).count("ArrowEvalPython") == 1
    assert plan(news.dedup_articles(spark, sf_small)).count("ArrowEvalPython") == 1


def test_page_limit_is_applied_before_the_shuffle(spark, sf_small):
    assert plan(frontier.limit_pages(spark, sf_small)).count("WindowGroupLimit") == 2
