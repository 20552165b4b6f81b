"""URL rules: nested hosts and paths of many lengths against a plain search, whatever the sample."""

from __future__ import annotations

import random

from mediaflow.llm import urls


def test_verdicts_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(urls, "SAMPLE", 40)
    draw = random.Random(8)
    hosts = ["org", "a.org", "b.a.org", "aa.org", "com", "x.com"]
    paths = ["/", "/n", "/n/", "/n/1", "/n/12", "/m/long/path/"]
    rules = {(h, p): draw.choice(["allow", "block"]) for h in hosts for p in paths if draw.random() < 0.5}
    pages = [(n, f"http://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '3', 'z/?q=/n/1'])}") for n in range(600)]
    pages += [pages[0], (600, None), (601, "http://org/" + "n/" * 50_000), (602, "no scheme")]
    judged = urls.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string").repartition(9),
        spark.createDataFrame([(v, h + p) for (h, p), v in rules.items()], "verdict string, rule string"),
        otherwise="none",
    ).collect()
    assert len(judged) == len(pages)
    for row in judged:
        fits = [
            (len(h + p), h + p, v) for (h, p), v in rules.items()
            if (row.host == h or row.host.endswith("." + h)) and row.path.startswith(p)
        ]
        assert (row.rule, row.verdict) == (max(fits)[1:] if fits else (None, "none"))
