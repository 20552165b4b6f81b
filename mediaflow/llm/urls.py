"""URL allow and block lists as a sort-merge range join.

A host is written with its labels reversed (``www.example.org`` becomes ``org.example.www.``), so
a rule's host and all its subdomains are one interval of keys. Rules and pages are cut into the
same key ranges and sorted; a sweep over each range keeps the rules that are open at the current
key on a stack, nested as their intervals are, and looks only at those.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.llm.batches import map_batches
from mediaflow.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_ALL = "\U0010ffff"
SAMPLE = 4096  # about so many page keys are looked at to balance the ranges; results do not depend on them


class UrlRule(NamedTuple):
    verdict: str  # allow or block
    rule: str  # host and path prefix, like example.org/news/


RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """Labels in reverse, each closed by a dot: a host's key starts the keys of its subdomains."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages(page_id, url)``.

    ``rules(verdict, rule)`` may be of any size. A rule fits its host and all subdomains if the
    path starts with the rule's; of several that fit the longest wins, then the longer host, then
    ``block`` for a rule given with both verdicts. Pages that no rule fits get ``otherwise``, as
    do null URLs and those without ``://``, whose host and path are empty. Null rules are
    ignored, and so are other columns.

    Ranges are cut at sampled page keys. A host with many pages is cut several times; its pages
    are spread over all of those ranges and its rules copied to each.
    """
    wanted = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    judged = pages.select(F.col("page_id").cast("long"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("key", host_key(F.col("host")))
    # Keys are drawn by hash, so what reaches the driver does not grow with pages or partitions.
    below = min(SAMPLE * 2**64 // max(pages.count(), 1), 2**64 - 1) - 2**63
    keys = sorted(row.key for row in judged.where(F.xxhash64("page_id", "path") <= below).select("key").collect())
    cuts = [keys[i * len(keys) // wanted] for i in range(1, wanted)] if keys else []

    def place_pages():
        def place(ids, hosts, paths, keys):
            ranges = []
            for page, path, key in zip(ids, paths, keys, strict=True):
                first, last = bisect_left(cuts, key), bisect_right(cuts, key)
                ranges.append(first + crc32(f"{page} {path}".encode()) % (last - first + 1))
            return ranges, keys, [True] * len(ids), ids, hosts, paths, [None] * len(ids)

        return place

    def place_rules():
        def place(verdicts, hosts, paths, keys):
            rows = [
                (at, key, False, None, host, path, verdict)
                for verdict, host, path, key in zip(verdicts, hosts, paths, keys, strict=True)
                for at in range(bisect_left(cuts, key), bisect_right(cuts, key + AFTER_ALL) + 1)
            ]
            return tuple(zip(*rows, strict=True)) if rows else ([],) * 7

        return place

    split = rules.dropna(subset=["verdict", "rule"]).select(
        "verdict",
        F.translate(F.regexp_extract("rule", "^[^/]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract("rule", "/.*", 0).alias("path"),
    )
    split = split.withColumn("key", host_key(F.col("host")))
    row = "at int, key string, is_page boolean, page_id long, host string, path string, verdict string"
    both = map_batches(judged, place_pages, row).unionByName(map_batches(split, place_rules, row))
    ranges = both.repartition("at").sortWithinPartitions("at", "key", "is_page")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep = Sweep(otherwise)
        for batch in batches:
            found = [x for x in map(sweep.step, *(c.to_pylist() for c in batch.columns)) if x]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found, strict=True), [pa.int64(), *[pa.string()] * 4], strict=True)],
                    ["page_id", "host", "path", "rule", "verdict"],
                )

    return ranges.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


class Sweep:
    """Walks sorted rules and pages; the stack holds the rules whose interval is open."""

    def __init__(self, otherwise: str):
        self.otherwise = otherwise
        self.at: int | None = None
        # Key, host, verdict by path, and the lengths of the paths, negative and so longest first.
        self.open: list[tuple[str, str, dict[str, str], list[int]]] = []

    def step(self, at, key, is_page, page_id, host, path, verdict) -> tuple | None:
        """Take in a rule (None), or judge a page."""
        if at != self.at:
            self.at, self.open = at, []
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()
        if is_page:
            rule, verdict = max(self._fitting(path), key=lambda f: len(f[0]), default=(None, self.otherwise))
            return page_id, host, path, rule, verdict
        if not self.open or self.open[-1][0] != key:
            self.open.append((key, host, {}, []))
        *_, paths, sizes = self.open[-1]
        if -len(path) not in sizes:
            insort(sizes, -len(path))
        paths[path] = max(verdict, paths.get(path, ""))  # block sorts after allow
        return None

    def _fitting(self, path: str) -> Iterable[tuple[str, str]]:
        """The longest fitting rule of each open host, the most specific host first."""
        for _, host, paths, sizes in reversed(self.open):
            for size in sizes[bisect_left(sizes, -len(path)) :]:
                if path[:-size] in paths:
                    yield host + path[:-size], paths[path[:-size]]
                    break


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules on every captured page."""
    rules = spark.createDataFrame(list(RULES), "verdict string, rule string")
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")), rules)
