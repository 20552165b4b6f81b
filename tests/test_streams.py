"""The comment stream: batches of any size, late duplicates and restarts change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from mediaflow.streaming.keys import KeyStore


def test_a_batch_reads_few_keys_however_large_the_table(spark, scratch):
    table, keys = os.path.join(scratch, "table"), os.path.join(scratch, "keys")
    store = KeyStore(spark, keys, table, ["id", "part"], per_bucket=50)
    batch = spark.createDataFrame([(7, "a"), (100_007, "a")], "id long, part string")
    assert store.beside(batch) is None
    read = []
    for start in range(0, 3200, 400):
        rows = spark.range(start, start + 400).select("id", F.lit("a").alias("part")).coalesce(2)
        assert store.unseen(rows).count() == 400
        store.add(rows)
        assert [tuple(row) for row in store.unseen(batch).collect()] == [(100_007, "a")]
        read.append(store.beside(batch).count())
    assert store.size == 3200 and store.level == 6
    assert max(read) < 2 * 50 * 4  # two keys, buckets of about 50 on the four levels in use


def test_keys_missed_by_a_stopped_run_are_added_when_it_starts_again(spark, scratch):
    table, keys = os.path.join(scratch, "table"), os.path.join(scratch, "keys")
    spark.range(10).write.parquet(table)
    store = KeyStore(spark, keys, table, ["id"], per_bucket=3)
    spark.range(10, 15).write.mode("append").parquet(table)  # stopped before the keys were written
    assert store.unseen(spark.range(20)).count() == 10
    again = KeyStore(spark, keys, table, ["id"], per_bucket=3)
    assert again.size == 15 and sorted(r.id for r in again.unseen(spark.range(20)).collect()) == list(range(15, 20))
