"""Generic continuous ingestion: read captured files as a stream, transform each micro-batch
with the batch operators, and insert rows whose key is not stored yet.

A duplicate is rejected however late it arrives, because every batch is anti-joined against
the stored keys. They are kept in buckets, and a batch reads only those that its own keys belong to.
A batch replayed after a failure finds its own rows already stored and adds nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mediaflow.operators.common import dedup_first
from mediaflow.streaming.keys import KeyStore


def run_ingest_stream(
    spark: SparkSession,
    source_path: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
    out_dir: str,
    table: str,
    key: list[str] | str,
    order_by: list[str] | str,
    columns: list[str],
    max_files: int | None = None,
) -> None:
    """Stream every available Parquet file under ``source_path`` once (``availableNow``).

    ``transform`` turns the raw rows into candidate rows carrying ``order_by``; within a batch
    the lowest ``order_by`` per key wins. The table is ``out_dir/table``, its keys are in
    ``out_dir/keys-<table>`` and the checkpoint is ``out_dir/checkpoint-<table>``, so running again
    with the same ``out_dir`` resumes.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = transform(reader.parquet(source_path))
    path, keys = os.path.join(out_dir, table), [key] if isinstance(key, str) else list(key)
    store = KeyStore(spark, os.path.join(out_dir, f"keys-{table}"), path, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        candidates = dedup_first(batch, keys, order_by).persist()
        added = store.unseen(candidates).select(*columns).persist()
        added.write.mode("append").parquet(path)
        store.add(added)
        added.unpersist()
        candidates.unpersist()

    query = (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(out_dir, f"checkpoint-{table}"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
