"""Exact uniform shuffling of a table into shards of equal row counts.

How many rows each input partition sends to each shard is drawn first, as a matrix of
hypergeometric counts with exact row and column sums. Each partition permutes its rows and deals
them out by its row of the matrix; after the exchange every shard is permuted again. The result
is a uniform random permutation of the whole table, cut into shards whose sizes differ by one row
at most, with one exchange of the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from mediaflow.sources.tables import table_path

ROWS_PER_BLOCK = 1 << 16  # rows of a shard that one task orders at once, about
ROW_BITS = 33  # monotonically_increasing_id: partition above these bits, row below


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, drawn as a uniform shuffle would have them.

    Row sums are the partition sizes; column sums are equal up to one row.
    """
    total = sum(rows)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)])
    random = np.random.default_rng(seed)
    matrix = np.empty((len(rows), shards), np.int64)
    for line, n in zip(matrix, rows, strict=True):
        left, rest = n, room.sum()
        for s in range(shards):  # one hypergeometric draw per shard, from the room that is left
            rest -= room[s]
            line[s] = _draw(random, room[s], rest, left)
            left -= line[s]
        room -= line
    return matrix


def _draw(random: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows fall on ``good`` of ``good + bad`` places (hypergeometric)."""
    if max(good, bad) < 10**9:  # numpy's own limit
        return int(random.hypergeometric(good, bad, taken)) if taken else 0
    # Invert the distribution within 12 standard deviations; what lies beyond rounds to nothing.
    mean, places = taken * good / (good + bad), good + bad
    reach = 12 * (mean * bad / places * (places - taken) / (places - 1)) ** 0.5 + 12
    low, high = max(0, taken - bad, int(mean - reach)), min(good, taken, int(mean + reach))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (taken - k) / ((k + 1) * (bad - taken + k + 1)))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, random.random() * chances[-1]))


def shuffle_into_shards(df: DataFrame, shards: int = 16, seed: int = 20) -> DataFrame:
    """All rows and columns of ``df`` with ``shard`` (from 0) and ``slot``, the place in the shard.

    Slots run from 0 without a gap. Rows are never compared, so nulls, repeated rows and ties
    are rows like any others; columns named ``shard`` or ``slot`` are replaced. With fewer rows
    than shards some shards stay empty. ``df`` is read three times and must give the same rows in
    the same partitions each time, as a table read from files does; a row without a place in the
    matrix stops the job. Only the last pass reads data columns: the first counts rows, the
    second sizes the blocks in which a shard is ordered, so no task holds a whole shard. The
    matrix has a row per input partition and is broadcast.
    """
    spark = df.sparkSession
    found = df.select(F.spark_partition_id().alias("part")).groupBy("part").count().collect()
    parts = sorted((r["part"], r["count"]) for r in found)
    ends = np.cumsum(communication_matrix([n for _, n in parts], shards, seed), axis=1).tolist()
    matrix = spark.createDataFrame(
        [(part, line) for (part, _), line in zip(parts, ends, strict=True)], "__part int, __ends array<long>"
    )
    blocks = -(-sum(n for _, n in parts) // (shards * ROWS_PER_BLOCK)) or 1

    dealt = (
        df.drop("shard", "slot")
        .withColumns({"__first": F.rand(seed), "__second": F.rand(seed + 1)})
        .sortWithinPartitions("__first")
        .withColumn("__row", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("__row", ROW_BITS).cast("int"))
        .join(F.broadcast(matrix), "__part", "left")
        .withColumn("shard", _shard_of(F.col("__row").bitwiseAND((1 << ROW_BITS) - 1), F.col("__ends")))
        .withColumn("__block", (F.col("__second") * blocks).cast("int"))
        .drop("__part", "__first", "__ends")
    )
    sizes = dealt.groupBy("shard", "__block").agg(F.count("*").alias("__size"))
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "__block", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    order = Window.partitionBy("shard", "__block").orderBy("__second", "__row")
    return (
        dealt.withColumn("slot", F.row_number().over(order) - 1)
        .join(starts, ["shard", "__block"])
        .withColumn("slot", F.col("slot") + F.col("__start"))
        .select(*[c for c in df.columns if c.lower() not in ("shard", "slot")], "shard", "slot")
    )


def _shard_of(place: Column, ends: Column) -> Column:
    """The shard that a partition's row of the matrix gives to its row at ``place``."""
    known = F.coalesce(place < F.element_at(ends, -1), F.lit(False))
    shard = F.size(F.filter(ends, lambda end: end <= place))
    return F.when(known, shard).otherwise(F.raise_error(F.lit("the input changed between passes")).cast("int"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    dealt = shuffle_into_shards(spark.read.parquet(table_path(data_dir, "documents")), shards)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
