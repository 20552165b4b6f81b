"""Keys of a table that grows by the stream, so that a batch looks up its own keys only.

Keys lie in buckets by their hash. When the table outgrows its buckets, new keys go to a level with
twice as many, and older levels stay as they are. No bucket ever holds much more than ``per_bucket``
keys, so what a batch reads follows from its own size and not from that of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.operators.common import only_new
from mediaflow.operators.sinks import read_stored


class KeyStore:
    """The keys of the table at ``table_path``, kept at ``path``.

    Rows are written to the table first and their keys after that. A run that stopped in between left
    keys out, so opening the store adds those that the table has and the store has not. That reads
    all keys, once per run. The table has one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, table_path: str, keys: list[str], per_bucket: int = 1_000_000):
        self.spark, self.path, self.keys, self.per_bucket = spark, path, keys, per_bucket
        self.size, self.schema = 0, ""
        table = read_stored(spark, table_path)
        if table is not None:
            stored = table.select(*keys)
            self._describe(stored)
            known = read_stored(spark, path, self.schema)
            self.size = 0 if known is None else known.count()
            self.add(stored if known is None else only_new(stored, known, keys))

    def _describe(self, rows: DataFrame) -> None:
        types = dict(rows.dtypes)
        self.schema = ", ".join(f"`{key}` {types[key]}" for key in self.keys) + ", level int, bucket bigint"

    @property
    def level(self) -> int:
        """The level for new keys; level n has 2 ** n buckets."""
        return (max(self.size - 1, 0) // self.per_bucket).bit_length()

    def _bucket(self, level: int):
        return F.pmod(F.xxhash64(*self.keys), F.lit(1 << level))

    def add(self, rows: DataFrame) -> None:
        """Keep the keys of rows that have just been written to the table."""
        self._describe(rows)
        self.size += rows.count()
        level = self.level
        (
            rows.select(*self.keys)
            .withColumns({"level": F.lit(level), "bucket": self._bucket(level)})
            .repartition("bucket")
            .write.mode("append").partitionBy("level", "bucket").parquet(self.path)
        )

    def beside(self, rows: DataFrame) -> DataFrame | None:
        """The stored keys in the buckets that the keys of ``rows`` belong to; None if nothing is stored."""
        if not self.size:
            return None
        places = F.array(*[F.struct(F.lit(n).alias("level"), self._bucket(n).alias("bucket")) for n in range(self.level + 1)])
        touched: dict[int, list[int]] = {}
        for row in rows.select(F.inline(places)).distinct().collect():  # at most one row a bucket
            touched.setdefault(row.level, []).append(row.bucket)
        inside = F.lit(False)
        for level, buckets in touched.items():
            inside |= (F.col("level") == level) & F.col("bucket").isin(buckets)
        stored = read_stored(self.spark, self.path, self.schema)
        return stored.where(inside).select(*self.keys)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """The rows whose key is not in the table yet."""
        stored = self.beside(rows)
        return rows if stored is None else only_new(rows, stored, self.keys)
