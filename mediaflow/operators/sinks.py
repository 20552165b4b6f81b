"""Insert-if-absent sinks: Parquet table folders, a relational table over JDBC, and feed files.

Stored rows are never updated: a key that is already stored keeps its first values, and a batch
that repeats a stored key adds nothing. This makes every write safe to replay after a failure:
the anti join against what is stored drops whatever the failed attempt already committed, and
Spark's file commit protocol never leaves a half-written job's files in the table folder. Each
table has one writer at a time.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from mediaflow.operators.common import dedup_first, only_new


def read_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table stored at ``path``, or None when nothing was written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the path now, so a missing folder is reported here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def new_rows(
    spark: SparkSession, df: DataFrame, path: str, key: list[str] | str, order_by: str | list[str] = "seq"
) -> DataFrame:
    """The rows ``append_new`` would add: first arrival per key, minus keys already stored."""
    keys = [key] if isinstance(key, str) else list(key)
    candidates = dedup_first(df, keys, order_by)
    stored = read_stored(spark, path)
    return candidates if stored is None else only_new(candidates, stored, keys)


def append_new(
    df: DataFrame, path: str, key: list[str] | str, order_by: str | list[str] = "seq",
    columns: list[str] | None = None,
) -> None:
    """Append to the Parquet table at ``path`` the rows whose key is not stored yet.

    Within ``df`` the earliest arrival (lowest ``order_by``) of each key wins. ``columns`` picks
    and orders the stored columns (the order column may be left out). Writing the same input
    twice gives the same table as writing it once.
    """
    spark = df.sparkSession
    rows = new_rows(spark, df, path, key, order_by)
    if columns is not None:
        rows = rows.select(*columns)
    rows.write.mode("append").parquet(path)


def key_ranges(df: DataFrame, key: str, parts: int, compared: str) -> list[str]:
    """Conditions that split a table's keys into up to ``parts`` reads, cut where those of ``df`` are cut evenly.

    Text starts at bounds that hold in any order a database may sort by: a row that is below no bound
    so far is at or above the last one, so every key meets a condition. Whole numbers sort alike
    everywhere, so only those between the least and greatest key of ``df`` are read. ``compared`` is the
    key as the database compares it.
    """
    kind = df.schema[key].dataType
    if not isinstance(kind, (StringType, IntegralType)):
        return ["1 = 1"]
    ranges = df.select(key).dropna().repartitionByRange(parts, key).groupBy(F.spark_partition_id().alias("part"))
    found = sorted((row.least, row.most) for row in ranges.agg(F.min(key).alias("least"), F.max(key).alias("most")).collect())
    if not found:
        return ["1 = 0"]
    if isinstance(kind, IntegralType):
        return [f"{compared} BETWEEN {least} AND {most}" for least, most in found]
    starts = [re.match(r"[A-Za-z0-9_-]*", least).group() for least, _ in found[1:]]  # nothing a literal has to escape
    bounds = [f"'{start}'" for start in dict.fromkeys(starts) if start]
    above = ["1 = 1", *[f"{compared} >= {bound}" for bound in bounds]]
    below = [*[f"{compared} < {bound}" for bound in bounds], "1 = 1"]
    return [f"{low} AND {high}" for low, high in zip(above, below, strict=True)]


def write_jdbc(
    df: DataFrame, url: str, table: str, key: list[str] | str, properties: dict | None = None,
    batch_size: int = 1000, order_by: str | list[str] | None = None, max_connections: int = 8,
    text_key: str | None = None,
) -> None:
    """The same insert-if-absent contract against a relational table.

    Existing keys are read once with a projected query, in ranges of the first key column so that
    several tasks share them, and removed by an anti join on the cluster. Only new rows are inserted,
    in JDBC batches of ``batch_size``. Reads and writes use at most ``max_connections`` connections
    each, so a large table cannot flood the database.

    Some databases store text in columns that they cannot compare. ``text_key`` is the first key column
    as an expression that yours can, such as ``CAST("id" AS VARCHAR(64))``; without it, one task reads
    the keys if the first is text.
    """
    keys = [key] if isinstance(key, str) else list(key)
    props = dict(properties or {})
    spark = df.sparkSession
    candidates = (dedup_first(df, keys, order_by) if order_by is not None else df.dropDuplicates(keys)).persist()
    rows = candidates
    try:
        # Column pruning sends only the key columns' SELECT to the database, quoted by the
        # dialect, so no stored payload crosses the network.
        spark.read.jdbc(url, table, properties=props).schema
    except Exception as exc:  # a missing table means nothing is stored yet
        if "exist" not in str(exc).lower():
            raise
    else:
        quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(keys[0])
        text = isinstance(rows.schema[keys[0]].dataType, StringType)
        ranges = ["1 = 1"] if text and text_key is None else key_ranges(rows, keys[0], max_connections, text_key or quoted)
        rows = only_new(rows, spark.read.jdbc(url, table, predicates=ranges, properties=props).select(*keys), keys)
    (
        rows.write.mode("append")
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(max_connections))
        .jdbc(url, table, properties=props)
    )
    candidates.unpersist()


# Writing and reading must agree on these, or values change on the way. Null is written as a code
# point that Unicode keeps out of text, so no value can be taken for it.
CSV_VALUES = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\ufdd0",
}


def export_feed(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a UTF-8 feed folder: CSV (nested values as JSON text), JSON lines, or XML.

    CSV quotes values holding commas, quotes or newlines and doubles inner quotes, so reading it
    back with ``read_feed`` and the same schema returns the same values.
    """
    if fmt == "csv":
        flat = df.select(
            *[
                F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name)
                if f.dataType.typeName() in ("array", "struct", "map")
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
        (
            flat.write.mode("errorifexists")
            .option("header", True)
            .option("encoding", "UTF-8")
            .options(**CSV_VALUES)
            .csv(path)
        )
    elif fmt == "json":
        df.write.mode("errorifexists").json(path)
    elif fmt == "xml":
        df.write.mode("errorifexists").option("rowTag", "row").xml(path)
    else:
        raise ValueError(f"unknown feed format {fmt!r}")


def read_feed(spark: SparkSession, path: str, schema: str, fmt: str = "csv") -> DataFrame:
    """Read a feed written by ``export_feed`` with the given schema."""
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .options(**CSV_VALUES)
            .csv(path)
        )
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return spark.read.schema(schema).option("rowTag", "row").xml(path)
