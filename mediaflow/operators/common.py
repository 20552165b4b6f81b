"""Operators shared by every domain: first-arrival dedup, insert-if-absent joins and unions.

"First" always means the lowest value of an explicit order column (``seq`` for captures), never
whatever row a shuffle happens to deliver first. Winners are chosen with ``min_by`` inside an
aggregate that Spark computes partially on the map side: a hot key (one account writing a tenth
of all rows) is reduced to one row per partition before the shuffle, so skew never lands whole on
one task, unlike a ``row_number`` window, which sends every row of a key to one task. (The
carried row holds text, so Spark runs it as a sort-based aggregate, which spills as needed.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def lowest_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], values: list[str] | None = None
) -> DataFrame:
    """One row per key: the values of the row with the lowest ``order_by`` tuple.

    Null keys form their own group. Output columns: keys, then ``order_by``, then ``values``.
    """
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order_by]
    carried = [c for c in order_by + values if c not in keys]
    winner = F.min_by(F.struct(*carried), F.struct(*order_by)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}") for c in carried])


def dedup_first(df: DataFrame, key: list[str] | str, order_by: list[str] | str = "seq") -> DataFrame:
    """One row per key, the earliest arrival (lowest ``order_by``) winning; all columns kept."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    out = lowest_per_key(df, keys, order)
    return out.select(df.columns)


def only_new(df: DataFrame, existing: DataFrame, key: list[str] | str) -> DataFrame:
    """Rows whose key is not yet in ``existing`` (exact, case-sensitive comparison)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(existing.select(*keys), keys, "left_anti")


def children_of_new_parents(
    children: DataFrame, new_parents: DataFrame, key: list[str] | str
) -> DataFrame:
    """Child rows whose parent key is among the newly written parents."""
    keys = [key] if isinstance(key, str) else list(key)
    return children.join(new_parents.select(*keys).distinct(), keys, "left_semi")


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name; a column missing from one input is null in its rows."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def distinct_by(df: DataFrame, key: list[str] | str) -> DataFrame:
    """One row per key among rows that are whole copies of each other (for example a replayed
    capture that repeats its ``seq``); which copy survives does not matter.

    Copies are removed with ``distinct``: every column is a grouping key of a hash aggregate,
    combined on the map side, so wide text columns never go through a sort-based aggregate.
    Tables with a map column (maps cannot be grouping keys) fall back to deduplicating on the
    key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if any(isinstance(f.dataType, MapType) for f in df.schema.fields):
        return df.dropDuplicates(keys)
    return df.distinct()


def in_order(df: DataFrame, key: str, order_by: list[str], values: list[str]) -> DataFrame:
    """Add each row's ``place`` (from 1) in its key's order, how many ``rows`` the key has, and the
    ``values`` of the ``previous`` and ``next`` row as structs (null at the ends).

    ``order_by`` must be unique within a key. Rows are cut into ranges of (key, order), so one key
    may hold any share of them: windows see one range each, and one row per range joins them up.
    """
    # The checkpoint fixes the sampled range limits, which a recomputed task might draw anew.
    ranged = df.repartitionByRange(key, *order_by).withColumn("_range", F.spark_partition_id()).checkpoint()
    value, order = F.struct(*values), F.struct(*order_by)
    across = Window.partitionBy(key).orderBy("_range")
    ranges = ranged.groupBy(key, "_range").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(value, order).alias("_first"), F.max_by(value, order).alias("_last")
    ).select(
        key, "_range", (F.sum("_n").over(across) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(key)).alias("rows"),
        F.lag("_last").over(across).alias("_previous"), F.lead("_first").over(across).alias("_next"),
    )
    inner = Window.partitionBy(key, "_range").orderBy(*order_by)
    placed = ranged.withColumns({
        "place": F.row_number().over(inner), "previous": F.lag(value).over(inner), "next": F.lead(value).over(inner),
    })
    return placed.join(ranges, [key, "_range"]).select(
        *df.columns, (F.col("place") + F.col("_before")).alias("place"), "rows",
        F.coalesce("previous", "_previous").alias("previous"), F.coalesce("next", "_next").alias("next"),
    )
