"""Bounded samples of labelled rows for fitting models on the driver, and fold tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

GROUP_LIMIT = 1000  # Spark cuts the groups of a window before the shuffle up to this many rows


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one fold: CRC32 of its doc_id as text, modulo ``folds``.

    A row without a doc_id is in no fold.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_ids(labelled: DataFrame, label: str, per_label: int) -> dict[int, object]:
    """``{doc_id: label}`` of at most ``per_label`` documents for each label, spread by a hash.

    Only ids and labels are read. Each label is dealt by the hash into parts of at most
    ``GROUP_LIMIT`` rows. Spark keeps only the first rows of a part in every partition before it
    shuffles, so a label that nearly all rows carry is no hot key. Rows with a null id or label
    are left out; a repeated doc_id keeps its smallest label.
    """
    parts = -(-per_label // GROUP_LIMIT)
    place = F.xxhash64("doc_id")
    order = Window.partitionBy(label, F.pmod(place, F.lit(parts))).orderBy(place, "doc_id")
    rows = (
        labelled.select("doc_id", label)
        .dropna()
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_label // parts)
        .collect()
    )
    return {row.doc_id: row[label] for row in sorted(rows, key=lambda r: (r.doc_id, r[label]), reverse=True)}
