"""Explicit-schema scans of the captured tables.

Every job starts here. Filters written right after a scan (source, kind, status) are pushed into
the Parquet reader by Catalyst, and only the referenced columns are read, so a job that needs one
source's listings never decodes the article bodies of the other nine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of one captured table: ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_pattern(data_dir: str, name: str) -> str:
    """A path pattern that only the table matches, for file streams.

    A stream may not start from a single file, but it may from a pattern; this one serves a table
    stored as one file and one stored as a folder of part files alike.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def ok_status(status: Column | None = None) -> Column:
    """A successful capture: HTTP status 200 to 299."""
    status = F.col("status") if status is None else status
    return status.between(200, 299)


def scan_responses(
    spark: SparkSession,
    data_dir: str,
    source: str | list[str] | None = None,
    kind: str | list[str] | None = None,
) -> DataFrame:
    """The successful captured responses of the given source(s) and kind(s).

    Copies of a replayed capture share a ``seq`` and are identical, so they are not removed here:
    callers extract first and deduplicate the much smaller extracted rows, which keeps the large
    ``body`` column out of any shuffle.
    """
    df = read_table(spark, data_dir, "responses")
    cond = ok_status()
    if source is not None:
        cond = cond & _eq_or_in(F.col("source"), source)
    if kind is not None:
        cond = cond & _eq_or_in(F.col("kind"), kind)
    return df.where(cond)


def _eq_or_in(col: Column, value: str | list[str]) -> Column:
    if isinstance(value, str):
        return col == value
    return col.isin(list(value))
