"""Text normalisation as JVM-side column expressions (they stay inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points outside the Basic Multilingual Plane (emoji, rare Han characters).
_ASTRAL = r"[\x{10000}-\x{10FFFF}]"

# Bodies that stand for a removed forum post or comment.
DELETION_MARKERS = ["[deleted]", "[removed]"]


# Every character Python's str.strip() removes (str.isspace): Unicode white space and the
# information separators U+001C to U+001F.
WHITE_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def ustrip(col: Column | str) -> Column:
    """Remove Unicode white space from both ends; inner runs stay. ``btrim`` with the set of
    white-space characters looks only at the ends, unlike a regular expression that tries
    every inner run of a long text."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def strip_astral(col: Column | str) -> Column:
    """The emoji filter: drop every character from U+10000 to U+10FFFF, keep everything else."""
    return F.regexp_replace(_c(col), _ASTRAL, "")


def clean_text(col: Column | str) -> Column:
    """News cleaning: each newline and each double quote becomes one space, then strip the ends."""
    return ustrip(F.translate(_c(col), '\n"', "  "))


def content_hash(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 of the columns joined with no separator (nulls as '')."""
    return F.md5(F.concat(*[F.coalesce(_c(c), F.lit("")) for c in cols]))


def is_deletion_marker(col: Column | str, strip: bool) -> Column:
    """True when the text is a deletion marker; comments compare after stripping, posts exactly."""
    value = ustrip(col) if strip else _c(col)
    return value.isin(DELETION_MARKERS)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
