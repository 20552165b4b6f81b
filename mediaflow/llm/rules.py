"""Quality rules: a threshold table compiled into one Spark projection.

Counts and verdict are built-in expressions, so the whole filter is one pass over the scan,
without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.sources.tables import table_path


class Rule(NamedTuple):
    """``low <= part / whole <= high`` must hold; part and whole name counts of ``counted``."""

    name: str
    part: str
    whole: str
    low: float
    high: float


# A document passes if every ratio is within its bounds.
RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2, 12),
    Rule("symbols_per_word", "n_symbols", "n_words", 0, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.06, 1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0, 0.5),
    Rule("capital_letters", "n_capitals", "word_chars", 0, 0.4),
)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to in is that it for was on are as with be by this from or an at "
    "der die und das von zu mit den ist ein eine nicht auch auf für im sich dem als "
    "le la les de des et un une est du que qui dans pour pas sur au par elle il "
    "el los las y en una por con su para del al se no lo"
).split()

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, which may refer to it many times."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.array_remove(F.split(spaced, " "), "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that the text holds twice or more.

    Windows are sorted by hash, so copies are neighbours; the positions of the copies are then
    sorted, and each adds the words that the next one does not cover. This stays near-linear on
    texts of any length.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, words[i + 1], words[i + 2]).alias("key"), i.alias("at")),
    )

    def copies(sorted_windows: Column) -> Column:
        same = lambda i, j: F.get(sorted_windows, i)["key"] == F.get(sorted_windows, j)["key"]
        return F.filter(
            sorted_windows, lambda w, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))
        )

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, added: total + added,
        )

    return _let(F.sort_array(windows), lambda w: _let(F.sort_array(copies(w)["at"]), covered))


def _counts(text: Column) -> Column:
    """All counts of one text as a struct of longs."""

    def per_line(lines: Column, words: Column) -> Column:
        size = F.size(words)
        counts = {
            "n_words": size,
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_lines": F.size(lines),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
            "n_capitals": F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in counts.items()])

    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    return _let(lines, lambda li: _let(words_of(text), lambda w: per_line(li, w)))


def _passes(rule: Rule, counts: Column) -> Column:
    part, whole = counts[rule.part], counts[rule.whole]
    return (part >= rule.low * whole) & (part <= rule.high * whole)


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict for each row of ``docs(doc_id, text)``.

    ``base_failed`` marks texts under 50 words and texts whose repeated three-word windows cover
    over half of the words; ``kept`` needs that test and every rule to pass, and ``failed_rules``
    names those that did not. A null text counts as empty and so fails. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    failed = F.array_compact(
        F.array(*[F.when(~_passes(rule, F.col("counts")), F.lit(rule.name)) for rule in rules])
    )
    few = F.col("counts.n_words") < MIN_WORDS
    repeated = 100 * F.col("counts.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("counts.n_words")
    return (
        docs.select("doc_id", _counts(text).alias("counts"))
        .select("doc_id", "counts.*", reduce(or_, [few, repeated]).alias("base_failed"), failed.alias("failed_rules"))
        .withColumn("kept", reduce(and_, [~F.col("base_failed"), F.size("failed_rules") == 0]))
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    judged = apply_rules(spark.read.parquet(table_path(data_dir, "documents")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])
