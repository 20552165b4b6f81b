"""Language identification with string kernels.

Texts are compared by a blended-spectrum presence kernel: the number of character n-grams
(n = 1 to ``longest``) that both contain, over the geometric mean of how many each contains. A
few labelled texts per language serve as Nyström landmarks; one-versus-rest kernel ridge
regression on the kernel values to them gives one score per language. Because the kernel is an
inner product of presence vectors, landmarks and ridge coefficients fold into one matrix of
n-grams by languages, and a batch of documents is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.llm.batches import map_batches
from mediaflow.llm.sampling import in_fold, labelled_ids
from mediaflow.sources.tables import table_path

SLOTS = 1 << 20  # n-grams are told apart by a hash of 20 bits
BLOCK = 1 << 18  # characters of a long text hashed at once
ROWS = 128  # documents in one matrix product
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def ngram_slots(text: str, longest: int) -> Iterator[np.ndarray]:
    """Hash slots of all n-grams of the lower-cased text, with repeats, in bounded pieces."""
    text = text.lower()
    for at in range(0, len(text), BLOCK):
        piece = text[at : at + BLOCK + longest - 1].encode("utf-32-le", "surrogatepass")
        chars = np.frombuffer(piece, "<u4").astype(np.uint64)
        grams = np.zeros(chars.size, np.uint64)
        for n in range(longest):
            if chars.size <= n:
                break
            grams = (grams[: chars.size - n] + chars[n:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            yield (grams >> np.uint64(44)).astype(np.int32)


@dataclass
class LanguageModel:
    languages: list[str]  # learned labels, in the order of the weight columns
    slots: np.ndarray  # hash slots of the landmarks' n-grams
    weights: np.ndarray  # n-grams by languages
    longest: int


def fit(examples: DataFrame, landmarks: int = 50, longest: int = 3, ridge: float = 1e-3) -> LanguageModel:
    """Learn from ``examples(text, lang)``, a bounded sample of whole labelled texts.

    The first ``landmarks`` texts per language are the Nyström landmarks. The executors reduce
    each text to its set of n-gram slots; only those reach the driver.
    """

    def start():
        def sets(texts, langs):
            return langs, [np.unique(np.concatenate([*ngram_slots(t, longest), np.empty(0, np.int32)])) for t in texts]

        return sets

    usable = examples.select("text", "lang").where(F.col("lang").isNotNull() & (F.length("text") > 0))
    rows = map_batches(usable, start, "lang string, slots array<int>").collect()
    rows.sort(key=lambda r: (r.lang, r.slots))
    languages = sorted({r.lang for r in rows})
    chosen, seen = [], dict.fromkeys(languages, 0)
    for i, row in enumerate(rows):
        if seen[row.lang] < landmarks:
            seen[row.lang] += 1
            chosen.append(i)
    if not chosen:
        return LanguageModel([], np.empty(0, np.int32), np.empty((0, 0), np.float32), longest)
    slots = np.unique(np.concatenate([rows[i].slots for i in chosen])).astype(np.int32)
    present = np.zeros((len(rows), slots.size), np.float32)
    for line, row in zip(present, rows, strict=True):
        line[np.flatnonzero(np.isin(slots, row.slots, assume_unique=True))] = 1
    present /= np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
    kernel = (present @ present[chosen].T).astype(np.float64)  # texts by landmarks
    target = np.array([[r.lang == lang for lang in languages] for r in rows], np.float64)
    system = kernel.T @ kernel + ridge * len(rows) * kernel[chosen]
    solved = np.linalg.lstsq(system, kernel.T @ target, rcond=None)[0]
    return LanguageModel(languages, slots, (present[chosen].T @ solved).astype(np.float32), longest)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row of ``docs(doc_id, text)``; no shuffle.

    The whole text is read. ``lang_pred`` is ``und`` with score 0 where the text is null or has
    no letter, or the model knows no language; ties go to the first language by name. Other
    columns are ignored.
    """

    def start():
        column = np.full(SLOTS, model.slots.size, np.int32)  # the last column takes unknown n-grams
        column[model.slots] = np.arange(model.slots.size)

        def score(ids, texts):
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if model.languages and t and LETTER.search(t)]
            for at in range(0, len(known), ROWS):
                rows = known[at : at + ROWS]
                present = np.zeros((len(rows), model.slots.size + 1), np.uint8)
                for line, i in zip(present, rows, strict=True):
                    for found in ngram_slots(texts[i], model.longest):
                        line[column[found]] = 1
                present = present[:, :-1].astype(np.float32)
                values = present @ model.weights / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
                scores[rows] = np.clip(values.max(1), 0, 1)
                for i, best in zip(rows, values.argmax(1), strict=True):
                    names[i] = model.languages[best]
            return ids, names, scores

        return score

    return map_batches(docs.select("doc_id", "text"), start, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str, per_language: int = 250) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    The model sees at most ``per_language`` whole texts of each language, none of them from the
    held-out fold.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = in_fold(4, 2)
    sample = labelled_ids(docs.where(~held_out), "lang", per_language)
    model = fit(docs.where(F.col("doc_id").isin(list(sample))))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
