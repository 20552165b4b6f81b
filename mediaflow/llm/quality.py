"""Quality classification by nearest labelled neighbours in a latent semantic space.

A text is described by how often each byte trigram occurs (hashed into ``FEATURES`` bins). The
labelled texts span a latent space of their strongest directions; every document is projected
into it, compared with all labelled vectors by exact cosine products in blocks, and its nearest
neighbours vote with their similarity as weight.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.llm.batches import map_batches
from mediaflow.llm.sampling import in_fold, labelled_ids
from mediaflow.sources.tables import table_path

FEATURES = 2048
BLOCK = 1 << 20  # bytes of a long text hashed at once
ROWS = 256  # documents in one block of cosine products


def trigram_counts(text: str | None) -> np.ndarray:
    """Dampened trigram counts of the whole text, as a unit vector (zeros without a trigram)."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(FEATURES, np.float32)
    for at in range(0, data.size, BLOCK):
        part = data[at : at + BLOCK + 2].astype(np.uint32)
        if part.size > 2:
            mixed = (part[:-2] * np.uint32(961) + part[1:-1] * np.uint32(31) + part[2:]) * np.uint32(2654435761)
            counts += np.bincount(mixed >> np.uint32(21), minlength=FEATURES)
    counts = np.log1p(counts)
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


@dataclass
class QualityModel:
    mean: np.ndarray  # mean trigram vector of the labelled texts
    axes: np.ndarray  # features by latent dimensions
    vectors: np.ndarray  # labelled texts by latent dimensions, unit length
    labels: np.ndarray  # 0 or 1 of each labelled text
    neighbours: int


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, labels: dict[int, int], dimensions: int = 64, neighbours: int = 15) -> QualityModel:
    """Build the latent space from the rows of ``docs(doc_id, text)`` named in ``labels``.

    ``labels`` is a bounded sample; its texts are reduced to ``FEATURES`` numbers each on the
    executors. One task there finds the axes, which takes much more memory than the model; only
    the model reaches the driver.
    """

    def start():
        return lambda ids, texts: (ids, [trigram_counts(t).tobytes() for t in texts])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        if rows:
            ids, texts = zip(*rows, strict=True)
            counts = np.frombuffer(b"".join(texts), np.float32).reshape(len(ids), FEATURES)
            del rows, texts
            mean = counts.mean(0)
            axes = np.linalg.eigh((counts - mean).T @ (counts - mean))[1][:, ::-1][:, :dimensions]
            marks = np.array([labels[i] for i in ids], np.float32)
            model = QualityModel(mean, axes, _unit((counts - mean) @ axes), marks, neighbours)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    chosen = docs.select("doc_id", "text").where(F.col("doc_id").isin(list(labels)))
    counted = map_batches(chosen, start, "doc_id long, counts binary").repartition(1)
    found = counted.mapInArrow(learn, "model binary").collect()
    if found:
        return pickle.loads(found[0].model)
    empty = np.zeros((FEATURES, dimensions), np.float32)
    return QualityModel(empty[:, 0], empty, empty[:0], empty[:0, 0], neighbours)


def scorer(model: QualityModel) -> Callable[[list[str | None]], np.ndarray]:
    """The scoring function of one worker: texts to scores from 0 to 1."""
    usual = float(model.labels.mean()) if model.labels.size else 0.5
    nearest = min(model.neighbours, model.labels.size)

    def score(texts: list[str | None]) -> np.ndarray:
        scores = np.full(len(texts), usual)
        for at in range(0, len(texts) if nearest else 0, ROWS):
            counts = np.array([trigram_counts(t) for t in texts[at : at + ROWS]])
            cosines = _unit((counts - model.mean) @ model.axes) @ model.vectors.T
            best = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
            weights = np.maximum(np.take_along_axis(cosines, best, 1), 0) ** 2 + 1e-9
            votes = (weights * model.labels[best]).sum(1) / weights.sum(1)
            scores[at : at + ROWS] = np.where(counts.any(1), np.clip(votes, 0, 1), usual)
        return scores

    return score


def classify(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score, predicted)`` for each row of ``docs(doc_id, text)``; no shuffle.

    ``score`` is the similarity-weighted share of 1 among the nearest labelled texts. A text
    without a trigram (null, empty, one or two bytes) resembles nothing and gets the share of 1
    among all labelled texts; without any labelled text every score is 0.5. ``predicted`` is 1
    from 0.5 on. Other columns are ignored.
    """

    def start():
        score = scorer(model)
        return lambda ids, texts: (ids, found := score(texts), (found >= 0.5).astype(np.int32))

    return map_batches(docs.select("doc_id", "text"), start, "doc_id long, score double, predicted int")


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, all columns, without a shuffle."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = scorer(model)
        for texts in batches:
            yield pa.array(of(texts.to_pylist()))

    return docs.where(score("text") >= 0.5)


def learned_model(spark: SparkSession, data_dir: str, docs: DataFrame, per_label: int = 1500) -> QualityModel:
    """A model from at most ``per_label`` texts of each value of ``labels.quality``.

    Documents of the held-out fold are never learned from.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~in_fold(3, 1))
    return fit(docs, labelled_ids(labels, "quality", per_label))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = learned_model(spark, data_dir, docs)
    return classify(docs, model).select("doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted")
