"""Text quality by the votes of the most similar labelled documents.

Texts become latent-semantic vectors: counts of hashed byte trigrams and of words that
repeat the word before them, damped, weighted by rarity and projected on the strongest
directions of the labelled texts.  A bounded number of labelled vectors is broadcast;
every document is compared with all of them in blocks, and the labels of its nearest
neighbours count by their similarity.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.shingles import word_hashes

FEATURES = 2048
DIMENSIONS = 64
NEIGHBOURS = 15
#: Labelled documents that the classifier learns from at most.
LABELLED = 4000
#: Texts whose features are counted together.
BATCH = 64


def text_features(texts: list[str | None]) -> np.ndarray:
    """A row of damped feature counts for each text; NULL and empty texts have zeros."""
    encoded = [(t or "").encode("utf-8") for t in texts]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    data = np.frombuffer(b"".join(t + b"\n\n" for t in encoded), np.uint8)
    starts = np.cumsum(lengths + 2) - lengths - 2
    owner = np.repeat(np.arange(len(texts)), lengths + 2)
    wide = data.astype(np.uint32)
    code = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D))
    code = (code ^ code >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(21)
    inside = (np.arange(len(data) - 2) - starts[owner[:-2]]) < lengths[owner[:-2]]
    cells = owner[:-2] * FEATURES + np.minimum(code, FEATURES - 2).astype(np.int64)
    counts = np.bincount(cells[inside], minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)
    places, words = word_hashes(data)
    if len(words):
        of = owner[places]
        again = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
        counts[:, -1] = np.bincount(of[1:][again], minlength=len(texts)) * 8
    return np.log1p(counts).astype(np.float32)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class Neighbours:
    """Labelled vectors and the projection that makes vectors of features."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def learn(cls, features: np.ndarray, labels: np.ndarray) -> Neighbours:
        rarity = np.log((1 + len(features)) / (1 + (features > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = unit_rows(features * rarity)
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        directions = np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS])
        return cls(rarity, directions, unit_rows(weighted @ directions), labels.astype(np.float32))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 in the similarity-weighted votes, from 0 to 1."""
        features = text_features(texts)
        vectors = unit_rows(unit_rows(features * self.rarity) @ self.directions)
        similar = vectors @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0).astype(np.float64) ** 8 + 1e-9
        score = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.where(features.any(axis=1), np.clip(score, 0, 1), float(self.labels.mean()))


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame) -> Neighbours | None:
    """A classifier from at most ``LABELLED`` labelled documents that are not held out.

    The documents are drawn by a hash of their ids.  Without any, there is no classifier.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id"))).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(LABELLED)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                rows = text_features(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["doc_id", "quality", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "features": pa.binary()}))
        if rows.num_rows:
            order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
            found = np.stack([np.frombuffer(x.as_py(), np.float32) for x in rows["features"]])[order]
            model = Neighbours.learn(found, rows["quality"].to_numpy()[order])
            yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})

    # One task learns from the bounded number of rows, so the driver holds nothing but the model.
    learned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text").mapInArrow(
        features, "doc_id long, quality int, features binary").repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(learned.model) if learned else None


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``quality_score`` and ``quality_predicted``.

    The score reads nothing but the text.  NULL and empty texts get the share of label 1
    among the labelled documents; without labelled documents every score is 1.  Existing
    columns of these names are replaced; all rows stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels))
    kept = [c for c in docs.columns if c.lower() not in ("quality_score", "quality_predicted")]
    at = [c.lower() for c in kept].index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                texts = part.column(at).to_pylist()
                scores = model.value.score(texts) if model.value else np.ones(len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32))],
                    names=[*part.schema.names, "quality_score", "quality_predicted"])

    kept_docs = docs.select(*kept).withColumn(kept[at], F.col(kept[at]).cast("string"))
    schema = docs.select(*kept).schema.add("quality_score", "double").add("quality_predicted", "integer")
    return kept_docs.mapInArrow(score, schema)
