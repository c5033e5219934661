"""Quality scores by similarity-weighted votes of labelled neighbours in a latent space.

A text's terms are hashed character trigrams, character-shape four-grams and repeated word
sequences. Latent semantic analysis of a bounded sample of labelled texts gives a projection;
the sample's vectors and labels are broadcast, and every document is compared with all of
them by exact cosines, block by block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstat.llm import words
from parcelstat.llm.sampling import sampled_rows

TRIGRAMS, SHAPES, REPEATS = 1024, 512, 2  # columns of the term table, by kind
SEGMENT = 1 << 20
BLOCK = 256  # documents compared at once

_random = np.random.RandomState(11)
_letters = np.arange(256)
_letters[65:91] += 32
_letters[48:58] = 48
_shapes = np.arange(256)
_shapes[97:123] = 97
_shapes[128:] = 97
_shapes[65:91] = 65
_shapes[48:58] = 48
_TRIGRAM_CODES = [_random.randint(0, TRIGRAMS, 256).astype(np.uint16)[_letters] for _ in range(3)]
_SHAPE_CODES = [_random.randint(0, SHAPES, 256).astype(np.uint16)[_shapes] for _ in range(4)]


def _counts(text: np.ndarray, codes: list[np.ndarray], columns: int) -> np.ndarray:
    """Counts of the hashed n-grams of a text's bytes."""
    total, n = np.zeros(columns), len(codes)
    for at in range(0, max(len(text) - n + 1, 0), SEGMENT):
        part = text[at:at + SEGMENT + n - 1]
        size = len(part) - n + 1
        hashed = codes[0][part[:size]]
        for k in range(1, n):
            hashed = hashed + codes[k][part[k:size + k]]
        total += np.bincount(hashed & np.uint16(columns - 1), minlength=columns)
    return total


def term_table(texts: pa.Array) -> np.ndarray:
    """One row of damped, length-normalised term counts per text; null and empty texts are zero."""
    data, offsets = words.text_bytes(texts)
    hashes, _, firsts = words.word_hashes(data, offsets)
    table = np.zeros((len(texts), TRIGRAMS + SHAPES + REPEATS), dtype=np.float32)
    for i in range(len(texts)):
        text, own = data[offsets[i]:offsets[i + 1]], hashes[firsts[i]:firsts[i + 1]]
        at = 0
        for codes, columns in ((_TRIGRAM_CODES, TRIGRAMS), (_SHAPE_CODES, SHAPES)):
            found = np.sqrt(_counts(text, codes, columns))
            table[i, at:at + columns] = found / (np.sqrt(found @ found) or 1)
            at += columns
        if len(own) > 1:
            table[i, at] = np.sqrt((own[1:] == own[:-1]).mean())
            triples = np.sort(own[:-2] * np.uint64(3) + own[1:-1] * np.uint64(5) + own[2:] * np.uint64(7))
            table[i, at + 1] = np.sqrt((triples[1:] == triples[:-1]).mean()) if len(triples) > 1 else 0
    return table


@dataclass
class NeighbourModel:
    mean: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15

    def latent(self, table: np.ndarray) -> np.ndarray:
        found = (table - self.mean) @ self.projection
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def scores(self, table: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by cosine. Texts without terms get 0."""
        out = np.zeros(len(table))
        near = min(self.neighbours, len(self.labels))
        for at in range(0, len(table), BLOCK):
            part = table[at:at + BLOCK]
            cosines = self.latent(part) @ self.vectors.T
            best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            weights = np.maximum(np.take_along_axis(cosines, best, axis=1), 1e-6) ** 4
            out[at:at + BLOCK] = (weights * self.labels[best]).sum(axis=1) / weights.sum(axis=1) * part.any(axis=1)
        return np.clip(out, 0, 1)


def fit_neighbours(docs: DataFrame, labels: DataFrame, most: int = 6000, dimensions: int = 48) -> NeighbourModel | None:
    """Fit on at most `most` labelled documents. `docs`: id, text; `labels`: id, label (0 or 1).

    Returns None if no labelled document has text. The sample's term rows (about 3 KB each)
    are all that reaches the driver.
    """
    chosen = sampled_rows(labels.where("id is not null and label is not null").select("id", "label"), "id", most)

    def make(batches):
        for batch in batches:
            table = term_table(batch.column(1)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in table], pa.binary())], names=["label", "terms"])

    rows = (docs.join(F.broadcast(chosen), "id").where("text is not null").select(F.col("label").cast("double"), "text")
            .mapInArrow(make, "label double, terms binary").toArrow())
    if not rows.num_rows:
        return None
    table = np.frombuffer(b"".join(rows.column("terms").to_pylist()), np.float16).reshape(rows.num_rows, -1).astype(np.float32)
    mean = table.mean(axis=0)
    _, axes = np.linalg.eigh((table - mean).T @ (table - mean))
    model = NeighbourModel(mean, np.ascontiguousarray(axes[:, ::-1][:, :dimensions]).astype(np.float32), table[:0], rows.column("label").to_numpy())
    model.vectors = model.latent(table)
    return model


def _score_batch(model: NeighbourModel | None, texts: pa.Array) -> np.ndarray:
    return model.scores(term_table(texts)) if model else np.full(len(texts), 0.5)


def quality_scores(docs: DataFrame, model: NeighbourModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and score: how likely label 1 is, from 0 to 1, judged by the whole text alone.

    Null and empty texts score 0. Without a model every text scores 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_score_batch(shared.value, batch.column(1)))], names=[id_col, "score"])

    narrow = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(make, f"`{id_col}` long, score double")


def good_documents(docs: DataFrame, model: NeighbourModel | None, least: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that score at least `least`, unchanged. Without a model all rows stay."""
    if model is None:
        return docs
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_score_batch(shared.value, batch.column(place)) >= least))

    return docs.mapInArrow(keep, docs.schema)
