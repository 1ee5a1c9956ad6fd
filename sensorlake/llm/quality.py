"""Score the quality of texts by the labelled texts most like them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.toxicity import training_sample
from sensorlake.llm.words import slices, texts_of

# Terms are pairs of neighbouring characters.  Each small letter and each common
# sign is a kind of its own; capitals, digits and bytes beyond ASCII are one each
# or a few.
KINDS = 64
# Texts whose terms are counted together; each has a count for every pair.
TEXTS = 512
_KIND = np.zeros(256, np.int64)
_KIND[97:123] = np.arange(1, 27)
_KIND[65:91] = 27
_KIND[48:58] = 28
for _i, _sign in enumerate(b" \n\t.,;:!?'\"-_/\\|()[]{}<>=+*#%&$@"):
    _KIND[_sign] = 29 + _i
_KIND[128:] = 63


def term_counts(texts: pa.Array) -> np.ndarray:
    """How often each pair of character kinds occurs in each text, on a damped scale."""
    data, offsets = texts_of(texts)
    kinds = _KIND[data]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    terms = text[1:] * KINDS**2 + kinds[:-1] * KINDS + kinds[1:]
    counts = np.bincount(terms[text[1:] == text[:-1]], minlength=len(texts) * KINDS**2).reshape(len(texts), -1)
    share = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return np.sqrt(share).astype(np.float32)


class NeighbourVote:
    """Labelled texts as latent-semantic vectors, whose votes count by their similarity."""

    def __init__(self, texts: list[bytes], labels: list[int], dimensions: int = 24, neighbours: int = 25):
        self.labels = np.array(labels, np.float32)
        self.neighbours = min(neighbours, len(labels))
        if not len(labels):
            return
        batch = pa.record_batch({"text": pa.array(texts, pa.binary()).cast(pa.string())})
        terms = np.concatenate([term_counts(part.column("text")) for part in slices([batch], rows=TEXTS)])
        self.mean = terms.mean(0)
        terms -= self.mean
        # The main directions, by repeated multiplication of a few random ones.
        axes = np.random.default_rng(0).standard_normal((KINDS**2, 2 * dimensions)).astype(np.float32)
        for _ in range(8):
            axes, _ = np.linalg.qr(terms.T @ (terms @ axes))
        _, _, turn = np.linalg.svd(terms @ axes, full_matrices=False)
        self.axes = np.ascontiguousarray((axes @ turn.T)[:, :dimensions])
        self.vectors = self.unit(terms @ self.axes)

    @staticmethod
    def unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        likeness = self.unit((term_counts(texts) - self.mean) @ self.axes) @ self.vectors.T
        near = np.argpartition(-likeness, self.neighbours - 1, axis=1)[:, : self.neighbours]
        weight = np.maximum(np.take_along_axis(likeness, near, 1), 1e-3).astype(float) ** 4
        return (weight * self.labels[near]).sum(1) / weight.sum(1)


def score_quality(docs: DataFrame, labels: DataFrame, training_docs: int = 6000) -> DataFrame:
    """Share of good texts among the labelled ones most like each document.

    ``labels`` has doc_id and quality (1 for good).  At most ``training_docs``
    labelled documents are turned into vectors and sent to every task, where
    each whole document is compared with all of them.  Null and empty texts are
    compared like others, as texts without any terms; without usable labels
    every score is 0.5.  Each row is scored by itself, whatever its id; columns
    other than doc_id and text are ignored.  Returns doc_id and score.
    """
    model = docs.sparkSession.sparkContext.broadcast(NeighbourVote(*training_sample(docs, labels, "quality", training_docs)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=TEXTS):
            scores = model.value.score(batch.column("text")).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
