"""Predict the language of texts by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import held_out, table, training_texts

#: Training documents per language; bounds what the driver learns from.
DOCS_PER_LANGUAGE = 1000
CENTROIDS = 4
#: Character n-grams of one to three letters are counted in so many bins.
BINS = 1 << 11
#: Texts further from every centroid than all but this share of the training texts are rejected.
REJECTED_SHARE = 0.001


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the 1-, 2- and 3-grams of the lower-cased text.

    White space, digits and ASCII punctuation all count as one gap character. Long texts are counted in
    overlapping pieces, so memory stays bounded.
    """
    counts = np.zeros(BINS, dtype=np.int64)
    for start in range(0, len(text), 1 << 20):
        piece = text[max(0, start - 2):start + (1 << 20)].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        codes = np.where((codes < 97) | ((codes > 122) & (codes < 170)), np.uint32(32), codes)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        threes = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
        for grams in (codes[2 if start else 0:], pairs[1 if start else 0:], threes):
            counts += np.bincount((grams * np.uint32(0xC2B2AE35)) >> np.uint32(21), minlength=BINS)
    return counts


@dataclass
class Centroids:
    languages: list[str]  # of each centroid
    vectors: np.ndarray  # one row of length 1 for each centroid
    idf: np.ndarray
    least: float  # cosine under which a text is rejected

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF rows of length 1."""
        rows = np.log1p(counts.astype(np.float32)) * self.idf
        return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid (0 to 1), and whether that is too far to trust.

        ``und`` and 0 for a null text, a text without letters, or a model that has learned nothing.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return "und", 0.0, True
        likeness = self.vectors @ self.embed(ngram_counts(text))
        best = int(np.argmax(likeness))
        return self.languages[best], float(np.clip(likeness[best], 0, 1)), bool(likeness[best] < self.least)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: unit centroids of unit ``rows``, started from rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.array([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE, centroids: int = CENTROIDS) -> Centroids:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``) that are not held out and have a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts(t).astype("<u4").tobytes() for t in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(1), pa.array(counts, pa.binary())], names=["lang", "counts"])

    found = training_texts(docs, docs.select("doc_id", F.col("lang").cast("string").alias("label")), per_language).mapInArrow(run, "lang string, counts binary").toArrow().sort_by(
        [("lang", "ascending"), ("counts", "ascending")])
    langs = np.array(found["lang"].to_pylist(), dtype=object)
    if not len(langs):
        return Centroids([], np.zeros((0, BINS), np.float32), np.ones(BINS, np.float32), 0.0)
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), dtype="<u4").reshape(-1, BINS)
    idf = np.log((1 + len(langs)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
    model = Centroids([], np.zeros((0, BINS), np.float32), idf, 0.0)
    rows = model.embed(counts)
    each = [(lang, cluster(rows[langs == lang], centroids)) for lang in sorted(set(langs))]
    model.languages = [lang for lang, c in each for _ in c]
    model.vectors = np.vstack([c for _, c in each]).astype(np.float32)
    model.least = float(np.quantile((rows @ model.vectors.T).max(axis=1), REJECTED_SHARE))
    return model


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``, ``rejected``) for each row of ``docs`` (``doc_id``, ``text``).

    Whole texts are read. ``score`` is the cosine to the nearest centroid. A rejected text lies further from all
    centroids than nearly all training texts do; its language is the nearest all the same.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                                   pa.array([f[2] for f in found], pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, rejected boolean")


def documents_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag every document with its language, with a held-out fifth to judge the model by."""
    docs = table(spark, tables_dir, "documents")
    return identify(docs, fit(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
