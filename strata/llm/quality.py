"""Score the quality of texts with a Bradley-Terry model learned from preference pairs.

Every good document is preferred to every bad one. A pair's loss depends only on its two raw scores, so the pairs needn't be
formed: sums over the documents of each label and score tell the loss of all pairs and how to lower it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import held_out, stored, table

#: Raw scores this close are taken as equal while learning, and so many steps are told apart around 0.
STEP, STEPS = 1 / 32, 2048
#: Passes over the training documents, at most, and the weight of large weights in the loss.
PASSES, DECAY = 30, 0.001
#: A document is predicted good from this score on.
THRESHOLD = 0.3

#: Bytes by class: ASCII punctuation of running text, other ASCII symbols, digits, capitals, line ends.
CLASSES = [b".,;:'\"-()?", b"!#$%&*<>[\\]^`{|}~", b"0123456789", bytes(range(65, 91)), b"\n"]
SIZE = len(CLASSES) + 3
MEMBERS = np.array([[b in c for b in range(256)] for c in CLASSES]).T.astype(np.int64)


def features(text: str | None) -> np.ndarray:
    """What a text looks like, whatever its language: shares of symbols, repeats and word shapes.

    Small shares are spread by a logarithm, so a short bad passage in a long text still shows.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ MEMBERS
    n = max(1, len(words))
    twins = sum(map(eq, words, words[1:])) / n
    shares = [*(counts / max(1, len(raw))), twins, 1 - len(set(words)) / n, len(raw) / n / 100]
    return np.log1p(np.array(shares) * 1000)


@dataclass
class Ranking:
    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    cut: float  # the raw score at the quantile that parts bad from good

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.mean) / self.spread) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; THRESHOLD at the cut, rising with the odds of being preferred to a document there."""
        odds = np.clip(self.raw(rows) - self.cut, -30, 30)
        return 1 / (1 + np.exp(-odds) * (1 - THRESHOLD) / THRESHOLD)


def sums(rows: DataFrame, model: Ranking) -> list[np.ndarray]:
    """For bad and for good ``rows`` (``label``, ``features``): a line for each step of the raw score that occurs.

    It has the number of documents there, the sums of their scaled features, and those of the products of any two features.
    """

    def lines_of(held: np.ndarray) -> pa.RecordBatch:
        found = np.flatnonzero(held[:, 0])
        return pa.record_batch([pa.array(found, pa.int64()), pa.array(held[found].tolist(), pa.list_(pa.float64()))], names=["place", "sums"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2 * STEPS, 1 + SIZE + SIZE * SIZE))
        for batch in batches:
            if batch.num_rows:
                raw = batch.column(1).flatten().to_numpy().reshape(-1, SIZE)
                scaled = (raw - model.mean) / model.spread
                steps = np.clip(np.floor(model.raw(raw) / STEP).astype(np.int64) + STEPS // 2, 0, STEPS - 1)
                places = steps + STEPS * batch.column(0).to_numpy()
                order = np.argsort(places, kind="stable")
                found, starts = np.unique(places[order], return_index=True)
                products = (scaled[:, :, None] * scaled[:, None, :]).reshape(len(raw), -1)
                held[found] += np.add.reduceat(np.hstack([np.ones((len(raw), 1)), scaled, products])[order], starts)
        yield lines_of(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2 * STEPS, 1 + SIZE + SIZE * SIZE))
        for batch in batches:
            np.add.at(held, batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, held.shape[1]))
        yield lines_of(held)

    kind = "place bigint, sums array<double>"
    found = rows.select("label", "features").mapInArrow(run, kind).repartition("place").mapInArrow(add, kind).toArrow().sort_by("place")
    places, lines = found["place"].to_numpy(), np.array(found["sums"].to_pylist()).reshape(-1, 1 + SIZE + SIZE * SIZE)
    return [lines[places < STEPS], lines[places >= STEPS]]


def improve(bad: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The mean logistic loss over all pairs of a good and a bad document, and the Newton step that lowers it; from :func:`sums`."""
    (n_bad, x_bad, xx_bad), (n_good, x_good, xx_good) = (
        (lines[:, 0], lines[:, 1:1 + SIZE], lines[:, 1 + SIZE:].reshape(-1, SIZE, SIZE)) for lines in (bad, good))
    gaps = (x_good @ weights / n_good)[:, None] - x_bad @ weights / n_bad
    missed = 1 / (1 + np.exp(np.clip(gaps, -500, 500)))
    pairs, doubt = n_good.sum() * n_bad.sum(), missed * (1 - missed)
    loss = n_good @ np.logaddexp(0, -gaps) @ n_bad / pairs + DECAY / 2 * weights @ weights
    slope = (missed @ n_bad @ x_good - n_good @ missed @ x_bad) / pairs - DECAY * weights
    mixed = x_good.T @ doubt @ x_bad
    bend = (np.tensordot(doubt @ n_bad, xx_good, 1) + np.tensordot(n_good @ doubt, xx_bad, 1) - mixed - mixed.T) / pairs
    return float(loss), np.linalg.solve(bend + DECAY * np.eye(SIZE), slope)


def learn(rows: DataFrame) -> Ranking:
    """Learn weights from all ``rows`` (``label``: 0 or 1, ``features``), by logistic loss over all pairs of a good and a bad one.

    The cut is the score quantile that leaves the share of bad documents below it. Without
    documents of both labels there is no preference, and every text scores alike above the threshold.
    """
    flat = Ranking(np.zeros(SIZE), np.zeros(SIZE), np.ones(SIZE), -1.0)
    bad, good = sums(rows, flat)
    if not len(bad) or not len(good):
        return flat
    total = (bad.sum(axis=0) + good.sum(axis=0)) / (bad[:, 0].sum() + good[:, 0].sum())
    mean = total[1:1 + SIZE]
    spread = np.sqrt(np.maximum(total[1 + SIZE:].reshape(SIZE, SIZE).diagonal() - mean ** 2, 0)) + 1e-3
    weights, step, least = np.zeros(SIZE), np.zeros(SIZE), np.inf
    for _ in range(PASSES):
        # rounded, as sums differ in their last digits between runs
        tried = Ranking(np.round(weights + step, 9), mean, spread, 0.0)
        found = sums(rows, tried)
        loss, after = improve(*found, tried.weights)
        if loss > least + 1e-6:  # too far
            step = step / 2
            continue
        model, (bad, good) = tried, found
        weights, step, least = tried.weights, after, loss
        if np.abs(step).max() < 0.01 * max(1, np.abs(weights).max()):
            break
    lines = np.vstack([bad, good])
    raw = lines[:, 1:1 + SIZE] @ model.weights / lines[:, 0]
    order = np.argsort(raw)
    upto = np.cumsum(lines[order, 0])
    last = bad[:, 0].sum()  # the rank of the last document below the cut
    model.cut = float(np.mean([raw[order][np.searchsorted(upto, rank - 0.5)] for rank in (last, last + 1)]))
    return model


def fit(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality``) marks and that are not held out.

    Labels other than 0 and 1, and empty texts, are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t).tolist() for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "features"])

    marks = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int").alias("label")).filter("label in (0, 1)").distinct()
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(~held_out() & (F.length("text") > 0))
    return learn(stored(texts.mapInArrow(run, "doc_id bigint, features array<double>").join(marks, "doc_id").select("label", "features"), "quality-features"))


def scores(docs: DataFrame, model: Ranking) -> DataFrame:
    """(``doc_id``, ``score``) for each row of ``docs`` (``doc_id``, ``text``); whole texts, null as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(t) for t in batch.column(1).to_pylist()]).reshape(-1, SIZE)
            yield pa.record_batch([batch.column(0), pa.array(model.score(rows), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns.

    Only the text goes to Python; the test is a column of the same pass, so nothing is shuffled.
    """
    model = fit(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(-1, SIZE)))

    return docs.filter(score("text") >= threshold)


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, with a held-out fifth to judge the model by."""
    docs = table(spark, tables_dir, "documents")
    return scores(docs, fit(docs, table(spark, tables_dir, "labels"))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
