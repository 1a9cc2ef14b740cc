"""Quality scores from a regularised quadratic discriminant.

Each text becomes a vector of transformed statistics.  Either class is a
normal density with its own covariance, shrunk towards a common diagonal so
that it can be inverted however few texts there are.  The score is the
probability of class 1 from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellcast.executors import ship_by_value
from cellcast.llm.samples import fit_on, labelled_sample
from cellcast.llm.words import LINES, SPACED, find_words, text_slices

ship_by_value(__name__)

_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".?,;:",
    "shouts": b"!",
    "marks": bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".?,;:!"),
    "breaks": b"\n",
}


def _distinct(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Distinct values of each row; ``row`` is in ascending order."""
    cuts = np.searchsorted(row, np.arange(rows + 1))
    return np.array([len(np.unique(values[a:b])) for a, b in zip(cuts, cuts[1:])], dtype=float)


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of transformed statistics for every text; null counts as empty."""
    found = []
    for _, _, data, offsets in text_slices(column):
        rows = len(offsets) - 1
        size = np.maximum(np.diff(offsets), 1)
        words = find_words(data, offsets, SPACED)
        n = np.bincount(words.row, minlength=rows).astype(float)
        letters = np.bincount(words.row, weights=words.end - words.start, minlength=rows)
        short = np.bincount(words.row, weights=words.end - words.start <= 3, minlength=rows)
        lines = find_words(data, offsets, LINES)
        n_lines = np.bincount(lines.row, minlength=rows).astype(float)
        some = np.maximum(n, 1)
        shares = []
        for kind in _KINDS.values():
            table = np.zeros(256, dtype=np.int64)
            table[list(kind)] = 1
            total = np.concatenate([[0], np.cumsum(table[data])])
            shares.append(np.sqrt((total[offsets[1:]] - total[offsets[:-1]]) / size))
        found.append(np.column_stack([
            np.log1p(n), np.log1p(letters / some), short / some,
            np.log1p(n) - np.log1p(_distinct(words.row, words.hash, rows)),
            np.log1p(n_lines) - np.log1p(_distinct(lines.row, lines.hash, rows)), *shares]))
    return np.vstack(found) if found else np.zeros((0, 5 + len(_KINDS)))


class Discriminant(NamedTuple):
    """Mean, inverse Cholesky factor and log weight less half the log determinant, per class."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        if not len(self.means):
            return np.full(len(x), 0.5)
        logs = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(x: np.ndarray, label: np.ndarray, weight: np.ndarray, shrink: float = 0.1) -> Discriminant:
    """Fit both classes; without texts of either class every score is 0.5."""
    if not (label == 0).any() or not (label == 1).any():
        return Discriminant(np.zeros((0, x.shape[1])), np.zeros((0, 0, 0)), np.zeros(0))
    common = np.average((x - np.average(x, axis=0, weights=weight)) ** 2, axis=0, weights=weight) + 1e-6
    means, factors, constants = [], [], []
    for k in (0, 1):
        own, w = x[label == k], weight[label == k]
        mean = np.average(own, axis=0, weights=w)
        away = own - mean
        covariance = (away * (w / w.sum())[:, None]).T @ away
        # The fewer texts, the more the common diagonal counts.
        part = max(shrink, min(1.0, x.shape[1] / len(own)))
        lower = np.linalg.cholesky((1 - part) * covariance + part * np.diag(common))
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(w.sum() / weight.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> Discriminant:
    """Fit on at most ``per_class`` labelled texts of either class."""
    def fit(rows: pa.Table) -> Discriminant:
        parts = [text_statistics(c) for c in rows["text"].chunks]
        x = np.vstack(parts) if parts else text_statistics(pa.array([], type=pa.string()))
        return fit_discriminant(x, rows["label"].to_numpy(), rows["weight"].to_numpy())
    return Discriminant(*fit_on(labelled_sample(docs, labels, per_class), fit))


def score_quality(docs: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row's whole text.

    Null texts score as empty ones; repeated rows each get a score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(text_statistics(batch.column(1))))],
                                             names=["doc_id", "score"])
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
