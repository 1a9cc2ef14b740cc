"""Toxic spans by a linear-chain conditional random field.

Words that labelled toxic texts hold far more often than others are the
labelled tokens.  The field learns from them how much a word's own evidence,
its neighbours' and the state before it count.  Forward-backward passes then
give every word near such evidence a probability of being toxic; these mark
the offending spans and add up to the score of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellcast.executors import ship_by_value
from cellcast.llm.samples import fit_on, labelled_sample
from cellcast.llm.words import LETTERS, Words, find_words, shingles, text_slices

ship_by_value(__name__)

#: Words on either side of evidence that a pass covers; the chain forgets faster.
REACH = 8
#: Bytes of a word's stem.  A stem counts like a word, for languages that inflect or join words.
STEM = 5


class ToxicWords(NamedTuple):
    """Sorted word hashes with their log odds, field weights, and weights of a text's score."""

    hashes: np.ndarray
    odds: np.ndarray
    field: np.ndarray
    document: np.ndarray


def word_odds(words: Words, stems: np.ndarray, toxic: np.ndarray, least: float = 4.0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and log odds of words and stems that mark toxic texts.

    ``stems`` has the hash of each word's stem, ``toxic`` a value per text.  A text counts for as much
    as it is unlike others, so copies of one text don't make its words toxic.
    A word needs ``least`` such texts, 1% of all toxic ones, and odds of ``e**4``; rarer words
    stand in toxic texts by chance.
    """
    sketches = np.array([np.concatenate([h, -np.ones(4 - len(h))]) for h in (
        _lowest(words.hash[a:b]) for a, b in _cuts(words.row, len(toxic)))]).reshape(len(toxic), 4)
    own = np.ones(len(toxic))
    for column in sketches.T:
        _, at, n = np.unique(column, return_inverse=True, return_counts=True)
        own = np.maximum(own, n[at])
    unlike = 1 / own
    hashes, at = np.unique(np.concatenate([words.hash, stems]), return_inverse=True)
    # Each word once per text.
    at, row = np.divmod(np.unique(at * len(toxic) + np.concatenate([words.row, words.row])), len(toxic))
    is_toxic = toxic[row] == 1
    bad = np.bincount(at, weights=unlike[row] * is_toxic, minlength=len(hashes))
    good = np.bincount(at, weights=unlike[row] * ~is_toxic, minlength=len(hashes))
    odds = (np.log((bad + 0.1) / (unlike[toxic == 1].sum() + 0.2))
            - np.log((good + 0.1) / (unlike[toxic == 0].sum() + 0.2)))
    chosen = (bad >= max(least, unlike[toxic == 1].sum() / 100)) & (odds >= 4)
    return hashes[chosen], odds[chosen]


def _lowest(words: np.ndarray) -> np.ndarray:
    """The lowest of the 5-word hashes under each of four orders, as a sketch of a text."""
    s = shingles(words, 5)
    return np.array([(s * np.uint64(m)).min() for m in (1, 3, 5, 7)] if len(s) else [], dtype=float)


def _cuts(row: np.ndarray, rows: int) -> Iterator[tuple[int, int]]:
    at = np.searchsorted(row, np.arange(rows + 1))
    return zip(at, at[1:])


def stretches(row: np.ndarray, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of every stretch within reach of a word with evidence."""
    hits = np.flatnonzero(evidence)
    if not len(hits):
        return hits, hits
    first = np.searchsorted(row, row[hits], side="left")
    last = np.searchsorted(row, row[hits], side="right")
    start, end = np.maximum(hits - REACH, first), np.minimum(hits + REACH + 1, last)
    fresh = np.concatenate([[True], (start[1:] > end[:-1]) | (first[1:] != first[:-1])])
    return start[fresh], end[np.concatenate([fresh[1:], [True]])]


def _padded(start: np.ndarray, end: np.ndarray, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of stretches by step and stretch, which steps exist, and their words."""
    at = start + np.arange((end - start).max())[:, None]
    inside = at < end
    at = np.minimum(at, len(evidence) - 1)
    own = evidence[at] * inside
    near = np.zeros_like(own)
    near[1:] += own[:-1]
    near[:-1] += own[1:]
    return np.stack([np.ones_like(own), own, near]), inside, at


def passes(x: np.ndarray, inside: np.ndarray, field: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state at every step, and of two in a row at every step but the first.

    ``field`` weighs the three features and, last, staying in the toxic state.
    """
    node = np.exp(np.clip(np.tensordot(field[:3], x, 1), -30, 30))
    stay = np.exp(np.clip(field[3], -30, 30))
    steps = len(node)
    ahead, back = np.empty((steps, 2, node.shape[1])), np.ones((steps, 2, node.shape[1]))
    for t in range(steps):
        if t:
            calm, toxic = ahead[t - 1]
            now = np.stack([calm + toxic, (calm + stay * toxic) * node[t]])
        else:
            now = np.stack([np.ones_like(node[0]), node[0]])
        now /= now.sum(axis=0)
        ahead[t] = now if not t else np.where(inside[t], now, ahead[t - 1])
    for t in range(steps - 2, -1, -1):
        calm, toxic = back[t + 1][0], back[t + 1][1] * node[t + 1]
        now = np.stack([calm + toxic, calm + stay * toxic])
        back[t] = np.where(inside[t + 1], now / now.sum(axis=0), 1.0)
    both = ahead * back
    single = both[:, 1] / both.sum(axis=1) * inside
    calm, toxic = ahead[:-1, 0], ahead[:-1, 1]
    to_calm, to_toxic = back[1:, 0], back[1:, 1] * node[1:]
    double = stay * toxic * to_toxic
    double = double / ((calm + toxic) * to_calm + calm * to_toxic + double) * inside[1:]
    return single, double


def fit_field(x: np.ndarray, inside: np.ndarray, tags: np.ndarray, rounds: int = 80) -> np.ndarray:
    """Weights that make the tags likely, by gradient steps with a small penalty on size."""
    field = np.array([-2.0, 0.5, 0.0, 0.0])
    want = np.array([*(x * tags).sum(axis=(1, 2)), (tags[1:] * tags[:-1]).sum()])
    size = np.zeros(4)
    for _ in range(rounds):
        single, double = passes(x, inside, field)
        slope = (want - np.array([*(x * single).sum(axis=(1, 2)), double.sum()])) / inside.sum() - 1e-4 * field
        size += slope ** 2
        field += 0.5 * slope / np.sqrt(size + 1e-12)
    return field


def _document_terms(row: np.ndarray, p: np.ndarray, evidence: np.ndarray, rows: int) -> np.ndarray:
    """What a text's score depends on: its expected toxic words and the strongest of them."""
    most = np.zeros(rows)
    np.maximum.at(most, row, p * evidence)
    return np.column_stack([np.ones(rows), np.log1p(np.bincount(row, weights=p, minlength=rows)), most])


def fit_documents(terms: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    found, penalty = np.zeros(terms.shape[1]), np.diag([1e-3, 1.0, 1.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(terms @ found, -30, 30)))
        slope = terms.T @ (weight * (toxic - p)) - penalty @ found
        found = found + np.linalg.solve((terms * (weight * p * (1 - p))[:, None]).T @ terms + penalty, slope)
    return found


def evidence_of(words: np.ndarray, stems: np.ndarray, model: ToxicWords) -> np.ndarray:
    """Log odds of every word or its stem, 0 for the many that say nothing."""
    if not len(model.hashes):
        return np.zeros(len(words))
    found = []
    for hashes in (words, stems):
        at = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
        found.append(np.where(model.hashes[at] == hashes, model.odds[at], 0.0))
    return np.maximum(*found)


def word_marginals(row: np.ndarray, evidence: np.ndarray, model: ToxicWords) -> tuple[np.ndarray, np.ndarray]:
    """Words near evidence, in order, and their probability of being toxic."""
    start, end = stretches(row, evidence)
    ats, ps = [np.zeros(0, dtype=int)], [np.zeros(0)]
    # Stretches of like length together, so that padding stays small.
    for size in np.unique(np.ceil(np.log2(end - start))) if len(start) else []:
        alike = np.ceil(np.log2(end - start)) == size
        x, inside, at = _padded(start[alike], end[alike], evidence)
        ats.append(at[inside])
        ps.append(passes(x, inside, model.field)[0][inside])
    at, p = np.concatenate(ats), np.concatenate(ps)
    order = np.argsort(at)
    return at[order], p[order]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> ToxicWords:
    """Fit on at most ``per_class`` labelled texts of either class."""
    return ToxicWords(*fit_on(labelled_sample(docs, labels, per_class), fit_texts))


def fit_texts(rows: pa.Table) -> ToxicWords:
    """Fit on all rows: ``text``, ``label`` and ``weight``."""
    rows = rows.combine_chunks().sort_by([("text", "ascending")])
    toxic, weight = rows["label"].to_numpy(), rows["weight"].to_numpy()
    parts, before = [], 0
    for column in rows["text"].chunks:
        for first, _, data, offsets in text_slices(column):
            found = find_words(data, offsets, LETTERS)
            parts.append((found.row + before + first, found.hash, find_words(data, offsets, LETTERS, STEM).hash))
        before += len(column)
    none = np.zeros(0, dtype=int)
    row, hashed, stems = ([np.concatenate(x) for x in zip(*parts)] if parts
                          else (none, none.astype(np.uint64), none.astype(np.uint64)))
    words = Words(row, none, none, hashed)
    prior = np.array([np.log((weight[toxic == 1].sum() + 1) / (weight[toxic == 0].sum() + 1)), 0.0, 0.0])
    hashes, odds = word_odds(words, stems, toxic) if len(toxic) else (words.hash, np.zeros(0))
    model = ToxicWords(hashes, odds, np.array([-2.0, 1.0, 0.0, 0.0]), prior)
    evidence = evidence_of(hashed, stems, model)
    start, end = stretches(row, evidence)
    if not len(start) or len(set(toxic)) < 2:
        return model
    short = end - start <= 8 * REACH
    if short.any():
        x, inside, at = _padded(start[short], end[short], evidence)
        model = model._replace(field=fit_field(x, inside, (evidence[at] > 0) * (toxic[row[at]] == 1) * inside))
    at, p = word_marginals(row, evidence, model)
    return model._replace(document=fit_documents(_document_terms(row[at], p, evidence[at], len(toxic)), toxic, weight))


def judge_texts(data: np.ndarray, offsets: np.ndarray, model: ToxicWords, sure: float = 0.5) -> tuple[np.ndarray, list]:
    """Score and toxic spans of every text of a slice."""
    rows = len(offsets) - 1
    words = find_words(data, offsets, LETTERS)
    evidence = evidence_of(words.hash, find_words(data, offsets, LETTERS, STEM).hash, model)
    at, p = word_marginals(words.row, evidence, model)
    terms = _document_terms(words.row[at], p, evidence[at], rows)
    spans: list = [[] for _ in range(rows)]
    last = -2
    for i in at[p >= sure]:
        own = spans[words.row[i]]
        start, end = (int(x[i] - offsets[words.row[i]]) for x in (words.start, words.end))
        if own and i == last + 1:
            own[-1]["end"] = end
        else:
            own.append({"start": start, "end": end})
        last = i
    return 1 / (1 + np.exp(-np.clip(terms @ model.document, -30, 30))), spans


def score_toxicity(docs: DataFrame, model: ToxicWords, sure: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` of every row's whole text.

    ``spans`` lists the byte offsets (start, end) of runs of words that are
    toxic with probability ``sure`` or more.  A null or empty text has none and
    gets the score of a text without evidence; repeated rows each get a score.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                score, spans = judge_texts(data, offsets, model, sure)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(score), pa.array(spans, type=span)],
                    names=["doc_id", "score", "spans"])
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double, spans array<struct<start:long,end:long>>")


def keep_below(docs: DataFrame, model: ToxicWords, cut: float) -> DataFrame:
    """Rows of ``docs`` whose text scores below ``cut``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                yield batch.slice(first, end - first).filter(pa.array(judge_texts(data, offsets, model)[0] < cut))
    return docs.mapInArrow(run, docs.schema)
