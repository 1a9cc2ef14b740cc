"""Bytes of texts that an earlier text has too, found by prefix-free parsing.

A rolling hash picks triggers: in every string of the sought length, the short
gram with the smallest hash.  Strings in a row with one trigger form a phrase,
and neighbouring phrases overlap by all but one byte of that length, so each
string lies whole in one phrase.  A text thus becomes a parse, the list of its
phrases, and copied text adds nothing to the dictionary of phrases.

Dictionary and parse are sorted together, by trigger, phrase and text.  A
phrase that stands behind the same phrase of an earlier text is known as a
whole.  Phrases whose trigger has other phrases too may share only some
strings; the suffixes of just these phrases are sorted in turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.executors import ship_by_value
from cellcast.llm.words import byte_hashes, mix, text_slices
from cellcast.session import materialize

ship_by_value(__name__)

#: Bytes of a trigger.  Shorter ones make fewer phrases, but more of them share a trigger by chance.
TRIGGER = 20

_PLACE = np.uint64((1 << 31) - 1)  # Arrow strings are shorter than that
_NO_ROWS = np.zeros(0, dtype=np.int64)


class Phrases(NamedTuple):
    """Phrases of some texts: row of the text, first string's start, number of strings, two hashes."""

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    trigger: np.ndarray
    phrase: np.ndarray


def parse(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[Phrases, Callable]:
    """The phrases of a slice of texts, and a function that hashes its stretches by start and size."""
    hashed = byte_hashes(data)
    if len(data) < length:
        return Phrases(*[_NO_ROWS] * 3, *[_NO_ROWS.view(np.uint64)] * 2), hashed
    gram = min(TRIGGER, length)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    grams = hashed(slice(0, len(data) - gram + 1), gram)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    size, window = 1, length - gram + 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    strings = len(data) - length + 1
    least = np.minimum(least[:strings], least[window - size:window - size + strings])
    start = np.flatnonzero(row[:strings] == row[length - 1:])
    place = (least[start] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(start) else _NO_ROWS
    size = np.diff(np.append(first, len(start)))
    start, place = start[first], place[first]
    phrase = hashed(start, size + length - 1) ^ mix((place - start + 1).astype(np.uint64))
    return Phrases(row[start], start, size, grams[place], phrase), hashed


def _signed(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(c.view(np.int64)) for c in columns]


def parsed(docs: DataFrame, length: int) -> DataFrame:
    """``trigger``, ``phrase`` and ``doc_id`` of every text's phrases."""
    names = ["trigger", "phrase", "doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in text_slices(batch.column(1)):
                found, _ = parse(data, offsets, length)
                yield pa.RecordBatch.from_arrays(_signed(found.trigger, found.phrase, ids[first + found.row]), names=names)
    return docs.mapInArrow(run, "trigger long, phrase long, doc_id long")


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of rows with equal values starts."""
    fresh = np.zeros(len(columns[0]), dtype=bool)
    fresh[:1] = True
    for c in columns:
        fresh[1:] |= c[1:] != c[:-1]
    return fresh


def _compare_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted phrases, those that an earlier text has (``seen``) and those that must be looked into.

    Each batch is judged on its own.  What lies beyond its ends isn't known, so
    phrases of the triggers there are looked into as well.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        trigger, phrase, doc = (c.to_numpy() for c in batch.columns)
        fresh = _starts(trigger, phrase)
        seen = doc > doc[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        group = np.cumsum(_starts(trigger)) - 1
        several = np.bincount(group, weights=fresh) > 1
        several[[0, -1]] = True
        told = (seen | several[group]) & _starts(trigger, phrase, doc)
        key = mix(trigger[told].view(np.uint64)) ^ phrase[told].view(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(doc[told]), *_signed(key), pa.array(seen[told])], names=["doc_id", "key", "seen"])


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted strings, those that an earlier text has.

    Strings like the partition's first may have earlier texts in partitions
    before; they are returned with ``part`` set, and so is the first text of the
    partition's last string, without a ``doc_id``.
    """
    names = ["doc_id", "string", "trigger", "first", "part"]
    part, lead, last = TaskContext.get().partitionId(), None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        string, trigger, doc = (c.to_numpy() for c in batch.columns)
        fresh = _starts(string, trigger)
        first = doc[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        if last is None:
            lead = string[0], trigger[0]
        elif last[:2] == (string[0], trigger[0]):
            first[:np.argmax(fresh[1:]) + 1 if fresh[1:].any() else None] = last[2]
        last = string[-1], trigger[-1], first[-1]
        leading = (string == lead[0]) & (trigger == lead[1])
        told = ((doc > first) | leading) & _starts(string, trigger, doc)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[told]) for x in (doc, string, trigger, first)]
            + [pa.array(np.full(told.sum(), part, dtype=np.int32), mask=~leading[told])], names=names)
    if last is not None:
        string, trigger, first = last
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([string]), pa.array([trigger]), pa.array([first]),
                                          pa.array([part], type=pa.int32())], names=names)


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """``string``, ``trigger`` and ``doc_id`` of all strings in the phrases that a text's ``open`` keys name."""
    names = ["string", "trigger", "doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, end, data, offsets in text_slices(batch.column(1)):
                found, hashed = parse(data, offsets, length)
                chosen = _named(found, batch.column(2).slice(first, end - first))
                start = _spread(found.start[chosen], found.size[chosen])
                source = np.repeat(np.flatnonzero(chosen), found.size[chosen])
                yield pa.RecordBatch.from_arrays(
                    _signed(hashed(start, length), found.trigger[source], ids[first + found.row[source]]), names=names)
    return texts.mapInArrow(run, "string long, trigger long, doc_id long")


def _named(found: Phrases, keys: pa.Array) -> np.ndarray:
    """Which phrases the ``keys`` of their own text name."""
    return _listed(mix(found.trigger) ^ found.phrase, found.row, keys)


def _listed(values: np.ndarray, row: np.ndarray, keys: pa.Array) -> np.ndarray:
    owner = np.repeat(np.arange(len(keys), dtype=np.uint64), keys.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    asked = mix(keys.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ mix(owner))
    return np.isin(mix(values ^ mix(row.astype(np.uint64))), asked)


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of some ranges, given by their first ones and sizes."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``string``, the hash of each string in ``texts`` that one with a smaller id has too.

    ``texts`` has ``doc_id``, ``text`` and ``open``, the keys of phrases to look into.
    """
    order = ["string", "trigger", "doc_id"]
    found = materialize(_strings(texts, length).repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(_compare_strings, "doc_id long, string long, trigger long, first long, part int"))
    # A row for each partition: where a string goes on in the next, this is the text that it started with.
    ends = found.where("doc_id is null").groupBy("string", "trigger").agg(F.min("first").alias("earliest"))
    leading = found.where("part is not null and doc_id is not null").join(F.broadcast(ends), ["string", "trigger"], "left")
    leading = leading.where("doc_id > least(first, earliest)")
    return found.where("part is null").select("doc_id", "string").unionByName(leading.select("doc_id", "string"))


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id`` with ``n_bytes``, ``spans`` and ``kept`` for every row of ``docs``.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    ``spans`` are the byte offsets (``start``, ``end``) of all that is covered by
    strings of ``length`` bytes which a text with a smaller id has too, anywhere
    and whether or not they are cut there; spans that touch or overlap are one.
    ``kept`` holds the bytes outside of them.  A null text counts as empty, and
    a text shorter than ``length`` is kept whole.  Rows with one id don't cut
    each other; a row without an id is kept whole and cuts nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where(f"doc_id is not null and octet_length(text) >= {length}")
    order = ["trigger", "phrase", "doc_id"]
    # The order splits even a phrase that a third of all texts hold.
    phrases = materialize(parsed(known, length).repartitionByRange(*order).sortWithinPartitions(*order)
                          .mapInArrow(_compare_phrases, "doc_id long, key long, seen boolean"))
    unsure = phrases.where("not seen").groupBy("doc_id").agg(F.collect_set("key").alias("open"))
    strings = repeated_strings(known.join(unsure, "doc_id").select("doc_id", "text", "open"), length)
    marks = phrases.where("seen").select("doc_id", "key", F.lit(None).cast("long").alias("string")).unionByName(
        strings.select("doc_id", F.lit(None).cast("long").alias("key"), "string"))
    marks = marks.groupBy("doc_id").agg(F.collect_set("key").alias("keys"), F.collect_set("string").alias("strings"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                part = batch.slice(first, end - first)
                cuts = _covered(data, offsets, part.column(2), part.column(3), length)
                spans, kept = [], []
                for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                    edge = np.flatnonzero(np.diff(cuts[a:b], prepend=False, append=False)).tolist()
                    spans.append([{"start": s, "end": e} for s, e in zip(edge[::2], edge[1::2])])
                    kept.append(data[a:b][~cuts[a:b]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(offsets)), pa.array(spans, type=span), pa.array(kept, type=pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "kept"])
    return texts.join(marks, "doc_id", "left").select("doc_id", "text", "keys", "strings").mapInArrow(
        run, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def _covered(data: np.ndarray, offsets: np.ndarray, keys: pa.Array, strings: pa.Array, length: int) -> np.ndarray:
    """Which bytes of a slice lie in a marked phrase or string."""
    cover = np.zeros(len(data) + 1, dtype=np.int32)
    if keys.flatten() or strings.flatten():
        found, hashed = parse(data, offsets, length)
        whole = _named(found, keys)
        np.add.at(cover, found.start[whole], 1)
        np.subtract.at(cover, found.start[whole] + found.size[whole] + length - 1, 1)
        start = _spread(found.start[~whole], found.size[~whole])
        start = start[_listed(hashed(start, length), np.repeat(found.row[~whole], found.size[~whole]), strings)]
        np.add.at(cover, start, 1)
        np.subtract.at(cover, start + length, 1)
    return np.cumsum(cover[:-1]) > 0
