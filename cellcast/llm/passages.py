"""Passages that repeat across texts, found by compact windows.

A text is a sequence of word shingles.  Under a random order of shingles, all
subsequences with the same smallest shingle form one compact window: a node
of the sequence's Cartesian tree.  Texts that repeat a passage have windows
with the same smallest shingle at the same place of the passage.  Windows are
sorted by that shingle and what follows it, so that each text stands next to
the one before it with the same passage.  Two texts that meet so under one of
several orders, over intervals that overlap, are compared word by word.
If the one before differs nearby, so is the one most alike of all further up.

Where texts with different surroundings share a window, as with a phrase that
many texts hold, the one before need not have the passage.  There, texts are
sorted again by every run of the least length, and by shingles further away.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.executors import ship_by_value
from cellcast.llm.words import SPACED, find_words, mix, shingles, text_slices
from cellcast.operators.sizing import unused_name
from cellcast.session import materialize

ship_by_value(__name__)

#: Random orders of shingles.  Runs whose smallest shingle is too near their end under
#: all of them, about one in a thousand, are sorted as a whole.
ORDERS = 4
#: How far from the smallest shingle another must be equal too.  It reaches beyond the
#: short phrases that many texts hold.
BESIDE = 8

#: How far away the shingles are that tell apart changed passages around one phrase.  Each
#: order looks a little further than the one before.
AWAY = (12, 28)

#: How many rows further up are looked at while sorted rows are read.  Those that find no equal
#: surroundings among them are compared with all different surroundings under their key afterwards.
LOOK_BACK = 64
#: Different surroundings under one key that one task compares with as many others at a time.
TILE = 4096

_PLACE = np.uint64((1 << 28) - 1)
_REPEATS = np.uint64(1 << 28)
_BASE = 0x9E3779B97F4A7C15
_WINDOW_NAMES = ["key", "doc_id", "low", "high", "around", "nearby"]
_WINDOWS = "key long, doc_id long, low int, high int, around int, nearby long"
#: Samples of shingles that a run of the least length holds.
_SAMPLES = 15


def least_places(values: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``length`` values within one row, and the places of their smallest elements."""
    none = np.zeros(0, dtype=np.int64)
    if len(values) < length:
        return none, none
    least = (values & ~_PLACE) | np.arange(len(values), dtype=np.uint64)
    size = 1
    while 2 * size <= length:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    runs = len(values) - length + 1
    least = np.minimum(least[:runs], least[length - size:length - size + runs])
    start = np.flatnonzero(row[:runs] == row[length - 1:])
    return start, (least[start] & _PLACE).astype(np.int64)


class Windows(NamedTuple):
    """Compact windows of texts under one order, and the runs that they consist of."""

    key: np.ndarray
    place: np.ndarray
    low: np.ndarray
    """First and last start of a window's runs, relative to its place."""
    high: np.ndarray
    start: np.ndarray
    """Start of each run."""
    window: np.ndarray
    """The window of each run."""
    whole: np.ndarray
    """Whether a run holds all that its window's key is made of."""
    around: np.ndarray
    """A hash of all that each window covers."""
    again: np.ndarray
    """Whether a window equals the one before it, as inside a word or line that a text repeats."""


def compact_windows(values: np.ndarray, row: np.ndarray, length: int) -> Iterator[Windows]:
    """Windows of all runs of ``length`` shingles within one row, for each order."""
    hashed = stretch_hashes(values)
    # Of equal shingles the last in a word's or phrase's repeats comes first.  Any other would lie
    # elsewhere in each run that holds some of them, and form a window for each.
    repeats = np.zeros(len(values), dtype=np.uint64)
    for step in range(1, BESIDE + 1):
        repeats[:-step] |= (values[step:] == values[:-step]) & (row[step:] == row[:-step])
    padded = np.concatenate([np.zeros(BESIDE, dtype=np.uint64), values, np.zeros(BESIDE, dtype=np.uint64)])
    for order in range(ORDERS):
        ranked = mix(values ^ np.uint64(order + 1))
        start, least = least_places(ranked & ~_REPEATS | repeats * _REPEATS, row, length)
        if not len(start):
            return
        fresh = np.concatenate([[True], least[1:] != least[:-1]])
        first = np.flatnonzero(fresh)
        last = np.concatenate([first[1:] - 1, [len(least) - 1]])
        place = least[first]
        # What follows the smallest shingle tells apart phrases that many texts hold;
        # half of the orders look at what precedes it, for passages that end there.
        beside = BESIDE if order % 2 else -BESIDE
        key = mix(ranked[place] ^ mix(padded[place + BESIDE + beside]))
        within = least + beside - start
        low, high = start[first] - place, start[last] - place
        around = hashed(start[first], high - low + length) ^ mix(low.astype(np.uint64))
        again = np.zeros(len(key), dtype=bool)
        again[1:] = (key[1:] == key[:-1]) & (around[1:] == around[:-1]) & (row[place[1:]] == row[place[:-1]])
        yield Windows(key, place, low, high, start, np.cumsum(fresh) - 1, (within >= 0) & (within < length), around, again)


def stretch_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function of starts and sizes that hashes these stretches of ``values``."""
    powers, inverse = (np.cumprod(np.full(len(values) + 1, x, dtype=np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * powers[:-1], dtype=np.uint64)])
    return lambda start, size: mix((sums[start + size] - sums[start]) * inverse[start])


def sample_nearby(values: np.ndarray, length: int) -> np.ndarray:
    """Two bits of each of 32 shingles around every place, spread over a run's ``length`` to either side."""
    step = max(length // _SAMPLES, 1)
    packed = np.pad(mix(values) >> np.uint64(62), (_SAMPLES * step, (_SAMPLES + 1) * step))
    for size in (1, 2, 4, 8, 16):
        packed = packed[:-size * step] | packed[size * step:] << np.uint64(2 * size)
    return packed


def differences(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The fewest samples of ``sample_nearby`` that differ over a run around the place."""
    changed = one ^ other
    changed = (changed | changed >> np.uint64(1)) & np.uint64(0x5555555555555555)
    run = (1 << 2 * _SAMPLES) - 1
    fewest = np.full(changed.shape, _SAMPLES, dtype=np.uint8)
    for first in range(1, _SAMPLES + 1):
        np.minimum(fewest, np.bitwise_count(changed & np.uint64(run << 2 * first)), out=fewest)
    return fewest


def _sequences(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts of a slice one after another, and the row of each."""
    words = find_words(data, offsets, SPACED)
    if len(words.row) < width:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    whole = words.row[width - 1:] == words.row[:len(words.row) - width + 1]
    return shingles(words.hash, width)[whole], words.row[:len(words.row) - width + 1][whole]


def _window_rows(key: np.ndarray, ids: np.ndarray, low=None, high=None, around=None, nearby=None) -> pa.RecordBatch:
    rest = [np.zeros(len(key), dtype=np.int32) if x is None else x.astype(np.int32) for x in (low, high, around)]
    rest.append(np.zeros(len(key), dtype=np.int64) if nearby is None else nearby.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), ids, *rest)], names=_WINDOW_NAMES)


def windows(docs: DataFrame, width: int, length: int) -> DataFrame:
    """``key``, ``doc_id``, ``low`` and ``high`` of every compact window of at least ``length`` shingles.

    ``around`` is a hash of all that the window covers, ``nearby`` samples of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in text_slices(batch.column(1)):
                values, row = _sequences(data, offsets, width)
                hashed, covered, nearby = stretch_hashes(values), False, sample_nearby(values, length)
                for w in compact_windows(values, row, length):
                    # What a text repeats without a break has the same runs each time, and one row for them.
                    new = ~w.again
                    yield _window_rows(w.key[new], ids[first + row[w.place[new]]], w.low[new], w.high[new],
                                       w.around[new] >> np.uint64(33), nearby[w.place[new]])
                    covered, start = covered | w.whole, w.start
                if not np.all(covered) and len(values) >= length and len(start := start[~covered]):
                    yield _window_rows(hashed(start, length), ids[first + row[start]])
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, _WINDOWS)


def runs_of_windows(texts: DataFrame, width: int, length: int) -> DataFrame:
    """Rows as of ``windows`` for the runs of those windows whose keys are in a text's ``keys``.

    Texts share a row if they share a run of ``length`` shingles, or the
    window's key and a shingle further away.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(2)
            owner = np.repeat(np.arange(len(ids), dtype=np.uint64), np.diff(keys.offsets.to_numpy()))
            asked = mix(keys.flatten().to_numpy().view(np.uint64) ^ mix(owner))
            for first, _, data, offsets in text_slices(batch.column(1)):
                values, row = _sequences(data, offsets, width)
                hashed, covered, nearby = stretch_hashes(values), False, sample_nearby(values, length)
                for order, w in enumerate(compact_windows(values, row, length)):
                    chosen = ~w.again & np.isin(mix(w.key ^ mix((first + row[w.place]).astype(np.uint64))), asked)
                    # A run is sorted for the first order that can find it.
                    start = w.start[w.whole & ~np.asarray(covered) & chosen[w.window]]
                    covered = covered | w.whole
                    yield _window_rows(hashed(start, length), ids[first + row[start]])
                    key, place = w.key[chosen], w.place[chosen]
                    for away in (side * (x + 4 * order) for x in AWAY for side in (-1, 1)):
                        other = np.clip(place + away, 0, len(values) - 1)
                        inside = (other == place + away) & (row[other] == row[place])
                        far = mix(key[inside] ^ mix(values[other[inside]] + np.uint64(away + length + 1000)))
                        yield _window_rows(far, ids[first + row[place[inside]]], nearby=nearby[place[inside]])
    return texts.select("doc_id", "text", "keys").where("size(keys) > 0").mapInArrow(run, _WINDOWS)


def _between_others(key: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Rows next to one with the same key and other surroundings, if three rows or more have the key.

    What lies beyond the ends isn't known and counts as such a row.
    """
    ends = [True, True]
    same = np.concatenate([ends, key[1:] == key[:-1], ends])
    other = same & np.concatenate([ends, around[1:] != around[:-1], ends])
    n = len(key)
    before, after = same[1:n + 1], same[2:n + 2]
    return (other[1:n + 1] | other[2:n + 2]) & (before & after | before & same[:n] | after & same[3:n + 3])


def _most_alike(rows: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows from ``first`` on that differ from the one before, and the close row further up that is most like each.

    Also returns a number for each row from ``first`` on: -1 if a row above has equal surroundings, 0 if
    no other row can be more alike, else how many samples differ from the most similar row so far.
    """
    key, doc, low, high = rows[:, :4].T
    nearby = rows[:, 5].view(np.uint64)
    state = np.zeros(len(rows), dtype=np.int64)
    if not first:
        state[0] = _SAMPLES  # the rows before are in another partition
    at = np.arange(max(first, 1), len(rows))
    at = at[key[at] == key[at - 1]]
    # A text's own rows don't count.  One with equal surroundings has found, or will find, the same partner.
    least = np.where(doc[at] != doc[at - 1], differences(nearby[at], nearby[at - 1]),
                     np.where(nearby[at] == nearby[at - 1], 0, _SAMPLES))
    best = at - 1
    found = []
    for back in range(2, LOOK_BACK + 1):
        unseen = (least > 0) & (at < back)
        state[at[unseen]] = least[unseen]
        goes_on = (least > 0) & (at >= back) & (key[at] == key[at - back])
        found.append((at[~goes_on], best[~goes_on]))
        at, least, best = at[goes_on], least[goes_on], best[goes_on]
        if not len(at):
            break
        other = at - back
        meets = (doc[at] != doc[other]) & (np.maximum(low[at], low[other]) <= np.minimum(high[at], high[other]))
        now = np.where(meets, differences(nearby[at], nearby[other]), _SAMPLES)
        # Of equally good ones half of the keys take the nearest, the others the furthest.
        best, least = np.where(meets & (now < least + (key[at] & 1)), other, best), np.minimum(now, least)
        own = (doc[at] == doc[other]) & (nearby[at] == nearby[other])
        state[at[own]], least[own] = -1, 0
    state[at[least > 0]] = least[least > 0]
    at, best = (np.concatenate(x) for x in zip(*found, (at, best)))
    state[at[(nearby[at] == nearby[best])]] = -1
    further = best < at - 1
    return at[further], best[further], state[first:]


def _crowded(rows: np.ndarray, first: int) -> np.ndarray:
    """Rows from ``first`` on with more than ``LOOK_BACK`` rows of one key, and those above that were held back.

    The last column is the state from ``_most_alike``; rows with equal surroundings above them are left out.
    """
    key, state = rows[:, 0], rows[:, -1]
    new = np.arange(first, len(rows))
    deep = new[new >= LOOK_BACK]
    deep = deep[key[deep] == key[deep - LOOK_BACK]]
    begins = deep[(deep == LOOK_BACK) | (key[deep - LOOK_BACK - 1] != key[deep])]
    above = (begins[:, None] - np.arange(1, LOOK_BACK + 1)).ravel()
    chosen = np.concatenate([above, deep, new[state[new] > 0]])
    return rows[np.unique(chosen[state[chosen] >= 0])]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts that follow each other under one key, in a sorted partition.

    The first and the last row are also returned, marked with the partition, to
    be joined with those of the neighbouring partitions.  Rows with only ``b``
    and ``key`` are windows under which the text before may be the wrong one.
    Those that also have ``low`` and ``high``, but no partition, are rows of
    crowded keys: these columns then hold their samples and their state.
    """
    names = ["a", "b", "part", "key", "low", "high"]
    part, above = TaskContext.get().partitionId(), None

    def edge(row: np.ndarray) -> pa.RecordBatch:
        key, doc, low, high = (int(x) for x in row[:4])
        return pa.RecordBatch.from_arrays([pa.array([x], type=pa.int64()) for x in (None, doc, part, key, low, high)], names=names)

    def crowded(rows: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(rows), pa.int64())
        return pa.RecordBatch.from_arrays([none, pa.array(rows[:, 1]), none, *[pa.array(rows[:, c]) for c in (0, 5, 6)]], names=names)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([*[c.to_numpy().astype(np.int64) for c in batch.columns], np.zeros(batch.num_rows, dtype=np.int64)])
        unsure = rows[_between_others(rows[:, 0], rows[:, 4])]
        none = pa.nulls(len(unsure), pa.int64())
        yield pa.RecordBatch.from_arrays([none, pa.array(unsure[:, 1]), none, pa.array(unsure[:, 0]), none, none], names=names)
        if above is None:
            yield edge(rows[0])
            above = rows[:0]
        rows, known = np.vstack([above, rows]), len(above)
        late, early, rows[known:, -1] = _most_alike(rows, known)
        none = pa.nulls(len(late), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(rows[early, 1]), pa.array(rows[late, 1]), *[none] * 4], names=names)
        yield crowded(_crowded(rows, known))
        before, after = rows[max(known - 1, 0):-1], rows[max(known, 1):]
        met = ((before[:, 0] == after[:, 0]) & (before[:, 1] != after[:, 1])
               & (np.maximum(before[:, 2], after[:, 2]) <= np.minimum(before[:, 3], after[:, 3])))
        none = pa.nulls(int(met.sum()), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(before[met, 1]), pa.array(after[met, 1]), *[none] * 4], names=names)
        above = rows[-LOOK_BACK - 1:]
    if above is not None:
        yield edge(above[-1])
        # The next partition may go on with the last key.
        yield crowded(above[(above[:, 0] == above[-1, 0]) & (above[:, -1] >= 0)])


def _compare_tile(tile: np.ndarray) -> np.ndarray:
    """``a``, ``b``, ``key``, ``nearby`` and ``least`` of the rows that look for a more similar one and have one in the tile."""
    early, late = tile[tile[:, 5] == 0], tile[tile[:, 5] > 0]
    # Of equally similar texts half of the keys take the first, the others the last.
    early = early[::-1] if len(early) and early[0, 0] & 1 else early
    found = [np.zeros((0, 5), dtype=np.int64)]
    docs, nearby = np.ascontiguousarray(early[:, 3]), np.ascontiguousarray(early[:, 4]).view(np.uint64)
    size = max((1 << 16) // max(len(early), 1), 1)
    for some in (late[i:i + size] for i in range(0, len(late) if len(early) else 0, size)):
        count = differences(np.ascontiguousarray(some[:, 4]).view(np.uint64)[:, None], nearby)
        count[docs >= some[:, 3, None]] = _SAMPLES
        best = count.argmin(axis=1)
        least = count[np.arange(len(some)), best]
        found.append(np.column_stack([docs[best], some[:, 3], some[:, 0], some[:, 4], least])[least < some[:, 5]])
    return np.concatenate(found)


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The results of ``_compare_tile`` for each tile of a sorted partition."""
    names = ["a", "b", "key", "nearby", "least"]

    def result(tiles: list[np.ndarray]) -> pa.RecordBatch:
        columns = np.concatenate([_compare_tile(tile) for tile in tiles]).T
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)
    rest = np.zeros((0, 6), dtype=np.int64)
    for batch in batches:
        rows = np.vstack([rest, np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])])
        *whole, rest = np.split(rows, np.flatnonzero(np.any(rows[1:, :3] != rows[:-1, :3], axis=1)) + 1)
        if whole:
            yield result(whole)
    yield result([rest])


def alike_in_crowds(crowded: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of texts with the most similar surroundings under one key, however many texts have it.

    ``crowded`` has ``key``, ``doc_id``, samples of what is ``nearby``, and ``least``: how many of them differ
    from those of the most similar text known so far, or 0 for rows that look for no other.
    """
    # Equal surroundings are compared once, for the first text that has them.
    different = materialize(crowded.groupBy("key", "nearby").agg(F.min("doc_id").alias("doc_id"), F.max("least").alias("least")))
    equal = (crowded.where("least > 0").join(different.select("key", "nearby", F.col("doc_id").alias("a")), ["key", "nearby"])
             .where("a < doc_id").select("a", F.col("doc_id").alias("b")))
    # The surroundings under a key are dealt into parts, and each part is compared with each in a task of its own.
    large = different.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts")).where("parts > 1")
    dealt = different.join(F.broadcast(large), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own, each = F.expr("pmod(hash(nearby), parts)"), F.explode(F.expr("sequence(0, parts - 1)"))
    early = dealt.select("key", own.alias("early"), each.alias("late"), "doc_id", "nearby", F.lit(0).cast("long").alias("least"))
    late = dealt.where("least > 0").select("key", each.alias("early"), own.alias("late"), "doc_id", "nearby", "least")
    tile = ["key", "early", "late"]
    found = (early.unionByName(late).repartition(*tile).sortWithinPartitions(*tile, "doc_id")
             .mapInArrow(_compare_tiles, "a long, b long, key long, nearby long, least long"))
    best = found.groupBy("key", "nearby", "b").agg(F.min(F.struct("least", "a")).alias("best")).select("best.a", "b")
    return equal.unionByName(best)


def candidate_pairs(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` of texts that follow each other under the same window, or are most alike around it.

    Also returns ``doc_id`` and ``key`` of windows whose other texts differ around it.
    """
    # Sorting by key and text splits even a passage that a third of all texts hold.  Windows are
    # found twice, once to sample their order: cheaper than storing them.
    met = materialize(found.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
                      .mapInArrow(_neighbours, "a long, b long, part long, key long, low long, high long"))
    ends = Window.orderBy("part", "key", "b")  # two rows for each partition
    edges = met.where("part is not null").select(
        "b", "key", "part", *[F.lag(c).over(ends).alias(f"last_{c}") for c in ("b", "key", "part")])
    edges = edges.where("key = last_key and part > last_part and b > last_b").select(F.col("last_b").alias("a"), "b")
    others = met.where("a is null and part is null").withColumnRenamed("b", "doc_id")
    crowded = others.where("low is not null").select("key", "doc_id", F.col("low").alias("nearby"), F.col("high").alias("least"))
    pairs = met.where("a is not null").select("a", "b").unionByName(edges).unionByName(alike_in_crowds(crowded))
    return pairs.distinct(), others.where("low is null").select("doc_id", "key")


def shared_passages(early_words: np.ndarray, late_words: np.ndarray, width: int, length: int,
                    similarity: float) -> list[tuple[int, int, int, int]]:
    """Bounds of runs in the late and in the early text whose sets of shingles are similar.

    Runs have ``length`` shingles of ``width`` words or more, and begin and
    end with words that both texts have.  Equal stretches are joined over
    changed words as long as the whole stays similar.
    """
    early, late = shingles(early_words, width), shingles(late_words, width)
    if min(len(early), len(late)) < length:
        return []
    values, first = np.unique(early, return_index=True)
    at = np.minimum(np.searchsorted(values, late), len(values) - 1)
    same = values[at] == late
    share = 2 * similarity / (1 + similarity)
    if np.count_nonzero(same) < share * length:
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
    runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
    joined: list[list[tuple[int, int]]] = []
    equal = 0
    for start, end in runs:
        if joined and equal + end - start >= share * (end - joined[-1][0][0]):
            joined[-1].append((start, end))
            equal += end - start
        else:
            joined.append([(start, end)])
            equal = end - start

    def counterpart(start: int, end: int) -> tuple[int, int] | None:
        """Where most of a run stands in the early text, if it is similar there."""
        places = first[at[start:end][same[start:end]]]
        middle = np.sort(places)[len(places) // 2]
        near = places[np.abs(places - middle) <= end - start]
        other = int(near.min()), int(near.max()) + 1
        ours, theirs = np.unique(late[start:end]), np.unique(early[other[0]:other[1]])
        both = len(np.intersect1d(ours, theirs, assume_unique=True))
        return other if both >= similarity * (len(ours) + len(theirs) - both) else None

    def grown(start: int, end: int) -> tuple[int, int, int, int] | None:
        """A run that a changed word near its end shortens, with the words beyond that word."""
        place = int(first[at[start]])
        for ours in range(max(end - length, 0), min(start, len(late) - length) + 1):
            theirs = place - (start - ours)
            if theirs < 0 or theirs + length > len(early):
                continue
            last = length + width - 2
            if late_words[ours] == early_words[theirs] and late_words[ours + last] == early_words[theirs + last]:
                a, b = np.unique(late[ours:ours + length]), np.unique(early[theirs:theirs + length])
                both = len(np.intersect1d(a, b, assume_unique=True))
                if both >= similarity * (len(a) + len(b) - both):
                    return ours, ours + length, theirs, theirs + length
        return None
    found = []
    for parts in joined:
        whole = parts[0][0], parts[-1][1]
        if whole[1] - whole[0] < length:
            if sum(end - start for start, end in parts) >= share * length and (run := grown(*whole)):
                found.append(run)
            continue
        # A run that isn't similar as a whole may still hold an equal stretch of full length.
        for start, end in [whole] if counterpart(*whole) else parts:
            if end - start >= length and (other := counterpart(start, end) or exact_place(early, late[start:end])):
                found.append((start, end, *other))
    return found


def exact_place(early: np.ndarray, run: np.ndarray) -> tuple[int, int] | None:
    """Where ``run`` stands in ``early`` without a change."""
    for at in np.flatnonzero(early[:max(len(early) - len(run) + 1, 0)] == run[0]).tolist():
        if np.array_equal(early[at:at + len(run)], run):
            return at, at + len(run)
    return None


def repeated_passages(docs: DataFrame, width: int = 5, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier text has too.

    ``docs`` has an integer ``doc_id`` and ``text``.  Returns ``doc_id``, the
    passage's byte offsets ``start`` and ``end`` and its ``n_words``, with
    ``first_doc_id``, ``first_start`` and ``first_end`` of a text with a smaller
    id.  The sets of ``width``-word shingles of both, with A-Z in lower case,
    share at least ``similarity`` of their union, and its first and last words
    are in both.  Of all texts with a passage
    only the one with the smallest id has no row for it.  Null, empty and
    shorter texts and null ids have no rows, and repeats within one text or
    among rows with one id don't count.
    """
    length = min_words - width + 1
    pairs, unsure = candidate_pairs(windows(docs, width, length))
    pairs = materialize(pairs)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().withColumn("key", F.lit(None).cast("long"))
    needed = needed.unionByName(unsure).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    texts = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
                        .join(needed, "doc_id"))
    more, _ = candidate_pairs(runs_of_windows(texts, width, length))
    pairs = materialize(pairs.unionByName(more).distinct())
    early = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("early"))
    late = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("late"))

    def parse(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for first, end, data, offsets in text_slices(texts):
            words = find_words(data, offsets, SPACED)
            bounds = np.searchsorted(words.row, np.arange(end - first + 1)).tolist()
            for offset, low, high in zip(offsets, bounds, bounds[1:]):
                yield words.hash[low:high], words.start[low:high] - offset, words.end[low:high] - offset

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "end", "n_words", "first_doc_id", "first_start", "first_end"]
        for batch in batches:
            found = []
            ids = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for (a, b), (one, start1, end1), (two, start2, end2) in zip(ids, parse(batch.column(2)), parse(batch.column(3))):
                found += [(b, start2[s], end2[e + width - 2], e - s + width - 1, a, start1[p], end1[q + width - 2])
                          for s, e, p, q in shared_passages(one, two, width, length, similarity)]
            columns = np.array(found, dtype=np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)
    both = pairs.join(early, "a").join(late, "b").select("a", "b", "early", "late")
    return both.mapInArrow(run, "doc_id long, start long, end long, n_words long, "
                                "first_doc_id long, first_start long, first_end long")


def without_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; texts left blank are dropped.

    ``found`` is the result of ``repeated_passages``.  Other rows and columns
    stay as they are.
    """
    owner, cuts = unused_name(docs, "owner"), unused_name(docs, "cuts")
    spans = found.groupBy(F.col("doc_id").alias(owner)).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(cuts))

    def cut(text: str | None, ranges: list | None) -> str | None:
        if not ranges or text is None:
            return text
        data, kept, at = text.encode("utf-8"), [], 0
        for span in ranges:
            if span["start"] > at:
                kept.append(data[at:span["start"]])
            at = max(at, span["end"])
        return b"".join([*kept, data[at:]]).decode("utf-8", "ignore")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = map(cut, batch.column("text").to_pylist(), batch.column(cuts).to_pylist())
            yield batch.set_column(place, batch.schema.field(place), pa.array(list(texts), type=batch.column(place).type)
                                   ).drop_columns([cuts])
    joined = docs.join(spans, docs["doc_id"] == spans[owner], "left").drop(owner)
    untouched = joined.where(F.col(cuts).isNull()).drop(cuts)
    changed = joined.where(F.col(cuts).isNotNull()).mapInArrow(run, docs.schema)
    return untouched.unionByName(changed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))
