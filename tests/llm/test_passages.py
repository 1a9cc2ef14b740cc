"""Changed passages in families of texts, against a comparison of every pair."""

import random

import numpy as np
import pytest

from cellcast.llm import passages

WIDTH, LEAST, SIMILARITY = 5, 50, 0.8


def alike(one: list[str], other: list[str]) -> bool:
    """Whether two passages have a run at one place with the same ends and similar sets of shingles."""
    first, second = ([tuple(words[i:i + WIDTH]) for i in range(len(words) - WIDTH + 1)] for words in (one, other))
    for start in range(len(first)):
        for end in range(start + LEAST - WIDTH + 1, len(first) + 1):
            a, b = set(first[start:end]), set(second[start:end])
            if one[start] == other[start] and one[end + WIDTH - 2] == other[end + WIDTH - 2] and len(a & b) >= SIMILARITY * len(a | b):
                return True
    return False


def test_changed_passages_are_found_in_families_of_texts(spark):
    rng = random.Random(3)

    def words(n: int) -> list[str]:  # made-up words
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    rows, expected = [], {}
    for length in (50, 55, 60, 80, 120):
        for _ in range(30 if length > 50 else 60):
            passage, family = words(length), []
            for _ in range(12):
                changed = list(passage)
                changed[rng.randrange(length)] = words(1)[0]
                if any(alike(changed, other) for other in family):
                    expected.setdefault(length, set()).add(len(rows))
                family.append(changed)
                rows.append((len(rows), " ".join(words(40) + changed + words(40))))
    clean = range(len(rows), len(rows) + 50)
    rows += [(i, " ".join(words(130))) for i in clean]
    found = {r.doc_id for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for length, ids in expected.items():
        assert len(found & ids) >= 0.9 * len(ids), length
    assert found <= set().union(*expected.values())
    assert not found & set(clean)


@pytest.mark.parametrize("changed, similar", [(None, True), (2, True), (47, True), (25, True), (0, False), (49, False)])
def test_runs_of_the_least_length_begin_and_end_with_common_words(changed, similar):
    rng = np.random.default_rng(5)
    common, one, other = (rng.integers(1, 1 << 60, n).astype(np.uint64) for n in (50, 80, 80))
    early = np.concatenate([one[:40], common, one[40:]])
    if changed is not None:
        common[changed] = 7
    late = np.concatenate([other[:30], common, other[30:]])
    assert passages.shared_passages(early, late, WIDTH, 46, SIMILARITY) == ([(30, 76, 40, 86)] if similar else [])


@pytest.mark.parametrize("tile", [passages.TILE, 50])
def test_most_similar_surroundings_are_found_among_any_number_of_texts(spark, monkeypatch, tile):
    monkeypatch.setattr(passages, "TILE", tile)
    rng = np.random.default_rng(7)
    nearby = rng.integers(-2**62, 2**62, 600)  # made-up samples
    expected = set()
    for early, late, changed in ((3, 590, 0), (10, 300, 1 << 30), (200, 420, 1 << 34), (100, 101, 1 << 36), (50, 130, 0)):
        nearby[late] = nearby[early] ^ changed
        expected.add((early, late))
    # One key for all texts, and one that a single text has many times between two that are alike.
    rows = [(5, i, 0, 9, i, int(x)) for i, x in enumerate(nearby)]
    other = rng.integers(-2**62, 2**62, 200)
    rows += [(6, 1000, 0, 9, 0, int(other[0])), (6, 1002, 0, 9, 0, int(other[0]) ^ 1 << 32)]
    rows += [(6, 1001, 0, 9, i, int(x)) for i, x in enumerate(other[1:], 1)]
    pairs, _ = passages.candidate_pairs(spark.createDataFrame(rows, passages._WINDOWS))
    found = [(r.a, r.b) for r in pairs.collect()]
    assert expected | {(1000, 1002)} <= set(found)
    assert len(found) == len(set(found)) <= 3 * len(rows)
    assert all(a < b for a, b in found)


def test_words_that_a_text_repeats_form_few_windows_and_are_found(spark):
    rng = random.Random(11)

    def words(n: int) -> list[str]:  # made-up words
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    def repeated(word: str, n: int) -> list[str]:
        return [word] * n

    passages_of_repeats = [repeated("in", 400), repeated("by", 30) + repeated("rent", 30), ["as", "of"] * 40,
                           words(20) + repeated("to", 40), repeated("or", 40) + words(20)]
    rows = [(i, " ".join(words(60) + passage + words(60))) for i, passage in enumerate(passages_of_repeats * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.first_doc_id for r in passages.repeated_passages(docs).collect()}
    assert found == {i + 5: i for i in range(5)}
    # A text of as many different words has about 20 windows under each order.
    counts = passages.windows(docs.where("doc_id < 3"), WIDTH, LEAST - WIDTH + 1).groupBy("doc_id").count().collect()
    assert all(r["count"] <= 25 * passages.ORDERS for r in counts), counts


def test_repeats_within_one_text_are_not_found(spark):
    rng = random.Random(13)

    def words(n: int) -> list[str]:  # made-up words
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    rows = []
    for i in range(20):
        passage = words(60)
        rows.append((i, " ".join(sum((passage + words(50) for _ in range(6)), []))))
    assert passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
