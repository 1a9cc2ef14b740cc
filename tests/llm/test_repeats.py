"""Repeated bytes against brute force, on texts invented for the tests."""

import random

import pytest

from cellcast.llm.repeats import cut_repeats


def cut_by_hand(docs, length):
    """Every string of every text looked up in a dictionary."""
    first = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1) if doc_id is not None else ():
            first[data[i:i + length]] = min(first.get(data[i:i + length], doc_id), doc_id)
    found = []
    for doc_id, text in docs:
        data = (text or "").encode()
        cut = [False] * len(data)
        for i in range(len(data) - length + 1) if doc_id is not None else ():
            if first[data[i:i + length]] < doc_id:
                cut[i:i + length] = [True] * length
        found.append((doc_id, len(data), bytes(b for b, c in zip(data, cut) if not c), sum(c and not p for c, p in zip(cut, [False, *cut]))))
    return sorted(found, key=str)


def odd_texts():
    """Made-up texts of stretches from a few sources, with repeated ids and rows, loops, nulls and blanks."""
    rng = random.Random(5)

    def letters(n):
        return "".join(rng.choice("abcd é") for _ in range(n))
    sources = [letters(400) for _ in range(4)]
    docs = []
    for i in range(150):
        text = ""
        for _ in range(rng.randrange(5)):
            at = rng.randrange(400)
            text += rng.choice(sources)[at:at + rng.randrange(120)] + letters(rng.randrange(30))
        docs.append((rng.randrange(120) if i % 7 else i, text))
    same = [(n, sources[1][:90]) for n in range(1000, 1100)]
    return docs + same + [(900, "a" * 300), (901, "a" * 77), (902, None), (903, ""), (None, sources[0]),
                          (904, sources[0]), (904, sources[0]), (5000, sources[0])]


@pytest.mark.parametrize("rows_at_once, length", [(10_000, 50), (7, 50), (10_000, 12)])
def test_cut_bytes_equal_those_found_by_hand(spark, rows_at_once, length):
    docs = odd_texts()
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_at_once)
    try:
        rows = spark.createDataFrame([(t, d, "x") for d, t in docs], "text string, doc_id long, keys string")
        found = cut_repeats(rows, length).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept), len(r.spans)) for r in found), key=str) == cut_by_hand(docs, length)


def test_no_texts(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
