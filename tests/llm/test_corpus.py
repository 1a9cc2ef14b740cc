"""Corpus operators against brute force, on rows invented for the tests."""

import itertools
import random
import re
import zlib

import numpy as np
import pytest

from cellcast.llm import bpe, host_rules, jobs, mixing, passages, quality, set_join, shards, toxicity, url_reputation, vector_join
from cellcast.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, repeats, nulls, blanks and one long text."""
    rng = random.Random(3)
    found = [prose(rng, rng.choice([3, 20, 60, 120])) for _ in range(40)]
    for text in found[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        found += [text, " ".join(words)]
    found += [None, "", " \n\t ", "one", "One", "a b", "x y z " * 50, "line\nline\n\nline # $", prose(rng, 5000), "é ü ß"]
    return [(i, t, [None, "a", "b"][i % 3]) for i, t in enumerate(found)] + [(None, "no id at all", "a"), (5, found[5], "b")]


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(1)
    rows = [(i // 2, rng.randrange(1, 90)) for i in range(3000)] + [(None, None)]
    found = shards.byte_shards(spark.createDataFrame(rows, "k long, size long"), "size", ["k"], 7).collect()
    assert len(found) == len(rows)
    total = [sum(r["size"] or 0 for r in found if r.shard == s) for s in range(7)]
    assert max(total) - min(total) <= 180
    for s in range(7):
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))
    ordered = sorted(found, key=lambda r: (r.shard, r.slot))
    assert [r.k or -1 for r in ordered if r.k != 0] == sorted(r.k or -1 for r in found if r.k != 0)


def test_measures_equal_counts_by_hand(spark, texts):
    def measure(text):
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
    short = [t for t in texts if len(t[1] or "") < 5000]
    found = host_rules.judge_by_host(spark.createDataFrame(short, DOCS), "text", "source", ["doc_id"]).collect()
    key = str
    assert sorted((tuple(r[:6]) for r in found), key=key) == sorted(((i, *measure(t)) for i, t, _ in short), key=key)


def test_a_failing_host_is_rejected_and_a_small_one_is_not(spark):
    good, bad = prose(random.Random(2), 80), "too short"
    rows = [("junk", bad)] * 90 + [("junk", good)] * 10 + [("fine", good)] * 100 + [("new", bad), ("new", good)]
    rows += [(f"h{i}", good) for i in range(30)]
    found = host_rules.judge_by_host(spark.createDataFrame(rows, "source string, text string"), "text", "source", ["source"])
    kept = {(r.source, r.base_failed): r.kept for r in found.collect()}
    assert not kept["junk", False] and kept["fine", False] and kept["new", False]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_texts_equal_all_pairs(spark, texts, width, percent):
    sets = {}
    for i, text, _ in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(width, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations([i for i in sets if i is not None and sets[i]], 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = set_join.similar_texts(spark.createDataFrame(texts, DOCS), width, percent).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 16))
    x = np.vstack([x, x[:20] + rng.normal(size=(20, 16)) * 0.15, x[:5], 3 * x[5:8]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [1.0])]
    found = {r.vec_id: r for r in vector_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    assert [found[i].n_links for i in range(len(x))] == (close.sum(axis=1) - 1).tolist()
    least = np.arange(len(x))
    for _ in range(len(x)):
        least = np.array([least[row].min() for row in close])
    assert [found[i].component_id for i in range(len(x))] == least.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(200, 204))


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(9)
    rows = []
    for size, n in ((16, 9), (5, 6), (1, 2)):
        x = rng.normal(size=(n, size)) if size > 1 else np.ones((n, 1))
        rows += [(100 * size + i, v.tolist()) for i, v in enumerate(np.vstack([x, 2 * x, x]))]
    found = vector_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>"), cosine=0.9999).collect()
    links = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert links == {100 * size + i: (2, 100 * size + i % n) if size > 1 else (5, 100)
                     for size, n in ((16, 9), (5, 6), (1, 2)) for i in range(3 * n)}


def test_close_vectors_are_found_once_across_tiles(monkeypatch):
    monkeypatch.setattr(vector_join, "TILE_ROWS", 16)
    rng = np.random.default_rng(11)
    x = rng.normal(size=(150, 16))
    x = np.vstack([x, x[:90] + rng.normal(size=(90, 16)) * 0.2])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    edges, found, between = vector_join.block_edges(16, 4), [], []
    for block in range(4):
        order = np.argsort(x[:, edges[block]])
        rows, odd = np.arange(len(x)), order % 2 == 1
        for a, b in vector_join.find_links(x[order], rows, rows, block, edges, 0.95):
            found += [tuple(sorted(p)) for p in zip(order[a].tolist(), order[b].tolist())]
        for a, b in vector_join.find_links(x[order], rows[odd], rows[~odd], block, edges, 0.95):
            between += zip(order[a].tolist(), order[b].tolist())
    close = x @ x.T >= 0.95
    assert sorted(found) == [(a, b) for a, b in np.argwhere(close).tolist() if a < b]
    assert sorted(between) == [(a, b) for a, b in np.argwhere(close).tolist() if a % 2 and not b % 2]


def test_odd_vectors_have_no_links(spark):
    inf = float("inf")
    odd = [[1.0, None], [None, None], [1.0, inf], [-inf, 1.0], [float("nan"), 1.0], [0.0, -0.0], [], None]
    rows = [(i, v) for i, v in enumerate(odd)] + [(None, [1.0, 0.0]), (20, [1.0, 0.0]), (20, [1.0, 0.0]), (21, [-1.0, 0.0])]
    found = vector_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>")).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in found), key=str) == sorted(
        [(i, 0, i, True) for i in [*range(len(odd)), 21]] + [(None, 0, None, None)] + [(20, 1, 20, True)] * 2, key=str)


def test_passages_are_found_and_cut(spark):
    rng = random.Random(8)
    passage = prose(rng, 60, 9000)
    changed = passage.split()
    changed[30] = "other"
    rows = [(i, prose(rng, 70, 9000), "a") for i in range(20)]
    rows += [(30, f"{prose(rng, 40, 9000)} {passage} {prose(rng, 9, 9000)}", "a"), (31, f"start {passage} end", "a"),
             (32, f"begin {' '.join(changed)} finish", "b"), (33, passage, None), (34, None, "a"), (35, "", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    found = passages.repeated_passages(docs)
    assert {r.doc_id for r in found.collect()} == {31, 32, 33}
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert left[31].split() == ["start", "end"] and 33 not in left
    assert all(left[i] == t for i, t, _ in rows if i not in (31, 32, 33))


def test_passages_around_a_common_phrase_are_found(spark):
    rng = random.Random(12)
    rows, repeats = [], set()
    for case in range(40):  # made-up texts: two share a passage, those between only the phrase within it
        phrase, before, after = prose(rng, 44, 9000), prose(rng, 5, 9000), prose(rng, 5, 9000)
        for i in range(12):
            inner = f"{before} {phrase} {after}" if i in (0, 11) else phrase
            rows.append((100 * case + i, f"{prose(rng, 30, 9000)} {inner} {prose(rng, 30, 9000)}", "a"))
        repeats.add((100 * case + 11, 100 * case))
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == repeats


def test_rules_beat_records_and_records_shrink(spark):
    rules = [url_reputation.UrlRule("allow", "com/"), url_reputation.UrlRule("block", "x.com/a/")]
    urls = ["http://X.com/a/1?q", "https://www.x.com/b", "http://notx.com/a/", "none", None, "http://bad.net/p#f", "http://new.org/"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, "http://bad.net/") for i in range(60)] + [(300 + i, f"http://h{i}.org/") for i in range(60)]
    labels = [(100 + i, 1) for i in range(60)] + [(300 + i, 0) for i in range(60)] + [(6, 1)]
    found = url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                      spark.createDataFrame(labels, "page_id long, bad int"), rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got[0] == ("x.com", "/a/1", "x.com/a/", "block") and got[1][3] == "allow" and got[2][2] == "com/"
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5] == ("bad.net", "/p", None, "block") and got[6][3] == "allow"


def test_hosts_borrow_from_their_registered_domain(spark):
    # Made-up hosts: every page of one shop is bad, those of other shops under the suffix are good.
    rows = [(f"{host}{i}.shop{s}.co.uk", int(s == 0)) for s in range(12) for i in range(8) for host in ("a", "b")]
    rows += [("new.shop0.co.uk", None), ("new.shop1.co.uk", None), ("co.uk", None), ("", None)]
    found = {r.host: r.rate for r in url_reputation.host_reputations(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert len(found) == len(rows) and found["new.shop0.co.uk"] > 0.5 > found["new.shop1.co.uk"]


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randrange(0, 300)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    one, two = (sorted(mixing.mix_sources(docs, [5, 2, 1]).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert one == two and len(one) == len(rows)
    total = sum(s for _, _, s in rows)
    targets = {r.source: (r.target, r.source_size) for r in one}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size
        assert abs(sum(r["size"] * r.copies for r in one if r.source == source) - target) <= 600
    assert mixing.mix_sources(docs.limit(0), [1]).count() == 0


def test_balance_keeps_sums():
    rng = np.random.default_rng(1)
    p, size = rng.random(500), rng.integers(1, 900, 500)
    done = mixing.balance(p, size, rng.random)
    assert ((done > 0) & (done < 1)).sum() <= 2
    assert done.sum() == pytest.approx(p.sum()) and (done * size).sum() == pytest.approx((p * size).sum())


def test_tokens_equal_the_public_library(texts):
    tokenizers = pytest.importorskip("tokenizers")
    import os
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        coder = bpe.WordEncoder(file.read())
    library = tokenizers.Tokenizer.from_file(path)
    # Made-up texts with unusual characters.
    odd = ["ΟΔΟΣ İ ẞ ﬁ", "a<|endoftext|>b", "It's we'LL 12½", "日本語 é", "?!...--", "\x00 \x85c", "z" * 2000]
    whole = [t or "" for _, t, _ in texts] + odd
    for ids, want in zip(coder.encode(whole), library.encode_batch(whole, add_special_tokens=False)):
        assert ids.tolist() == want.ids
        assert coder.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def _labelled(spark, make, n=400):
    rng = random.Random(6)
    rows = [(i, make(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(n)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (n, ""), (n + 1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 4], "doc_id long, label int")
    held = {i: y for i, _, y in rows if zlib.crc32(str(i).encode()) % 4 == 0}
    return docs, labels, held


def test_toxic_texts_are_told_apart(spark):
    def make(rng, toxic):  # the insults are placeholders invented for the test
        words = prose(rng, 80).split()
        for _ in range(5 if toxic else 0):
            words[rng.randrange(80)] = rng.choice(["Grumblo,", "snarfle", "blortish"])
        return " ".join(words)
    docs, labels, held = _labelled(spark, make)
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    scores = {r.doc_id: r.score for r in found}
    assert all((scores[i] >= jobs.SCORE_CUT) == bool(y) for i, y in held.items())
    assert len(found) == docs.count() and scores[400] < jobs.SCORE_CUT
    text = {r.doc_id: r.text for r in docs.collect()}
    spans = {text[r.doc_id].encode()[s.start:s.end] for r in found for s in r.spans}
    assert {b"Grumblo", b"snarfle", b"blortish"} <= spans


def test_quality_is_told_apart_and_works_without_labels(spark):
    docs, labels, held = _labelled(spark, lambda rng, good: prose(rng, 90) if good else prose(rng, 30).upper() + "!! | " * 9)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all((scores[i] >= jobs.SCORE_CUT) == bool(y) for i, y in held.items())
    none = quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).collect()
    assert {r.score for r in none} == {0.5}
