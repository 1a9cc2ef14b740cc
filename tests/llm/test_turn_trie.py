"""The prefix tree of conversations against one built turn by turn; all chat turns are made up for the tests."""

import random
import re
from collections import defaultdict

import pytest

from cellcast.llm.turn_trie import conversation_trie

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, words string"


def tree_by_hand(conversations):
    """Figures of every prefix, and the conversations that end there."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns, _ in conversations:
        path = tuple((role or "", text or "") for role, text in turns or ())
        if conv_id is None:
            continue
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved, found = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
        found[min(members[path]), len(path)] = (min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]),
                                                leaves[path], saved[path], sorted(ends[path]))
    return found


def check(spark, conversations):
    nodes, endings = conversation_trie(spark.createDataFrame(conversations, CONVERSATIONS))
    ends = defaultdict(list)
    for row in sorted(endings.collect(), key=lambda r: r.shard):
        ends[row.conv_id, row.depth] += row.ends
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ends[r.conv_id, r.depth])
             for r in nodes.collect()}
    assert found == tree_by_hand(conversations)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_nodes_equal_those_found_by_hand(spark, coalesce):
    rng = random.Random(2)
    turns = [("user", "hi"), ("user", "hi there"), ("assistant", "a  b\nc"), (None, None), ("", ""), ("user:", "x"), ("user", ":x")]
    rows = [(i, [rng.choice(turns) for _ in range(rng.randrange(6))], "x") for i in range(300)]
    rows += [(i, [turns[1], turns[2]], None) for i in range(1000, 1200)]  # many equal ones, over several shards
    rows += [(2000, None, None), (2001, [], None), (None, [turns[0]], None), (2002, [turns[0]] * 500, None), (-5, [turns[2]], None), (7, [turns[2]], None)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, coalesce)
    try:
        check(spark, rows)
    finally:
        spark.conf.unset(setting)


def test_no_conversations_and_one_without_turns(spark):
    check(spark, [])
    check(spark, [(3, None, None)])
