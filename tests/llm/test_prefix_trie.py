"""The trie against one built from dictionaries."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from logmill.llm.prefix_trie import conversation_paths, prefix_trie


def expected_nodes(talks):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    children = Counter(node[:-1] for node in members if node)
    saved, leaves = Counter(), Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * words
            leaves[node[:depth]] += not children[node]
    return Counter((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, convs in members.items())


def made_up_talks(rng, n):
    """Made-up conversations: many share their first turns, a third are copies of one, some have no turn."""
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no  thanks\n", "ä b c", " "]))
    talks = {conv: tuple(turn() for _ in range(rng.randrange(7))) for conv in rng.sample(range(-50, 20_000), n)}
    copy = (("user", "hello there"), ("assistant", "hi")) * 6
    return talks | {conv: copy[:rng.choice([12, 12, 12, 9])] for conv in list(talks)[: n // 3]}


@pytest.mark.parametrize("n, partitions", [(0, 4), (1, 4), (600, 4), (900, 40)])
def test_trie(spark, n, partitions):
    talks = made_up_talks(random.Random(n), n)
    rows = [(conv, i, role or None, text or None, "x") for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, place int, role string, text string, path string")
    conversations = spark.createDataFrame([(c,) for c in talks] + [(None,)] + [(c,) for c in list(talks)[:5]], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = prefix_trie(conversation_paths(turns, conversations)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter(map(tuple, got)) == expected_nodes(talks)
