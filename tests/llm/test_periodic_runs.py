"""Runs of repeated words against a search of every period."""

import random

import numpy as np
import pytest

from logmill.llm.periodic_runs import collapse_runs, find_runs


def expected_runs(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            has = lambda p: words[start:start + length - p] == words[start + p:start + length]
            if length >= max(6, 4 * period) and not any(map(has, range(1, period))):
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    """A made-up text of parts that repeat, some of them made of smaller repeats."""
    words = []
    for _ in range(rng.randrange(1, 5)):
        part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 30))]
        if rng.random() < 0.3:
            part = part[:3] * rng.randrange(1, 8) + part
        words += (part * rng.choice([1, 2, 3, 4, 5, 9]))[:-rng.randrange(1, 4)]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_every_run_is_found(seed):
    rng = random.Random(seed)
    texts = [repetitive(rng) for _ in range(25)] + [[], [1], [1] * 6, [1] * 5, [1, 2] * 400, [0, 1] * 3 + [0]]
    assert find_runs([np.array(t, np.int64) for t in texts]) == [expected_runs(t) for t in texts]


def test_long_periods():
    rng = random.Random(1)
    part = [rng.randrange(10**6) for _ in range(5000)]
    text = part * 4 + part[:17]
    assert find_runs([np.array([7] + text), np.array(text[:-20])]) == [[(1, 20017, 5000)], []]


def test_collapsed_texts(spark):
    rows = [(1, "a b a b\ta b\n a b c", 5, "x"), (2, None, 6, None), (None, "", 7, "x"), (4, "so " * 6, 8, "x"), (4, "so " * 6, 8, "x"), (5, "é é é é é", 9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, `odd name` string")
    got = sorted(collapse_runs(docs).collect(), key=str)
    assert got[0].asDict()["odd name"] == "x"
    found = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in got)
    assert found == sorted([("1", [(0, 8, 2)], "a b c"), ("2", [], ""), ("None", [], ""), ("4", [(0, 6, 1)], "so"), ("4", [(0, 6, 1)], "so"),
                            ("5", [], "é é é é é")])
    assert collapse_runs(docs.limit(0)).count() == 0
