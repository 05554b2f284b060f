"""Benchmark passages: the index against a plain search, and what is cut."""

import hashlib
import random
import re

import numpy as np
import pytest

from logmill.llm import decontaminate
from logmill.llm.decontaminate import FmIndex, benchmark_passages, cut_benchmark_passages


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, phrase in items:
        own = words_of(phrase)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    found = sorted(str(i) for i in found if i is not None)
    return len(words), len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for _ in range(30):
        codes = rng.integers(0, 4, rng.integers(1, 300))
        codes[-1] = 0
        index = FmIndex(codes)
        for size in (1, 2, 3, 5):
            phrases = np.unique(rng.integers(1, 5, (12, size)), axis=0)
            phrase, position = index.search(phrases)
            expected = {(p, i) for p in range(len(phrases)) for i in range(len(codes) - size + 1)
                        if (codes[i:i + size] == phrases[p]).all()}
            assert set(zip(phrase.tolist(), position.tolist())) == expected and len(phrase) == len(expected)


@pytest.mark.parametrize("block", [2 ** 24, 300])
def test_hits_equal_a_plain_search(spark, out_dir, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BLOCK", block)
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", 500)
    rng = random.Random(4)
    word = lambda: rng.choice(["ab", "Cd", "é", "x1", "the", "of"])
    items = [(i, " ".join(word() for _ in range(rng.randint(9, 30)))) for i in range(20)]
    items += [(90, "solo"), (91, "two, words"), (92, ""), (93, None), (None, "nameless item"), items[0], (10, items[1][1])]
    texts = [None, "", "...", "Solo!", "two\nWORDS two", "a nameless-item", "the " * 300]
    for _ in range(80):
        parts = [" ".join(f"w{rng.random()}" if rng.random() < .3 else word() for _ in range(rng.randint(0, 40)))]
        parts += [rng.choice(items)[1] or "" for _ in range(rng.randint(0, 2))]
        texts.append(rng.choice([", ", " x ", "\n"]).join(parts))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    got = {r[0]: tuple(r[1:]) for r in benchmark_passages(spark, out_dir).collect()}
    assert got == {i: brute(t, items) for i, t in enumerate(texts)}


def test_passages_are_cut_and_clean_documents_stay(spark):
    phrase = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before. {phrase.title()}! After é.", "k"), (2, phrase, None), (3, "clean text", "k"), (4, None, "k"), (5, "", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    got = cut_benchmark_passages(docs, spark.createDataFrame([(1, phrase)], "item_id long, text string"))
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, "Before. ! After é.", "k"), (3, "clean text", "k"), (4, None, "k"), (5, "", "k")]
    assert cut_benchmark_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 5
