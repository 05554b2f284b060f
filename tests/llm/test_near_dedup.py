"""Near-duplicates: fingerprints and groups against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from logmill.llm.near_dedup import document_groups, drop_near_duplicates, nearby_codewords, simhash


def brute_print(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """Smallest id reachable over fingerprints at most three bits apart."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            low = min(label[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
            changed |= low < label[i]
            label[i] = min(label[i], low)
    return label


def test_words_one_bit_apart_share_a_codeword():
    near, words = nearby_codewords(), np.arange(65536)
    for bit in range(16):
        a, b = near[words], near[words ^ (1 << bit)]
        assert ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] >= 0)).any((1, 2)).all()


def made_up_texts(rng):
    texts = [None, "", " \n", "Word", "word", "two Words", "ÀB c\xa0d e"]
    for _ in range(30):
        words = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.randint(3, 200))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):  # near copies
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts + [texts[-1]] * 5


def test_groups_equal_a_comparison_of_all_pairs(spark, out_dir):
    texts = made_up_texts(random.Random(2))
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)
    docs.write.parquet(f"{out_dir}/documents.parquet")
    got = document_groups(spark, out_dir).collect()
    prints = {i: brute_print(t) for i, t, _ in rows}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got} == prints and len(got) == len(rows)
    groups = brute_groups(prints)
    assert {r["doc_id"]: r["component_id"] for r in got} == groups
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "same text here"), (None, "same text here"), (4, "x"), (4, "x")], "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == [(4, "x"), (None, "same text here")]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_long_text_is_hashed_in_blocks():
    text = " ".join(map(str, range(120_000)))
    assert simhash(text) & (2 ** 64 - 1) == brute_print(text)
