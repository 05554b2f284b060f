"""Scores against a plain dictionary model, whose chances are checked to sum to one."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from logmill.llm import scoring
from logmill.llm.scoring import count_grams, cut_texts, discounts, document_scores, history_discounts, score_texts, weigh_histories


def tokens_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "</s>"]


def grams_of(text, n):
    """N-grams of a text that follows the end of another; none begins before that end."""
    tokens = tokens_of(text) if n == 1 else ["</s>", *tokens_of(text)]
    return [tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1)]


class Plain:
    """The same model in dictionaries."""

    def __init__(self, texts, order):
        self.counts = [Counter(g for t in texts for g in grams_of(t, n)) for n in range(1, order + 1)]
        self.total = sum(self.counts[0].values())
        self.followers = defaultdict(dict)
        for counts in self.counts[1:]:
            for g, n in counts.items():
                self.followers[g[:-1]][g[-1]] = n
        rules = [discounts, *[history_discounts] * (order - 1)]
        self.factors = [rule(np.array([sum(v == r for v in c.values()) for r in range(1, 7)])) for rule, c in zip(rules, self.counts)]

    def kept(self, n, order):
        return self.factors[order - 1][min(n, 6)] * n

    def chance(self, history, word):
        if not history:
            words = self.counts[0]
            if (word,) in words:
                return self.kept(words[word,], 1) / self.total
            return sum(n - self.kept(n, 1) for n in words.values()) / self.total
        own, order = self.followers.get(history), len(history) + 1
        if not own:
            return self.chance(history[1:], word)
        after = sum(own.values())
        if word in own:
            return self.kept(own[word], order) / after
        freed = sum(n - self.kept(n, order) for n in own.values()) / after
        return freed / (1 - sum(self.chance(history[1:], w) for w in own)) * self.chance(history[1:], word)


def made_up(rng, n):
    return " ".join(rng.choices(["the", "Of", "a", *(f"w{i}" for i in range(40))], [30, 20, 15, *[1] * 40], k=n))


@pytest.mark.parametrize(("order", "grams"), [(2, 2 ** 22), (2, 900), (3, 900)])
def test_scores_equal_a_plain_model(spark, monkeypatch, order, grams):
    monkeypatch.setattr(scoring, "PARTITION_GRAMS", grams)  # neither the number of partitions nor that of chunks changes a score
    monkeypatch.setattr(scoring, "CHUNK_TOKENS", 300)
    rng = random.Random(3)
    # Nothing rare ever follows "only".
    texts = ["only this " * 10] * 40 + [made_up(rng, rng.randint(0, 60)) for _ in range(120)] + [None, "", "never seen words", "É the\xa0x", "only w1 this"] * 4
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string").repartition(3)
    held = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 5 == 1}
    model = Plain([t for i, t in enumerate(texts) if i not in held], order)
    vocabulary = [*(w for w, in model.counts[0]), "unknown"]
    for history in [(), *model.followers][:300]:
        assert sum(model.chance(history, w) for w in vocabulary) == pytest.approx(1)
    got = {r["doc_id"]: r for r in score_texts(docs, order).collect()}
    assert {r["base"] for r in got.values()} == {"x"}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        tokens, r = tokens_of(text), got[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (i in held, len(tokens), model.total)
        assert r["n_known"] == sum((t,) in model.counts[0] for t in tokens)
        assert r["base_score"] == pytest.approx(sum(math.log10((model.counts[0][t,] + .5) / (model.total + .5 * (len(model.counts[0]) + 1))) for t in tokens))
        before = ["</s>", *tokens]
        plain = sum(math.log10(model.chance(tuple(before[max(0, k + 2 - order):k + 1]), t)) for k, t in enumerate(tokens))
        assert r["score"] == pytest.approx(plain, rel=1e-5)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (None, None), (2, "c")], "doc_id long, text string")
    rows = score_texts(docs).collect()
    assert len(rows) == 5 and len({tuple(r) for r in rows}) == 3 and all(r["score"] <= 0 for r in rows)
    assert score_texts(docs.limit(0)).count() == 0


def test_texts_of_which_nothing_is_learnt(spark):
    held = [i for i in range(50) if zlib.crc32(str(i).encode()) % 5 == 1]
    rows = score_texts(spark.createDataFrame([(i, "a b") for i in held], "doc_id long, text string")).collect()
    assert len(rows) == len(held) and all(r["train_tokens"] == 0 and r["n_known"] == 0 and math.isfinite(r["score"]) for r in rows)


def test_document_scores_has_one_row_per_document(spark, tmp_path):
    spark.createDataFrame([(1, "a b", "x"), (2, None, "y")], "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    scored = document_scores(spark, str(tmp_path))
    assert scored.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert sorted(r["n_tokens"] for r in scored.collect()) == [1, 3]


def test_portions_share_the_grams_out(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, i % 3 > 0, made_up(rng, 50)) for i in range(40)], "key long, train boolean, text string")
    chunks = cut_texts(docs.coalesce(1))
    counted = lambda *portion: {(r["part"], r["chunk"]): (r["counts"], r["tally"]) for r in count_grams(chunks, 3, 8, *portion).collect()}
    portions = [counted(i, 4) for i in range(4)]
    assert [{part for part, _ in p} for p in portions] == [{i, i + 4} for i in range(4)]
    assert {k: v for p in portions for k, v in p.items()} == counted()


def test_weights_return_to_chunks_in_one_row_for_each_partition(spark, monkeypatch):
    monkeypatch.setattr(scoring, "PARTITION_GRAMS", 2000)
    made, weigh = [], weigh_histories
    monkeypatch.setattr(scoring, "weigh_histories", lambda slices: made.append(weigh(slices)) or made[-1])
    rng = random.Random(5)
    score_texts(spark.createDataFrame([(i, made_up(rng, 50)) for i in range(200)], "doc_id long, text string").coalesce(1))
    rows = [r for m in made for r in m.collect()]
    assert 1 < len(rows) <= 200 * 51 * 3 // 2000 + 1
