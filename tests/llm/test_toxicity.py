"""Toxicity scores on made-up insults, also misspelt ones that training never saw."""

import random

from logmill.llm.toxicity import fit_toxicity, held_out, score_toxicity

SYLLABLES = ["ba", "ne", "lo", "ti", "mu", "sa", "re", "ko"]


def made_up(rng, n, *insults):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    for insult in insults:
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


def test_unseen_misspellings_score_high(spark):
    rng = random.Random(8)
    rows = [(i, made_up(rng, rng.randint(5, 300), *([rng.choice(["grumpf", "zwicker", "grumpfig"])] if i % 4 == 0 else [])))
            for i in range(1200)]
    docs = spark.createDataFrame([*rows, (None, None), (5000, ""), rows[0]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows[:1000]] + [(5000, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, per_class=200)
    got = score_toxicity(docs.withColumn("kept_out", held_out("doc_id")), model).collect()
    assert len(got) == len(rows) + 3 and all(0 <= r["score"] <= 1 for r in got)
    fresh = [r for r in got if r["kept_out"]]
    assert sum((r["score"] >= 0.3) == (r["doc_id"] % 4 == 0) for r in fresh) >= 0.98 * len(fresh)
    assert all(r["score"] < 0.3 for r in got if not r["text"])
    odd = spark.createDataFrame([(1, made_up(rng, 100, "grumpfen")), (2, made_up(rng, 100, "Zwickers!"))], "doc_id long, text string")
    assert all(r["score"] >= 0.3 for r in score_toxicity(odd, model).collect())


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).first()["score"] < 0.3
    assert score_toxicity(docs.limit(0), model).count() == 0
