"""Quality rules: counts against plain Python, the model's probabilities, and the bands."""

import random
import re

import numpy as np

from logmill.llm.quality import KneserNey, Models, _look_up, judge_quality, measure, repeated_words, trigrams


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    hit = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(hit))


def model_of(*texts):
    keys, n = np.unique(np.concatenate([trigrams(t.encode()) for t in texts]), return_counts=True)
    return KneserNey.fit(keys, n)


def test_measures_equal_a_plain_count():
    rng = random.Random(5)
    models = Models({}, model_of("some text to count"))
    texts = [None, "", " \t\n", "one", "a\xa0b\x85c  d", "## a\n\na\na\n a", "x " * 40]
    texts += ["".join(rng.choice(["a ", "b ", "é\n", "c|", " d\x0b"]) for _ in range(rng.randrange(120))) for _ in range(60)]
    for text in texts:
        assert measure(text, models)[:5] == brute(text)
    assert repeated_words([b"w"] * 9) == 9 and repeated_words([b"w"] * 8) == 0


def test_probabilities_sum_to_one_after_any_history():
    model = model_of("the cat sat on the mat", "that hat is the cat's", "zzz")
    for history in (b"th", b"at", b"qq", b"zz"):
        grams = (history[0] << 16 | history[1] << 8) + np.arange(256, dtype=np.int32)
        assert abs(np.exp(_look_up(model.keys, model.logs, model.back, grams)).sum() - 1) < 1e-9


def test_noise_is_rejected_and_clean_text_kept(spark):
    rng = random.Random(3)
    syllables = ["ba", "ne", "lo", "ti", "mu", "sa", "re"]
    clean = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))
    rows = [(i, clean(rng.randint(25, 200)), "xx", "own") for i in range(300)]
    rows += [(1000 + i, "".join(chr(rng.randint(33, 90)) + " " * (k % 4 == 0) for k in range(400)), "xx", "own") for i in range(9)]
    rows += [(2000, None, "xx", None), (2001, "", None, None), (2002, "too short", None, None), (2003, "again " * 50, "xx", "x")]
    rows += [rows[0]] * 2
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")).collect()
    assert len(got) == len(rows)
    assert not any(r["kept"] for r in got if r["doc_id"] >= 1000)
    assert sum(r["kept"] for r in got if r["doc_id"] < 1000) >= 297


def test_copies_do_not_push_out_other_texts(spark):
    rng = random.Random(4)
    clean = lambda: " ".join("".join(rng.choices(["ba", "ne", "lo", "ti", "mu", "sa", "re"], k=rng.randint(1, 3))) for _ in range(rng.randint(50, 200)))
    copied = clean()
    rows = [(i, clean(), "xx") for i in range(100)] + [(1000 + i, copied, "xx") for i in range(900)]
    kept = {r["doc_id"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert len(kept & set(range(100))) >= 97 and kept >= set(range(1000, 1900))


def test_each_language_is_judged_by_its_own_model(spark):
    rng = random.Random(6)
    large, small = ["ba", "ne", "lo", "ti", "mu"], ["ko", "shi", "ra", "ge", "ny"]
    made = lambda parts, n, between=" ": between.join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))
    rows = [(i, made(large, 200), "xx") for i in range(600)] + [(1000 + i, made(small, 200), "yy") for i in range(200)]
    rows += [(2000 + i, made(large, 200, " | "), "xx") for i in range(20)]  # noise in one language, the usual form in the other
    rows += [(3000 + i, made(small, 200, " | "), "yy") for i in range(8)]
    rows += [(4000 + i, made(large, 400) + "\n" + made(small, 400), "yy") for i in range(5)]
    kept = {r["doc_id"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert len([i for i in kept if i < 2000]) >= 795 and not [i for i in kept if 2000 <= i < 4000]
    assert kept >= set(range(4000, 4005))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "text string, lang string")).count() == 0
