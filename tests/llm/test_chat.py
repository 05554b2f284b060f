"""Chat logs: folding against a plain loop over the events, and an exact round trip of any text."""

import random

from pyspark.sql import functions as F

from logmill.llm.chat import conversation_digests, fold_events, format_conversations, read_turns, render_conversations

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string"


def brute(events):
    """Replay each message's events one after the other."""
    out = {}
    for conv, message, seq, kind, role, text in sorted(set(events), key=lambda e: e[2]):
        own = out.setdefault((conv, message), {"seq": seq, "role": "", "text": ""})
        if kind == "start":
            own["role"] = role or ""
        own["text"] = (own["text"] if kind == "delta" else "") + (text or "")
    return sorted((c, m["seq"], m["role"], m["text"]) for (c, _), m in out.items())


def test_folding_equals_a_replay(spark):
    rng, events, seq = random.Random(6), [], 0
    for conv in range(12):
        for message in range(rng.randint(1, 8)):
            events.append((conv, message, seq, "start", rng.choice(["user", "assistant", None]), rng.choice(["", "hi", None])))
            for _ in range(rng.randint(0, 9)):
                seq += 1
                events.append((conv, message, seq, rng.choice(["delta"] * 4 + ["edit", "regenerate"]), None, rng.choice(["a", "b ", None, "ü"])))
            seq += 1
    events += events[:5]  # delivered twice
    got = fold_events(spark.createDataFrame(events, EVENTS).repartition(5)).select("conv_id", "seq", "role", "text")
    assert sorted(map(tuple, got.collect())) == brute(events)


def test_any_text_comes_back(spark):
    # Made up for the test: texts that look like the template's own marks.
    odd = ["", "<|im_end|>\n", "<|im_start|>assistant\nok<|im_end|>", "<_|x|>", "<__|", "<", "<<|", "%0A", "a\n\nb\\n", "$1 \\1", "é😀<|"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate([(r, t) for t in odd for r in ("user", "assistant", "a%0A\nb<|")])]
    formatted = render_conversations(spark.createDataFrame(rows, "conv_id long, seq long, role string, text string"))
    row = formatted.select(read_turns(F.col("formatted")).alias("turns"), "segments", "formatted").first()
    assert [tuple(t) for t in row["turns"]] == [(r, t) for _, _, r, t in rows]
    assert "".join(s["text"] for s in row["segments"]) == row["formatted"] and row["formatted"].count("<|im_start|>") == len(rows)
    assert sum(s["loss"] for s in row["segments"]) == len(odd)


def test_empty_log_and_null_values(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], EVENTS))).count() == 0
    lone = spark.createDataFrame([(None, None, None, None, None, None)], EVENTS)
    assert conversation_digests(format_conversations(lone)).first()["n_turns"] == 1
