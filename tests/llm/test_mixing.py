"""Source mixing: targets against a plain redistribution loop, and what the mix takes."""

import pytest

from logmill.llm.mixing import mix_sources, source_targets


def shared_out(sizes, weights, budget, most):
    """Share the budget by weight; stop full sources and share their excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = budget * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(full.values())
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if target[s] > most * sizes[s]]
        if not over:
            return full | target
        full |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 5, "c": 900, "d": 40, None: 7}, {"only": 12}, {"a": 10, "b": 10}, {"a": 0, "b": 30, "é": 8, "Z": 3}])
def test_targets_follow_the_redistribution_loop(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(frame, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == pytest.approx(shared_out(sizes, (3, 1, 2), 1.5, 2.0))


def test_mix_comes_near_every_target(spark):
    rows = [(i, "w " * (i % 17), f"s{i % 5}" if i % 3 else "hot", "x") for i in range(3000)]
    rows += [(None, "no id", None, "x"), (None, None, None, None), (7, "again", "s1", "x"), (7, "again", "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(7)
    mixed = mix_sources(docs)
    rows = mixed.collect()
    assert len(rows) == 3004 and all(0 <= r["times"] <= 2 for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        taken = sum(r["times"] * r["size"] for r in own)
        assert abs(taken - own[0]["target"]) <= max(r["size"] for r in own)
    again = {(r["doc_id"], r["text"], r["times"]) for r in mix_sources(docs.repartition(3)).collect()}
    assert again == {(r["doc_id"], r["text"], r["times"]) for r in rows}


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
