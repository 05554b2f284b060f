"""Personal data: certain spans against plain patterns, added spans, and redaction."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from logmill.llm.personal_data import certain_spans, count_proposals, document_personal_data, redact_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def brute(text):
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), number, kind, m.end()))
    found.sort()
    listed = ",".join(f"{k}:{a}:{b}" for a, _, k, b in found)
    return (*(sum(k == f[2] for f in found) for k in PATTERNS), hashlib.sha256(listed.encode()).hexdigest()), listed


def made_up_texts(rng):
    """Invented addresses and numbers, whole and damaged."""
    card = lambda: next(d for d in iter(lambda: "4" + "".join(rng.choices("0123456789", k=15)), None) if luhn(d))
    parts = [lambda: rng.choice(["é", "word", "Ab", "\n", "😀", "x_y"]), lambda: f"u{rng.randint(1, 99)}.x@mail.example.com",
             lambda: ".".join(str(rng.randint(0, 300)) for _ in range(rng.randint(3, 6))), card, lambda: card()[:12] + "-" + card()[:4],
             lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", lambda: "a@b.c_d@e.f@g", lambda: str(rng.randint(0, 10 ** 12)),
             lambda: "2024-01-%02d 10.30" % rng.randint(1, 28)]
    return [rng.choice(["", " ", ", "]).join(rng.choice(parts)() for _ in range(rng.randint(0, 12))) for _ in range(300)]


def test_certain_spans_equal_the_plain_patterns(spark, out_dir):
    texts = [None, "", "1" * 30_000, "a" * 30_000 + "@", "+1" + " 2" * 20_000, "x@y.z " * 500, *made_up_texts(random.Random(9))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(f"{out_dir}/documents.parquet")
    got = document_personal_data(spark, out_dir).collect()
    assert {r["doc_id"]: tuple(r[1:6]) for r in got} == {i: brute(t)[0] for i, t in enumerate(texts)}
    for r in got:
        assert set(brute(texts[r["doc_id"]])[1].split(",")) - {""} <= set(r["spans"].split(","))


def test_careless_numbers_are_added_and_all_are_redacted(spark):
    rng = random.Random(1)
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"call +1 {phone()} or order {rng.randint(10 ** 8, 10 ** 9)} today, u{i}@mail.example.com", "x") for i in range(300)]
    rows += [(900, f"call 1 {phone()} now", "y"), (901, None, None), (902, "nothing here", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    done = redact_personal_data(docs)
    got = {r["doc_id"]: r["text"] for r in done.collect()}
    assert done.columns == docs.columns and len(got) == len(rows)
    assert re.fullmatch(r"call \[PHONE\] or order [0-9]+ today, \[EMAIL\]", got[5])
    assert got[900] == "call [PHONE] now" and got[901] is None and got[902] == "nothing here"
    assert redact_personal_data(docs.limit(0)).count() == 0


def test_careless_forms_are_found_however_common(spark):
    """All addresses and numbers are made up for the test."""
    rng = random.Random(2)
    phone = lambda: f"1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    number = lambda: f"order {rng.randint(10 ** 8, 10 ** 9)} of 2024-03-{rng.randint(10, 28)}"
    rows = [(i, f"call {'+' * (i % 2)}{phone()} about {number()}, u{i}{'@' if i % 2 else ' (at) '}mail.example.com") for i in range(400)]
    got = [r["text"] for r in redact_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    whole = [t for t in got if re.fullmatch(r"call \[PHONE\] about order [0-9]+ of 2024-03-[0-9]+, \[EMAIL\]", t)]
    assert len(whole) == 400, next(t for t in got if t not in whole)


def test_phone_numbers_beside_other_numbers_are_redacted(spark):
    """All addresses and numbers are made up for the test. No word names half of the certain ones, so the trees go by format."""
    rng = random.Random(4)
    phone = lambda i: ("1 (%d) 555-%d", "1-%d-555-%d")[i % 4 // 2] % (rng.randint(200, 999), rng.randint(1000, 9999))
    other = lambda: f"order {rng.randint(10 ** 8, 10 ** 9)} of 2024-03-{rng.randint(10, 28)} 10.30"
    rows = [(i, f"{('call', 'or')[i % 2]} +{phone(i)} or {other()}") for i in range(400)]
    rows += [(900, f"10.0.0.1 {phone(0)}"), (901, f"call {phone(2)} {phone(2)} {phone(2)} now"), (902, f"{phone(2)}, 10.0.0.1 {phone(0)}")]
    got = {r["doc_id"]: r["text"] for r in redact_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[900] == "[IP] [PHONE]" and got[902] == "[PHONE], [IP] [PHONE]"
    assert re.fullmatch(r"call \[PHONE\][^0-9]*\[PHONE\] now", got[901])  # nothing of the three stays
    assert all(re.fullmatch(r"(call|or) \[PHONE\] or order [0-9]+ of 2024-03-[0-9]+ 10.30", got[i]) for i in range(400))


def test_all_certain_numbers_are_learnt_from(spark):
    """All numbers are made up for the test."""
    rows = [(f"call +1 (555) 555-{1000 + i}",) for i in range(4500)]
    marked = spark.createDataFrame(rows, "text string").withColumn("certain", certain_spans(F.col("text")))
    counts = count_proposals(marked).where("kind_number = 3").groupBy("label").agg(F.sum("n")).collect()
    assert [tuple(r) for r in counts] == [(1.0, 4500.0)]


def test_forms_found_in_one_half_of_the_proposals_are_learnt(spark):
    """All numbers are made up for the test. Numbers with hyphens are phone numbers only where a word says so, all of them in the second half."""
    rows = [(form, text % (200 + i, 1000 + i)) for i in range(400) for form, text in
            (("plain", "so, +1 (%d) 555-%d"), ("hinted", "call +1-%d-555-%d"), ("wrong", "order 1-%d-555-%d"))]
    texts = spark.createDataFrame(rows, "form string, text string")
    half = F.pmod(F.xxhash64(F.regexp_instr("text", F.lit(r"[+0-9]")) - 1, F.xxhash64("text")), F.lit(2))
    docs = texts.where((F.col("form") != "hinted") | (half == 1)).select("text")
    careless = spark.createDataFrame([("call 1-212-555-1234",), ("order 1-212-555-1234",)], "text string")
    got = {r["text"] for r in redact_personal_data(docs.unionByName(careless)).collect()}
    assert "call [PHONE]" in got and "call 1-212-555-1234" not in got and "order 1-212-555-1234" in got
