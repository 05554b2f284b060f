"""Personal data in texts: e-mail and network addresses, payment cards and phone numbers.

Strict patterns find the certain cases. Loose ones propose more spans, several kinds for the same
digits, and boosted trees weigh their format and surroundings. The trees learn from how the certain
spans look without the marks that made them certain (the ``+`` of a phone number, say), and from
numbers that are surely something else: dates, order numbers, failed checksums. What may be
either is not learnt from, so numbers written carelessly are found however many there are. All steps are Spark's own functions and ML. The fitted trees
become an expression over the proposals of a row, so texts are never shuffled.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.sinks.staging import stage

KINDS = ("email", "ip", "card", "phone")

# The certain cases. Possessive quantifiers and the guard before the first character keep the
# search linear on very long runs of letters or digits; they match what the plain patterns match:
# a search goes on inside a run only right after a match (\G).
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Looser proposals: at signs written out in brackets, any longer number, and one phone number of several in a row.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(](?:at|AT|@)[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9A-Za-z+])\+?[0-9(][\x20().0-9/-]{5,24}[0-9](?![0-9A-Za-z])",
    "single": (r"(?<![0-9A-Za-z+./-])\+?(?:[0-9]{1,3}[\x20.-]?)?(?:(?:\([0-9]{1,5}\)[\x20-]?)?[0-9]{2,5}(?:[.-][0-9]{2,5}){1,3}|\([0-9]{1,5}\)[\x20-]?[0-9]{3,9})"
               r"(?![0-9A-Za-z]|[./-][0-9])"),
}

# Numbers that are surely no phone numbers: dates, and those that the words in front name as something else.
DATE = r"^(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2(?:[0-9]{4}|[0-9]{2}))(?![0-9/.-])"
NAMED = (r"(?:order|invoice|reference|ticket|article|item|serial|isbn|version|bestell|rechnung|auftrag|artikel|commande|facture|pedido|factura)"
         r"[a-z]*[^a-z0-9]*(?:(?:no|nr|id|number|nummer)[^a-z0-9]*)?$")

CONTEXT = 24
HINTS = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|pay|konto|iban|carte|tarjeta",
         "phone": "tel|phone|call|fon|fax|mobil|ruf"}
MAX_BINS = 4096     # values of a feature between which the trees may split; up to its square, all different proposals are searched for them
PRECISION = 0.95    # of the proposals above a kind's threshold, this share is right
FORMAT = ["n_digits", "n_chars", "n_spaces", "n_hyphens", "n_dots", "n_brackets", "longest", "checksum", "octets"]
FEATURES = [*FORMAT, "hinted", "kind_number"]


def spans(text: Column, pattern: str, needs: str) -> Column:
    """Matches of ``pattern`` as structs of ``start``, ``end`` (code points, end exclusive), ``value`` and ``before``.

    The pieces between the matches, from a split by the same pattern, give the positions. ``before`` is the
    end of the piece in front of the match, at most CONTEXT characters.
    """
    values, pieces = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.arrays_zip(values.alias("value"), F.slice(pieces, 1, F.size(values)).alias("piece"))
    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)").alias("found"))

    def add(so_far: Column, step: Column) -> Column:
        start = so_far["at"] + F.length(step["piece"])
        end = start + F.length(step["value"])
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), step["value"].alias("value"), F.right(step["piece"], F.lit(CONTEXT)).alias("before")))).alias("found"))

    found = F.aggregate(steps, nothing, add, lambda r: r["found"])
    return F.when(text.rlike(needs), found).otherwise(nothing["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octets(value: Column) -> Column:
    """Whether all dotted parts are at most 255."""
    part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.coalesce(part(p).try_cast("int"), F.lit(999)) <= 255))


def certain_spans(text: Column) -> Column:
    """All certain spans, by start and then kind: structs of ``start``, ``kind_number``, ``end``."""
    length = lambda s: F.length(_digits(s["value"]))
    valid = {"email": lambda s: F.lit(True), "ip": lambda s: _octets(s["value"]),
             "card": lambda s: length(s).between(12, 19) & F.call_function("luhn_check", _digits(s["value"])), "phone": lambda s: length(s).between(9, 15)}
    needs = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
    of = lambda number, kind: F.transform(F.filter(spans(text, STRICT[kind], needs[kind]), valid[kind]),
                                          lambda s: F.struct(s["start"], F.lit(number).alias("kind_number"), s["end"]))
    return F.array_sort(F.concat(*[of(number, kind) for number, kind in enumerate(KINDS)]))


def propose(text: Column, certain: Column, singles: bool = False) -> Column:
    """Loose proposals: for each span an array with a struct for every kind that it could be.

    A long number may run over several phone numbers, or over a certain span and a phone number beside it.
    With ``singles``, each of them is proposed too, so proposals may overlap.

    The structs have ``start``, ``end`` and the FEATURES. ``right`` says whether a certain span of the kind
    overlaps the proposal, ``taken`` whether any does, and ``wrong`` whether the proposal is surely not of the kind.
    The format of a written-out address is that of the address itself.
    """
    def described(s: Column) -> Column:
        value = F.regexp_replace(F.regexp_replace(s["value"], r"\x20?[\[(](?:at|AT|@)[\])]\x20?", "@"), r"\x20?[\[(](?:dot|DOT)[\])]\x20?", ".")
        digits = _digits(value)
        count = lambda pattern: F.regexp_count(value, F.lit(pattern))
        known = F.filter(certain, lambda c: (c["start"] < s["end"]) & (c["end"] > s["start"]))
        checksum = F.when(F.length(digits) > 1, F.call_function("luhn_check", digits)).otherwise(False)
        formats = [F.length(digits), F.length(F.ltrim(value, F.lit("+"))), count(" "), count("-"), count(r"\."), count(r"[()\[\]]"),
                   F.array_max(F.transform(F.split(value, "[^0-9]+"), lambda p: F.length(p))), checksum.cast("int"),
                   (value.rlike(r"^[0-9]+(\.[0-9]+){3}$") & _octets(value)).cast("int")]
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lower(s["before"]).alias("before"),
                        F.transform(known, lambda c: c["kind_number"]).alias("known"),
                        (value.rlike(DATE) | F.lower(s["before"]).rlike(NAMED)).alias("other"), *[f.alias(name) for f, name in zip(formats, FORMAT)])

    def wrong(s: Column, k: int) -> Column:
        surely = {"email": F.lit(False), "ip": s["octets"] == 0, "card": ~s["n_digits"].between(12, 19) | (s["checksum"] == 0),
                  "phone": s["other"] | ~s["n_digits"].between(7, 15)}[KINDS[k]]
        return ~F.array_contains(s["known"], k) & (surely | (F.size(s["known"]) > 0))

    def kinds(*numbers: int):
        return lambda s: F.array(*[F.struct(
            *[s[c].alias(c) for c in ("start", "end", *FORMAT)], s["before"].rlike(HINTS[KINDS[k]]).cast("int").alias("hinted"),
            F.lit(k).alias("kind_number"), F.array_contains(s["known"], k).alias("right"), (F.size(s["known"]) > 0).alias("taken"),
            wrong(s, k).alias("wrong")) for k in numbers])

    numbers = spans(text, LOOSE["number"], r"[0-9(][\x20().0-9/-]{5}")
    emails = F.concat(spans(text, LOOSE["email"], r"[\[(](?:at|AT|@)[\])]"), spans(text, STRICT["email"], "@"))
    found = [F.transform(F.transform(numbers, described), kinds(1, 2, 3)), F.transform(F.transform(emails, described), kinds(0))]
    if singles:
        each = F.transform(spans(text, LOOSE["single"], r"[0-9)][\x20.-]?[0-9]{2}"), described)
        found.append(F.transform(F.filter(each, lambda s: ~s["other"] & s["n_digits"].between(7, 15)), kinds(3)))
    return F.concat(*found)


def tree_score(trees: GBTClassificationModel, proposal: Column) -> Column:
    """The chance that ``proposal``, a struct with the FEATURES, is right: the trees as an expression."""
    def grow(nodes) -> Column:
        feature, limit, value = next(nodes)
        if value:
            return F.lit(float(value))
        return F.when(proposal[FEATURES[int(feature)]] <= float(limit), grow(nodes)).otherwise(grow(nodes))

    # A tree's description lists its nodes from the root down, left before right.
    grown = [grow(iter(re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", tree.toDebugString))) for tree in trees.trees]
    margin = reduce(lambda a, b: a + b, [F.lit(float(weight)) * tree for weight, tree in zip(trees.treeWeights, grown)])
    return F.round(1 / (1 + F.exp(-2 * margin)), 3)


def count_proposals(marked: DataFrame) -> DataFrame:
    """How often each combination of FEATURES is surely right (``label`` 1) or surely wrong (0), in two halves.

    For other proposals nobody knows. Equal texts lie in the same half.
    """
    proposals = (marked.select(F.xxhash64(_text()).alias("row"), F.explode(F.flatten(propose(_text(), F.col("certain")))).alias("p"))
                 .select("row", "p.*").where("right or wrong"))
    half = F.pmod(F.xxhash64("start", "row"), F.lit(2)).alias("half")
    return proposals.groupBy(half, F.col("right").cast("double").alias("label"), *FEATURES).agg(F.count("*").cast("double").alias("n"))


def fit_trees(marked: DataFrame) -> tuple[GBTClassificationModel, dict[int, float]] | None:
    """Boosted trees and a threshold for each kind, both from all proposals that are surely right or surely wrong.

    ``marked`` has ``text`` and its ``certain`` spans. The trees learn from every proposal. For the thresholds,
    each half of the proposals is scored by trees that learnt from the other half alone; the
    threshold of a kind is the lowest score above which PRECISION of all its proposals are right.
    Equal proposals are learnt from as one with their number as its weight.
    Nothing is learnt, and nothing added, if all proposals are right or all are wrong, or if a half has none.
    """
    counts = stage(count_proposals(marked), "proposal-counts")
    present = counts.select("half", "label").distinct().collect()
    if len({r["half"] for r in present}) < 2 or len({r["label"] for r in present}) < 2:
        return None
    training = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(counts)
    learner = GBTClassifier(maxDepth=3, maxIter=8, stepSize=0.3, seed=1, maxBins=MAX_BINS, weightCol="n")
    # Three small fits of many short jobs each, so they are submitted together.
    with ThreadPoolExecutor(max_workers=3) as pool:
        trees, first, second = pool.map(learner.fit, [training, training.where("half = 0"), training.where("half = 1")])
    proposal = F.struct(*FEATURES)
    score = F.when(F.col("half") == 0, tree_score(second, proposal)).otherwise(tree_score(first, proposal))
    scored = (counts.groupBy("kind_number", score.alias("score"))
              .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy("kind_number", F.desc("score")).collect())
    limits, so_far = {}, {}
    for kind, score, right, n in scored:
        hit, total = so_far.get(kind, (0, 0))
        so_far[kind] = hit + right, total + n
        if hit + right >= PRECISION * (total + n):
            limits[kind] = score
    return trees, limits


def added_spans(text: Column, certain: Column, trees: GBTClassificationModel, limits: dict[int, float]) -> Column:
    """Proposals clear of certain spans that score above their kind's threshold, each as its likeliest kind.

    One that lies within a longer one is left out. Others may overlap, so that nothing of a number stays.
    """
    limit = lambda kind: reduce(lambda rest, k: F.when(kind == k, F.lit(limits[k])).otherwise(rest), limits, F.lit(2.0))

    def likeliest(kinds: Column) -> Column:
        scored = F.transform(kinds, lambda p: F.struct(tree_score(trees, p).alias("score"), (-p["kind_number"]).alias("order"),
                                                       p["start"].alias("start"), p["kind_number"].alias("kind_number"), p["end"].alias("end")))
        return F.array_max(F.filter(scored, lambda p: p["score"] >= limit(p["kind_number"])))

    def add(taken: Column, p: Column) -> Column:
        free = ~F.exists(taken, lambda t: (t["start"] <= p["start"]) & (t["end"] >= p["end"]))
        return F.when(free, F.concat(taken, F.array(F.struct(p["start"].alias("start"), p["kind_number"].alias("kind_number"), p["end"].alias("end"))))).otherwise(taken)

    clear = F.filter(propose(text, certain, singles=True), lambda kinds: ~kinds[0]["taken"])
    chosen = F.transform(F.filter(F.transform(clear, likeliest), lambda p: p.isNotNull()),
                         lambda p: F.struct((p["start"] - p["end"]).alias("order"), p["start"].alias("start"), p["kind_number"].alias("kind_number"), p["end"].alias("end")))
    return F.aggregate(F.array_sort(chosen), F.expr("cast(array() as array<struct<start:int,kind_number:int,end:int>>)"), add)


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``certain`` and ``spans``: arrays of ``start``, ``kind_number`` (see KINDS) and ``end``.

    ``spans`` holds the certain spans and those that the trees add, which never overlap a certain one;
    of several kinds for the same characters the likeliest is taken. NULL and empty texts
    have none. Repeated rows are handled each. Other columns pass through; those named like a result are replaced.
    ``docs`` is read twice, to fit the trees and to apply them.
    """
    marked = docs.drop("certain", "spans").withColumn("certain", certain_spans(_text()))
    fitted = fit_trees(marked)
    if fitted is None:
        return marked.withColumn("spans", F.col("certain"))
    return marked.withColumn("spans", F.array_sort(F.concat("certain", added_spans(_text(), F.col("certain"), *fitted))))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, like ``[EMAIL]``.

    Of overlapping spans the first stands for all it overlaps. All documents stay, with their columns.
    """
    own = {c: f"_own_{c}" for c in docs.columns if c in ("certain", "spans")}
    name = lambda s: F.concat(F.lit("["), F.element_at(F.array(*[F.lit(k.upper()) for k in KINDS]), s["kind_number"] + 1), F.lit("]"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def add(so_far: Column, s: Column) -> Column:
        between = F.substring(F.col("text"), so_far["at"] + 1, s["start"] - so_far["at"])
        clear = s["start"] >= so_far["at"]
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"),
                        F.when(clear, F.concat(so_far["parts"], F.array(between, name(s)))).otherwise(so_far["parts"]).alias("parts"))

    rest = lambda r: F.array_join(F.concat(r["parts"], F.array(F.substring(F.col("text"), r["at"] + 1, F.length("text")))), "")
    redacted = F.when(F.size("spans") > 0, F.aggregate("spans", start, add, rest)).otherwise(F.col("text"))
    return (find_personal_data(docs.withColumnsRenamed(own)).withColumn("text", redacted).drop("certain", "spans")
            .withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns))


def _listed(found: str) -> Column:
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind_number"] + 1)
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, and how many are certain of each kind."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("certain", lambda s: s["kind_number"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.sha2(_listed("certain"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
