"""Mixing document sources to target weights without sorting the corpus.

Every document gets a hash. Per source, a histogram of words by hash bucket shows
in which bucket the word budget runs out; only that boundary bucket is split
further, level by level. The outcome is one hash threshold per source, so taking
the mix is a plain filter over the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.sinks.staging import stage

# Words are runs of anything but a space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# The hash is read in LEVELS digits of BUCKET_BITS bits: 2^40 possible thresholds.
BUCKET_BITS = 10
LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Word target of each source: its weight's share of the budget, at most ``most`` times its size.

    ``sizes`` has one row per source (``source``, ``source_size``). Weights are dealt
    out in turn over the sources in code-point order, NULL last. What a source cannot
    take is shared again by weight among the others until no target is above its limit.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * F.lit(float(most)))
               .withColumn("level", F.col("limit") / F.col("weight")))
    # A source reaches its limit when filling all sources up to its own level stays within the budget.
    everything = Window.partitionBy()
    so_far = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("source_size").over(everything) * F.lit(float(budget))
    filled = (F.sum("limit").over(so_far)
              + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(so_far)))
    judged = weighed.withColumn("total", total).withColumn("full", filled <= total)
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    sharing = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    return (judged.withColumn("share", F.when(F.col("full"), F.col("limit")).otherwise(
                F.least("limit", F.try_divide(rest * F.col("weight"), sharing))))
            .select("source", "source_size", F.col("share").alias("target")))


def _digit(hashed: Column, level: int) -> Column:
    return F.shiftright(hashed, BUCKET_BITS * (LEVELS - 1 - level)).bitwiseAND(2 ** BUCKET_BITS - 1)


def hash_thresholds(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: full copies of every document, and the hash below which one more is taken.

    ``units`` has ``source``, ``size`` and ``hashed`` per document. Each level sums words by
    bucket inside the boundary bucket of the level before, so the work after the first
    level is a small part of the corpus and no source is ever sorted.
    """
    copies = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    cut = targets.withColumn("copies", copies.cast("long")).select(
        F.col("source").alias("of"), "source_size", "target", "copies",
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"), F.lit(0).cast("long").alias("prefix"))
    by_bucket = Window.partitionBy("of").orderBy("bucket")
    for level in range(LEVELS):
        inside = F.shiftright(F.col("hashed"), BUCKET_BITS * (LEVELS - level)) == F.col("prefix")
        buckets = (units.join(cut, units["source"].eqNullSafe(cut["of"]) & inside)
                   .groupBy("of", "prefix", "left", _digit(F.col("hashed"), level).alias("bucket"))
                   .agg(F.sum("size").alias("words"))
                   .withColumn("before", F.sum("words").over(by_bucket) - F.col("words")))
        # The last bucket that starts within the budget holds the boundary.
        edge = (buckets.where(F.col("before") <= F.col("left")).groupBy("of")
                .agg(F.max_by(F.struct("bucket", "before", "words"), "bucket").alias("edge"))
                .withColumnRenamed("of", "edge_of"))
        found = cut.join(edge, cut["of"].eqNullSafe(edge["edge_of"]), "left")
        bucket, left = F.coalesce("edge.bucket", F.lit(0)), F.col("left") - F.coalesce("edge.before", F.lit(0))
        if level == LEVELS - 1:  # whole documents only: the last bucket goes in when that comes nearer
            bucket = bucket + F.when(left * 2 > F.col("edge.words"), 1).otherwise(0)
        cut = stage(found.select("of", "source_size", "target", "copies", left.alias("left"),
                                 (F.shiftleft("prefix", BUCKET_BITS) + bucket).alias("prefix")), "mix-boundaries")
    extra = F.when(F.col("target") > F.col("copies") * F.col("source_size"), F.col("prefix")).otherwise(0)
    return cut.select("of", "source_size", "target", "copies", extra.alias("below"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), budget: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``times``: how often the mix takes the document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. The mix holds ``budget`` times all words; ``times`` is
    0, 1, ... up to ``most`` and repeats exactly from run to run. Documents are taken whole, so
    a source misses its target by half of one document at most (by half a group, where rows
    repeat both id and text: they share a hash and are taken together). NULL text has size 0 and
    NULL is a source of its own. An empty table gives an empty mix. Other columns pass through.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - BUCKET_BITS * LEVELS)
    units = stage(docs.select("source", word_count(F.col("text")).alias("size"), hashed.alias("hashed")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    cut = hash_thresholds(units, stage(source_targets(sizes, weights, budget, most), "mix-targets"))
    # Names that no column of the documents is likely to have.
    cut = cut.withColumnsRenamed({c: f"_mix_{c}" for c in ("of", "copies", "below")})
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "times")]
    return (docs.select(*kept).join(cut, F.col("source").eqNullSafe(F.col("_mix_of")), "left")
            .select(*kept, word_count(F.col("text")).alias("size"), "source_size", "target",
                    (F.col("_mix_copies") + (hashed < F.col("_mix_below")).cast("long")).alias("times")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))
