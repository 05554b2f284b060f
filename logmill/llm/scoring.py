"""Log probability of texts under a Katz backoff model counted from the corpus itself.

A token is a word or the end of a text. Every word, and with ``order`` 3 every pair of words, is a history of
its own. Texts are tokenised once, into chunks of numbered words. The n-gram tables are partitioned by
the hash of the n-gram: each chunk sends every partition the n-grams it holds, once each, and gets their
counts in all training texts back. From these it works out the chances of its own tokens, and the sums that
normalise the weight of each history. No task sees more than one chunk or one partition of a table, and
a frequent word or pair takes no more room in them than a rare one. Each exchange is made in a few portions,
one after the other, as the n-grams on their way take several times the room of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.text import LOWER, small_batches, use_small_arrow_batches, utf8
from logmill.sinks.staging import stage, stage_portions

ORDER = 3                  # words in the longest n-gram: 2 or 3
DISCOUNTED = 5             # Good-Turing discounts apply to counts up to this one
TRUSTED = 0.999            # of larger n-gram counts so much is kept: every history leaves some chance for other words
PARTITION_GRAMS = 2 ** 22  # n-grams of training and other texts for each partition of the tables
PORTIONS = 4               # in which tables are shuffled, so that only one portion's shuffle files take room at a time
RANGES = 16                # in which a task counts the n-grams of a partition, so that it sorts few at a time
CHUNK_TOKENS, CHUNK_TEXTS = 2 ** 19, 2 ** 16 - 1
END = b""

CHUNKS = "chunk long, size long, learnt long, keys binary, train binary, lengths binary, tokens binary, words binary"
REQUESTS = "part long, chunk long, grams binary, uses binary"
COUNTS = "part long, chunk long, counts binary, tally array<long>"
SCORES = ("row long, key long, n_tokens long, n_known long, base double, score double, "
          "part long, chunk long, histories binary, freed binary, lower binary, asked binary, texts binary")
WEIGHTS = "chunk long, texts binary, weights binary"


@dataclass
class Chunk:
    """Some texts as numbers of their distinct words; each text ends with END."""

    number: int
    keys: np.ndarray      # of the texts
    train: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    words: np.ndarray     # hash of each distinct word; END has number 0

    @staticmethod
    def of(row: dict) -> Chunk:
        kinds = {"keys": np.int64, "train": np.uint8, "lengths": np.int64, "tokens": np.uint32, "words": np.uint64}
        return Chunk(row["chunk"], *[_values(row[name], kind) for name, kind in kinds.items()])

    def grams(self, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Place of each token in its text; for n = 1 to ``order``, hashes of the n-grams that end at each token.

        The first token of a text follows END. N-grams that would begin before that are not used.
        """
        levels = [_marked(self.words, 1)[self.tokens]]
        for n in range(2, order + 1):
            levels.append(_marked(_mixed(np.roll(levels[-1], 1), levels[0]), n))
        starts = np.cumsum(self.lengths) - self.lengths
        return np.arange(len(self.tokens)) - np.repeat(starts, self.lengths), levels


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _marked(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes that tell in their last two bits how many words they stand for."""
    return hashes & ~np.uint64(3) | np.uint64(n)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, where one of each stands, and the number of each value among them."""
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    values, first = values[new], order[new]
    ranks = np.cumsum(new)
    ranks -= 1
    number = np.empty(len(order), np.int64)
    number[order] = ranks
    return values, first, number


def _planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones, ...: the high bytes are mostly zero and take no room once compressed."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed(ascending: np.ndarray) -> bytes:
    """Hashes as steps, which are smaller."""
    return _planes(np.diff(ascending, prepend=np.uint64(0)))


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(_values(data, np.uint64), dtype=np.uint64)


def _parts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Partition of each hash; each partition has a range of hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _cuts(ascending: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """Partition, begin and end of the hashes that belong to each partition."""
    part = _parts(ascending, parts)
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    yield from zip(part[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(part)])


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table([pa.array([r[i] for r in rows], kinds[k]) for i, (_, k) in enumerate(fields)], [n for n, _ in fields])


def cut_texts(texts: DataFrame) -> DataFrame:
    """CHUNKS of the texts (``key``, ``train``, ``text``), which fit in memory; a longer text is one of its own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count, held, size, numbers = TaskContext.get().partitionId(), 0, [], 0, {END: 0}

        def packed() -> pa.RecordBatch:
            learnt = sum(len(ids) for _, train, ids in held if train)
            row = (part << 16 | count, size, learnt, *map(_planes, (
                np.array([k for k, _, _ in held], np.int64), np.array([t for _, t, _ in held], np.uint8),
                np.array([len(ids) for _, _, ids in held], np.int64), np.concatenate([ids for _, _, ids in held]),
                np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64))))
            return _table([row], CHUNKS).to_batches()[0]

        for batch in batches:
            for key, train, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = [*utf8(text.as_py()).translate(LOWER).split(), END]
                held.append((key, train, np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint32)))
                size += len(words)
                if size >= CHUNK_TOKENS or len(held) >= CHUNK_TEXTS:
                    yield packed()
                    count, held, size, numbers = count + 1, [], 0, {END: 0}
        if held:
            yield packed()

    return texts.mapInArrow(cut, CHUNKS)


def count_grams(chunks: DataFrame, order: int, parts: int, portion: int = 0, portions: int = 1) -> DataFrame:
    """COUNTS: for each chunk and partition the counts of the chunk's n-grams in all training texts, in order of their hashes.

    The lowest two bits of a count tell whether a text that is held out has the n-gram, and whether this
    chunk is the one that adds it to the sums of its history. ``tally`` holds for each n how many
    n-grams have counts 1, 2, ... and how many there are. Only every ``portions``-th partition is counted,
    from ``portion`` on.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in small_batches(batches, 1):
            c = Chunk.of(row.to_pylist()[0])
            place, levels = c.grams(order)
            train, counted = np.repeat(c.train, c.lengths), []
            for n, grams in enumerate(levels, 1):
                wanted = (place >= n - 2) & (_parts(grams, parts) % portions == portion)
                counted.append((grams[wanted], train[wanted]))
            grams, learnt = map(np.concatenate, zip(*counted))
            grams, _, number = _distinct(grams)
            times = np.bincount(number, learnt).astype(np.uint32)
            uses = times << np.uint32(1) | (np.bincount(number) > times).astype(np.uint32)
            rows = [(p, c.number, _packed(grams[a:b]), _planes(uses[a:b])) for p, a, b in _cuts(grams, parts)]
            yield from _table(rows, REQUESTS).to_batches()

    def answer(table: pa.Table) -> pa.Table:
        # A partition has millions of n-grams, so they are counted by ranges of hashes; counts take the places of the hashes.
        rows = table.select(["part", "chunk"]).to_pylist()
        asked = [_unpacked(g.as_buffer()) for g in table["grams"]]
        uses = [_values(u.as_buffer(), np.uint32) for u in table["uses"]]
        low, high = min(int(a[0]) for a in asked), max(int(a[-1]) for a in asked)
        ends = np.array([low + (high - low) * i // RANGES for i in range(1, RANGES)], np.uint64)
        cuts = [[0, *np.searchsorted(a, ends).tolist(), len(a)] for a in asked]
        tally = np.zeros(order * (DISCOUNTED + 3), np.int64)
        for i in range(RANGES):
            within = [slice(*c[i:i + 2]) for c in cuts]
            grams, first, number = _distinct(np.concatenate([a[w] for a, w in zip(asked, within)]))
            used = np.concatenate([u[w] for u, w in zip(uses, within)])
            times, held_out = np.bincount(number, used >> 1).astype(np.uint64), np.zeros(len(grams), bool)
            held_out[number[used & 1 > 0]] = True
            n, capped = (grams & np.uint64(3)).astype(np.int64), np.minimum(times, DISCOUNTED + 2).astype(np.int64)
            tally += np.bincount((n - 1) * (DISCOUNTED + 3) + capped, minlength=len(tally))
            counts = (times << np.uint64(2) | held_out)[number]
            counts[first] |= np.uint64(2)
            for a, w, found in zip(asked, within, np.split(counts, np.cumsum([w.stop - w.start for w in within[:-1]]))):
                a[w] = found
        out = [(r["part"], r["chunk"], _planes(a), None) for r, a in zip(rows, asked)]
        return _table([*out, (rows[0]["part"], None, None, tally.tolist())], COUNTS)

    return chunks.mapInArrow(ask, REQUESTS).groupBy("part").applyInArrow(answer, COUNTS)


def discounts(with_count: np.ndarray) -> np.ndarray:
    """Factor for each count up to DISCOUNTED and 1 for all above, from how many n-grams have counts 1, 2, ...

    Katz's form of the Good-Turing estimate; where there are too few n-grams for it, half a count is taken off.
    """
    r, n = np.arange(1, DISCOUNTED + 1), with_count.astype(float)
    plain = (r - 0.5) / r
    if n.min() > 0:
        common = (DISCOUNTED + 1) * n[-1] / n[0]
        with np.errstate(divide="ignore", invalid="ignore"):
            factor = ((r + 1) * n[1:] / n[:-1] / r - common) / (1 - common)
        plain = np.where((factor > 0) & (factor < 1), factor, plain)
    return np.concatenate([[0.0], plain, [1.0]])


def history_discounts(with_count: np.ndarray) -> np.ndarray:
    """As ``discounts``, but counts above DISCOUNTED give up a little too."""
    return np.append(discounts(with_count)[:-1], TRUSTED)


@dataclass
class Model:
    """What every task needs beside the counts: a few numbers, however large the corpus is."""

    total: int
    distinct: int
    unknown: float             # chance of all words never seen
    factors: list[np.ndarray]  # discounts for each n

    @staticmethod
    def of(counts: DataFrame, total: int, order: int) -> Model:
        sums = dict(counts.where("tally is not null").select(F.posexplode("tally").alias("i", "n")).groupBy("i").agg(F.sum("n")).collect())
        tally = np.array([sums.get(i, 0) for i in range(order * (DISCOUNTED + 3))]).reshape(order, -1)
        rules = [discounts, *[history_discounts] * (order - 1)]
        factors = [rule(t[1:DISCOUNTED + 2]) for rule, t in zip(rules, tally)]
        freed = float(((1 - factors[0][1:-1]) * np.arange(1, DISCOUNTED + 1) * tally[0, 1:DISCOUNTED + 1]).sum())
        return Model(total, int(tally[0, 1:].sum()), freed / max(total, 1) if freed else 1 / (total + 1), factors)


def token_chances(c: Chunk, counts: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple], list[tuple]]:
    """Number of the text, count and chance of each token, the latter without the weights of histories.

    Then for each n from 2 on: histories with what they free and the chances of the words seen after them, and
    histories whose weights are wanted with the numbers of the texts that want them. ``counts`` are those of
    the chunk's n-grams in order of their hashes.
    """
    place, levels = c.grams(len(model.factors))
    text = np.repeat(np.arange(len(c.lengths)), c.lengths)
    used = [place >= n - 2 for n in range(1, len(levels) + 1)]
    _, first, number = _distinct(np.concatenate([g[u] for g, u in zip(levels, used)]))
    found = (counts & ~np.uint64(2))[number]
    found[first] = counts  # one token of each n-gram at most adds it to the sums of its history
    del place, first, number

    found = np.split(found, np.cumsum([u.sum() for u in used[:-1]]))
    times, held_out = (found[0] >> np.uint64(2)).astype(float), found[0] & np.uint64(1) > 0
    single = times
    factor = model.factors[0][np.minimum(times, DISCOUNTED + 1).astype(int)]
    chance = np.where(times > 0, factor * times / max(model.total, 1), model.unknown)
    sums, asked = [], []
    for n in range(2, len(levels) + 1):
        at, own = np.flatnonzero(used[n - 1]), found[n - 1]
        before, history, wanted = times[at - 1], levels[n - 2][at - 1], held_out[at - 1]
        now = (own >> np.uint64(2)).astype(float)
        seen, lower = now > 0, chance[at]
        factor = model.factors[n - 1][np.minimum(now, DISCOUNTED + 1).astype(int)]
        adds = (own & np.uint64(2) > 0) & seen & wanted
        sums.append((history[adds], ((1 - factor) * now)[adds], lower[adds]))
        backed = ~seen & (before > 0)
        asked.append((history[backed], text[at[backed]]))
        chance[at] = np.where(seen, factor * now / np.maximum(before, 1), np.where(backed, lower / np.maximum(before, 1), lower))
        times, held_out = np.zeros(len(text)), np.zeros(len(text), bool)
        times[at], held_out[at] = now, own & np.uint64(1) > 0
    return text, single, chance, sums, asked


def score_chunks(chunks: DataFrame, counts: DataFrame, model: Model, parts: int) -> DataFrame:
    """SCORES: those of each text without the weights of histories, and what the weights are made from and wanted for."""
    def score(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        c = Chunk.of(left.to_pylist()[0])
        found = np.concatenate([_values(r["counts"], np.uint64) for r in sorted(right.to_pylist(), key=lambda r: r["part"])])
        text, times, chance, sums, asked = token_chances(c, found, model)
        base, known = np.bincount(text, np.log10(times + 0.5)), np.bincount(text, times > 0)

        rows = c.number << 16 | np.arange(len(c.keys))
        scored = pa.table({"row": rows, "key": c.keys, "n_tokens": c.lengths, "n_known": known.astype(np.int64),
                           "base": base, "score": np.bincount(text, np.log10(chance))})
        history, freed, lower = map(np.concatenate, zip(*sums))
        history, _, number = _distinct(history)
        freed, lower = np.bincount(number, freed).astype(np.float32), np.bincount(number, lower).astype(np.float32)
        wanted, of = map(np.concatenate, zip(*asked))
        order = np.argsort(wanted)
        wanted, of = wanted[order], of[order].astype(np.uint16)
        slices = [(*[None] * 6, p, c.number, _packed(history[a:b]), _planes(freed[a:b]), _planes(lower[a:b]), None, None) for p, a, b in _cuts(history, parts)]
        slices += [(*[None] * 6, p, c.number, *[None] * 3, _packed(wanted[a:b]), of[a:b].tobytes()) for p, a, b in _cuts(wanted, parts)]
        return pa.concat_tables([_table(slices, SCORES), scored], promote_options="default")

    return chunks.groupBy("chunk").cogroup(counts.where("chunk is not null").groupBy("chunk")).applyInArrow(score, SCORES)


def weigh_histories(slices: DataFrame) -> DataFrame:
    """WEIGHTS: for each chunk and partition, log10 of the weights that the chunk's texts take from the partition.

    The weight shares what a history frees among the words never seen after it, so that all chances sum to one.
    """
    def weigh(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sums, asked = [r for r in rows if r["asked"] is None], [r for r in rows if r["asked"] is not None]
        if not asked:
            return _table([], WEIGHTS)
        history, _, number = _distinct(np.concatenate([_unpacked(r["histories"]) for r in sums]))
        freed, lower = (np.bincount(number, np.concatenate([_values(r[name], np.float32) for r in sums])) for name in ("freed", "lower"))
        weight = np.log10(freed / np.maximum(1 - lower, 1e-12))
        out = []
        for r in asked:
            of = np.frombuffer(r["texts"], np.uint16)
            texts = np.unique(of)
            weights = np.bincount(of, weight[np.searchsorted(history, _unpacked(r["asked"]))])[texts]
            out.append((r["chunk"], _planes(texts), _planes(weights)))
        return _table(out, WEIGHTS)

    return slices.groupBy("part").applyInArrow(weigh, WEIGHTS)


def add_weights(weights: DataFrame) -> DataFrame:
    """``row`` and ``score``: the sum of a text's WEIGHTS from all partitions."""
    def add(table: pa.Table) -> pa.Table:
        texts = np.concatenate([_values(t.as_buffer(), np.uint16) for t in table["texts"]])
        sums = np.bincount(texts, np.concatenate([_values(w.as_buffer(), np.float64) for w in table["weights"]]))
        texts = np.unique(texts)
        return pa.table({"row": table["chunk"][0].as_py() << 16 | texts.astype(np.int64), "score": sums[texts]})

    return weights.groupBy("chunk").applyInArrow(add, "row long, score double")


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``held_out``, token counts, ``base_score`` and ``score``.

    Texts whose id, as text, has a crc32 that leaves 1 when divided by 5 are held out: nothing is learnt from
    them. Rows without an id are learnt from. ``base_score`` is that of single words with half a count added.
    NULL and empty texts have one token, their end. Rows equal in id and text each count in training and get
    the same score. Columns named like a result are replaced. ``order`` is the length of the longest n-grams.
    """
    use_small_arrow_batches(docs.sparkSession)
    results = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    keyed = docs.drop(*results).withColumn("_score_key", F.xxhash64("doc_id", "text")).withColumn("held_out", held_out)
    chunks = stage(cut_texts(keyed.select(F.col("_score_key").alias("key"), (~F.col("held_out")).alias("train"), "text")), "text-chunks", large_values=True)
    size, total = chunks.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("learnt"), F.lit(0))).first()
    parts = size * order // PARTITION_GRAMS + 1
    spark, portions = docs.sparkSession, min(PORTIONS, parts)
    counts = stage_portions(spark, portions, lambda i: count_grams(chunks, order, parts, i, portions), "gram-counts", large_values=True)
    model = Model.of(counts, total, order)
    of_chunk, of_part = F.pmod(F.hash("chunk"), F.lit(portions)), F.col("part") % portions
    parted = stage_portions(spark, portions, lambda i: score_chunks(chunks.where(of_chunk == i), counts.where(of_chunk == i), model, parts), "chunk-scores", large_values=True)
    slices = parted.where("part is not null").select("part", "chunk", "histories", "freed", "lower", "asked", "texts")
    weights = stage_portions(spark, portions, lambda i: weigh_histories(slices.where(of_part == i)), "history-weights", large_values=True)
    sums = ("n_tokens", "n_known", "base", "score")
    rows = (parted.where("key is not null").select("row", "key", *sums).unionByName(add_weights(weights), allowMissingColumns=True)
            .groupBy("row").agg(F.max("key").alias("key"), *[F.sum(c).alias(c) for c in sums]))
    scores = (rows.groupBy("key").agg(*[F.max(c).alias(c) for c in sums]).withColumnsRenamed({"key": "_score_key", "base": "_score_base"}))
    base = F.col("_score_base") - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (model.distinct + 1)))
    return keyed.join(scores, "_score_key").withColumn("train_tokens", F.lit(total).cast("long")).withColumn("base_score", base).drop("_score_key", "_score_base")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, beside that of a plain word count."""
    scored = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
