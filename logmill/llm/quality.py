"""Quality rules for documents: repetition, length and n-gram perplexity bands by language.

Spark counts the letter trigrams (UTF-8 bytes) of each language. From the counts comes a modified
Kneser-Ney model for each, kept as sorted arrays of n-gram keys. Text that the model of its language finds
far harder or far easier than most (symbol noise, shouting, word lists) is rejected. Text that
changes between languages is judged piece by piece, each by the model that fits it best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmill.llm.text import map_texts, small_batches, utf8
from logmill.sinks.staging import stage

WHITESPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

# A band reaches this many interquartile ranges beyond the quartiles of a language. Models are counted over
# the texts in a narrow band, so that they know little noise; the wide one that judges then still tells noise apart.
LEARNT_WIDTH = 1.0
BAND_WIDTH = 6.0

# Languages with fewer bytes than this share one model: so little text doesn't show what is usual.
LEARNT_BYTES = 100_000

# Bytes of a piece of text that may be in a language of its own.
PIECE = 64

# Quartiles count as at least this far apart. In ordinary text they are 1 to 2 apart; nearly equal texts are closer.
MIN_SPREAD = 1.0

# A text has many copies if they are at least this share (1 in 1000) of the rows of its language.
MANY_COPIES = 1000

MEASURES = T.StructType([T.StructField(n, T.LongType()) for n in
                         ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                        + [T.StructField("log_perplexity", T.DoubleType())])


def trigrams(data: bytes) -> np.ndarray:
    """Key of each byte with the two before it; two line ends stand before the text."""
    b = np.frombuffer(b"\n\n" + data, np.uint8).astype(np.int32)
    return (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]


def with_weight(docs: DataFrame) -> DataFrame:
    """``docs`` with ``weight``: 1, or one over the number of copies for a text with many in its language.

    Then such a text counts once in a model, and neither drowns other texts nor becomes too easy itself.
    """
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    copies = stage(docs.groupBy(F.col("lang").alias("copy_lang"), F.xxhash64("text").alias("copy_hash")).agg(F.count("*").alias("n")), "copies")
    rows = copies.groupBy(F.col("copy_lang").alias("of")).agg(F.sum("n").alias("rows"))
    many = (copies.where("n > 1").join(rows, same("copy_lang", "of")).where(F.col("n") * MANY_COPIES >= F.col("rows"))
            .select("copy_lang", "copy_hash", (1 / F.col("n")).alias("weight")))  # at most MANY_COPIES for each language
    return (docs.join(F.broadcast(many), same("lang", "copy_lang") & (F.xxhash64("text") == F.col("copy_hash")), "left")
            .withColumn("weight", F.coalesce("weight", F.lit(1.0))).drop("copy_lang", "copy_hash"))


def count_trigrams(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``n`` over all texts by their ``weight``: counted in each task, then summed by Spark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str | None, tuple[np.ndarray, np.ndarray]] = {}
        for batch in small_batches(batches):
            alike: dict[tuple, list[np.ndarray]] = {}
            for text, lang, weight in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                alike.setdefault((lang, weight), []).append(trigrams(utf8(text.as_py())))
            for (lang, weight), grams in alike.items():
                more, times = np.unique(np.concatenate(grams), return_counts=True)
                keys, n = counts.get(lang, (np.zeros(0, np.int32), np.zeros(0)))
                keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
                counts[lang] = keys, np.bincount(at, np.concatenate([n, times * weight]), len(keys))
        for lang, (keys, n) in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)], ["lang", "gram", "n"])

    counts = docs.select("text", "lang", "weight").mapInArrow(count, "lang string, gram int, n double").groupBy("lang", "gram")
    return counts.agg(F.greatest(F.round(F.sum("n")), F.lit(1)).cast("long").alias("n"))


@dataclass
class KneserNey:
    """Interpolated modified Kneser-Ney over trigrams of bytes, as sorted key arrays.

    At most 256^3 keys exist, so the arrays never exceed 200 MB, whatever the corpus; text of a few
    languages needs less than 2 MB.
    """

    keys: tuple[np.ndarray, ...]     # n-grams seen, for orders 1 to 3
    logs: tuple[np.ndarray, ...]     # their log probability
    back: tuple[np.ndarray, ...]     # log weight of the next lower order after each history

    @staticmethod
    def fit(grams: np.ndarray, counts: np.ndarray) -> KneserNey:
        order = np.argsort(grams)
        key, n = grams[order].astype(np.int64), counts[order].astype(np.float64)
        levels = [(key, n)]
        for bits in (16, 8):  # lower orders count the distinct bytes before an n-gram
            key, n = np.unique(levels[-1][0] & ((1 << bits) - 1), return_counts=True)
            levels.append((key, n.astype(np.float64)))
        keys, logs, back = [], [], []
        for key, n in reversed(levels):
            ones, twos, threes, fours = (float((n == r).sum()) for r in (1, 2, 3, 4))
            y = ones / max(ones + 2 * twos, 1)
            off = np.array([0, 1 - 2 * y * twos / max(ones, 1), 2 - 3 * y * threes / max(twos, 1),
                            3 - 4 * y * fours / max(threes, 1)]).clip(0.05, None)
            cut = np.minimum(off[np.minimum(n, 3).astype(int)], n * 0.95)
            history, at = np.unique(key >> 8, return_inverse=True)
            total = np.bincount(at, n)
            weight = np.bincount(at, cut) / total
            below = np.exp(_look_up(keys, logs, back, key & (256 ** len(keys) - 1)))
            keys.append(key)
            logs.append(np.log((n - cut) / total[at] + weight[at] * below))
            back.append((history, np.log(weight)))
        return KneserNey(tuple(keys), tuple(logs), tuple(back))

    def log_perplexity(self, grams: np.ndarray) -> float:
        """Mean negative log probability of each byte; 0 for an empty text."""
        total = sum(float(_look_up(self.keys, self.logs, self.back, grams[i:i + 2 ** 18]).sum())
                    for i in range(0, len(grams), 2 ** 18))
        return -total / max(len(grams), 1)

    def by_piece(self, grams: np.ndarray) -> np.ndarray:
        """Negative log probability of each PIECE of a text."""
        return -np.concatenate([np.add.reduceat(_look_up(self.keys, self.logs, self.back, part), np.arange(0, len(part), PIECE))
                                for part in np.split(grams, range(2 ** 18, len(grams), 2 ** 18))])


@dataclass
class Models:
    """A model for each language with enough text, and one for the rest (also for text without a language)."""

    own: dict[str, KneserNey]
    rest: KneserNey

    def log_perplexity(self, grams: np.ndarray, lang: str | None, highest: float = np.inf) -> float:
        """That of the language's model or, if it is above ``highest``, of the models that fit each piece best."""
        value = self.own.get(lang, self.rest).log_perplexity(grams)
        if value <= highest or not len(grams):
            return value
        best = self.own.get(lang, self.rest).by_piece(grams)
        for model in self.own.values():
            best = np.minimum(best, model.by_piece(grams))
        return float(best.sum()) / len(grams)


def _look_up(keys, logs, back, grams: np.ndarray) -> np.ndarray:
    """Log probability at the highest order that ``keys`` has; unseen n-grams back off."""
    if not keys:
        return np.full(len(grams), -np.log(256))
    top = keys[-1]
    if not len(top):
        return _look_up((), (), (), grams)
    at = np.searchsorted(top, grams.astype(top.dtype)).clip(0, len(top) - 1)
    seen = top[at] == grams
    out = logs[-1][at]
    if not seen.all():
        rest = grams[~seen]
        history, weight = back[-1]
        h = np.searchsorted(history, rest >> 8).clip(0, len(history) - 1)
        left = np.where(history[h] == rest >> 8, weight[h], 0.0)
        out[~seen] = left + _look_up(keys[:-1], logs[:-1], back[:-1], rest & (256 ** (len(keys) - 1) - 1))
    return out


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any run of ``window`` words that the text holds more than once."""
    if len(words) <= window:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (ids[i:i + len(runs)] ^ (ids[i:i + len(runs)] >> np.uint64(29)))
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edge[again] += 1
    edge[again + window] -= 1
    return int((np.cumsum(edge) > 0).sum())


def measure(text: str | None, models: Models, lang: str | None = None, highest: float | None = None) -> tuple:
    """The values of MEASURES for one whole text; NULL counts as empty."""
    text, data = text or "", utf8(text)
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (len(words), len(text) - sum(map(text.count, WHITESPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            models.log_perplexity(trigrams(data), lang, np.inf if highest is None else highest))


def with_perplexity(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` with the log perplexity of each whole text under the model of its language."""
    return map_texts(docs, "text", T.StructType([MEASURES["log_perplexity"]]),
                     lambda text, lang: (models.log_perplexity(trigrams(utf8(text)), lang),), ["lang"])


def perplexity_bands(docs: DataFrame, models: Models, width: float) -> DataFrame:
    """For each language the usual log perplexity and how far texts stray from it.

    The mean over a text strays less the longer the text is, so straying is measured in
    units of one over the root of its length (``low`` and ``high``). Each distinct text counts once:
    a text with many copies says no more about its language than any other.
    """
    scores = stage(with_perplexity(docs.select("text", "lang"), models)
                   .groupBy(F.col("lang").alias("band_lang"), F.xxhash64("text").alias("text_hash"))
                   .agg(F.min("log_perplexity").alias("log_perplexity"), F.min(_root_length()).alias("root")), "perplexities")
    middle = scores.groupBy(F.col("band_lang").alias("of")).agg(F.percentile_approx("log_perplexity", 0.5).alias("usual"))
    off = (F.col("log_perplexity") - F.col("usual")) * F.col("root")
    quartiles = (scores.join(middle, F.col("band_lang").eqNullSafe(F.col("of")))
                 .groupBy("band_lang", "usual").agg(F.percentile_approx(off, [0.25, 0.75]).alias("q")))
    reach = width * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(MIN_SPREAD))
    return stage(quartiles.select("band_lang", "usual", (F.col("q")[0] - reach).alias("low"),
                                  (F.col("q")[1] + reach).alias("high")), "perplexity-bands")


def _root_length() -> Column:
    return F.sqrt(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)


def with_bands(docs: DataFrame, bands: DataFrame) -> DataFrame:
    """``docs`` with the band of their language, and ``highest``: the log perplexity where it ends for each text."""
    return (docs.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .withColumn("highest", F.col("usual") + F.col("high") / _root_length()))


def in_band(scored: DataFrame) -> DataFrame:
    """``scored`` (see ``with_bands``) with ``in_band`` for the band: whether the perplexity is usual for the language."""
    off = (F.col("log_perplexity") - F.col("usual")) * _root_length()
    return (scored.withColumn("in_band", F.coalesce(off.between(F.col("low"), F.col("high")), F.lit(False)))
            .drop("band_lang", "usual", "low", "high", "highest"))


def fit_models(docs: DataFrame) -> Models:
    """Models counted over ``docs``; what reaches the driver are the distinct trigrams of each language with a model."""
    counts = stage(count_trigrams(docs), "trigrams")
    large = counts.groupBy(F.col("lang").alias("own")).agg(F.sum("n").alias("n_bytes")).where(F.col("n_bytes") >= LEARNT_BYTES).select("own")
    rows = counts.join(large, F.col("lang") == F.col("own"), "left").groupBy("own", "gram").agg(F.sum("n").alias("n")).toPandas()
    fit = lambda part: KneserNey.fit(part["gram"].to_numpy(np.int32), part["n"].to_numpy(np.int64))
    return Models({lang: fit(part) for lang, part in rows.groupby("own")}, fit(rows[rows["own"].isna()]))


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the MEASURES, ``base_failed`` and ``kept`` for each row.

    ``docs`` has ``text`` and ``lang``. ``base_failed`` marks texts under MIN_WORDS words, or with
    more than MAX_REPEATED_PERCENT of their words in repeated runs. Others are kept if their
    perplexity lies in the band of their language; NULL is a language of its own. Noise
    would teach a model of all texts to expect noise, so the models that judge are
    counted again over the texts that lie in the narrow bands of first ones. NULL and empty
    texts fail. Repeated rows get the same verdict each. Columns of ``docs`` named like a
    result are replaced; all other columns pass through. An empty table stays empty.
    """
    docs = docs.drop("base_failed", "kept", "in_band", "band_lang", "usual", "low", "high", "highest")
    texts = with_weight(docs.select("text", "lang"))
    first = fit_models(texts)
    models = fit_models(in_band(with_perplexity(with_bands(texts, perplexity_bands(texts, first, LEARNT_WIDTH)), first)).where("in_band"))
    measured = map_texts(with_bands(docs, perplexity_bands(texts, models, BAND_WIDTH)), "text", MEASURES,
                         lambda text, lang, highest: measure(text, models, lang, highest), ["lang", "highest"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (in_band(measured).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("in_band")).drop("in_band"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang"))
    return judged.select("doc_id", *MEASURES.names[:5], "base_failed", "kept", "log_perplexity")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass (see ``judge_quality``), with all their columns."""
    results = (*MEASURES.names, "base_failed", "kept", "in_band", "band_lang", "usual", "low", "high", "highest")
    own = {c: f"_own_{c}" for c in docs.columns if c in results}
    kept = judge_quality(docs.withColumnsRenamed(own)).where("kept").drop(*results)
    return kept.withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns)
