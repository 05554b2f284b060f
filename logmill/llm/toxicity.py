"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its letter n-grams, so a misspelling never seen before still has
most of the vectors of the word it comes from. A linear softmax reads these means. Its layer and
the vectors are trained together in numpy on a bounded sample of labelled documents. One
insult in a long text would drown in a mean over all words, so a text gets the soft
maximum over its words instead.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmill.llm.text import ALPHANUMERIC, small_batches, utf8

BUCKETS = 2 ** 17
SIZE = 8
GRAMS = (3, 4, 5)
SAMPLE_PER_CLASS = 1500   # labelled documents of either class that training takes at most
EPOCHS = 12
THRESHOLD = 0.3


def word_grams(word: bytes) -> list[int]:
    """Hash buckets of a word's n-grams; the word stands between < and >."""
    word = b"<" + word + b">"
    return [zlib.crc32(word[i:i + n]) % BUCKETS for n in GRAMS for i in range(max(len(word) - n + 1, 1))]


def distinct_words(text: str | None) -> list[bytes]:
    """The text's distinct words, in a fixed order, and one mark that every text has."""
    return [b"", *sorted(set(utf8(text).translate(ALPHANUMERIC).split()))]


class Words:
    """Distinct words of some texts with their n-grams, flattened for numpy."""

    def __init__(self, texts: list[list[bytes]]):
        number: dict[bytes, int] = {}
        self.of = np.array([number.setdefault(w, len(number)) for words in texts for w in words])
        self.starts = np.cumsum([0, *map(len, texts)])[:-1]
        grams = [word_grams(w) for w in number]
        self.lengths = np.array([*map(len, grams)])
        self.grams = np.array([g for own in grams for g in own])
        self.gram_starts = np.cumsum([0, *self.lengths])[:-1]


class ToxicityModel:
    """Vectors of n-grams and the softmax layer over them (``weights`` is the gap between both classes)."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
        self.weights = rng.normal(0, 1, SIZE).astype(np.float32)
        self.bias = -4.0

    def forward(self, words: Words) -> tuple[np.ndarray, ...]:
        means = np.add.reduceat(self.vectors[words.grams], words.gram_starts, axis=0) / words.lengths[:, None]
        scores = (means @ self.weights)[words.of]
        top = np.maximum.reduceat(scores, words.starts)
        counts = np.diff(np.append(words.starts, len(words.of)))
        raised = np.exp(scores - np.repeat(top, counts))
        total = np.add.reduceat(raised, words.starts)
        chance = 1 / (1 + np.exp(-(top + np.log(total) + self.bias)))
        return chance, raised / np.repeat(total, counts), counts, means

    def fit(self, texts: list[list[bytes]], toxic: np.ndarray, epochs: int = EPOCHS, batch: int = 32, seed: int = 7) -> ToxicityModel:
        """Adagrad on the log loss, in batches of documents; the same input gives the same model."""
        rng = np.random.default_rng(seed)
        batches = [rows for rows in np.array_split(rng.permutation(len(texts)), max(len(texts) // batch, 1)) if len(rows)]
        ready = [(Words([texts[i] for i in rows]), toxic[rows]) for rows in batches]
        seen, seen_weights, seen_bias = np.full(BUCKETS, 1e-6, np.float32), np.full(SIZE, 1e-6), 1e-6
        for _ in range(epochs):
            for at in rng.permutation(len(ready)):
                words, truth = ready[at]
                chance, share, counts, means = self.forward(words)
                error = (chance - truth) / len(truth)
                by_word = np.bincount(words.of, np.repeat(error, counts) * share, len(words.lengths))
                slope_weights = by_word @ means
                slope = np.repeat(by_word / words.lengths, words.lengths)
                grams, place = np.unique(words.grams, return_inverse=True)
                slope = np.bincount(place, slope).astype(np.float32)
                seen[grams] += slope ** 2
                self.vectors[grams] -= (0.5 * slope / np.sqrt(seen[grams]))[:, None] * self.weights / np.linalg.norm(self.weights)
                seen_weights += slope_weights ** 2
                self.weights -= (0.05 * slope_weights / np.sqrt(seen_weights)).astype(np.float32)
                seen_bias += error.sum() ** 2
                self.bias -= 0.05 * error.sum() / np.sqrt(seen_bias)
        return self


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: crc32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """A model of the labelled documents outside the held-out part.

    At most ``per_class`` documents of either class are used, chosen by a hash of the id, each with its
    whole text. Rows without a label teach nothing; without any row of a class the scores stay low.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id")).select("doc_id", "toxic").distinct()
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    of = [known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for toxic in (0, 1)]
    # The chosen ids are few, so only their texts leave the scan.
    chosen = docs.join(F.broadcast(of[0].union(of[1])), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = sorted(chosen.collect(), key=lambda r: (r["toxic"], r["doc_id"]))
    return ToxicityModel().fit([distinct_words(r["text"]) for r in rows], np.array([float(r["toxic"]) for r in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a whole ``text`` is toxic.

    NULL and empty texts get the score of a text without words. A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    at, names = docs.columns.index("text"), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = model.forward(Words([distinct_words(v.as_py()) for v in batch.column(at)]))[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the held-out ones marked."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
