"""Finding and cutting benchmark passages out of documents with an FM-index per shard.

Each task gathers documents into shards, codes their words by the benchmark's vocabulary and builds
an FM-index over the runs that could hold a phrase. All phrases are searched backwards at once
through wavelet-matrix ranks, and sampled suffix positions say where they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.text import ALPHANUMERIC, use_small_arrow_batches, utf8

WINDOW = 10
SHARD_WORDS = 2 ** 19       # a shard ends with the document that reaches this many words
BENCHMARK_BLOCK = 2 ** 24   # bytes of benchmark text searched in one pass over the documents
SAMPLE = 16
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class FmIndex:
    """Counts and locates phrases in runs of word codes; code 0 ends each run."""

    def __init__(self, codes: np.ndarray):
        n, ends = len(codes), codes == 0
        # Every end sorts apart from the others, so comparing suffixes never goes past a run.
        rank = np.where(ends, np.cumsum(ends) - 1, codes + int(ends.sum()))
        step = 0
        while True:
            ahead = np.zeros(n, np.int64)
            if step:
                ahead[:-step] = rank[step:] + 1
            key = rank.astype(np.int64) * (int(rank.max()) + 2) + ahead
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) > 0)
            if rank[order[-1]] == n - 1:
                break
            step = max(2 * step, 1)
            if step >= n:
                break
        self.before = codes[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.levels, level = [], self.before
        for bit in reversed(range(int(codes.max()).bit_length())):
            ones = level >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), n - int(ones.sum())))
            level = np.concatenate([level[ones == 0], level[ones == 1]])
        sampled = (order % SAMPLE == 0) | (self.before == 0)  # run starts too: no walk leaves its run
        self.sampled, self.positions = sampled, order[sampled]
        self.sample_rank = np.cumsum(sampled) - 1

    def step(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row of the suffixes that start with ``code`` and go on like those from ``row`` on."""
        start, end = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            up = code >> bit & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return self.smaller[code] + end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and position of every occurrence; ``phrases`` has one phrase a row."""
        alive = np.flatnonzero((phrases < len(self.smaller) - 1).all(1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.before))
        for word in reversed(range(phrases.shape[1])):
            code = phrases[alive, word]
            low, high = self.step(code, low), self.step(code, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(alive, count), self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        position, walk, steps = np.zeros(len(row), np.int64), np.arange(len(row)), 0
        while len(walk):
            there = self.sampled[row]
            position[walk[there]] = self.positions[self.sample_rank[row[there]]] + steps
            walk, row, steps = walk[~there], row[~there], steps + 1
            row = self.step(self.before[row], row)
        return position


class Phrases:
    """The windows of benchmark items: WINDOW words each, or a shorter item as a whole."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.codes: dict[bytes, int] = {}
        windows: dict[int, dict[tuple[int, ...], set[int]]] = {}
        self.items = [item for item, _ in items]
        for number, (_, text) in enumerate(items):
            words = [self.codes.setdefault(w, len(self.codes) + 1) for w in utf8(text).translate(ALPHANUMERIC).split()]
            size = min(WINDOW, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                windows.setdefault(size, {}).setdefault(tuple(words[i:i + size]), set()).add(number)
        self.windows = {size: (np.array(list(w), np.int64), list(w.values())) for size, w in windows.items()}

    def hits(self, shard: list[np.ndarray]) -> list[tuple[np.ndarray, set[int]]]:
        """For each document (an array of word codes) the words inside windows, and the items they are from."""
        starts = np.cumsum([0, *(len(d) + 1 for d in shard)])
        codes = np.zeros(starts[-1] + 1, np.int64)
        for at, d in zip(starts, shard):
            codes[at + 1:at + 1 + len(d)] = d
        edges = np.flatnonzero(np.diff(codes > 0, append=False))  # before a run, at its last word
        first, last = edges[::2] + 1, edges[1::2] + 1
        long = last - first >= min(self.windows, default=WINDOW)
        first, length = first[long], (last - first)[long]
        cover, items = np.zeros(len(codes) + 1, np.int64), [set() for _ in shard]
        if len(first):
            where = np.repeat(first - np.cumsum(length + 1) + length + 1, length + 1) + np.arange((length + 1).sum())
            runs = codes[where]
            runs[np.cumsum(length + 1) - 1] = 0
            index = FmIndex(runs)
            for size, (windows, owners) in self.windows.items():
                window, position = index.search(windows)
                at = where[position]
                np.add.at(cover, at, 1)
                np.add.at(cover, at + size, -1)
                doc = np.searchsorted(starts, at - 1, "right") - 1
                for d, w in np.unique(np.stack([doc, window]), axis=1).T.tolist():
                    items[d] |= owners[w]
        hit = np.cumsum(cover) > 0
        return [(hit[at + 1:at + 1 + len(d)], own) for at, d, own in zip(starts, shard, items)]


def cut_words(text: str, hit: np.ndarray) -> str:
    """``text`` without its hit words and what stands between neighbouring ones."""
    data, kept, at = utf8(text), [], 0
    words = [m.span() for m in WORD.finditer(data.translate(ALPHANUMERIC))]
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
    for first, last in zip(edges[::2], edges[1::2]):
        kept.append(data[at:words[first][0]])
        at = words[last - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def _search(docs: DataFrame, phrases: Phrases, cut: bool) -> DataFrame:
    """``docs`` with the hits of ``phrases`` added to earlier ones; ``cut`` takes all hit words out of the texts."""
    names = docs.columns
    text_at, words_at, items_at = names.index("text"), names.index("hit_words"), names.index("items")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, shard, size = 0, [], 0
            for i, value in enumerate(batch.column(text_at)):
                words = utf8(value.as_py()).translate(ALPHANUMERIC).split()
                shard.append(np.fromiter(map(phrases.codes.get, words, repeat(0)), np.int64, len(words)))
                size += len(words)
                if size >= SHARD_WORDS or i == batch.num_rows - 1:
                    yield marked(batch.slice(start, len(shard)), phrases.hits(shard))
                    start, shard, size = i + 1, [], 0

    def marked(rows: pa.RecordBatch, hits: list) -> pa.RecordBatch:
        spans, items = [], []
        for earlier, own, (hit, numbers) in zip(rows.column(words_at), rows.column(items_at), hits):
            for a, b in earlier.as_py() or ():
                hit[a:b] = True
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
            spans.append([*zip(edges[::2], edges[1::2])])
            items.append(sorted({*(own.as_py() or ()), *(phrases.items[n] for n in numbers if phrases.items[n] is not None)}))
        columns = rows.columns
        columns[rows.schema.get_field_index("n_words")] = pa.array([len(hit) for hit, _ in hits], pa.int64())
        columns[words_at] = pa.array([[list(s) for s in x] for x in spans], pa.list_(pa.list_(pa.int64())))
        columns[items_at] = pa.array(items, pa.list_(pa.string()))
        if cut:
            texts = [cut_words(t.as_py(), hit) if hit.any() else t.as_py() for t, (hit, _) in zip(columns[text_at], hits)]
            columns[text_at] = pa.array(texts, columns[text_at].type)
        return pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, docs.schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, cut: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` ([first, end) word numbers) and ``items`` (ids as text).

    Words are runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased. A word is hit
    inside any occurrence of WINDOW consecutive words of an item, or of a whole shorter item. The
    benchmark (``item_id``, ``text``) is searched in blocks of BENCHMARK_BLOCK bytes, one after
    another, so no task holds more than one. NULL texts have no words, items without words never
    occur, an item without an id marks words but isn't listed, and repeated items count once.
    With ``cut``, hit words are taken out of ``text`` after the last block.
    """
    use_small_arrow_batches(docs.sparkSession)
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BENCHMARK_BLOCK + 1
    none = {"n_words": F.lit(0).cast("long"), "hit_words": F.lit(None).cast("array<array<long>>"),
            "items": F.lit(None).cast("array<string>")}
    docs = docs.withColumns(none)
    for block in range(blocks):
        items = (benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                 .select(F.col("item_id").cast("string"), "text").collect())
        docs = _search(docs, Phrases([tuple(x) for x in items]), cut and block == blocks - 1)
    return docs


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all benchmark passages cut out of ``text``; other documents stay as they are.

    Documents of which no word is left are dropped. ``docs`` keeps its columns.
    """
    renamed = {c: f"_own_{c}" for c in docs.columns if c in ("n_words", "hit_words", "items")}
    found = find_benchmark_passages(docs.withColumnsRenamed(renamed), benchmark, cut=True)
    left = F.col("n_words") > _n_hit()
    return (found.where(left | (F.size("hit_words") == 0)).drop("n_words", "hit_words", "items")
            .withColumnsRenamed({v: k for k, v in renamed.items()}).select(*docs.columns))


def _n_hit():
    return F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are from benchmark items, and from which."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", _n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (_n_hit() > 0).alias("contaminated"))
