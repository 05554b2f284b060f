"""Stretches of a text that repeat the same words over and over, found by synchronising sets.

At scale t a position is chosen when, of the t-word strings that start within the next t words, the one with
the lowest hash stands first or last. That depends on the next 2t words alone, so equal passages have equal
choices, and no t positions in a row are left out. A run of period t to 2t - 1 therefore has two chosen positions
one period apart with the same words after them. Such pairs propose a place and a period, which the words
themselves then confirm. Scales double from 4 words on; regions of smaller periods, which the sets
would miss, are found by comparing each word with the next ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmill.llm.text import small_batches, use_small_arrow_batches, utf8

# A run has at least so many words, and at least so many times its period.
MIN_LENGTH, MIN_TIMES = 6, 4

# Scale of the first synchronising set; periods below it are looked for directly.
FIRST_SCALE = 4

# Texts are searched together up to so many words, at about 100 bytes a word; a longer one is searched alone.
WORDS_AT_ONCE = 200_000

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of strings twice as long as the ``width`` words behind each of ``hashes``."""
    return _mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -width))


def synchronising_set(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Chosen positions, from the hashes of the ``scale``-word strings at every position."""
    low, width = hashes, 1
    while width < scale:
        low, width = np.minimum(low, np.roll(low, -width)), 2 * width
    last = np.roll(hashes, -scale)
    low = np.minimum(low, last)
    return np.flatnonzero((low == hashes) | (low == last))


def _proposals(hashes: np.ndarray, contexts: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """(period, begin, end): each word from begin to end is probably equal to the one a period later."""
    chosen = synchronising_set(hashes, scale)
    order = chosen[np.argsort(contexts[chosen], kind="stable")]
    apart = np.diff(order)
    pair = np.flatnonzero((contexts[order[1:]] == contexts[order[:-1]]) & (apart >= scale) & (apart < 2 * scale))
    period, begin = apart[pair], order[pair]
    sort = np.lexsort((begin, period))
    period, begin = period[sort], begin[sort]
    first = np.flatnonzero((np.diff(period, prepend=-1) != 0) | (np.diff(begin, prepend=0) > 2 * scale))
    yield from zip(period[first].tolist(), begin[first].tolist(), (begin[np.append(first[1:], len(begin)) - 1] + 2 * scale).tolist() if len(first) else [])


def _agreement(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in the direction ``step``, are equal to the one a period later."""
    length, block = 0, 64
    while True:
        if step > 0:
            here = words[at + length:at + length + block]
            there = words[at + length + period:at + length + period + block]
        else:
            stop = at - length + 1
            here, there = words[max(stop - block, 0):max(stop, 0)][::-1], words[max(stop - block, 0) + period:max(stop, 0) + period][::-1]
        same = here[:len(there)] == there[:len(here)]
        if not same.all() or len(same) < block:
            return length + (int(np.argmin(same)) if not same.all() else len(same))
        length, block = length + block, 2 * block


def _small_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of the runs with periods below FIRST_SCALE."""
    for period in range(1, FIRST_SCALE):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], words[:-period] == words[period:], [False]])))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start + period >= max(MIN_LENGTH, MIN_TIMES * period) and (period == 1 or (words[start:start + period] != words[start]).any()):
                yield start, end - start + period, period


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of each text, given as numbers that are equal for equal words.

    A run can't be made longer on either side, and its period is its smallest. Runs of a text are in
    order of start, then period.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    # A number of its own after each text keeps runs apart.
    words = np.concatenate([part for i, text in enumerate(texts) for part in (text, [-1 - i])]).astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    place, room = np.arange(len(words)), np.repeat(sizes, sizes + 1)
    found = list(_small_periods(words))
    hashes, scale = _mixed(_mixed(words.astype(np.uint64) + np.uint64(1 << 40))), 1
    while (long := room >= MIN_TIMES * max(scale, FIRST_SCALE)).any():
        words, place, room, hashes = words[long], place[long], room[long], hashes[long]
        doubled = _joined(hashes, scale)
        if scale >= FIRST_SCALE:
            for period, begin, end in _proposals(hashes, doubled, scale):
                if (words[begin:end] != words[begin + period:end + period]).any():
                    continue  # two strings with the same hash
                begin -= _agreement(words, begin - 1, period, -1)
                length = end + _agreement(words, end, period, 1) - begin + period
                if length >= MIN_TIMES * period:
                    found.append((int(place[begin]), length, period))
        hashes, scale = doubled, 2 * scale
    runs = [[] for _ in texts]
    for start, length, period in sorted(set(found), key=lambda r: (r[0], r[2])):
        text = int(np.searchsorted(starts, start, "right")) - 1
        runs[text].append((start - int(starts[text]), length, period))
    return runs


def _searched(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of each text, and its words but those that repeat a run's first period."""
    split = [text.split() for text in texts]
    codes = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
    ends = np.cumsum([len(words) for words in split])
    for words, runs in zip(split, find_runs(np.split(codes, ends[:-1]))):
        if runs:
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield runs, b" ".join(words)


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Neighbouring texts whose bytes allow for WORDS_AT_ONCE words at most, or one longer text."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > 2 * WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words) and ``collapsed`` for each whole text.

    Words are divided by ASCII white space and compared exactly. ``collapsed`` keeps the first period of every run
    and joins the words left by one space. NULL is an empty text, which has no runs. Columns named like
    these two are replaced, all others pass through.
    """
    use_small_arrow_batches(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name not in ("runs", "collapsed")]
    names = [f.name for f in kept]
    frame = docs.select(*["`" + name.replace("`", "``") + "`" for name in names])
    number = pa.struct([(f.name, pa.int64()) for f in RUNS.elementType.fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [utf8(t) for t in batch.column(names.index(text)).to_pylist()]
            found = [result for group in _groups(texts) for result in _searched(group)]
            runs = [[dict(zip(("start", "length", "period"), run)) for run in r] for r, _ in found]
            collapsed = [c.decode("utf-8", "surrogatepass") for _, c in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs, pa.list_(number)), pa.array(collapsed, pa.string())],
                                             [*names, "runs", "collapsed"])

    return frame.mapInArrow(search, T.StructType([*kept, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))


def run_digests(searched: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    rank = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))
    longest = F.array_max(F.transform("runs", rank))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    listed = F.array_join(lines, "")
    sha = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return (searched.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                            sha(listed).alias("runs_sha256"), sha(F.col("collapsed")).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.before")).alias("start"), "longest.length", (-F.col("longest.shorter")).alias("period"),
                    F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
