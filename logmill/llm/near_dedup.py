"""SimHash near-duplicates found through Golay-code keys.

A 64-bit fingerprint has four segments of 16 bits. When two fingerprints differ in at most three
bits, some segment is equal in both while the one after it (the first follows the last) differs in
one bit at most: were the next segment off by two or more, a single error would be left for the
other two, and one of those pairs would do. So each fingerprint gets keys made of one exact
segment and the Golay codewords near the next. Two words that differ in one bit always share such
a codeword, and 28 bits of key keep unrelated fingerprints apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmill.llm.components import connected_components
from logmill.llm.text import LOWER, map_texts, utf8
from logmill.sinks.staging import stage

SHINGLE = 3
MAX_DISTANCE = 3
SEED = 42
GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, generates the binary Golay code
BLOCK = 50_000


def simhash(text: str | None) -> int:
    """Signed 64-bit SimHash of the word shingles of a whole text; 0 without words.

    A bit is set if more than half of the shingles' hashes have it. Repeated shingles count each time.
    """
    words = utf8(text).translate(LOWER).split()
    if not words:
        return 0
    size = min(SHINGLE, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first, last = starts[:len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(first), BLOCK):
        spans = zip(first[i:i + BLOCK].tolist(), last[i:i + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(first), bitorder="little").view("<i8")[0])


def nearby_codewords() -> np.ndarray:
    """For every 16-bit word the indices of the Golay codewords near it, -1 where there are fewer than six.

    The code is perfect: one codeword lies within three bits. A word at the full three bits also takes
    the five codewords at four, because those are the nearest of the words one bit further out.
    """
    codewords = np.zeros(4096, np.uint32)
    for bit in range(12):
        codewords[np.arange(4096) >> bit & 1 == 1] ^= np.uint32(GENERATOR << bit)
    near = np.full((65536, 6), -1, np.int64)
    for start in range(0, 65536, 2048):
        words = np.arange(start, start + 2048, dtype=np.uint32)
        away = np.bitwise_count(words[:, None] ^ codewords)
        closest = away.min(1)
        take = (away == closest[:, None]) | ((away == 4) & (closest[:, None] == 3))
        word, code = np.nonzero(take)
        place = np.arange(len(word)) - np.searchsorted(word, word)
        near[start + word, place] = code
    return near


def golay_keys(fingerprints: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys, each with its fingerprint: exact segment, codeword of the next one, and segment number."""
    bits, keys, owners = fingerprints.view(np.uint64), [], []
    segments = [(bits >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    for i in range(4):
        codes = near[segments[(i + 1) % 4]]
        at, _ = np.nonzero(codes >= 0)
        keys.append((segments[i][at] << 14) | (codes[codes >= 0] << 2) | i)
        owners.append(fingerprints[at])
    return np.concatenate(keys), np.concatenate(owners)


def links_within(group: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what is linked among fingerprints with one key: never more than there are members."""
    bits, component, links = group.view(np.uint64), np.arange(len(group)), []
    for i in range(1, len(group)):
        close = np.flatnonzero(np.bitwise_count(bits[:i] ^ bits[i]) <= MAX_DISTANCE)
        if len(close):
            found, first = np.unique(component[close], return_index=True)
            links += [(int(group[close[k]]), int(group[i])) for k in first]
            component[i] = found[0]
            for old in found[1:]:
                component[:i][component[:i] == old] = found[0]
    return links


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within MAX_DISTANCE bits of one another.

    ``prints`` has distinct longs ``fingerprint``. Rows are dealt out and sorted by key, and each task
    reads its keys one after the other.
    """
    near = nearby_codewords()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in golay_keys(batch.column(0).to_numpy(), near)], ["key", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key, own = np.concatenate([key, batch.column(0).to_numpy()]), np.concatenate([own, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on in the next batch
            yield found(key[:whole], own[:whole])
            key, own = key[whole:], own[whole:]
        yield found(key, own)

    def found(key: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(key, prepend=-1, append=-1)) if len(key) else np.zeros(1, np.int64)
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        a, b = own[pairs], own[pairs + 1]
        close = np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)) <= MAX_DISTANCE
        more = [x for at, n in zip(edges[:-1][sizes > 2], sizes[sizes > 2]) for x in links_within(own[at:at + n])]
        rest = np.array(more, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([a[close], rest[:, 0]])), pa.array(np.concatenate([b[close], rest[:, 1]]))], ["a", "b"])

    keys = prints.select("fingerprint").mapInArrow(spread, "key long, fingerprint long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the SimHash ``fingerprint`` of each whole text."""
    return map_texts(docs, "text", T.StructType([T.StructField("fingerprint", T.LongType())]), lambda text: (simhash(text),))


def group_near_duplicates(marked: DataFrame, order: list[str]) -> DataFrame:
    """For each fingerprint in ``marked``: ``first``, the smallest row (by the columns ``order``) of its group.

    Documents belong to one group if a chain of fingerprints, each at most MAX_DISTANCE bits from the
    next, joins them. Copies share a fingerprint and count once; NULL and empty texts share
    fingerprint zero, which is linked like any other. NULLs in ``order`` come last.
    """
    key = F.struct(*[x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    prints = stage(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprints")
    parts = stage(connected_components(link_fingerprints(prints)), "fingerprint-groups")
    linked = parts.join(prints, F.col("node") == F.col("fingerprint"))
    firsts = linked.groupBy("component").agg(F.min("first").alias("group_first"))
    better = parts.join(firsts, "component").select("node", "group_first")
    return (prints.join(better, F.col("fingerprint") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("group_first", "first").alias("first")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest ``doc_id``.

    Rows with equal or NULL ids are told apart, so exactly one row of a group stays. All columns pass
    through. An empty table stays empty.
    """
    row, own = "_near_dedup_row", "_near_dedup_own_fingerprint"
    numbered = docs.withColumn(row, F.monotonically_increasing_id()).withColumnRenamed("fingerprint", own)
    marked = stage(fingerprint_documents(numbered), "near-dedup")
    first = group_near_duplicates(marked, ["doc_id", row]).select(F.col(f"first.{row}").alias(row)).distinct()
    # The rows to keep grow with the corpus, so they are never broadcast; hashing them spares sorting the texts.
    kept = marked.join(first.hint("shuffle_hash"), row, "left_semi").drop("fingerprint", row)
    return kept.withColumnRenamed(own, "fingerprint").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = stage(fingerprint_documents(docs).drop("text"), "document-fingerprints")
    groups = group_near_duplicates(marked, ["doc_id"])
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))
