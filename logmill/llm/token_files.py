"""Token ids of documents as raw binary files, with constant-time access by document id.

Documents lie in ascending order of their ids, over as many shards as there were tasks. A shard is two
files: ``.ids`` holds the token ids of one document after the other and nothing else, so that training
can map it into memory, and ``.index`` a minimal perfect hash index from document ids to places in it.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logmill.llm.files import open_store
from logmill.llm.key_index import KeyIndex, pack, unpack
from logmill.llm.text import small_batches, use_small_arrow_batches
from logmill.session import run_folder
from logmill.sinks.staging import stage

SHARDS = "shard long, path string, first_key long, last_key long, documents long, ids long"

# The key of rows without an id. They come first, as NULLs do when Spark sorts.
NO_ID = -2**63

# Pre-tokenizer of byte-level vocabularies that never joins a word with what stands before its space.
WORDWISE = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

# That pre-tokenizer always cuts before a space and a visible character. LOOSE_SPACE finds any other space.
WORD_SPACE = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")

# Its units, of the characters in PLAIN alone; a piece with any other character has parts that this doesn't match.
PLAIN = "\n" + "".join(map(chr, [*range(0x20, 0x7F), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
UNIT = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[!-/:-@\[-`{-~]+|\n+(?!\S)|\n")

# Pieces whose ids a task remembers, about 250 bytes each with their units, and bytes of ids read or sent at a time.
REMEMBERED = 500_000
READ_BYTES = 4_000_000


class Units(dict):
    """Ids, as bytes, of units that the vocabulary's model takes one at a time; each is worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer, code: str):
        self.tokenize, self.code = tokenizer.model.tokenize, code
        self.letters = {ord(c): "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in PLAIN}

    def __missing__(self, unit: str) -> bytes:
        ids = self[unit] = array(self.code, [token.id for token in self.tokenize(unit.translate(self.letters))]).tobytes()
        return ids


class Pieces(dict):
    """Ids, as bytes, of pieces of text that follow a space."""

    def __init__(self, tokenizer: Tokenizer, code: str):
        self.tokenizer, self.code, self.units = tokenizer, code, Units(tokenizer, code)
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encode(" " + piece)
        return ids

    def encode(self, piece: str) -> bytes:
        units = UNIT.findall(piece)
        if len("".join(units)) == len(piece) and not any(token in piece for token in self.added):
            return b"".join(map(self.units.__getitem__, units))
        return array(self.code, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()


class Encoder:
    """Token ids of texts as bytes, by a vocabulary file of the ``tokenizers`` library.

    Where the vocabulary allows it, texts are cut at spaces and each different piece is encoded once. Pieces
    of plain letters, digits and marks go straight to the vocabulary's model, which spares most of the
    library's time. The ids are the same as those of whole texts.
    """

    def __init__(self, vocabulary: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.code = id_code(vocabulary)
        self.end = array(self.code, [end_id]).tobytes()
        self.pieces = Pieces(self.tokenizer, self.code) if cuts_at_spaces(json.loads(vocabulary)) else None

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id."""
        if self.pieces is None:
            return [array(self.code, e.ids).tobytes() + self.end for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        if len(self.pieces) > REMEMBERED:
            self.pieces = Pieces(self.tokenizer, self.code)
        return [self._joined(text) + self.end for text in texts]

    def _joined(self, text: str) -> bytes:
        first, *others = WORD_SPACE.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        return self.pieces.encode(first) + b"".join(map(self.pieces.__getitem__, others))


def cuts_at_spaces(config: dict) -> bool:
    """Whether a text's ids are those of its pieces between spaces, one after the other."""
    whole = config["normalizer"] or config["truncation"] or config["padding"]
    loose = any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in config["added_tokens"])
    return not whole and not loose and WORDWISE.items() <= (config["pre_tokenizer"] or {}).items()


def id_code(vocabulary: str) -> str:
    """Type of stored ids: two bytes each if the vocabulary's highest id fits, else four."""
    return "H" if Tokenizer.from_str(vocabulary).get_vocab_size(with_added_tokens=True) <= 2**16 else "I"


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) below ``folder``; returns the list of shards.

    ``vocabulary`` is the content of a vocabulary file. NULL texts are empty, and an empty text has the end
    id alone. Rows with equal or no ids are all kept, equal ones ordered by a hash of their texts. The
    list is stored: a task that ran twice leaves files that it doesn't name.
    """
    use_small_arrow_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, keys, lengths = Encoder(shared.value, end_id), [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}"
        with store.open_output_stream(path + ".ids") as out:
            for batch in small_batches(batches):
                ids = encode(batch.column(1).to_pylist())
                for data in ids:
                    out.write(data)
                keys.append(batch.column(0).to_numpy())
                lengths.append(np.array([len(data) for data in ids], np.int64) // len(encode.end))
        keys, ends = np.concatenate(keys), np.cumsum(np.concatenate(lengths))
        if len(keys):
            with store.open_output_stream(path + ".index") as out:
                out.write(pack(ends=ends, **KeyIndex.build(keys).arrays()))
            row = [TaskContext.get().partitionId(), path, keys[0], keys[-1], len(keys), ends[-1]]
            yield pa.RecordBatch.from_pydict({c.split()[0]: [v] for c, v in zip(SHARDS.split(", "), row)})

    order = [F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), F.coalesce("text", F.lit("")).alias("text")]
    rows = docs.select(*order)
    by_key = ["key", F.xxhash64("text")]
    return stage(rows.repartitionByRange(*by_key).sortWithinPartitions(*by_key).mapInArrow(write, SHARDS), "token-shards")


def read_token_ids(keys: DataFrame, shards: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of every stored document whose id is in ``keys`` (``doc_id``).

    ``start`` is the number of ids of all documents before it, and ``ids`` its own ids as little-endian
    32-bit numbers. An id asked for twice is read once, one stored twice gives two rows, and an unknown one
    none. Two numbers per shard are sent to every task to find a document's shard; a shard's index is then
    loaded once, and neighbouring documents are read together.
    """
    width = np.dtype(id_code(vocabulary))
    ordered = shards.select("*", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("shard_start"))
    bounds = np.array([tuple(r) for r in ordered.select("shard", "first_key", "last_key").orderBy("shard").collect()], np.int64).reshape(-1, 3)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(0).to_numpy()
            low = np.searchsorted(bounds[:, 2], wanted, "left")
            count = np.maximum(np.searchsorted(bounds[:, 1], wanted, "right") - low, 0)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_pydict({"key": np.repeat(wanted, count), "shard": bounds[np.repeat(low, count) + within, 0]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        loaded, index, ends, file = None, None, None, None
        for batch in batches:
            paths = batch.column(1).dictionary_encode()
            for code in range(len(paths.dictionary)):
                rows = np.flatnonzero(paths.indices.to_numpy() == code)
                path, wanted = paths.dictionary[code].as_py(), batch.column(0).to_numpy()[rows]
                if path != loaded:
                    stored = unpack(store.open_input_file(path + ".index").read())
                    loaded, ends, index, file = path, stored.pop("ends"), KeyIndex(**stored), store.open_input_file(path + ".ids")
                first, count = index.find(wanted)
                places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                for part, data in _read_rows(file, places, ends, width):
                    named = np.repeat(wanted, count)[part]
                    yield pa.RecordBatch.from_pydict({"doc_id": pa.array(named, mask=named == NO_ID),
                                                      "start": ends[places[part]] + batch.column(2)[rows[0]].as_py(), "ids": data})

    wanted = keys.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key")).distinct().mapInArrow(route, "key long, shard long")
    located = wanted.join(ordered.select("shard", "path", "shard_start"), "shard").select("key", "path", "shard_start")
    return (located.repartition("path").sortWithinPartitions("path", "key")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def _read_rows(file: pa.NativeFile, places: np.ndarray, ends: np.ndarray, width: np.dtype) -> Iterator[tuple[slice, list[bytes]]]:
    """Ids of the rows ``places``, as slices of them with 32-bit ids; neighbours are read together up to READ_BYTES."""
    begin = 0
    while begin < len(places):
        end = begin + 1
        start = ends[places[begin]]
        while end < len(places) and places[end] == places[end - 1] + 1 and (ends[places[end] + 1] - start) * 4 <= READ_BYTES:
            end += 1
        data = file.read_at(int(ends[places[end - 1] + 1] - start) * width.itemsize, int(start) * width.itemsize)
        ids = np.frombuffer(data, width).astype("<u4")
        yield slice(begin, end), [ids[ends[p] - start:ends[p + 1] - start].tobytes() for p in places[begin:end]]
        begin = end


def document_token_ids(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents written as token ids and looked up by id: place, number and checksum of each one's ids."""
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_folder(spark, "token-files")
    shards = write_token_files(docs.select("doc_id", "text"), folder, vocabulary)
    return read_token_ids(docs, shards, folder, vocabulary).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
