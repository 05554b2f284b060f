"""Token files against the tokenizer itself, and the key index against a dictionary."""

import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from logmill.llm.files import store_address
from logmill.llm.key_index import KeyIndex, pack, unpack
from logmill.llm.token_files import Encoder, document_token_ids, read_token_ids, write_token_files


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_index_finds_every_key_and_no_other(n):
    rng = np.random.default_rng(n)
    keys = np.sort(rng.integers(-2**63, 2**63 - 1, n))
    keys = np.sort(np.concatenate([keys, keys[: n // 10], keys[: n // 20]]))
    index = KeyIndex(**unpack(pack(**KeyIndex.build(keys).arrays())))
    own, at, count = np.unique(keys, return_index=True, return_counts=True)
    assert len(index.first) == len(own)
    first, rows = index.find(own)
    assert (first == at).all() and (rows == count).all()
    assert index.find(rng.integers(-2**63, 2**63 - 1, 10_000))[1].sum() == 0


@pytest.fixture(scope="module")
def vocabularies():
    read = lambda name: open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8").read()
    return {name: read(name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_written_ids_are_those_of_the_tokenizer(spark, vocabularies, out_dir, name):
    odd = ["", None, " ", "a", "It's  they'll,we’ll.\n\nYes.No ,x\n y\n.", "é è,É.\nß  Ünï x1 2y\t\r\n z", "<|endoftext|> a<|endoftext|>b", "a\u00a0b \u2003c",
           "word " * 30_000, "x" * 5000, "\x1c a\x85b\x1f c", "a. b.c d.\ne,\nf", "日本語 テキスト。 ok"]
    rows = [(i * 7 - 20, text, "kept out") for i, text in enumerate(odd)] + [(None, "no id", ""), (None, None, ""), (1, "again", ""), (1, "again", ""), (1, "other", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    shards = write_token_files(docs, out_dir, vocabularies[name], end_id=3)
    got = read_token_ids(docs, shards, out_dir, vocabularies[name]).collect()
    tokenizer = Tokenizer.from_str(vocabularies[name])
    expected = {}
    for doc_id, text, _ in rows:
        expected.setdefault(doc_id, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [3])
    by_place = sorted(got, key=lambda r: r.start)
    assert [r.doc_id for r in by_place] == sorted((r[0] for r in rows), key=lambda v: (v is not None, v))
    at, found = 0, {}
    for r in by_place:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at
        at += len(ids)
        found.setdefault(r.doc_id, []).append(ids)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert read_token_ids(spark.createDataFrame([(5,), (1,), (1,)], "doc_id long"), shards, out_dir, vocabularies[name]).count() == 4


def test_cut_texts_have_the_ids_of_whole_ones(vocabularies):
    vocabulary, rng = vocabularies["byte_bpe_50k.json"], random.Random(5)
    parts = [*" " * 12, *"\n\n\t\r\x1c\x85\xa0\u2003", *"aZéß9٣²'.,!-_“\u0301日×", " the", " don't", "'ll", "'S", " of", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    config = json.loads(vocabulary)
    config["added_tokens"].append(config["added_tokens"][0] | {"id": 50257, "content": "of the"})
    for name in (vocabulary, json.dumps(config)):
        tokenizer, encode = Tokenizer.from_str(name), Encoder(name, 0)
        whole = [[*e.ids, 0] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, encode.code).tolist() for ids in encode(texts)] == whole


def test_plain_words_need_only_the_model(vocabularies, monkeypatch):
    encode = Encoder(vocabularies["byte_bpe_50k.json"], 0)
    text = "It's plain: Été, 12 words.\nAnd a line!"
    whole = [*encode.tokenizer.encode(text).ids, 0]
    monkeypatch.setattr(encode, "tokenizer", None)
    monkeypatch.setattr(encode.pieces, "tokenizer", None)
    assert np.frombuffer(encode([text])[0], encode.code).tolist() == whole


def test_no_documents(spark, vocabularies, out_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    shards = write_token_files(docs, out_dir, vocabularies["byte_bpe_50k.json"])
    assert shards.count() == 0
    assert read_token_ids(docs, shards, out_dir, vocabularies["byte_bpe_50k.json"]).count() == 0


def test_stored_documents(spark, test_data_dir, vocabularies):
    data_dir = os.path.join(test_data_dir, "odd")
    tokenizer = Tokenizer.from_str(vocabularies["byte_bpe_50k.json"])
    expected, start = [], 0
    for r in sorted(spark.read.parquet(f"{data_dir}/documents.parquet").collect(), key=lambda r: r.doc_id):
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = document_token_ids(spark, data_dir)
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, got.collect())) == expected


def test_addresses_of_stores():
    assert [store_address(x) for x in ("/a/b:c", "file:/a", "file:///a", "s3a://b/x", "s3n://b/x", "hdfs://n:1/a", "dbfs:/x/y")] == [
        "/a/b:c", "file:/a", "file:///a", "s3://b/x", "s3://b/x", "hdfs://n:1/a", "/dbfs/x/y"]
