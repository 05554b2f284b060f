"""Packaged archives: an exact round trip, revisits, and 64-bit ZIP directories."""

import hashlib
import zipfile

import pytest
from pyarrow import fs

from logmill.llm.archives import archived_pages, mark_revisits, read_archives, write_archives, zip_members


@pytest.mark.parametrize("limit", [None, 10])
def test_stored_members_are_found(tmp_path, monkeypatch, limit):
    if limit:  # makes every size and position use the 64-bit fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    with zipfile.ZipFile(tmp_path / "x.zip", "w") as package:
        package.comment = b"a comment"
        for name, data in (("a", b"1" * 50), ("dir/b", b"second"), ("c", b"")):
            with package.open(name, "w", force_zip64=True) as member:
                member.write(data)
    data = (tmp_path / "x.zip").read_bytes()
    assert (b"PK\x06\x06" in data) == bool(limit)
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "x.zip")) as file:
        found = {name: file.read_at(length, start) for name, (start, length) in zip_members(file).items()}
    assert found == {"a": b"1" * 50, "dir/b": b"second", "c": b""}


PAGES = [(1, "http://a.example/ä?q=1 2", "é" * 600), (5, "u", "é" * 600), (3, None, "é" * 600), (7, "s", "short"), (8, "s", "short"),
         (9, "n", None), (10, "x", "z" * 999), (11, "x", "z" * 999), (12, "x\r\ny", "a\r\n\r\nb" * 300), (None, "x", "é" * 600), (9, "n", None)]


def test_pages_come_back(spark, out_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    pages.repartition(3).write.parquet(f"{out_dir}/pages.parquet")
    expected = [(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                 *(("revisit", 5) if h == "é" * 600 and i != 5 else ("response", None))) for i, _, h in PAGES]
    assert sorted(map(tuple, archived_pages(spark, out_dir).collect()), key=str) == sorted(expected, key=str)
    back = read_archives(write_archives(mark_revisits(pages), f"{out_dir}/archives"), f"{out_dir}/archives").collect()
    texts = {(r["record_id"], r["url"], r["payload"]) for r in back if r["record_type"] == "response"}
    assert texts == {(str(i), u or "", h or "") for i, u, h in PAGES if h != "é" * 600 or i == 5}


def test_no_pages(spark, out_dir):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{out_dir}/pages.parquet")
    assert archived_pages(spark, out_dir).count() == 0
