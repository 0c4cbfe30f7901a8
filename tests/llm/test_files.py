"""Token files and web archives: exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratus.llm.elias_fano import EliasFano
from stratus.llm.token_files import TokenFile, read_tokens, write_tokens
from stratus.llm.warc import page_archive, read_warc, write_warc


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**40), max_size=700))
def test_elias_fano_returns_every_value(values):
    values = sorted(values)
    code = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    assert code.values().tolist() == values
    assert [code.select(k) for k in range(0, len(values), 37)] == values[::37]


@pytest.fixture
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_what_the_tokenizer_gives(spark, odd_docs, no_docs, tokenizer, name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{tokenizer}/{name}")
    files = write_tokens(spark, odd_docs, f"{tokenizer}/{name}", 2)
    got = sorted(read_tokens(files).collect(), key=lambda r: r["start"])
    rows = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0] or 0))
    expected = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]
    assert [(r["doc_id"], r["ids"]) for r in got] == expected
    assert [r["start"] for r in got] == np.cumsum([0, *(len(ids) for _, ids in expected[:-1])]).tolist()
    first = files.orderBy("part", "seq").first()
    assert TokenFile(first["path"]).document(1).tolist() == expected[1][1]
    assert read_tokens(write_tokens(spark, no_docs, f"{tokenizer}/{name}", 2)).count() == 0


def test_pages_come_back_from_archives(spark, scratch):
    long = "<p>ü</p>" * 400
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "u", None), (6, "u", ""), (-7, "u", long), (3, "http://c", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in page_archive(spark, pages).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None), -7: ("revisit", 2),
    }
    assert got[1]["payload_digest"] == got[2]["payload_digest"] and got[1]["payload_bytes"] == len(long.encode())
    write_warc(spark, pages, f"{scratch}/archive")
    some = read_warc(spark, f"{scratch}/archive", "record_type string, target_uri string, payload binary").where("record_type = 'revisit'")
    assert {(r["target_uri"], r["payload"]) for r in some.collect()} == {("http://a/%20b", None), ("u", None)}
    assert page_archive(spark, pages.limit(0)).count() == 0


def test_foreign_archives_are_read(spark, scratch):
    import gzip

    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Type: text/plain\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    os.makedirs(f"{scratch}/mixed")
    with open(f"{scratch}/mixed/a.warc", "wb") as f:
        f.write(record % 1 + record % 2)
    with open(f"{scratch}/mixed/b.warc.gz", "wb") as f:
        f.write(gzip.compress(record % 3) + gzip.compress(record % 4))
    got = read_warc(spark, f"{scratch}/mixed").collect()
    assert sorted((r["record_id"], bytes(r["payload"]), r["payload_length"]) for r in got) == [(f"<urn:x:{k}>", b"hello", 5) for k in range(1, 5)]
