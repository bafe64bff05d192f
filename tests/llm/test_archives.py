"""Round trips of token files and WARC archives, packing, and the word tokenizer."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from cartwheel.llm.packing import pack_documents, pack_lengths
from cartwheel.llm.token_files import BLOCK_IDS, from_planes, read_token_files, to_planes, write_token_files
from cartwheel.llm.tokenizer import WordTokenizer
from cartwheel.llm.warc import read_warc, write_warc

# made-up texts: empty, null, spaces only, a spelt-out special token, control characters, accents, a long one
TEXTS = ["The cat sat.", "", None, " \t\n", "a <|endoftext|> B", "x\x01y", "naïve ΑΣ, Σ é", "word " * 5000, "The cat sat."]
DOCS = list(enumerate(TEXTS)) + [(3, "a repeated id"), (None, "no id")]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_ids(path: str, text: str | None) -> np.ndarray:
    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def test_word_tokenizer_equals_whole_texts(path):
    offsets, ids = WordTokenizer(path).encode(pa.array(TEXTS, pa.string()))
    for k, text in enumerate(TEXTS):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == whole_ids(path, text)[:-1].tolist()


def test_every_letter_before_punctuation(path):
    every = pa.array([chr(code) for code in range(0x41, 0x30000) if not 0xD800 <= code < 0xE000])
    texts = [f"a{letter}?" for letter in every.filter(pc.match_substring_regex(every, r"\pL")).to_pylist()]
    offsets, ids = WordTokenizer(path).encode(pa.array(texts))
    right = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [text for k, text in enumerate(texts) if ids[offsets[k] : offsets[k + 1]].tolist() != right[k].ids] == []


def test_tokenizer_needs_little_memory(path):
    tokenizer = WordTokenizer(path)
    texts = pa.array([" ".join(f"part {k} of the long report" for k in range(300))] * 2000)
    words = pa.array([" ".join(f"w{k}x{j}" for j in range(100)) for k in range(200)])
    tracemalloc.start()
    try:
        tokenizer.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 4 * texts.nbytes
        before = tracemalloc.get_traced_memory()[0]
        tokenizer.encode(words)
        assert tracemalloc.get_traced_memory()[0] - before < 100 * 20_000  # bytes for each remembered word
    finally:
        tracemalloc.stop()


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 2**32, BLOCK_IDS, dtype=np.uint32)
    for count in (1, 7, BLOCK_IDS):
        assert (from_planes(to_planes(ids[:count]), count) == ids[:count]).all()


def test_token_files_round_trip(spark, path, tmp_path):
    docs = spark.createDataFrame([(*row, "extra") for row in DOCS], "doc_id long, text string, ids string").repartition(3)
    rows = read_token_files(write_token_files(docs, f"file://{tmp_path}/ids", path)).collect()
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in rows) == sorted((str(i), whole_ids(path, text).tobytes()) for i, text in DOCS)
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in DOCS), key=lambda i: -1 if i is None else i)


def test_empty_tables(spark, path, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_token_files(write_token_files(docs, f"{tmp_path}/ids", path)).count() == 0
    assert pack_documents(docs, path).count() == 0
    assert read_warc(write_warc(pages, f"{tmp_path}/warc")).count() == 0


@pytest.mark.parametrize("lengths", [[], [1], [2048], [5000, 3, 3], [2047, 2047, 2], list(np.random.default_rng(1).integers(1, 6000, 400))])
def test_packing_covers_every_token_once_without_padding(lengths):
    pieces = pack_lengths(np.array(lengths, int), 2048)
    tokens = sorted((d, s + k) for d, s, n in zip(pieces.document, pieces.start, pieces.length) for k in range(n))
    assert tokens == [(d, k) for d, n in enumerate(lengths) for k in range(n)]
    places = sorted((q, o + k) for q, o, n in zip(pieces.sequence, pieces.offset, pieces.length) for k in range(n))
    sizes = np.bincount(pieces.sequence, weights=pieces.length).astype(int)
    assert places == [(q, k) for q, n in enumerate(sizes) for k in range(n)]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes)


def test_packed_ids(spark, path):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    rows = pack_documents(docs, path).collect()
    wanted = {zlib.crc32(whole_ids(path, text).tobytes()) for _, text in DOCS if len(whole_ids(path, text)) < 2048}
    assert wanted <= {zlib.crc32(bytes(r.ids)) for r in rows if r.length == r.doc_tokens} | {zlib.crc32(whole_ids(path, t).tobytes()) for _, t in DOCS if any(r.length < r.doc_tokens < 2048 for r in rows)}
    assert sum(r.length for r in rows) == sum(len(whole_ids(path, text)) for _, text in DOCS)


def test_warc_round_trip(spark, tmp_path):
    long_page = "<p>made-up page</p>" * 20
    pages = [(5, "http://a.example/x y", long_page), (2, None, long_page), (9, "http://b.example/\r\nz", long_page), (7, "u", None), (8, "u", "short"), (3, "u", "short"), (2, None, long_page)]
    manifest = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/warc", file_bytes=300)
    rows = {(r.page_id, r.payload_digest): r for r in read_warc(manifest).collect()}
    digest = hashlib.sha256(long_page.encode()).hexdigest()
    assert sum(r.records for r in manifest.collect()) == len(pages)
    assert {i: (rows[i, digest].record_type, rows[i, digest].refers_to) for i in (2, 5, 9)} == {2: ("response", None), 5: ("revisit", 2), 9: ("revisit", 2)}
    assert bytes(rows[2, digest].payload) == long_page.encode() and rows[9, digest].payload_bytes == len(long_page)
    assert all(rows[i, hashlib.sha256(b"short").hexdigest()].record_type == "response" for i in (3, 8))
