"""The jobs on a folder of corpus tables, against plain readings of the columns that they return."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orderflow.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.fixture(scope="module")
def ids(texts):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: known.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def crc_of(tokens):
    return crc32(np.array(tokens, "<u4").tobytes())


def test_shards_list_every_document(spark, small_dir, texts):
    got = jobs.sharded_documents(spark, small_dir).collect()
    data = {i: (t or "").encode() for i, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in got} == {i: (len(t) + 16, crc32(t), "rows", None) for i, t in data.items()}
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(texts) and set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}


def test_scores_cover_every_document(spark, small_dir, texts):
    got = {r.doc_id: r for r in jobs.quality_scores(spark, small_dir).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())


def test_benchmark_items_by_document(spark, small_dir, texts):
    def words(text):
        return WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))

    windows = defaultdict(set)
    items = pq.read_table(f"{small_dir}/benchmark.parquet", columns=["item_id", "text"]).to_pylist()
    for item in items:
        own = words(item["text"])
        for at in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[at : at + 10])].add(str(item["item_id"]))
    expected = {}
    for i, text in texts.items():
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if at_items := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= at_items
        expected[i] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    assert {r[0]: tuple(r)[1:] for r in jobs.benchmark_overlap(spark, small_dir).collect()} == expected


def test_tokens_by_document(spark, small_dir, texts, ids):
    got = {r.doc_id: tuple(r)[1:] for r in jobs.token_counts(spark, small_dir).collect()}
    assert got == {i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 2048) for i, t in texts.items()}
    start, expected = 0, {}
    for i in sorted(ids):
        expected[i] = (start, len(ids[i]) + 1, crc_of([*ids[i], 2]))
        start += len(ids[i]) + 1
    assert {r.doc_id: tuple(r)[1:] for r in jobs.token_files(spark, small_dir).collect()} == expected


def test_pieces_of_every_document(spark, small_dir, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, small_dir).collect():
        assert r.ids_crc32 == crc_of([*ids[r.doc_id], 2][r.start : r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id]) + 1
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    ends = {i: len(tokens) + 1 for i, tokens in ids.items()}
    for spans, end in [*((pieces[i], end) for i, end in ends.items()), *((s, sum(n for _, n in s)) for s in sequences.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == end
    assert set(pieces) == set(ids) and all(sum(n for _, n in s) <= 4096 for s in sequences.values())
