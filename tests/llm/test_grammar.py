"""Token files: grammar compression gives back every id, from any place."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderflow.llm import grammar, tokens

END = 2


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("kinds", [1, 3, 50_000])
@pytest.mark.parametrize("count", [0, 1, 2, 3, 500, 40_000])
def test_expansion_gives_back_all_ids(kinds, count):
    ids = np.random.default_rng(count + kinds).integers(0, kinds, count).astype(np.uint32)
    ids = np.concatenate([ids, ids[: count // 2], ids])
    packed = grammar.compress(ids)
    assert np.array_equal(grammar.expand(packed), ids)
    for start, stop in ((0, 0), (0, 1), (count // 3, count // 2), (count, 2 * count), (len(ids) - 1, len(ids))):
        if 0 <= start <= stop <= len(ids):
            assert np.array_equal(grammar.expand(packed, start, stop), ids[start:stop])
    assert len(packed.symbols) + 2 * len(packed.rules) <= max(len(ids), 1)


def test_rules_expand_to_their_sizes():
    ids = np.tile(np.arange(7, dtype=np.uint32), 3000)
    packed = grammar.compress(ids)
    assert len(packed.symbols) < 50 and packed.first == 7

    def size(symbol):
        return 1 if symbol < packed.first else sum(size(x) for x in packed.rules[symbol - packed.first])

    assert [size(packed.first + at) for at in range(len(packed.rules))] == packed.sizes.tolist()


def test_token_files_hold_every_document_in_order(spark, odd_corpus, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(grammar, "BLOCK_IDS", 300)
    path = str(tmp_path / "tokens")
    grammar.write_tokens(odd_corpus, tokens.read_vocabulary(vocabulary), END, path)
    got = sorted(grammar.read_documents(spark, path).collect(), key=lambda r: r.start)
    known = Tokenizer.from_file(vocabulary)
    want = Counter((r.doc_id, (*known.encode(r.text or "", add_special_tokens=False).ids, END)) for r in odd_corpus.collect())
    ids = [np.frombuffer(r.ids, dtype="<u4") for r in got]
    assert Counter((r.doc_id, tuple(x.tolist())) for r, x in zip(got, ids, strict=True)) == want
    names = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert names == sorted(names)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]

    stream = np.concatenate(ids)
    for start, stop in ((0, 5), (290, 1234), (len(stream) - 3, len(stream) + 9)):
        found = sorted(grammar.read_range(spark, path, start, stop).collect(), key=lambda r: r.start)
        assert b"".join(r.ids for r in found) == stream[start:stop].tobytes() and found[0].start == start
    assert grammar.read_range(spark, path, len(stream), len(stream) + 1).count() == 0


def test_token_files_of_an_empty_table(spark, empty_corpus, vocabulary, tmp_path):
    grammar.write_tokens(empty_corpus, tokens.read_vocabulary(vocabulary), END, str(tmp_path / "none"))
    assert grammar.read_documents(spark, str(tmp_path / "none")).count() == 0
