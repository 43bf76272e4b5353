"""The operators on documents, against plain readings of their rules."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from orderflow.llm import boosted_trees, decontamination, isolation_forest, lines, packing, passages, quality, rules, shards, simhash, tokens
from tests.llm.conftest import make_text, rows

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
END = 2


def lower(text):
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    known = Tokenizer.from_file(vocabulary)
    return {i: known.encode(t or "", add_special_tokens=False).ids for i, t in rows()}


def plain_repeats(documents, width):
    """Kept words per document, every run of words compared with every other."""
    cut = [(i, SPACE.findall(t or "")) for i, t in documents]
    first = {}
    for i, words in cut:
        for at in range(len(words) - width + 1):
            run = tuple(words[at : at + width])
            first[run] = min(first.get(run, i), i)
    out = []
    for i, words in cut:
        gone = set()
        for at in range(len(words) - width + 1):
            if first[tuple(words[at : at + width])] < i:
                gone.update(range(at, at + width))
        out.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return Counter(out)


@pytest.mark.parametrize("block_bytes", [16 << 20, 2000])
def test_passages_match_a_comparison_of_all_runs(corpus, block_bytes):
    got = passages.repeated_passages(corpus, 13, block_bytes).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == plain_repeats(rows(), 13)
    assert all(sum(f.length for f in r.factors) == r.n_removed and all(f.length >= 13 for f in r.factors) for r in got)
    assert sum(r.n_removed > 0 for r in got) >= 15


def test_passages_of_odd_rows(odd_corpus, empty_corpus):
    got = passages.repeated_passages(odd_corpus).collect()
    last = 2**63 - 1
    want = plain_repeats([(last if r.doc_id is None else r.doc_id, r.text) for r in odd_corpus.collect()], 13)
    assert Counter((last if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == want
    assert passages.repeated_passages(empty_corpus).count() == 0
    assert passages.repeated_passages(odd_corpus.where("doc_id = 0").limit(1)).first().n_removed == 0


def test_documents_with_a_common_step_spread_over_all_blocks(spark):
    for step in (1, 64, 100, 1000):
        ids = np.arange(20_000, dtype=np.int64) * step - 5
        home = passages._home(ids, 64)
        assert np.bincount(home, minlength=64).max() < 1000
        frame = spark.createDataFrame([(int(i),) for i in ids[:300]], "doc long")
        assert [r[0] for r in frame.select(passages._home(frame["doc"], 64)).collect()] == home[:300].tolist()


def plain_fingerprint(text, width=3):
    words = SPACE.findall(lower(text))
    runs = [" ".join(words[at : at + width]) for at in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = dict.fromkeys(prints)
    for start in sorted(prints):
        if group[start] is None:
            open_ids = [start]
            while open_ids:
                at = open_ids.pop()
                if group[at] is None:
                    group[at] = start
                    open_ids += [j for j in prints if group[j] is None and (prints[at] ^ prints[j]).bit_count() <= radius]
    return group


def test_near_duplicates_match_all_pairs(corpus, odd_corpus, empty_corpus):
    prints = {i: plain_fingerprint(t) for i, t in rows()}
    group = plain_groups(prints, 3)
    got = simhash.near_duplicates(corpus).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert len(got) == len(prints) and len(set(group.values())) < len(group) - 5
    odd = simhash.near_duplicates(odd_corpus).collect()
    assert len(odd) == odd_corpus.count()
    assert {r.component_id for r in odd if r.doc_id is None} == {7, 57}
    assert simhash.near_duplicates(empty_corpus).count() == 0


@pytest.mark.parametrize("group_rows", [8192, 16])
def test_links_of_planted_fingerprints(spark, monkeypatch, group_rows):
    """Chains of fingerprints, each near the next only, in groups larger than one task compares."""
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    random = np.random.default_rng(5)
    prints = {}
    for start in random.integers(0, 2**63, 12):
        at = int(start)
        for _ in range(12):
            prints[len(prints)] = at
            for bit in random.choice(64, random.integers(1, 5), replace=False):
                at ^= 1 << int(bit)
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, width: docs)
    signed = [(i, p - 2**64 * (p >> 63)) for i, p in prints.items()]
    got = simhash.near_duplicates(spark.createDataFrame(signed, "doc_id long, bits long")).collect()
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints, 3)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_planes_find_all_close_pairs(radius):
    random = np.random.default_rng(radius)
    bits = random.integers(0, 2**64, 300, dtype=np.uint64)
    bits[150:] = bits[:150]
    for _ in range(3):
        bits[150:] ^= np.uint64(1) << random.integers(0, 64, 150, dtype=np.uint64)
    end = np.repeat([200, 300], [200, 100])
    got = {(int(a), int(b)) for i, j in simhash.close_pairs(bits, end, radius) for a, b in zip(i, j, strict=True)}
    assert got == {(i, j) for i in range(300) for j in range(i + 1, end[i]) if int(bits[i] ^ bits[j]).bit_count() <= radius}


def test_benchmark_text_matches_a_search_for_every_run(spark, corpus, odd_corpus, empty_corpus):
    texts = dict(rows())
    items = [(0, " ".join(texts[60].split()[100:130])), (1, texts[45].upper()), (2, "the of"), (3, None), (4, "!?"), (5, "again " * 12),
             (11, " ".join(texts[60].split()[95:108])), (12, make_text(77777, 40)), (0, texts[33]), (None, texts[34])]
    table = spark.createDataFrame(items, "item_id long, text string")

    def plain(text):
        words = ALNUM.findall(lower(text))
        hit, found = set(), set()
        for item_id, item in items:
            item = ALNUM.findall(lower(item))
            width = min(10, len(item))
            runs = {tuple(item[at : at + width]) for at in range(len(item) - width + 1)} if item else set()
            for at in range(len(words) - width + 1):
                if tuple(words[at : at + width]) in runs:
                    hit.update(range(at, at + width))
                    found.add("" if item_id is None else str(item_id))
        return len(words), len(hit), tuple(sorted(found)), bool(hit)

    want = {t: plain(t) for _, t in rows()}
    for docs in (corpus, odd_corpus):
        for block_bytes in (1 << 20, 1500):
            got = decontamination.find_benchmark_text(docs, table, 10, block_bytes).collect()
            assert Counter((r.text, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in got) == Counter(
                (r.text, *want.get(r.text, plain(r.text))) for r in docs.collect())
    assert decontamination.find_benchmark_text(empty_corpus, table).count() == 0
    assert not decontamination.find_benchmark_text(corpus, table.limit(0)).where("contaminated").count()


def test_items_that_share_a_prompt(spark):
    """Runs that many items hold, and runs that reach from the shared prompt into an item's own words."""
    prompt = " ".join(f"read{at}" for at in range(12))
    items = [(at, f"{prompt} item{at} {make_text(at, 12)}") for at in range(300)]
    docs = spark.createDataFrame([(0, f"so {prompt} here"), (1, f"{items[7][1]} end"), (2, "read0 read1")], "doc_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert [got[at].n_hit for at in range(3)] == [12, got[1].n_words - 1, 0]
    assert got[0]["items"] == got[1]["items"] == sorted(str(at) for at in range(300)) and not got[2]["items"]


def test_ids_of_every_character(vocabulary):
    known, encoder = Tokenizer.from_file(vocabulary), tokens.read_vocabulary(vocabulary)
    points = [x for x in range(0x30000) if not 0xD800 <= x < 0xE000]
    texts = [f"a{chr(x)}b {chr(x)}" for x in points]
    want = [x.ids for x in known.encode_batch(texts, add_special_tokens=False)]
    assert not [hex(p) for p, ids, w in zip(points, encoder.encode(texts), want, strict=True) if ids.tolist() != w]
    assert encoder.counts(texts).tolist() == list(map(len, want))


def test_token_counts_and_ids_match_the_tokenizer_library(corpus, empty_corpus, vocabulary, expected_ids):
    encoder = tokens.read_vocabulary(vocabulary)
    got = tokens.count_tokens(corpus, encoder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == {i: (len((t or "").encode()), len(expected_ids[i])) for i, t in rows()}
    assert [x.tolist() for x in encoder.encode([t for _, t in rows()])] == [expected_ids[i] for i, _ in rows()]
    assert tokens.count_tokens(empty_corpus, encoder).count() == 0


def test_encoder_on_random_characters(vocabulary):
    known, encoder = Tokenizer.from_file(vocabulary), tokens.read_vocabulary(vocabulary)
    random = np.random.default_rng(8)
    letters = [*"aabΣσİßéÉ̇ \t\n\x85 ​　\x1c\x1f'sdtlmre0١½ⅷ一🎉🏽\x00�ǅ가각ﬁK", "<|endoftext|>", "<|startoftext|>", "'re", "<|"]
    texts = ["".join(random.choice(letters, random.integers(0, 16))) for _ in range(3000)]
    want = [x.ids for x in known.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in encoder.encode(texts)] == want
    assert encoder.counts(texts).tolist() == [len(x) for x in want]


@pytest.mark.parametrize("length", [4096, 7])
def test_packed_pieces_give_back_every_document(corpus, vocabulary, expected_ids, length):
    got = packing.pack(corpus, tokens.read_vocabulary(vocabulary), END, length).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(expected_ids[r.doc_id]) + 1
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in expected_ids.items():
        found = sorted(pieces[i])
        assert [x for _, part in found for x in part] == [*ids, END]
        assert [start for start, _ in found] == [sum(len(part) for _, part in found[:at]) for at in range(len(found))]
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:at]) for at in range(len(parts))]
        assert sum(n for _, n in parts) == length or number == len(sequences) - 1


def test_packing_odd_rows(odd_corpus, empty_corpus, vocabulary):
    encoder = tokens.read_vocabulary(vocabulary)
    assert packing.pack(odd_corpus, encoder, END, 10**9).count() == odd_corpus.count()
    assert packing.pack(empty_corpus, encoder, END).count() == 0


def test_shards_hold_all_rows_once_in_random_order(corpus, odd_corpus, empty_corpus, tmp_path):
    for name, docs, count in (("few", corpus, 4), ("odd", odd_corpus, 7), ("many", corpus, 100)):
        got = shards.write_shards(docs, str(tmp_path / name), count, seed=3).collect()
        assert Counter((r.doc_id, r.text) for r in got) == Counter((r.doc_id, r.text) for r in docs.collect())
        slots = defaultdict(list)
        for r in got:
            slots[r.shard].append(r.slot)
        sizes = [len(slots.get(s, [])) for s in range(count)]
        assert set(slots) <= set(range(count)) and max(sizes) - min(sizes) <= 1
        assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    order = [r.doc_id for r in sorted(shards.shuffled_shards(corpus, 1).collect(), key=lambda r: r.slot)]
    assert order != sorted(order)
    assert shards.shuffled_shards(empty_corpus, 4).count() == 0


def test_lines_removed_are_exactly_repeated_passages(spark, odd_corpus, empty_corpus):
    passage = "\n".join(make_text(at, 6).replace("\n", " ") for at in range(500, 512))
    own = {at: "\n".join(make_text(600 + 20 * at + k, 5).replace("\n", " ") for k in range(8)) for at in range(6)}
    texts = [(at, f"{own[at]}\n{passage}\n{own[at][::-1]}") for at in range(5)] + [(5, own[5]), (6, None), (7, ""), (8, "\n\n\n"), (9, "\n\n\n")]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[0].text == texts[0][1] and got[5].text == texts[5][1] and got[5].n_removed == 0
    assert got[6].text is None and got[7].text == "" and got[9].text == "\n\n\n"
    for at in range(1, 5):
        kept = got[at].text.split("\n")
        assert own[at] in got[at].text and own[at][::-1] in got[at].text  # what is its own stays
        assert got[at].n_lines == texts[at][1].count("\n") + 1 and got[at].n_lines - got[at].n_removed == len(kept)
        assert got[at].n_removed == 12
    odd = lines.drop_repeated_lines(odd_corpus)
    assert odd.count() == odd_corpus.count() and odd.columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert lines.drop_repeated_lines(empty_corpus).count() == 0


def plain_kept_lines(texts, width):
    """What is left of each text, every run of lines compared with every earlier one that it doesn't overlap."""
    first, out = {}, {}
    for i, text in sorted(texts.items()):
        cut, gone = text.split("\n"), set()
        for at in range(len(cut) - width + 1):
            run = tuple(cut[at : at + width])
            if "".join(run).strip() and first.setdefault(run, (i, at)) <= (i, at - width):
                gone.update(range(at, at + width))
        out[i] = "\n".join(line for at, line in enumerate(cut) if at not in gone)
    return out


@pytest.mark.parametrize("width", [2, 3])
def test_short_shared_passages_go_whole(spark, width):
    texts = {}
    for size in range(1, 10):
        passage = [f"shared {size} {at}" for at in range(size)]
        for copy in range(3):
            own = [f"own {size} {copy} {at}" for at in range(8)]
            texts[10 * size + copy] = "\n".join([*own[: 3 + copy], *passage, *own[3 + copy :]])
    texts |= {100: "a\na\na", 101: "b\nb\nb\nb\nb\nb\nb", 102: "c\nd\nc\nd\nc", 103: "a\na", 104: "\n\n\n"}
    got = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame([*texts.items()], "doc_id long, text string"), width).collect()}
    assert {i: r.text for i, r in got.items()} == plain_kept_lines(texts, width)
    for size in range(1, 10):
        assert [got[10 * size + copy].n_removed for copy in range(3)] == [0, *[size if size >= width else 0] * 2]


def test_rule_counts_match_their_definitions(corpus):
    for r in rules.rule_counts(corpus).collect():
        text = dict(rows())[r.doc_id] or ""
        words = SPACE.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {at + k for at in range(len(words) - 2) if runs[tuple(words[at : at + 3])] > 1 for k in range(3)}
        full = [line for line in text.split("\n") if SPACE.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(inside))
        assert tuple(r[name] for name in rules.COUNTS) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))


def made_labels(spark):
    """Clean and junk documents made up for the test, with their labels."""
    data = [(at, make_text(at, 80) if at % 4 else "\n".join(f"@@ {w} ### %%" for w in make_text(at, 60).split()), int(at % 4 > 0)) for at in range(600)]
    rows = spark.createDataFrame(data, "doc_id long, text string, quality int")
    return rows.select("doc_id", "text"), rows.select("doc_id", "quality")


def test_quality_score_separates_unseen_documents(spark, corpus, odd_corpus, empty_corpus):
    docs, labels = made_labels(spark)
    model = quality.fit_quality(docs, labels.where("doc_id < 400"))
    unseen = quality.score_quality(docs.where("doc_id >= 400"), model).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in unseen) >= 0.97 * len(unseen)
    for rows_in in (corpus, odd_corpus, empty_corpus):
        got = quality.score_quality(rows_in, model)
        assert got.count() == rows_in.count() == got.where("score between 0 and 1").count()
    nothing = quality.fit_quality(empty_corpus, labels)
    assert {r.score for r in quality.score_quality(corpus, nothing).collect()} == {0.5}


def test_rules_find_unseen_junk_and_keep_clean_documents(spark, odd_corpus, empty_corpus):
    docs, labels = made_labels(spark)
    counts = rules.rule_counts(docs)
    fitted = rules.fit_rules(counts.where("doc_id < 400"), labels)
    unseen = rules.apply_rules(counts.where("doc_id >= 400 and not base_failed"), fitted).join(labels, "doc_id").collect()
    assert sum(r.kept for r in unseen if r.quality == 1) >= 0.95 * sum(r.quality for r in unseen)
    assert sum(r.kept for r in unseen if r.quality == 0) <= 0.1 * sum(1 - r.quality for r in unseen)
    assert rules.apply_rules(rules.rule_counts(odd_corpus), fitted).count() == odd_corpus.count()
    nothing = rules.fit_rules(rules.rule_counts(empty_corpus), labels)
    assert rules.apply_rules(rules.rule_counts(odd_corpus), nothing).where("kept = base_failed").count() == 0


def test_the_limit_counts_every_labelled_document(spark):
    # Counts made up for the test: the junk has symbols, and a hash of its ids that comes last.
    junk = "xxhash64(id) > 9000000000000000000"
    counts = spark.range(30_000).selectExpr(
        "id as doc_id", "100L as n_words", "400L + id % 200 as word_chars", f"if({junk}, 90L, 0L) as n_symbols",
        "0L as n_dup_lines", "0L as n_repeat_words", "false as base_failed",
    )
    judged = rules.apply_rules(counts, rules.fit_rules(counts, counts.selectExpr("doc_id", "int(n_symbols = 0) as quality")))
    assert judged.where("n_symbols > 0").count() > 100
    assert judged.where("kept != (n_symbols = 0)").count() == 0


def test_trees_and_forest_on_plain_arrays():
    random = np.random.default_rng(1)
    rows_in = random.normal(size=(3000, 4))
    labels = ((rows_in[:, 0] > 0) ^ (rows_in[:, 2] > 0.5)).astype(float)
    model = boosted_trees.fit(rows_in[:2000], labels[:2000])
    assert ((model.score(rows_in[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    forest = isolation_forest.fit(rows_in)
    assert forest.score(np.full((1, 4), 6.0))[0] > forest.score(rows_in).max() - 0.05
    assert isolation_forest.threshold_for(np.array([0.1, 0.9]), np.array([1, 1]), 0.01) == 1.0


def test_kept_text_digest_is_that_of_joined_words(corpus):
    got = {r.doc_id: r.kept_text for r in passages.repeated_passages(corpus).collect()}
    assert hashlib.sha256(got[0].encode()).hexdigest() == hashlib.sha256(" ".join(SPACE.findall(dict(rows())[0])).encode()).hexdigest()
