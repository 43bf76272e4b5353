"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from orderflow.llm.variants import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_variants(texts, length, least, ratio):
    found = Counter(re.sub("[A-Z]", lambda x: x[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in found.items() if n >= least and len(w) >= length}
    near = {w: [x for x in count if one_edit(w, x)] for w in count}
    best = {w: min(x, key=lambda v: (-count[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if count[x] >= ratio * count[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


def made_up_texts():
    """Words made up for the test: frequent ones, and rarer ones one or two letters away."""
    pick = random.Random(5)
    words = []
    for at in range(60):
        word = "".join(pick.choice("aabdelnorstüé") for _ in range(pick.randrange(3, 12)))
        words += [word] * pick.choice([1, 30, 200])
        for _ in range(6):
            i, how = pick.randrange(len(word)), pick.randrange(3)
            other = word[:i] + pick.choice("aeostÿ") * (how > 0) + word[i + (how < 2) :]
            words += [other] * pick.choice([1, 2, 5, 40])
            if at % 2 and len(other) > 2:
                word = other
    pick.shuffle(words)
    return [" ".join(words[at::9]) + "." for at in range(9)]


@pytest.mark.parametrize(("length", "least", "ratio"), [(6, 5, 5), (1, 1, 2)])
def test_variants_match_a_comparison_of_all_words(spark, length, least, ratio):
    texts = [*made_up_texts(), None, "", "  ", "Straße STRASSE x×y ÷", made_up_texts()[0].upper()]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = spelling_variants(docs, length, least, ratio)
    want = plain_variants(texts, length, least, ratio)
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert sum(form is not None for _, form, *_ in want) > 5


def test_roots_follow_long_chains(spark):
    chain = ["abcdef", "abcdeg", "abcdhg", "abcihg", "abjihg"]
    docs = spark.createDataFrame([(" ".join([word] * 3**at),) for at, word in enumerate(chain)], "text string")
    got = {r.word: (r.form, r.root) for r in spelling_variants(docs, 6, 1, 3).collect()}
    assert got == {word: (chain[at + 1] if at < 4 else None, chain[-1]) for at, word in enumerate(chain)}


def test_no_words(spark, empty_corpus):
    assert spelling_variants(empty_corpus).count() == 0
    with pytest.raises(ValueError, match="twice as frequent"):
        spelling_variants(empty_corpus, ratio=1)
