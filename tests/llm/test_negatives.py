"""Hard negatives against a comparison of all vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import negatives

SCHEMA = "id long, label int, vector array<float>, score string, part int"


def plain_negatives(rows, anchors, positives=5, count=3, low=50, high=95):
    width = max((len(v) for _, _, v in rows), default=0)
    known = {i: (label, [math.floor(256 * x) for x in v] + [0] * (width - len(v))) for i, label, v in rows}
    out = set()
    for a in filter(anchors, known):
        label, own = known[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i) for i, (_, v) in known.items())
        for p_score, p in [(-s, i) for s, i in scored if i != a and known[i][0] == label][:positives]:
            fits = [(i, -s) for s, i in scored if known[i][0] != label and low * p_score <= -100 * s <= high * p_score][:count]
            out |= {(a, p, at, i, p_score, s) for at, (i, s) in enumerate(fits, 1)}
    return out


def vectors(count, width=8, centres=5, seed=1):
    pick = random.Random(seed)
    middle = [[pick.gauss(0, 1) for _ in range(width)] for _ in range(centres)]
    rows = []
    for i in range(count):
        near = pick.choice(middle)
        scale = pick.choice([0.1, 1, 1, 3])
        rows.append((i, pick.randrange(3), [float(np.float32(scale * (x + pick.gauss(0, 0.2)))) for x in near]))
    return rows


def test_negatives_match_a_comparison_of_all_vectors(spark, monkeypatch):
    for name, size in (("WINDOW", 8), ("CHUNK", 50), ("ANCHOR_BLOCK", 7)):
        monkeypatch.setattr(negatives, name, size)
    rows = vectors(400)
    rows += [(400 + at, at % 3, rows[10][2]) for at in range(40)]  # ties
    rows += [(440, 1, [0.0] * 8), (441, 1, [0.5, 0.5]), (442, 2, []), (450, 0, rows[3][2])]
    odd = [(None, 1, rows[0][2]), (900, None, rows[0][2]), (910, 1, None), (920, 1, [1.0, None]), (930, 1, [math.nan]), (940, 2, [math.inf, 1.0])]
    frame = spark.createDataFrame([(*r, "x", 7) for r in [*rows, *odd, *rows[:30]]], SCHEMA).repartition(3)
    got = negatives.hard_negatives(frame, F.col("id") % 10 == 0).collect()
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 200 and set(map(tuple, got)) == want


def test_bounds_hold_for_every_vector():
    pick = np.random.default_rng(3)
    for width in (1, 2, 8):
        directions = pick.normal(size=(4, width))
        directions /= np.linalg.norm(directions, axis=1)[:, None]
        left, right = np.floor(300 * pick.normal(size=(50, width))), np.floor(40 * pick.normal(size=(6, width)) + 200)
        left[0], left[1] = right[0], -right[0]
        norms, sizes = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
        bottom, top = negatives.score_bounds(
            negatives._angles(left, norms, directions), norms, negatives._angles(right, sizes, directions), sizes
        )
        score = left @ right.T
        assert (bottom <= score.min(axis=1)).all() and (score.max(axis=1) <= top).all()


def test_large_components_are_scored_exactly(spark):
    rows = [(0, 1, [3.0e6, 1.0]), (1, 1, [2.9e6, 1.0]), (2, 2, [2.0e6, 0.25]), (3, 2, [2.0e6, 0.5]), (4, 3, [-1.0, 0.0])]
    got = negatives.hard_negatives(spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA), F.col("id") == 0)
    assert set(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i == 0)


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0])], [(0, 1, []), (1, 1, []), (2, 2, [])]])
def test_tables_with_little_in_them(spark, rows):
    got = negatives.hard_negatives(spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA), F.col("id") == 0)
    assert set(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i == 0)
