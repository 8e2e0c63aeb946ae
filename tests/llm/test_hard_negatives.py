"""Hard negatives against a version that scores every pair of rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives
from ledgerlens.llm.hard_negatives import mine_hard_negatives


def plainly(rows, is_anchor, positives=5, negatives=3):
    held = [(i, label, [math.floor(256 * float(x)) for x in vector]) for i, label, vector in rows
            if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    answers = []
    for i, label, vector in held:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), j, kind) for j, kind, other in held if j != i)
        for positive, j, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            answers += [(i, j, rank, k, -positive, -score) for rank, (score, k, _) in enumerate(fitting[:negatives], 1)]
    return sorted(answers)


def mined(spark, rows, every):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "vec_id long, label int, embedding array<double>, id string, tile int")
    return sorted(map(tuple, mine_hard_negatives(docs, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("size", [1.0, 1e3, 3e4])
def test_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "_PER_CLUSTER", 8)
    monkeypatch.setattr(hard_negatives, "_STRIDE", 16)
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 8))
    vectors = (centres[random.integers(0, 6, 500)] + random.normal(size=(500, 8)) * 0.4) * size
    rows = [(i, int(random.integers(0, 3)), vector.tolist()) for i, vector in enumerate(vectors)]
    rows[60:90] = [(i, i % 2, rows[0][2]) for i in range(60, 90)]  # ties
    assert mined(spark, rows, 9) == plainly(rows, lambda i: i % 9 == 0) != []


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 2, [0.6, 0.2]), (3, 2, [0.5, nan]), (4, 2, [inf, 0.0]), (5, 2, [None, 1.0]),
            (6, 2, None), (7, None, [0.6, 0.2]), (None, 2, [0.6, 0.2]), (8, 2, []), (9, 2, [0.0, 0.0]), (10, 3, [-1.0, 0.0]),
            (11, 2, [0.7]), (12, 4, [0.7, 0.0])]
    assert mined(spark, rows, 2) == plainly(rows, lambda i: i % 2 == 0) != []
    assert mined(spark, [*rows, rows[0], rows[2]], 2) == mined(spark, rows, 2)
    assert mined(spark, [], 2) == []
