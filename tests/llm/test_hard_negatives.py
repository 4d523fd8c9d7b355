"""Hard-negative mining against a plain search over all rows. Vectors and labels are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from duesight.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def plain(rows, positives=5, negatives=10, low=30, high=90):
    """The same result by scoring every row against every anchor."""
    usable = [(i, lab, [int(np.floor(256 * float(np.float32(c)))) for c in v]) for i, v, lab, *_ in rows if lab is not None and v and all(c is not None and np.isfinite(c) for c in v)]
    found = []
    for i, lab, x in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), j, other) for j, other, y in usable if j != i)
        for score, j, _ in [s for s in scored if s[2] == lab][:positives]:
            fit = [s for s in scored if s[2] != lab and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            found += [(i, j, rank, k, -score, -s) for rank, (s, k, _) in enumerate(fit, 1)]
    return sorted(found)


def mined(spark, rows, **settings):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hn.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, **settings).collect())


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    vectors = [(centres[i % 4] + rng.normal(scale=0.6, size=6)) * (1 + 20 * (i % 37 == 0)) for i in range(700)]
    made = [(i, [float(c) for c in v], int(i % 4 if i % 5 else 0), "x") for i, v in enumerate(vectors)]
    made += [(700 + i, made[3][1], i % 2, None) for i in range(60)]  # many copies of one vector, so ties
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    return made + [(760 + i, v, 1, "x") for i, v in enumerate(odd)] + [(770, made[0][1], None, "x"), (780, [0.0] * 6, 2, "x")]


def test_equals_scoring_every_pair(spark, rows, monkeypatch):
    expected = plain(rows)
    assert len(expected) > 1000
    assert mined(spark, rows) == expected
    # Small buckets, chunks and blocks go through the coordinate ranges and the merging of blocks.
    monkeypatch.setattr(hn, "_BUCKET", 32)
    monkeypatch.setattr(hn, "_CHUNK", 7)
    assert mined(spark, rows, block=100) == expected


def test_coordinate_ranges_keep_every_row_that_counts():
    rng = np.random.default_rng(5)
    rows = np.concatenate([rng.normal(size=(300, 3)), np.eye(3).repeat(20, axis=0)]) * 100
    bucket = hn.Bucket(rows, np.linalg.norm(rows, axis=1))
    pruned = 0
    for anchor in rng.normal(size=(50, 3)):
        unit = anchor / np.linalg.norm(anchor)
        for cosine in (0.5, 0.9, 0.99):
            angle, reach = np.arccos(unit), np.arccos(cosine)
            found = bucket.within(np.arange(3), np.cos(np.minimum(angle + reach, np.pi)) - 1e-9, np.cos(np.maximum(angle - reach, 0)) + 1e-9)
            if found is not None:
                pruned += 1
                assert set(np.flatnonzero(bucket.unit @ unit >= cosine)) <= set(found)
    assert pruned > 50


def test_long_vectors_are_scored_in_whole_numbers(spark):
    rows = [(0, [1.0e6 + 1, 3.0], 0, "x"), (1, [1.0e6, 2.0], 0, "x"), (2, [9.0e5, 1.0], 1, "x"), (3, [8.9e5, 1.0], 1, "x"), (4, [1e30, 1.0], 1, "x")]
    assert mined(spark, rows) == plain(rows[:4])


def test_empty_table(spark):
    assert mined(spark, []) == []
