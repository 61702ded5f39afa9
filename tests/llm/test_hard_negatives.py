"""Hard negatives against all pairs, on vectors of mixed length with ties, copies and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollgate.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, id string"


def all_pairs(rows, anchors, positives=5, negatives=3):
    """Every inner product, sorted; the plain form of the search."""
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    whole = np.array([np.floor(256 * np.array(r[1])) for r in rows]).astype(int)
    found = []
    for a in anchors:
        at = int(np.flatnonzero(ids == a)[0])
        scores = whole @ whole[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at]
        near = [i for i in order if labels[i] == labels[at]][:positives]
        for p in near:
            band = [i for i in order if labels[i] != labels[at] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(a, int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i]))
                      for rank, i in enumerate(band[:negatives], 1)]
    return sorted(found)


def made_up_vectors(n, dims, seed):
    """Made-up clusters whose members differ in length and label; some vectors are copies, some zero."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((6, dims))
    x = centres[random.integers(0, 6, n)] + 0.4 * random.standard_normal((n, dims))
    x *= random.choice([0.05, 0.5, 1.0, 3.0], n)[:, None]
    x[n // 2:n // 2 + n // 10] = x[:n // 10]
    x[-3:] = 0
    return [(i * 3, v.tolist(), int(random.integers(0, 4)), "s", "i") for i, v in enumerate(x)]


@pytest.mark.parametrize("bucket", [16, 2048])
def test_matches_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    monkeypatch.setattr(hard_negatives, "GROUP_COMPONENTS", 1500)
    rows = made_up_vectors(400, 8, bucket)
    odd = [(900000, None, 1), (900001, [float("nan")] * 8, 1), (900002, [None] * 8, 2), (900003, [1.0] * 8, None),
           (None, [1.0] * 8, 1), (900004, [1e300] * 8, 1), (900005, [], 1), (900006, [1.0], 1)]
    frame = spark.createDataFrame(rows + rows[:20] + [(*r, "s", "i") for r in odd], SCHEMA)
    found = hard_negatives.mine_hard_negatives(frame, anchors=F.col("vec_id") % 10 == 0)
    anchors = [r[0] for r in rows if r[0] % 10 == 0]
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, anchors)


def test_ranges_of_coordinates_leave_few_rows_and_lose_none():
    random = np.random.default_rng(3)
    x = np.floor(256 * random.standard_normal((2000, 6)))
    bucket, = hard_negatives.buckets_of(np.arange(2000), np.zeros(2000, int), x)
    unit = bucket.vectors / np.linalg.norm(bucket.vectors, axis=1, keepdims=True)
    for anchor in unit[:20]:
        near = set(np.flatnonzero(unit @ anchor >= 0.9))
        rows = bucket.candidates(anchor, 0.9)
        assert near <= set(rows) and len(rows) < 1000


def test_scores_beyond_doubles_are_exact(spark):
    """Made-up vectors whose products pass 2**53 and differ in the last digit only."""
    big = float(1 << 29)
    rows = [(0, [big, 3.0], 0), (1, [big, 3.0], 0), (2, [big / 2 + 7, 1.0], 1), (3, [big / 2 + 7, 2.0], 1)]
    frame = spark.createDataFrame([(*r, "s", "i") for r in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(frame, anchors=F.col("vec_id") == 0, scale=1.0).collect()
    half = (1 << 29) * ((1 << 28) + 7)
    assert [(r.negative_id, r.negative_score) for r in found] == [(3, half + 6), (2, half + 3)]


def test_no_vectors_or_no_anchors_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty).count() == 0
    some = spark.createDataFrame(made_up_vectors(10, 3, 1), SCHEMA)
    assert hard_negatives.mine_hard_negatives(some, anchors=F.lit(False)).count() == 0
