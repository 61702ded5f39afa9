"""Vector groups against all pairs, components on chains, and held-out accuracy of the quality score."""

import numpy as np

from tollgate.llm import components, quality_model, vectors


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(1)
    base = random.standard_normal((40, 16))
    near = np.repeat(base, 8, axis=0) + 0.1 * random.standard_normal((320, 16))
    x = np.concatenate((near, near[:30], 2 * near[:5]))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0]), (None, x[0].tolist())]
    found = vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = found[found["vec_id"] < 1000].sort_values("vec_id")
    assert (got["n_links"].to_numpy() <= links).all() and got["n_links"].sum() >= 0.99 * links.sum()
    rest = found[~(found["vec_id"] < 1000)]
    assert len(rest) == 6 and (rest["n_links"] == 0).all() and rest["kept"].all()


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    random = np.random.default_rng(2)
    x = 1 + 0.01 * random.standard_normal((300, 8))
    monkeypatch.setattr(vectors, "BLOCK", 40)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vectors.near_vectors(frame).toPandas()
    assert (found["n_links"] == 299).all() and (found["component_id"] == 0).all()


def test_no_vectors_give_no_rows(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame(chain + star + [(7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.component_labels(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}


def test_quality_scores_on_held_out_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scores = quality_model.score_quality(docs, labels.where("doc_id % 4 != 0"))
    held = scores.join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert ((held["score"] >= 0.5) == (held["quality"] == 1)).mean() > 0.9
    assert scores.count() == docs.count()


def test_scores_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert [r.score for r in quality_model.score_quality(docs, labels).collect()] == [0.5] * 3
    assert quality_model.score_quality(docs.where("false"), labels).count() == 0
