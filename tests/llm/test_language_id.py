"""The language reader: exact slopes, held-out accuracy, and defined answers for odd texts."""

import numpy as np
from pyspark.sql import functions as F

from tollgate.llm import language_id


def test_slopes_match_small_steps():
    net = language_id.Network.new(["a", "b", "c"], units=4)
    steps = np.random.default_rng(0).integers(90, 110, (6, 3)).astype(np.intp)
    truth, letters = np.array([0, 2, 1]), language_id._LETTERS[steps]

    def loss():
        found = net.label(steps)[0][truth, :, np.arange(3)].T
        return -(np.log(found) * letters).sum() / letters.sum()

    for weights, slope in zip(net.weights(), net.slopes(steps, truth)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value, sides = weights[at], []
        for change in (0.01, -0.01):
            weights[at] = value + change
            sides.append(loss())
        weights[at] = value
        assert abs((sides[0] - sides[1]) / 0.02 - slope[at]) < 1e-3


def test_held_out_documents_and_odd_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang", F.lit("x").alias("score"))
    odd = [(-1, None, "de", ""), (-2, "", "de", ""), (-3, "123 $$ 45.6\n", "de", ""), (None, "é", None, ""), (-4, "a" * 500_000, None, "")]
    held = (F.col("doc_id") % 4 == 0) | (F.col("doc_id") < 0)
    told = language_id.identify_languages(docs.union(spark.createDataFrame(odd, docs.schema)), learn=~held)
    rows = {r.doc_id: r for r in told.collect()}
    truth = {r.doc_id: r.lang for r in docs.where(held).collect()}
    assert len(rows) == docs.count() + len(odd)
    assert np.mean([rows[i].lang_pred == lang for i, lang in truth.items()]) > 0.95
    assert all((rows[i].lang_pred, rows[i].score) == ("und", 0.0) for i in (-1, -2, -3))
    assert all(r.lang_pred != "und" and 0 < r.score <= 1 for r in (rows[None], rows[-4]))


def test_a_text_is_judged_alone_and_whole():
    """Made-up weights: a text's probabilities do not depend on the texts beside it, and its last window counts."""
    net = language_id.Network.new(["a", "b"])
    texts = [b"one two", b"x" * 200, b"y" * 200 + b"z", b"1"]
    together = language_id.pooled(net, texts)
    for text, found in zip(texts, together):
        assert np.allclose(language_id.pooled(net, [text])[0], found, atol=1e-6)
    assert not np.allclose(language_id.pooled(net, [b"y" * 200])[0], together[2], atol=1e-6)


def test_without_known_languages_nothing_is_determined(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in language_id.identify_languages(docs).collect()] == [("und", 0.0)] * 2
    assert language_id.identify_languages(docs.where("false")).count() == 0
