"""JSON helpers keep JSON types apart: numbers, strings, null, false."""

from pyspark.sql import functions as F

from tollgate.functions import json as J


def evaluate(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, j string")
    out = df.select("i", fn(J.member(J.parse("j"), "a")).alias("r")).orderBy("i").collect()
    return [r.r for r in out]


def test_truthy_follows_python(spark):
    texts = ['{"a": 0}', '{"a": "0"}', '{"a": ""}', '{"a": null}', '{}', '{"a": false}', '{"a": 0.0}',
             '{"a": 7}', '{"a": "x"}', '{"a": true}']
    assert evaluate(spark, texts, J.truthy) == [False, True, False, False, False, False, False, True, True, True]


def test_truthy_treats_empty_objects_and_lists_as_false(spark):
    texts = ['{"a": {}}', '{"a": []}', '{"a": {"b": null}}', '{"a": [null]}', '{"a": [0]}', '{"a": {"b": 1}}']
    assert evaluate(spark, texts, J.truthy) == [False, False, True, True, True, True]


def test_integer_accepts_numbers_and_digit_strings(spark):
    texts = ['{"a": 12}', '{"a": "-12"}', '{"a": "+3"}', '{"a": "1.5"}', '{"a": 1.5}', '{"a": true}',
             '{"a": " 7"}', '{"a": null}', '{"a": "12345678901234567890"}']
    assert evaluate(spark, texts, J.integer) == [12, -12, 3, None, None, None, None, None, None]


def test_text_or_number(spark):
    texts = ['{"a": "N/A"}', '{"a": 1000}', '{"a": " x "}', '{"a": true}', '{"a": {"b": 1}}', '{"a": null}']
    assert evaluate(spark, texts, J.text_or_number) == ["N/A", "1000", " x ", None, None, None]


def test_first_truthy_text(spark):
    df = spark.createDataFrame([('{"code": 0, "transaction_id": "", "id": 7}',), ('{"code": "0", "id": 7}',),
                                ('{"code": null}',)], "j string")
    got = [r.t for r in df.select(J.first_truthy_text(J.parse("j"), ["code", "transaction_id", "id"]).alias("t"))
           .collect()]
    assert got == ["7", "0", None]
