"""Handler payloads: records, decoding, insert filter, request keys and rejects."""

import base64
import json

from pyspark.sql import functions as F

from tollgate.operators import requests as RQ
from tollgate.sources import triggers as T

SCHEMA = "invocation_id bigint, handler string, received_at timestamp, payload string"


def b64(obj) -> str:
    return base64.b64encode(json.dumps(obj).encode()).decode()


def invocations(spark, rows):
    return spark.createDataFrame([(i, h, None, p) for i, h, p in rows], SCHEMA)


# Payloads made up for the test.
INSERT_MSG = {"type": "INSERT", "data": [{"id": "7", "code": "70", "user_code": "42", "address": "a1",
                                         "chain": "btc"}]}
TRIGGER_ROWS = [
    (1, "decision_trigger", json.dumps([{"value": b64(INSERT_MSG)}])),
    (2, "decision_trigger", json.dumps([{"value": json.dumps(INSERT_MSG)}, {"value": None}, {"key": "k"},
                                        {"value": INSERT_MSG}])),
    (3, "decision_trigger", "not json"),
    (4, "decision_trigger", json.dumps({"value": "x"})),
    (5, "decision_trigger", json.dumps([{"value": "%%junk%%"}, {"value": json.dumps({"type": "UPDATE", "data": []})},
                                        {"value": json.dumps({"type": "", "data": []})},
                                        {"value": json.dumps({"data": [{"userCode": 0, "code": 0,
                                                                        "transaction_id": "", "id": 9}]})}])),
    (6, "enrichment", json.dumps([{"value": b64({"data": [{"withdraw_address": "w1", "network": "trx"},
                                                          {"address": "", "chain": "eth"}]})}])),
    (7, "decision_http", json.dumps({"body": "user_code=&user_code=42&txn_id=7%2B1&x", "isBase64Encoded": False})),
    (8, "decision_http", json.dumps({"body": b64({"user_code": 43, "txnId": 0, "code": "0"}), "isBase64Encoded": True})),
    (9, "decision_http", json.dumps({"user_code": "", "txn_id": 5})),
    (10, "decision_http", "[1, 2]"),
    (11, "decision_http", json.dumps({"body": "!!notbase64!!", "isBase64Encoded": True})),
]


def test_unnest_rejects_and_drops(spark):
    rec = T.trigger_batch_unnest(invocations(spark, TRIGGER_ROWS))
    got = {(r.invocation_id, r.rec_pos, r.reject_reason) for r in rec.collect()}
    assert (3, None, "INVALID_EVENT") in got and (4, None, "SKIP_NOT_LIST") in got
    assert {(2, 0, None), (2, 3, None)} <= got and not any(i == 2 and p in (1, 2) for i, p, _ in got)
    embedded = rec.where("invocation_id = 2 and rec_pos = 3").first()
    assert embedded.value_is_object and json.loads(embedded.value) == INSERT_MSG


def test_decode_sources_and_insert_filter(spark):
    trig = RQ.TriggerInput(invocations(spark, TRIGGER_ROWS))
    got = {(r.invocation_id, r.rec_pos): (r.decoded_from, r.invalid, r.msg_type, r.row_count)
           for r in trig.decoded.collect()}
    assert got[(1, 0)] == ("BASE64", False, "INSERT", 1)
    assert got[(2, 0)][0] == "JSON" and got[(2, 3)][0] == "JSON"
    assert got[(5, 0)] == (None, True, None, None)
    kept = {(r.invocation_id, r.rec_pos) for r in T.insert_only_filter(trig.decoded).collect()}
    assert (5, 1) not in kept and (5, 2) in kept and (5, 3) in kept


def test_request_keys_first_truthy(spark):
    inv = invocations(spark, TRIGGER_ROWS)
    keys = {(r.invocation_id, r.rec_pos, r.row_pos): (r.source, r.user_code, r.txn_id)
            for r in RQ.request_keys(inv).collect()}
    assert keys[(1, 0, 0)] == ("TRIGGER", "42", "70")
    assert keys[(5, 3, 0)] == ("TRIGGER", None, "9")
    assert keys[(7, 0, 0)] == ("HTTP", "42", "7+1")
    assert keys[(8, 0, 0)] == ("HTTP", "43", "0")
    assert keys[(9, 0, 0)] == ("HTTP", None, "5")


def test_reject_routing_reasons(spark):
    inv = invocations(spark, TRIGGER_ROWS)
    got = {(r.invocation_id, r.rec_pos, r.reason) for r in RQ.reject_routing(inv).collect()}
    assert {(3, None, "INVALID_EVENT"), (4, None, "SKIP_NOT_LIST"), (5, 0, "SKIPPED_INVALID_VALUE"),
            (5, 1, "SKIPPED_NON_INSERT"), (5, 2, "SKIPPED_EMPTY_DATA"), (5, 3, "SKIPPED_NO_USER_CODE"),
            (9, 0, "MISSING_USER_CODE"), (10, None, "PARSE_ERROR"), (11, None, "PARSE_ERROR"),
            (1, 0, None)} <= got


def test_enrichment_keys_and_counts(spark):
    inv = invocations(spark, TRIGGER_ROWS)
    keys = {(r.row_pos, r.chain, r.address, r.status) for r in RQ.enrichment_keys(inv).collect()}
    assert keys == {(0, "TRX", "w1", "OK"), (1, "ETH", None, "SKIP_NO_ADDRESS")}
    counts = {r.invocation_id: r.handled_rows for r in RQ.enrichment_row_count(inv).collect()}
    assert counts == {6: 2}
    names = {r.chain: (r.chain_name, r.error) for r in RQ.chain_name_map(RQ.enrichment_keys(inv)).collect()}
    assert names == {"TRX": ("tron", None)}


def test_form_fields_first_non_blank_wins(spark):
    df = spark.createDataFrame([("a=&a=1&a=2&b=x+y&c&=z",)], "t string")
    got = df.select(T.form_fields("t").alias("m")).first().m
    assert got == {"a": "1", "b": "x y", "": "z"}


def test_first_only_rows(spark):
    trig = RQ.TriggerInput(invocations(spark, TRIGGER_ROWS))
    first = T.cdc_rows_explode(trig.decoded, first_only=True)
    assert {(r.invocation_id, r.rec_pos, r.row_pos) for r in first.collect()} == {(1, 0, 0), (2, 0, 0), (6, 0, 0)}
    assert first.where(F.col("row_json").isNull()).count() == 0
