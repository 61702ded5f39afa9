"""Request keys and reject reasons of the real invocation table against a plain-Python decoder."""

import base64
import binascii
import json
import os
from urllib.parse import parse_qs

import pyarrow.parquet as pq
import pytest

from tollgate.operators import requests as RQ
from tollgate.sources.tables import read_table

USER_T = ["user_code", "userCode"]
TXN_T = ["code", "transaction_id", "id"]
TXN_H = ["txn_id", "txnId", "code", "id"]


def truthy(v):
    return v is not None and v != "" and v is not False and not (isinstance(v, (int, float)) and v == 0)


def text(v):
    return v if isinstance(v, str) else json.dumps(v)


def first(obj, names):
    for n in names:
        v = obj.get(n)
        if truthy(v):
            return text(v)
    return None


def decode(value):
    try:
        raw = base64.b64decode(value, validate=True).decode("utf-8")
        msg = json.loads(raw)
        if isinstance(msg, dict):
            return msg
    except (binascii.Error, ValueError, UnicodeDecodeError):
        pass
    try:
        msg = json.loads(value)
        return msg if isinstance(msg, dict) else None
    except ValueError:
        return None


def python_intake(path):
    keys, rejects = set(), set()
    for inv, handler, payload in zip(*[pq.read_table(path).column(c).to_pylist()
                                       for c in ("invocation_id", "handler", "payload")]):
        if handler == "decision_trigger":
            try:
                p = json.loads(payload)
            except (TypeError, ValueError):
                rejects.add((inv, None, None, "INVALID_EVENT"))
                continue
            if not isinstance(p, list):
                rejects.add((inv, None, None, "SKIP_NOT_LIST"))
                continue
            for rec_pos, rec in enumerate(p):
                if not isinstance(rec, dict) or rec.get("value") is None:
                    continue
                msg = decode(text(rec["value"]))
                if msg is None:
                    rejects.add((inv, rec_pos, None, "SKIPPED_INVALID_VALUE"))
                    continue
                if msg.get("type") not in (None, "", "INSERT"):
                    rejects.add((inv, rec_pos, None, "SKIPPED_NON_INSERT"))
                    continue
                data = msg.get("data")
                rows = [(i, r) for i, r in enumerate(data) if isinstance(r, dict)] if isinstance(data, list) else []
                if not rows:
                    rejects.add((inv, rec_pos, None, "SKIPPED_EMPTY_DATA"))
                for row_pos, row in rows:
                    user = first(row, USER_T)
                    keys.add((inv, rec_pos, row_pos, "TRIGGER", user, first(row, TXN_T)))
                    rejects.add((inv, rec_pos, row_pos, None if user else "SKIPPED_NO_USER_CODE"))
        elif handler == "decision_http":
            try:
                p = json.loads(payload)
            except (TypeError, ValueError):
                p = None
            if not isinstance(p, dict):
                rejects.add((inv, None, None, "PARSE_ERROR"))
                continue
            fields = p
            if "body" in p:
                body = p["body"] if isinstance(p["body"], str) else ("" if p["body"] is None else json.dumps(p["body"]))
                if p.get("isBase64Encoded") is True and body:
                    try:
                        body = base64.b64decode(body, validate=True).decode("utf-8")
                    except (binascii.Error, ValueError, UnicodeDecodeError):
                        rejects.add((inv, None, None, "PARSE_ERROR"))
                        continue
                try:
                    fields = json.loads(body)
                    if not isinstance(fields, dict):
                        raise ValueError
                except ValueError:
                    fields = {k: v[0] for k, v in parse_qs(body).items()}
            user = first(fields, ["user_code"])
            keys.add((inv, 0, 0, "HTTP", user, first(fields, TXN_H)))
            rejects.add((inv, 0, 0, None if user else "MISSING_USER_CODE"))
    return keys, rejects


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_matches_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want_keys, want_rejects = python_intake(os.path.join(folder, "handler_invocations.parquet"))
    inv = read_table(spark, folder, "handler_invocations")
    trig = RQ.TriggerInput(inv)
    got_keys = {tuple(r) for r in RQ.request_keys(inv, trig).collect()}
    got_rejects = {(r.invocation_id, r.rec_pos, r.row_pos, r.reason)
                   for r in RQ.reject_routing(inv, trig).collect()}
    assert got_keys == want_keys
    assert got_rejects == want_rejects
