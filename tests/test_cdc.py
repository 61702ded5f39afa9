"""Change messages to typed row images, checked against a plain-Python decoder."""

import json
import re

from tollgate.sources import cdc

# Change messages made up for the test, including junk and every shape quirk.
MESSAGES = [
    (0, 1, '{"type":"INSERT","data":[{"id":"7","code":7000,"user_code":"42","create_at":"1700000000000",'
           '"withdraw_amount":"10.50","address":"a1","withdraw_currency":"BTC","exchange_rate":90,"chain":"btc"}]}'),
    (0, 1, '{"type":"INSERT","data":[{"id":"7","code":7000,"user_code":"42","create_at":"1700000000000",'
           '"withdraw_amount":"10.50","address":"a1","withdraw_currency":"BTC","exchange_rate":90,"chain":"btc"}]}'),
    (0, 2, '{"data":[{"id":8,"code":null,"userCode":"43","withdraw_amount":"N/A"},"not an object",'
           '{"id":"1.5","user_code":true,"address":{"x":1},"chain":null}]}'),
    (0, 3, '{"type":"UPDATE","data":[]}'),
    (0, 4, '{"type":"DELETE","data":null}'),
    (1, 1, '[]'),
    (1, 2, 'truncated {"data":['),
    (1, 3, '{"type":"ALTER","isDdl":true,"sql":"ALTER TABLE x"}'),
    (1, 4, '{"type":"insert","data":[{"id":" 9","user_code":"+12","create_at":-5,"withdraw_amount":1000}]}'),
    (1, 5, None),
]

INTS = ["id", "code", "user_code", "create_at"]
TEXTS = ["withdraw_amount", "address", "withdraw_currency", "exchange_rate", "chain"]


def expected():
    out = set()
    for part, off, value in dict(((p, o), (p, o, v)) for p, o, v in MESSAGES).values():
        try:
            msg = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(msg, dict) or not isinstance(msg.get("data"), list):
            continue
        for pos, row in enumerate(msg["data"]):
            if not isinstance(row, dict):
                continue
            rec = [part, off, pos, msg.get("type")]
            for f in INTS:
                v = row.get(f)
                if isinstance(v, int) and not isinstance(v, bool):
                    rec.append(v)
                elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
                    rec.append(int(v))
                else:
                    rec.append(None)
            for f in TEXTS:
                v = row.get(f)
                if isinstance(v, str):
                    rec.append(v)
                elif isinstance(v, (int, float)) and not isinstance(v, bool):
                    rec.append(json.dumps(v))
                else:
                    rec.append(None)
            out.add(tuple(rec))
    return out


def test_typed_rows_match_python_decoder(spark):
    df = spark.createDataFrame(
        [(p, o, None, None, v) for p, o, v in MESSAGES],
        "topic_partition int, msg_offset bigint, broker_ts timestamp, msg_key string, value string")
    got = {tuple(r) for r in cdc.decoded_images(df).select(
        "topic_partition", "msg_offset", "pos", "op", *INTS, *TEXTS).collect()}
    assert got == expected()


def test_numbers_keep_their_text_and_junk_stays_junk(spark):
    """Made-up messages: number text as written, numbers inside strings, repeated names, and near-JSON."""
    image = '{"data":[{"withdraw_amount":%s,"address":"x \\" 1.0, 2.50","id":"12\\n","chain":1,"chain":2.0}]}'
    texts = {"0.50": "0.50", "1.0": "1.0", "1e3": "1e3", "-0.0": "-0.0", "123456789012345678901234567890.10": "123456789012345678901234567890.10"}
    bad = ["01", "+1", "1.", ".5", "- 1", "1 2", "{1:2}"]
    values = [image % t for t in [*texts, *bad]]
    df = spark.createDataFrame([(0, i, None, None, v) for i, v in enumerate(values)],
                               "topic_partition int, msg_offset bigint, broker_ts timestamp, msg_key string, value string")
    rows = {r.msg_offset: r for r in cdc.decoded_images(df).collect()}
    assert [rows[i].withdraw_amount for i in range(len(texts))] == list(texts.values()) and len(rows) == len(texts)
    assert all(r.address == 'x " 1.0, 2.50' and r.id is None and r.chain == "2.0" for r in rows.values())


def test_event_time_keeps_late_rows(spark):
    df = spark.createDataFrame([(0, 1, 0, 1700000000000), (0, 2, 0, None)],
                               "topic_partition int, msg_offset bigint, pos int, create_at bigint")
    rows = cdc.event_time_watermark(df).orderBy("msg_offset").collect()
    assert rows[0].event_time is not None and rows[1].event_time is None
