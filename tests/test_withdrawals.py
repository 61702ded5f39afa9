"""The current withdrawal table against a plain replay, whatever the order and split of the messages."""

import json
import random

import pytest

from tests.helpers import AS_OF
from tollgate.operators import tables as TB
from tollgate.operators import withdrawals as WD
from tollgate.sources.tables import SCHEMAS
from tollgate.streaming import jobs as S

FIELDS = [item.split()[0] for item in WD.COLUMNS.split(", ")]


def made_up_feed(draw):
    """Made-up changes of 25 withdrawals: updates without inserts, deletes, ties, retries and junk."""
    messages = []
    for offset in range(160):
        images = [{"id": draw.choice([str(i), i]), "status": draw.choice(["NEW", "PAID", None, 7]), "address": f"a{offset}",
                   "withdraw_amount": draw.choice(["1.50", 3])} for i in draw.sample(range(25), draw.choice([1, 1, 2]))]
        images.append(draw.choice([{"status": "no id"}, "no object", {"id": None}]))
        message = {"type": draw.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "insert", None]), "data": images}
        if draw.random() < 0.9:
            message["es"] = draw.choice([int, str])(draw.randrange(60))
        messages.append((0, offset, AS_OF, None, json.dumps(message)))
    return messages + [(1, m[1], m[2], None, m[4]) for m in draw.sample(messages, 30)] + [(2, 0, AS_OF, None, "{")]


def replay(messages):
    """Keeps the newest image of each id, one after the other."""
    newest = {}
    for partition, offset, broker_ts, _, value in messages:
        try:
            message = json.loads(value)
        except ValueError:
            continue
        if message["type"] not in ("INSERT", "UPDATE", "DELETE"):
            continue
        es = int(message["es"]) if "es" in message else None
        for pos, image in enumerate(message["data"]):
            if isinstance(image, dict) and image.get("id") is not None:
                order = (-1 if es is None else es, broker_ts, offset, partition, pos)
                if order >= newest.get(int(image["id"]), ((-2,),))[0]:
                    newest[int(image["id"])] = (order, message["type"], image, es)
    return {i: (str(image["status"]) if image["status"] is not None else None, image["address"], str(image["withdraw_amount"]), es)
            for i, (_, kind, image, es) in newest.items() if kind != "DELETE"}


@pytest.mark.parametrize("seed", [1, 2])
def test_shuffled_messages_over_batches_and_a_restart(spark, tmp_path, seed):
    draw = random.Random(seed)
    feed = made_up_feed(draw)
    expected = replay(feed)
    delivered = feed + draw.sample(feed, 40)
    draw.shuffle(delivered)
    folder, state = str(tmp_path / "feed"), str(tmp_path / "state")
    step = len(delivered) // 5 + 1
    for start in range(0, len(delivered), step):
        spark.createDataFrame(delivered[start:start + step], SCHEMAS["withdraw_messages"]).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(SCHEMAS["withdraw_messages"]).parquet(folder)
        table = S.withdrawals_current(spark, "", state_dir=state, messages=stream, compact_every=2)
    rows = table.collect()
    assert table.columns == FIELDS and len(rows) == len(expected)
    assert {r.id: (r.status, r.address, r.withdraw_amount, r.es) for r in rows} == expected


def test_a_late_change_does_not_undo_newer_ones_after_compaction(spark, tmp_path):
    """Key 1 is deleted and key 2 replaced before the snapshot; older changes of both arrive after it."""
    schema = "k int, v string, at int, _deleted boolean"
    table = TB.KeyedTable(spark, spark.createDataFrame([(1, "base"), (3, "base")], "k int, v string"),
                          str(tmp_path / "t"), ["k"], ["at"], compact_every=1)
    table.write(0, spark.createDataFrame([(1, "a", 1, False)], schema))
    table.write(1, spark.createDataFrame([(1, None, 5, True), (2, "new", 5, False)], schema))
    table.write(2, spark.createDataFrame([(1, "old", 2, False), (2, "old", 2, False)], schema))
    assert sorted(map(tuple, table.current().collect())) == [(2, "new"), (3, "base")]
