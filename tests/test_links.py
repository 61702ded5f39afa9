"""Linked accounts against a plain union of sets, and the refreshed device table against a plain reading of logins."""

import random

import pyarrow.parquet as pq

from tests.helpers import at, frame
from tollgate.operators import devices as DV
from tollgate.operators import links as LK


def groups(rows):
    """Merges the sets of accounts that share a place."""
    places = {}
    for r in rows:
        if r["device_id"] and r["ip"]:
            places.setdefault((r["device_id"], r["ip"]), set()).add(r["user_code"])
    merged = []
    for users in places.values():
        joined = [g for g in merged if g & users]
        merged = [g for g in merged if not g & users] + [set(users).union(*joined)]
    return {u: (min(g), len(g)) for g in merged if len(g) > 1 for u in g}


def test_random_accounts_and_a_long_chain(spark):
    draw = random.Random(3)
    rows = [{"user_code": draw.randrange(300), "device_id": draw.choice([f"d{draw.randrange(90)}", "", None]), "ip": f"i{draw.randrange(3)}"}
            for _ in range(300)]
    order = draw.sample(range(1000, 1040), 40)
    rows += [{"user_code": u, "device_id": f"chain{i + side}", "ip": "i"} for i, u in enumerate(order) for side in (0, 1)]
    rows = [{"activity_id": i, "kind": "LOGIN", "event_time": at(hours=-1), **r} for i, r in enumerate(rows)]
    later = [{"activity_id": 9999, "kind": "LOGIN", "event_time": at(hours=1), "user_code": 1000, "device_id": "late", "ip": "i"},
             {"activity_id": 9998, "kind": "LOGIN", "event_time": at(hours=1), "user_code": 5000, "device_id": "late", "ip": "i"}]
    listed = [{"list_name": "BLACKLIST_USER", "entity_value": str(u), "status": "ACTIVE"} for u in (1003, 1003, 1004, 77777)]
    found = LK.linked_accounts(frame(spark, "account_activity", rows + later), frame(spark, "watchlist", listed)).collect()
    assert {r.user_code: (r.group_id, r.group_size) for r in found} == groups(rows)
    assert {r.blocked_members for r in found if r.group_id == 1000} == {2}


def test_groups_of_the_replay_tables(spark, sf01):
    activity = spark.read.parquet(f"{sf01}/account_activity.parquet")
    found = LK.linked_accounts(activity, spark.read.parquet(f"{sf01}/watchlist.parquet")).collect()
    rows = [r for r in pq.read_table(f"{sf01}/account_activity.parquet").to_pylist() if r["event_time"] <= at()]
    assert {r.user_code: (r.group_id, r.group_size) for r in found} == groups(rows)


def test_devices_follow_the_latest_login(spark, sf01):
    """Each account's logins read one after the other; a second refresh changes nothing."""
    expected = {r["user_code"]: r for r in pq.read_table(f"{sf01}/device_cache.parquet").to_pylist()}
    first, last = {}, {}
    for r in pq.read_table(f"{sf01}/account_activity.parquet").to_pylist():
        if r["kind"] == "LOGIN" and r["event_time"] <= at():
            expected.setdefault(r["user_code"], dict.fromkeys(DV.DEVICE_COLUMNS) | {"user_code": r["user_code"]})
            for column in ("ip", "device_id"):
                if r[column] is not None:
                    key = (r["user_code"], column)
                    first[(*key, r[column])] = min(first.get((*key, r[column]), r["event_time"]), r["event_time"])
                    last[key] = max(last.get(key, ()), (r["event_time"], r["activity_id"], r[column]))
    for (user, column), (_, _, value) in last.items():
        expected[user] |= {f"last_{column}": value, f"is_new_{'ip' if column == 'ip' else 'device'}": first[(user, column, value)] > at(hours=-24)}
    activity = spark.read.parquet(f"{sf01}/account_activity.parquet")
    table = DV.refreshed_devices(spark.read.parquet(f"{sf01}/device_cache.parquet"), activity)
    once = {r.user_code: r.asDict() for r in table.collect()}
    assert once == expected and table.count() == len(expected)
    assert {r.user_code: r.asDict() for r in DV.refreshed_devices(table, activity).collect()} == once
