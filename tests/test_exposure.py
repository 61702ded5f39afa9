"""Funds traced from flagged addresses, against a plain breadth-first search."""

import random

from tests.helpers import at, frame
from tollgate.operators import exposure as EX


def search(deposits, withdrawals, flagged):
    """The smallest (hops, source) of each account, by relaxing all transfers until nothing changes."""
    best = {("a", a): (0, a) for a in flagged}
    changed = True
    while changed:
        changed = False
        for start, end in [(("a", a), ("u", u)) for a, u in deposits] + [(("u", u), ("a", a)) for a, u in withdrawals]:
            if start in best:
                new = (best[start][0] + 1, best[start][1])
                if new < best.get(end, (float("inf"), "")):
                    best[end], changed = new, True
    return {node[1]: found for node, found in best.items() if node[0] == "u"}


def activity(spark, deposits, withdrawals, extra=()):
    rows = [{"activity_id": i, "user_code": u, "address": a, "kind": kind, "event_time": at(hours=-(i % 9))}
            for kind, moves in (("CRYPTO_DEPOSIT", deposits), ("WITHDRAWAL", withdrawals)) for i, (a, u) in enumerate(moves)]
    return frame(spark, "account_activity", rows + list(extra))


def flags(spark, names):
    return spark.createDataFrame([(n,) for n in names], "address string")


def test_random_graphs_match_a_plain_search(spark):
    for seed in range(3):
        draw = random.Random(seed)
        moves = [[(f"a{draw.randrange(40)}", draw.randrange(30)) for _ in range(n)] for n in (35, 35)]
        flagged = [f"a{i}" for i in draw.sample(range(50), 4)]
        found = EX.fund_exposure(activity(spark, *moves), flags(spark, flagged)).collect()
        assert {r.user_code: (r.hops, r.source_address) for r in found} == search(*moves, flagged)
        assert len({r.user_code for r in found}) == len(found)


def test_long_chain_nulls_and_later_transfers(spark):
    deposits, withdrawals = [(f"a{i}", i) for i in range(6)], [(f"a{i + 1}", i) for i in range(6)]
    later = [{"activity_id": 90, "user_code": 50, "address": "a0", "kind": "CRYPTO_DEPOSIT", "event_time": at(seconds=1)},
             {"activity_id": 91, "user_code": 51, "address": None, "kind": "CRYPTO_DEPOSIT", "event_time": at()},
             {"activity_id": 92, "user_code": 52, "address": "a0", "kind": "TRADE", "event_time": at()}]
    found = EX.fund_exposure(activity(spark, deposits, withdrawals, later), flags(spark, ["a0"])).collect()
    assert sorted((r.user_code, r.hops) for r in found) == [(i, 2 * i + 1) for i in range(6)]
    assert EX.fund_exposure(activity(spark, deposits, withdrawals), flags(spark, [])).count() == 0


def test_flags_are_sanctions_and_active_blocks(spark):
    sanctions = frame(spark, "sanctions_cache", [{"chain": "BTC", "destination_address": "s", "is_sanctioned": True},
                                                 {"chain": "BTC", "destination_address": "clean", "is_sanctioned": False},
                                                 {"chain": "ETH", "destination_address": "s", "is_sanctioned": True}])
    listed = [("BLACKLIST_ADDRESS", "b", "ACTIVE", None), ("BLACKLIST_ADDRESS", "off", "INACTIVE", None),
              ("BLACKLIST_ADDRESS", "past", "ACTIVE", at()), ("BLACKLIST_USER", "5", "ACTIVE", None)]
    watchlist = frame(spark, "watchlist", [{"list_name": n, "entity_value": v, "status": s, "expires_at": e} for n, v, s, e in listed])
    assert sorted(r.address for r in EX.flagged_addresses(sanctions, watchlist).collect()) == ["b", "s"]
