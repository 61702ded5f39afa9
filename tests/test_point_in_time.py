"""Features as of each withdrawal: late knowledge changes nothing, equal amounts have no spread, hot days are cut."""

from tests.helpers import AS_OF_MS, at, frame, image_frame
from tollgate.operators import point_in_time as PT
from tollgate.sources.cdc import IMAGE_KEY

HOUR = 3_600_000


def run(spark, activity, watchlist=(), images=None):
    images = images or [{"user_code": 1, "create_at": AS_OF_MS, "withdraw_amount": "40", "address": "a", "withdraw_currency": "BTC",
                         "exchange_rate": "3"}]
    rows = image_frame(spark, images).selectExpr("*", "0L AS profile_create_at", "1.0D AS total_balance_sum")
    found = PT.point_in_time_features(rows, frame(spark, "account_activity", activity), frame(spark, "watchlist", list(watchlist)))
    return [r.asDict() for r in found.orderBy(*IMAGE_KEY).collect()]


def row(i, kind, known_after=0, **values):
    """A made-up ledger row; ``hours`` before the reference time, known some hours after it happened."""
    hours = values.pop("hours", 1)
    return {"activity_id": i, "user_code": 1, "kind": kind, "event_time": at(hours=-hours), "ingested_at": at(hours=known_after - hours), **values}


def test_what_becomes_known_later_changes_nothing(spark):
    known = [row(1, "TRADE", amount=80.0, price=2.0, symbol="BTC"), row(2, "LOGIN"), row(3, "CRYPTO_DEPOSIT", address="a"),
             row(1, "TRADE", amount=80.0, price=2.0, symbol="BTC")]
    later = [row(10, kind, known_after=1.001, amount=9500.0, price=9.0, symbol="BTC", address="a", user_code=u)
             for kind in ("TRADE", "WITHDRAWAL", "FIAT_DEPOSIT", "CRYPTO_DEPOSIT", "LOGIN") for u in (1, 2)]
    later = [{**r, "activity_id": 10 + i} for i, r in enumerate(later)]
    lists = [{"list_name": "BLACKLIST_USER", "entity_value": "1", "status": "ACTIVE", "created_at": at(seconds=1)},
             {"list_name": "WHITELIST_ADDRESS", "entity_value": "a", "status": "ACTIVE", "created_at": at(), "expires_at": at(seconds=1)},
             {"list_name": "BLACKLIST_ADDRESS", "entity_value": "a", "status": "ACTIVE", "created_at": at(hours=-2), "expires_at": at()}]
    found, = run(spark, known + later, lists)
    assert (found["passthrough_turnover"], found["arbitrage_flag"], found["deposit_fan_out"], found["withdrawal_fan_in"]) == (2.0, 0.5, 1, 0)
    assert (found["hours_since_fiat_deposit"], found["time_since_user_login"], found["structuring_velocity"]) == (99999.0, 60, 0)
    assert (found["address_whitelisted"], found["address_blacklisted"], found["user_blacklisted"]) == (True, False, False)


def test_equal_amounts_have_no_spread_after_others_left_the_window(spark):
    old = [row(i, "WITHDRAWAL", hours=90 * 24 + i, amount=1e6 / (i + 3)) for i in range(5)]
    equal = [row(10 + i, "WITHDRAWAL", hours=30, amount=0.1) for i in range(7)]
    assert run(spark, old + equal)[0]["withdrawal_deviation"] == 0.0
    found = run(spark, old + equal + [row(20, "WITHDRAWAL", hours=30, amount=0.9)])[0]["withdrawal_deviation"]
    assert abs(found - (40 - 0.2) / (0.08 ** 0.5)) < 1e-6


def test_an_account_counts_once_for_an_address_across_midnight(spark):
    """Account 1 uses the address every 5 hours and account 2 once; 30 withdrawals ask at different hours."""
    activity = [row(i, "WITHDRAWAL", hours=5 * i, address="a", amount=1.0) for i in range(6, 12)] + [
        row(99, "WITHDRAWAL", hours=40, address="a", amount=1.0, user_code=2)]
    hours = list(range(0, 60, 2))
    images = [{"user_code": 1, "create_at": AS_OF_MS - h * HOUR, "address": "a", "withdraw_amount": "1"} for h in hours]
    found = run(spark, activity, images=images)
    expected = [len({r["user_code"] for r in activity if at(hours=-h - 24) < r["event_time"] <= at(hours=-h)}) for h in hours]
    assert [r["withdrawal_fan_in"] for r in found] == expected and max(expected) == 2
