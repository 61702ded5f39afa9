"""Feature projections on hand-built rows, at the edges of each rule."""

import pytest

from tests.helpers import AS_OF, AS_OF_MS, at, frame, image_frame
from tollgate.operators import features as FT
from tollgate.operators import dimensions as D

HOUR = 3_600_000
DAY = 86_400_000


@pytest.fixture(scope="module")
def sources(spark):
    profiles = frame(spark, "user_profiles", [
        {"user_code": 1, "create_at": AS_OF_MS - 10 * DAY, "total_balance_sum": None},
        {"user_code": 2, "create_at": AS_OF_MS, "total_balance_sum": 0.0},
        {"user_code": 3, "create_at": None, "total_balance_sum": -5.0},
        {"user_code": 4, "create_at": AS_OF_MS - DAY, "total_balance_sum": 25.0},
    ])
    device = frame(spark, "device_cache", [
        {"user_code": 1, "last_ip": "ip1", "last_device_id": "d1", "session_risk_score": 7, "is_new_device": True},
        {"user_code": 2, "last_ip": None, "last_device_id": None},
    ])
    travel = frame(spark, "travel_flags", [{"user_code": 1, "is_impossible_travel": None},
                                           {"user_code": 4, "is_impossible_travel": True}])
    activity = frame(spark, "account_activity", [
        {"activity_id": 1, "user_code": 1, "kind": "FIAT_DEPOSIT", "event_time": at(hours=-2), "ingested_at": AS_OF},
        {"activity_id": 2, "user_code": 1, "kind": "CRYPTO_DEPOSIT", "event_time": at(hours=-1),
         "ingested_at": AS_OF, "address": "src"},
        {"activity_id": 3, "user_code": 1, "kind": "LOGIN", "event_time": at(hours=-1), "ingested_at": AS_OF,
         "ip": "ip1", "device_id": "d1"},
        {"activity_id": 4, "user_code": 2, "kind": "LOGIN", "event_time": at(hours=-1), "ingested_at": AS_OF,
         "ip": "ip1"},
        {"activity_id": 5, "user_code": 1, "kind": "WITHDRAWAL", "event_time": at(hours=-3), "ingested_at": AS_OF,
         "amount": 10.0, "address": "a1"},
        {"activity_id": 5, "user_code": 1, "kind": "WITHDRAWAL", "event_time": at(hours=-3), "ingested_at": AS_OF,
         "amount": 10.0, "address": "a1"},
        {"activity_id": 6, "user_code": 1, "kind": "WITHDRAWAL", "event_time": at(days=-2), "ingested_at": AS_OF,
         "amount": 30.0},
        {"activity_id": 7, "user_code": 4, "kind": "TRADE", "event_time": at(hours=-1), "ingested_at": AS_OF,
         "amount": 100.0, "symbol": "BTC", "price": 100.0},
        {"activity_id": 8, "user_code": 4, "kind": "TRADE", "event_time": at(hours=1), "ingested_at": AS_OF,
         "amount": 100.0, "symbol": "BTC", "price": 900.0},
    ])
    watchlist = frame(spark, "watchlist", [
        {"entry_id": 1, "list_name": "WHITELIST_USER", "entity_type": "USER_CODE", "entity_value": "1",
         "status": "ACTIVE", "created_at": AS_OF},
        {"entry_id": 2, "list_name": "BLACKLIST_USER", "entity_type": "USER_CODE", "entity_value": " 2",
         "status": "ACTIVE", "created_at": AS_OF},
        {"entry_id": 3, "list_name": "BLACKLIST_ADDRESS", "entity_type": "DESTINATION_ADDRESS",
         "entity_value": "a1", "status": "ACTIVE", "expires_at": AS_OF, "created_at": AS_OF},
        {"entry_id": 4, "list_name": "BLACKLIST_ADDRESS", "entity_type": "DESTINATION_ADDRESS",
         "entity_value": "a1", "status": "active", "created_at": AS_OF},
        {"entry_id": 5, "list_name": "GREYLIST", "entity_type": "IP_ADDRESS", "entity_value": "ip1",
         "status": "ACTIVE", "expires_at": at(milliseconds=1), "created_at": AS_OF},
        {"entry_id": 6, "list_name": "GREYLIST", "entity_type": "USER_CODE", "entity_value": "ip1",
         "status": "ACTIVE", "created_at": AS_OF},
    ])
    sanctions = frame(spark, "sanctions_cache", [
        {"chain": "BTC", "destination_address": "a1", "is_sanctioned": True, "sanctions_status": "CHECKED"}])
    age = frame(spark, "age_cache", [
        {"chain": "BTC", "destination_address": "a1", "destination_age_hours": 2.9, "age_status": "CHECKED"}])
    return FT.FeatureSources(profiles, device, travel, activity, watchlist, sanctions, age, as_of=AS_OF)


@pytest.fixture(scope="module")
def rows(spark, sources):
    images = image_frame(spark, [
        {"user_code": 1, "code": 70, "create_at": AS_OF_MS, "withdraw_amount": "50", "address": "a1",
         "chain": "btc", "withdraw_currency": "BTC", "exchange_rate": "90"},
        {"user_code": 2, "code": None, "id": 80, "create_at": AS_OF_MS + DAY - 1, "withdraw_amount": "50",
         "address": "a1", "chain": "BTC", "withdraw_currency": "SOL"},
        {"user_code": 3, "create_at": AS_OF_MS, "withdraw_amount": "1,200.00"},
        {"user_code": 4, "create_at": AS_OF_MS - DAY - 1, "withdraw_amount": "50", "withdraw_currency": "BTC",
         "exchange_rate": "90"},
        {"user_code": 5, "create_at": AS_OF_MS, "withdraw_amount": "7"},
        {"user_code": None, "create_at": AS_OF_MS, "withdraw_amount": "7"},
        {"user_code": 1, "op": "DELETE", "create_at": AS_OF_MS},
    ])
    out = FT.risk_features(images, sources).collect()
    return {r.user_code: r for r in out}


def test_inner_profile_lookup_and_op_filter(rows):
    assert sorted(rows) == ["1", "2", "3", "4"]


def test_keys(rows):
    assert rows["1"].txn_id == "70" and rows["2"].txn_id == "80"


def test_withdrawal_ratio(rows):
    assert [rows[u].withdrawal_ratio for u in "1234"] == [1.0, 1.0, 1.0, 2.0]


def test_amount_parsing_and_roundness(rows):
    assert rows["3"].withdrawal_amount is None and rows["3"].is_round_number is False
    assert rows["1"].is_round_number is True


def test_account_maturity_truncates(rows):
    assert rows["1"].account_maturity == 10
    assert rows["2"].account_maturity == 0
    assert rows["3"].account_maturity is None
    assert rows["4"].account_maturity == 0


def test_time_since_deposit_and_login(rows):
    assert rows["1"].hours_since_fiat_deposit == 2.0
    assert rows["2"].hours_since_fiat_deposit == 99999.0
    assert rows["1"].time_since_user_login == 60
    assert rows["4"].time_since_user_login == 999999


def test_rapid_cycling_window(rows):
    assert rows["1"].rapid_cycling is False
    assert rows["2"].rapid_cycling is False


def test_network_defaults(rows):
    assert (rows["1"].ip_density, rows["1"].device_density) == (2, 1)
    assert (rows["2"].ip_density, rows["2"].device_density) == (1, 1)
    assert rows["1"].withdrawal_fan_in == 1 and rows["3"].withdrawal_fan_in == 0


def test_device_signals_defaults(rows):
    assert (rows["1"].is_new_device, rows["1"].session_risk_score, rows["1"].is_impossible_travel) == (True, 7, False)
    assert (rows["3"].is_new_device, rows["3"].session_risk_score) == (False, 0)
    assert rows["4"].is_impossible_travel is True


def test_case_sensitive_composite_lookup(rows):
    assert (rows["1"].is_sanctioned, rows["1"].sanctions_status) == (False, "PENDING")
    assert (rows["2"].is_sanctioned, rows["2"].destination_age_hours, rows["2"].age_status) == (True, 2, "CHECKED")


def test_list_flags(rows):
    assert rows["1"].user_whitelisted is True
    assert rows["2"].user_blacklisted is False
    assert rows["1"].address_blacklisted is False
    assert rows["1"].ip_greylisted is True and rows["1"].user_greylisted is False


def test_arbitrage_and_deviation(rows):
    assert rows["4"].arbitrage_flag == pytest.approx(-0.1)
    assert rows["2"].arbitrage_flag == 0.0
    assert rows["1"].withdrawal_deviation == pytest.approx((50 - 20) / 14.142135623730951)


def test_placeholders(rows):
    r = rows["1"]
    assert (r.time_since_critical_event, r.kyc_limit_utilization, r.abnormal_pnl, r.days_since_whitelist_add,
            r.source_risk_score) == (None, None, None, None, 0)
    assert r.update_time.replace(tzinfo=None) == AS_OF.replace(tzinfo=None)


def test_summary_equals_single_tables(spark, sources):
    summary = {r.user_code: r for r in D.user_activity_summary(sources.activity, AS_OF).collect()}
    stats = {r.user_code: r for r in D.withdrawal_stats_90d(sources.activity, AS_OF).collect()}
    assert summary[1].avg_amount == stats[1].avg_amount == 20.0
    assert summary[4].trade_vol_24h == 100.0
    prices = {r.symbol: r.avg_price for r in D.market_prices(sources.activity, AS_OF).collect()}
    assert prices == {"BTC": 100.0}


@pytest.mark.parametrize("gap, cycling", [(-1, False), (0, True), (300_000, True), (300_001, False)])
def test_rapid_cycling_bounds(spark, gap, cycling):
    df = spark.createDataFrame([(1_000_000_000, None, None, 1_000_000_000 - gap, None)],
                               "create_at bigint, profile_create_at bigint, last_deposit_ts bigint, "
                               "streaming_last_deposit_ts bigint, last_login_ts bigint")
    assert df.select(*FT.named(FT.time_features())).first().rapid_cycling is cycling


@pytest.mark.parametrize("gap, minutes", [(0, 999999), (1, 0), (119_999, 1), (None, 999999)])
def test_login_minutes_bounds(spark, gap, minutes):
    login = None if gap is None else 1_000_000_000 - gap
    df = spark.createDataFrame([(1_000_000_000, None, None, None, login)],
                               "create_at bigint, profile_create_at bigint, last_deposit_ts bigint, "
                               "streaming_last_deposit_ts bigint, last_login_ts bigint")
    assert df.select(*FT.named(FT.time_features())).first().time_since_user_login == minutes


@pytest.mark.parametrize("gap, days", [(86_399_999, 0), (86_400_000, 1), (-1, 0), (-86_400_000, -1)])
def test_account_maturity_bounds(spark, gap, days):
    df = spark.createDataFrame([(gap, 0, None, None, None)],
                               "create_at bigint, profile_create_at bigint, last_deposit_ts bigint, "
                               "streaming_last_deposit_ts bigint, last_login_ts bigint")
    assert df.select(*FT.named(FT.time_features())).first().account_maturity == days


@pytest.mark.parametrize("text, value", [("1000", 1000.0), ("0.5", 0.5), (" 7 ", 7.0), ("1e3", 1000.0),
                                         ("", None), ("N/A", None), ("1,200.00", None), ("-", None),
                                         ("12d", None), ("0x10", None), ("NaN", None)])
def test_amount_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "withdraw_amount string")
    assert df.select(FT.amount().alias("a")).first().a == value
