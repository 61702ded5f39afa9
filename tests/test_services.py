"""Calls to outside services through injected clients, and the rule refresher."""

import json
from urllib.error import HTTPError

import pytest

from tests.helpers import frame
from tollgate.operators import enrichment as EN
from tollgate.operators import review as RV
from tollgate.streaming.rulebook import RuleBook


def sanctions_client(chain, address, timeout):
    # A provider stand-in made up for the test.
    if address == "boom":
        raise ConnectionError("refused")
    if address == "busy":
        return 429, ""
    return 200, json.dumps({"identifications": [{"name": "x"}] if address == "bad" else []})


def age_client(chain_name, address, timeout):
    # A provider stand-in made up for the test.
    return 200, json.dumps({"data": {address: {"address": {"first_seen_receiving": "2026-02-28T00:00:00Z"}}}})


def test_provider_fetch_codes_and_readback(spark):
    keys = spark.createDataFrame([("BTC", "ok"), ("BTC", "bad"), ("ETH", "busy"), ("BTC", "boom"), ("SOL", "s")],
                                 "chain string, address string")
    rows = EN.provider_fetch(keys, sanctions_client, age_client).cache()
    got = {(r.service, r.address): (r.http_status, r.error) for r in rows.collect()}
    assert got[("SANCTIONS", "busy")] == (429, "HTTP_429")
    assert got[("SANCTIONS", "boom")] == (None, "EXC_ConnectionError")
    assert got[("ADDRESS_AGE", "s")] == (None, "UNMAPPED_CHAIN_SOL")
    screened = {r.address: (r.is_sanctioned, r.status) for r in EN.sanctions_screen(rows).collect()}
    assert screened["bad"] == (True, "CHECKED") and screened["ok"] == (False, "CHECKED")
    assert screened["busy"] == (False, "ERROR")
    ages = {r.address: r.status for r in EN.address_age(rows).collect()}
    assert ages["ok"] == "CHECKED" and ages["s"] == "ERROR"


def test_provider_fetch_asks_only_for_due_keys(spark):
    def refusing(chain, address, timeout):
        # A provider stand-in made up for the test.
        raise HTTPError("http://provider.test", 503, "busy", None, None)

    keys = spark.createDataFrame([("BTC", "a", True, None), ("BTC", "b", None, True), ("BTC", "c", True, True)],
                                 "chain string, address string, sanctions_due boolean, age_due boolean")
    got = {(r.service, r.address, r.error) for r in EN.provider_fetch(keys, refusing, age_client).collect()}
    assert got == {("SANCTIONS", "a", "HTTPError_503"), ("SANCTIONS", "c", "HTTPError_503"),
                   ("ADDRESS_AGE", "b", None), ("ADDRESS_AGE", "c", None)}


def test_provider_fetch_without_credentials(spark):
    keys = spark.createDataFrame([("BTC", "a")], "chain string, address string")
    assert {r.error for r in EN.provider_fetch(keys, None, None).collect()} == {"API_KEY_MISSING"}


def test_live_review_retries_and_replays(spark):
    calls = []

    def reviewer(prompt, timeout):
        # A reviewer stand-in made up for the test: a score in words first, then a verdict.
        assert timeout == RV.REVIEW_TIMEOUT_SECONDS
        calls.append(prompt)
        if len([c for c in calls if c == prompt]) == 1:
            return json.dumps({"candidates": [{"content": {"parts": [{"text": '{"risk_score": "high"}'}]}}]})
        return json.dumps({"candidates": [{"content": {"parts": [{"text": json.dumps(
            {"final_decision": "PASS", "risk_score": 12, "confidence": 0.9, "narrative": "fine"})}]}}]})

    cases = spark.createDataFrame([("u", "t1", "case one"), ("u", "t2", "case two")],
                                  "user_code string, txn_id string, prompt string").coalesce(1)
    live = RV.ai_review_live(cases, reviewer, pause_seconds=0).cache()
    assert sorted((r.txn_id, r.attempt) for r in live.collect()) == [("t1", 1), ("t1", 2), ("t2", 1), ("t2", 2)]
    answers = RV.review_call(cases.select("user_code", "txn_id"), live.drop("user_code"))
    verdicts = {r.txn_id: (r.final_decision, r.risk_score) for r in RV.review_normalize(answers).collect()}
    assert verdicts == {"t1": ("PASS", 12), "t2": ("PASS", 12)}


def test_live_review_without_reviewer(spark):
    cases = spark.createDataFrame([("u", "t1", "p")], "user_code string, txn_id string, prompt string")
    rows = RV.ai_review_live(cases, None).collect()
    assert [(r.attempt, r.error) for r in rows] == [(1, "API_KEY_MISSING")]


class Clock:
    def __init__(self):
        self.now = 0.0

    def __call__(self):
        return self.now


def test_rulebook_refresh_and_last_good_set(spark):
    rules = frame(spark, "risk_rules", [{"rule_id": 1, "rule_name": "a", "logic_expression": "is_sanctioned",
                                         "action": "REJECT", "narrative": "n", "priority": 1, "status": "ACTIVE"}])
    more = frame(spark, "risk_rules", [{"rule_id": 2, "rule_name": "b", "logic_expression": "is_new_ip",
                                        "action": "HOLD", "narrative": "n", "priority": 1, "status": "ACTIVE"}])
    state = {"table": rules, "fail": False}

    def load():
        if state["fail"]:
            raise IOError("rule table unavailable")
        return state["table"]

    clock = Clock()
    book = RuleBook(load, ttl_seconds=300, clock=clock)
    assert [r.rule_id for r in book.rules(spark)] == [1]
    state["table"] = more
    clock.now = 299
    assert [r.rule_id for r in book.rules(spark)] == [1]
    clock.now = 300
    assert [r.rule_id for r in book.rules(spark)] == [2]
    state["fail"] = True
    clock.now = 700
    assert [r.rule_id for r in book.rules(spark)] == [2] and "unavailable" in book.last_error
    with pytest.raises(IOError):
        RuleBook(load, clock=clock).rules(spark)


def test_slow_providers_are_called_side_by_side_under_a_rate_limit(spark):
    """Made-up clients that take 0.3 s; 16 calls one after the other would take 4.8 s."""
    import time

    def slow(chain, address, timeout):
        time.sleep(0.3)
        return 200, f"{time.monotonic()} {address}"

    keys = spark.createDataFrame([("BTC", f"a{i}") for i in range(8)], "chain string, address string").coalesce(1)
    rows = EN.provider_fetch(keys, slow, slow, calls_at_once=8).collect()
    ended = sorted(float(r.body.split()[0]) for r in rows)
    assert len(rows) == 16 and all(r.body.endswith(f" {r.address}") for r in rows)
    assert ended[-1] - ended[0] < 2
    rows = EN.provider_fetch(keys, slow, None, calls_at_once=8, calls_per_second=10).collect()
    ended = sorted(float(r.body.split()[0]) for r in rows if r.body)
    assert len(ended) == 8 and ended[-1] - ended[0] >= 0.6
