"""Decisions end to end on hand-built requests, features, rules and answers."""

import json

import pytest

from tests.helpers import AS_OF, at, frame
from tests.test_rules import features
from tollgate.operators import decisions as DC
from tollgate.operators import rules as RU

RULES = [
    {"rule_id": 1, "rule_name": "pass", "logic_expression": "user_whitelisted", "action": "PASS",
     "narrative": "ok", "priority": 1, "status": "ACTIVE"},
    {"rule_id": 2, "rule_name": "reject", "logic_expression": "user_blacklisted", "action": "REJECT",
     "narrative": "bad", "priority": 2, "status": "ACTIVE"},
    {"rule_id": 3, "rule_name": "hold", "logic_expression": "is_new_device", "action": "HOLD",
     "narrative": "new", "priority": 3, "status": "ACTIVE"},
    {"rule_id": 4, "rule_name": "review", "logic_expression": "ip_greylisted", "action": "REVIEW",
     "narrative": "grey", "priority": 4, "status": "ACTIVE"},
]


@pytest.fixture(scope="module")
def decided(spark):
    store = features(spark, [
        {"user_code": "1", "txn_id": "p", "user_whitelisted": True, "update_time": at(hours=-1),
         "withdrawal_amount": 5.0, "withdraw_currency": "BTC"},
        {"user_code": "2", "txn_id": "r", "user_blacklisted": True, "update_time": at(hours=-1)},
        {"user_code": "3", "txn_id": "h", "is_new_device": True, "update_time": at(hours=-1)},
        {"user_code": "4", "txn_id": "g", "ip_greylisted": True, "update_time": at(hours=-1)},
        {"user_code": "5", "txn_id": "old", "update_time": at(hours=-2)},
        {"user_code": "5", "txn_id": "new", "update_time": at(hours=-1), "withdrawal_amount": 9.0},
    ])
    requests = spark.createDataFrame(
        [(1, 0, 0, "1", "p"), (2, 0, 0, "2", "r"), (3, 0, 0, "3", "h"), (4, 0, 0, "4", "g"),
         (5, 0, 0, "5", None), (6, 0, 0, "5", "zzz"), (7, 0, 0, "9", "x")],
        "invocation_id bigint, rec_pos int, row_pos int, user_code string, txn_id string")
    # A reviewer answer made up for the test.
    answer = json.dumps({"candidates": [{"content": {"parts": [{"text": json.dumps(
        {"final_decision": "REJECT", "primary_threat": "SCAM", "risk_score": 77.9, "confidence": 0.8,
         "narrative": "looks like a scam", "rule_alignment": "OVERRIDES_TO_REJECT"})}]}}]})
    responses = frame(spark, "service_responses", [
        {"response_id": 1, "service": "REVIEW", "txn_id": "h", "attempt": 1, "requested_at": AS_OF,
         "http_status": 200, "body": answer}])
    rules, _ = RU.split_rules(spark, RU.load_active_rules(frame(spark, "risk_rules", RULES)))
    rows = DC.requests_with_features(requests, store)
    return DC.decide_rows(spark, rows, rules, responses)


def by_invocation(df):
    return {r.invocation_id: r for r in df.collect()}


def test_results(decided):
    out = by_invocation(DC.decision_output(decided))
    assert (out[1].decision, out[1].decision_source, out[1].risk_score) == ("PASS", "RULE_ENGINE_RULES", 100)
    assert out[1].reasons == ["[Rule #1] ok"] and out[1].withdrawal_amount == 5.0
    assert (out[2].decision, out[2].primary_threat) == ("REJECT", "RULE_HIT")
    assert (out[3].decision, out[3].decision_source, out[3].risk_score, out[3].reasons) == (
        "REJECT", "AI_AGENT_REVIEW", 77, ["looks like a scam"])
    assert (out[4].decision, out[4].decision_source) == ("PASS", "RULE_ENGINE_DEFAULT_PASS")
    assert (out[5].match_kind, out[5].txn_id, out[5].requested_txn_id) == ("LATEST", "new", None)
    assert (out[6].match_kind, out[6].txn_id, out[6].withdrawal_amount) == ("LATEST", "new", 9.0)
    assert (out[7].match_kind, out[7].decision, out[7].decision_source, out[7].reasons) == (
        "NONE", "HOLD", "NO_DATA", ["Risk Data Not Found"])
    assert out[7].withdrawal_amount is None and out[7].txn_id == "x"


def test_log_stages(decided):
    log = decided.transform(DC.decision_log).collect()
    stages = {(r.invocation_id, r.stage): r for r in log}
    assert sorted(stages) == [(1, 1), (2, 1), (3, 1), (3, 2), (4, 1), (4, 2), (5, 1), (6, 1), (7, 1)]
    assert [stages[(3, s)].confidence for s in (1, 2)] == [1.0, 0.8]
    assert stages[(4, 1)].decision == "REVIEW" and stages[(4, 2)].confidence == 0.0
    assert stages[(7, 1)].features_snapshot == "{}" and stages[(7, 1)].confidence == 0.0
    assert stages[(7, 1)].narrative == DC.NO_DATA_NARRATIVE == stages[(7, 1)].llm_reasoning
    snap = json.loads(stages[(1, 1)].features_snapshot)
    assert snap["user_code"] == "1" and snap["abnormal_pnl"] is None


def test_alerts(decided):
    alerts = by_invocation(DC.alert_outbox(DC.decision_output(decided)))
    assert sorted(alerts) == [2, 3, 7]
    card = json.loads(alerts[7].card_json)
    assert alerts[7].title == "🚨 Risk Decision: HOLD"
    assert {f["label"]: f["value"] for f in card["fields"]}["Amount"] == ""


def test_default_pass_and_no_data(decided):
    dp = by_invocation(DC.default_pass(decided))
    assert sorted(dp) == [4, 5, 6] and dp[4].after_hit is True and dp[5].after_hit is False
    nd = by_invocation(DC.no_data_hold(decided))
    assert list(nd) == [7] and nd[7].reason == "Risk Data Not Found"


def test_latest_per_user_null_time_wins(spark):
    store = features(spark, [{"user_code": "1", "txn_id": "a", "update_time": AS_OF},
                             {"user_code": "1", "txn_id": "b", "update_time": None},
                             {"user_code": "2", "txn_id": "a", "update_time": AS_OF},
                             {"user_code": "2", "txn_id": "c", "update_time": AS_OF}])
    got = {r.user_code: r.txn_id for r in DC.latest_features_per_user(store).collect()}
    assert got == {"1": "b", "2": "c"}


def test_alert_delivery_records_failures(spark, decided):
    from tollgate.operators import alerts as AL
    outbox = DC.alert_outbox(DC.decision_output(decided))
    sent = []

    def flaky(card):
        # A webhook stand-in made up for the test: it rejects HOLD cards.
        if "HOLD" in card:
            raise RuntimeError("webhook down")
        sent.append(card)

    got = {r.invocation_id: (r.delivered, r.error) for r in AL.alert_delivery(outbox, flaky).collect()}
    assert got[2] == (True, None) and got[7][0] is False and "webhook down" in got[7][1]


def test_summary_counts_every_request(decided):
    results = DC.decision_output(decided)
    summary = DC.decision_summary(results).collect()
    assert sum(r.requests for r in summary) == results.count()
    assert sum(r.alerts for r in summary) == DC.alertable_filter(results).count()
    by = {(r.decision_source, r.decision): r.requests for r in summary}
    assert by[("NO_DATA", "HOLD")] == 1 and by[("RULE_ENGINE_DEFAULT_PASS", "PASS")] == 3


def test_two_runs_leave_the_log_of_one(spark, sf001, tmp_path):
    from tests.compare import rows
    from tollgate.plans import decisions

    def log_rows(df):
        return rows(df.toPandas(), df.columns)

    once = decisions.decision_log_job(spark, sf001)
    assert log_rows(decisions.decision_log_replay_job(spark, sf001)) == log_rows(once)
    # A run that stopped part-way left some of its rows; the next one adds the rest.
    part = str(tmp_path / "log")
    once.where("stage = 1 and invocation_id % 3 = 0").write.parquet(part)
    assert log_rows(decisions.decision_log_job(spark, sf001, log_dir=part)) == log_rows(once)
