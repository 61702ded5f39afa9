"""Reviewer answers: attempt selection, verdict defaults and fallbacks."""

import json

from tests.helpers import AS_OF, frame
from tollgate.operators import review as RV


def body(text):
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})


# Reviewer answers made up for the test.
RESPONSES = [
    # t1: a failure, then a fenced answer on attempt 2.
    {"response_id": 1, "service": "REVIEW", "txn_id": "t1", "attempt": 1, "http_status": 503, "error": "HTTP_503"},
    {"response_id": 2, "service": "REVIEW", "txn_id": "t1", "attempt": 2, "http_status": 200,
     "body": body('```json\n{"final_decision": "REJECT", "risk_score": 85.7, "confidence": 0}\n```')},
    # t2: empty candidates on attempt 1 ends the search.
    {"response_id": 3, "service": "REVIEW", "txn_id": "t2", "attempt": 1, "http_status": 200,
     "body": '{"candidates": []}'},
    {"response_id": 4, "service": "REVIEW", "txn_id": "t2", "attempt": 2, "http_status": 200,
     "body": body('{"final_decision": "PASS"}')},
    # t3: invalid text, then a non-numeric score, then an answer with defaults.
    {"response_id": 5, "service": "REVIEW", "txn_id": "t3", "attempt": 1, "http_status": 200,
     "body": body("looks fine {decision: PASS")},
    {"response_id": 6, "service": "REVIEW", "txn_id": "t3", "attempt": 2, "http_status": 200,
     "body": body('{"final_decision": "PASS", "risk_score": "high"}')},
    {"response_id": 7, "service": "REVIEW", "txn_id": "t3", "attempt": 3, "http_status": 200,
     "body": body('{"final_decision": "pass", "primary_threat": null}')},
    # t4: every attempt fails.
    {"response_id": 8, "service": "REVIEW", "txn_id": "t4", "attempt": 1, "http_status": None, "error": "EXC_x"},
    {"response_id": 9, "service": "REVIEW", "txn_id": "t4", "attempt": 4, "http_status": 200,
     "body": body('{"final_decision": "PASS"}')},
    # t5: an HTML body.
    {"response_id": 10, "service": "REVIEW", "txn_id": "t5", "attempt": 1, "http_status": 200,
     "body": "<html>gateway</html>"},
]


def calls(spark):
    cases = spark.createDataFrame([("u", t) for t in ["t1", "t2", "t3", "t4", "t5", "t6"]],
                                  "user_code string, txn_id string")
    responses = frame(spark, "service_responses", [dict(r, requested_at=AS_OF) for r in RESPONSES])
    return RV.review_call(cases, responses)


def test_attempt_selection(spark):
    got = {r.txn_id: (r.outcome, r.used_attempt) for r in calls(spark).collect()}
    assert got == {"t1": ("ANSWER", 2), "t2": ("NO_ANSWER", None), "t3": ("ANSWER", 3),
                   "t4": ("NO_ANSWER", None), "t5": ("NO_ANSWER", None), "t6": ("NO_ANSWER", None)}


def test_verdict_defaults(spark):
    v = {r.txn_id: r for r in RV.review_normalize(calls(spark)).collect()}
    assert (v["t1"].final_decision, v["t1"].risk_score, v["t1"].confidence) == ("REJECT", 85, 0.7)
    assert (v["t1"].primary_threat, v["t1"].narrative, v["t1"].rule_alignment) == (
        "NONE", "AI evaluation.", "AGREES_WITH_RULE")
    assert (v["t3"].final_decision, v["t3"].primary_threat, v["t3"].risk_score) == ("HOLD", None, 0)


def test_fallbacks(spark):
    c = calls(spark)
    fb = {r.txn_id: r for r in RV.review_fallback(c).collect()}
    assert set(fb) == {"t2", "t4", "t5", "t6"}
    assert (fb["t2"].primary_threat, fb["t2"].risk_score, fb["t2"].confidence) == ("AI_NET_ERR", -1, 0.5)
    off = RV.review_fallback(c, reviewer_configured=False).collect()
    assert len(off) == 6 and {r.narrative for r in off} == {RV.NOT_CONFIGURED_NARRATIVE}
    merged = {r.txn_id: r.final_decision for r in RV.verdicts(c).collect()}
    assert merged == {"t1": "REJECT", "t2": "HOLD", "t3": "HOLD", "t4": "HOLD", "t5": "HOLD", "t6": "HOLD"}


def test_case_keeps_nulls(spark):
    from tests.test_rules import features
    holds = features(spark, [{"user_code": "u", "txn_id": "t1", "ip_density": 3}])
    holds = holds.selectExpr("*", "named_struct('rule_id', 5, 'rule_name', 'r', 'action', 'HOLD', "
                             "'narrative', '[Rule #5] n') AS hit")
    case = RV.review_case(holds).first()
    parsed = json.loads(case.case_json)
    assert parsed["features"]["abnormal_pnl"] is None and parsed["features"]["ip_density"] == 3
    assert parsed["rule_engine"] == {"initial_decision": "HOLD", "rule_id": 5, "rule_name": "r",
                                     "rule_narrative": "[Rule #5] n"}
    assert case.prompt.endswith(case.case_json)
