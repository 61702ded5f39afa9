"""Rule table: order, validity, first match, zero filling and row-error isolation."""


from tests.helpers import frame
from tollgate.operators import rules as RU
from tollgate.sources.tables import FEATURE_COLUMNS, FEATURE_SCHEMA

RULES = [
    {"rule_id": 1, "rule_name": "sanctioned", "logic_expression": "is_sanctioned", "action": "REJECT",
     "narrative": "hit one", "priority": 20, "status": "ACTIVE"},
    {"rule_id": 2, "rule_name": "broken", "logic_expression": "no_such_column > 1", "action": "REJECT",
     "narrative": "x", "priority": 5, "status": "ACTIVE"},
    {"rule_id": 3, "rule_name": "not boolean", "logic_expression": "withdrawal_ratio + 1", "action": "HOLD",
     "narrative": "x", "priority": 6, "status": "ACTIVE"},
    {"rule_id": 4, "rule_name": "divides", "logic_expression": "withdrawal_amount / ip_density > 10",
     "action": "HOLD", "narrative": "big", "priority": 10, "status": "ACTIVE"},
    {"rule_id": 5, "rule_name": "zero pnl", "logic_expression": "abnormal_pnl = 0", "action": "REVIEW",
     "narrative": "always", "priority": None, "status": "ACTIVE"},
    {"rule_id": 6, "rule_name": "off", "logic_expression": "true", "action": "REJECT", "narrative": "x",
     "priority": 1, "status": "active"},
    {"rule_id": 7, "rule_name": "tie", "logic_expression": "false", "action": "PASS", "narrative": "x",
     "priority": 20, "status": "ACTIVE"},
    {"rule_id": 8, "rule_name": "bad syntax", "logic_expression": "is_sanctioned ==", "action": "PASS",
     "narrative": "x", "priority": 21, "status": "ACTIVE"},
]


def features(spark, rows):
    base = {c: None for c in FEATURE_COLUMNS}
    data = []
    for r in rows:
        rec = dict(base)
        rec.update(r)
        data.append(tuple(rec[c] for c in FEATURE_COLUMNS))
    return spark.createDataFrame(data, FEATURE_SCHEMA)


def test_active_order(spark):
    scan = RU.active_rules_scan(frame(spark, "risk_rules", RULES)).collect()
    assert [(r.eval_order, r.rule_id) for r in scan] == [(1, 2), (2, 3), (3, 4), (4, 1), (5, 7), (6, 8), (7, 5)]


def test_invalid_rules(spark):
    bad = RU.invalid_rules(spark, frame(spark, "risk_rules", RULES)).collect()
    assert sorted(r.rule_id for r in bad) == [2, 3, 8]


def test_probing_invalid_rules_logs_nothing_and_restores_loggers(spark):
    import logging

    import pytest
    from pyspark.errors import AnalysisException
    from pyspark.logger import PySparkLogger
    from pyspark.sql import functions as F

    seen = []

    class Catch(logging.Handler):
        def emit(self, record):
            seen.append(record)

    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    handler = Catch()
    logger.addHandler(handler)
    try:
        _, bad = RU.split_rules(spark, RU.load_active_rules(frame(spark, "risk_rules", RULES)))
        assert sorted(r.rule_id for r in bad) == [2, 3, 8]
        assert seen == [] and not logger.disabled
        with pytest.raises(AnalysisException):
            RU.zero_frame(spark).select(F.expr("no_such_column > 1")).schema
        assert seen
    finally:
        logger.removeHandler(handler)


def test_first_match_with_zero_fill_and_row_errors(spark):
    rules = frame(spark, "risk_rules", RULES)
    f = features(spark, [
        {"user_code": "1", "txn_id": "a", "is_sanctioned": True, "withdrawal_amount": 500.0, "ip_density": 1},
        {"user_code": "1", "txn_id": "b", "withdrawal_amount": 500.0, "ip_density": 0},
        {"user_code": "2", "txn_id": "c", "withdrawal_amount": 5.0, "ip_density": 1, "abnormal_pnl": 3.0},
    ])
    hits = {r.txn_id: r for r in RU.rule_first_match(spark, f, rules).collect()}
    assert (hits["a"].hit_rule_id, hits["a"].action, hits["a"].narrative) == (4, "HOLD", "[Rule #4] big")
    assert hits["b"].hit_rule_id == 5
    assert hits["c"].hit_rule_id is None and hits["c"].risk_score is None
    assert hits["a"].primary_threat == "RULE_HIT" and hits["a"].risk_score == 100


def test_rule_inputs_zero_fill(spark):
    f = features(spark, [{"user_code": "1", "txn_id": "a"}])
    r = RU.rule_inputs(f).first()
    assert (r.abnormal_pnl, r.ip_density, r.is_sanctioned, r.chain) == (0.0, 0, False, "")
    assert r.update_time.timestamp() == 0


def test_backtest_counts_sum_to_rows(spark):
    rules = frame(spark, "risk_rules", RULES)
    f = features(spark, [{"user_code": "1", "txn_id": str(i), "abnormal_pnl": float(i % 2)} for i in range(6)])
    back = {r.rule_name: r.first_hits for r in RU.rule_backtest(spark, f, rules).collect()}
    assert back["zero pnl"] == 3 and back["NO_HIT"] == 3 and back["sanctioned"] == 0
    assert sum(back.values()) == 6


def test_a_row_error_is_no_hit_on_that_row_only(spark):
    """An overflow, a division by zero and a bad cast, also where the failing part occurs twice."""
    predicates = ["ip_density * 100000 > 5 and ip_density * 100000 < 2000000000", "10 div device_density >= 1 or 10 div device_density < 0",
                  "cast(chain as int) > 2", "withdraw_currency + 1 > 3 -- text is read as a number"]
    rows = [{"ip_density": 100000, "device_density": 0, "chain": "x", "withdraw_currency": "y"},
            {"ip_density": 1}, {"device_density": 2}, {"chain": "3"}, {"withdraw_currency": "5"}]
    table = [{"rule_id": i, "rule_name": str(i), "logic_expression": p, "action": "HOLD", "priority": i, "status": "ACTIVE"}
             for i, p in enumerate(predicates)]
    rows = features(spark, [{"txn_id": str(i), "user_code": "1", **r} for i, r in enumerate(rows)])
    hits = RU.rule_first_match(spark, rows, frame(spark, "risk_rules", table)).collect()
    assert {r.txn_id: r.hit_rule_id for r in hits} == {"0": None, "1": 0, "2": 1, "3": 2, "4": 3}
