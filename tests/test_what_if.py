"""Switched rules against deciding everything again, and the screening audit against plain sets."""

from pyspark.sql import functions as F

from tollgate.operators import decisions as DC
from tollgate.operators import rules as RU
from tollgate.operators import tables as TB
from tollgate.operators import what_if as WI
from tollgate.operators import withdrawals as WD
from tollgate.plans import decisions
from tollgate.sources.tables import Tables


def test_each_switch_equals_deciding_all_rows_again(spark, sf001):
    t = Tables(spark, sf001)
    found = {r.rule_id: r for r in decisions.rule_whatif_job(spark, sf001).collect()}

    def decide(rules):
        valid, _ = RU.split_rules(spark, RU.load_active_rules(rules))
        rows = DC.rescore_output(DC.decide_rows(spark, DC.rescore_rows(t.feature_store), valid, t.service_responses)).collect()
        return {(r.user_code, r.txn_id): r.decision for r in rows}

    now = decide(t.risk_rules)
    status = {r.rule_id: r.status for r in t.risk_rules.collect()}
    changed = 0
    for rule_id, row in list(found.items())[:8]:
        other = F.lit("INACTIVE" if status[rule_id] == "ACTIVE" else "ACTIVE")
        then = decide(t.risk_rules.withColumn("status", F.when(F.col("rule_id") == rule_id, other).otherwise(F.col("status"))))
        moved = [then[k] for k in now if then[k] != now[k]]
        changed += len(moved)
        assert [moved.count(d) for d in WI.CHANGES.values()] == [row.to_pass, row.to_hold, row.to_reject], rule_id
        assert row.in_force == (status[rule_id] == "ACTIVE")
    assert changed > 0


def test_audit_names_every_withdrawal_once(spark, sf001):
    t = Tables(spark, sf001)
    rows = {(r.user_code, r.txn_id): r for r in decisions.screening_audit_job(spark, sf001).collect()}
    current = WD.withdrawal_changes(t.withdraw_messages).where(~F.col(TB.DELETED)).collect()
    feed = {(None if r.user_code is None else str(r.user_code), str(r.code if r.code is not None else r.id)) for r in current}
    stored = {(r.user_code, r.txn_id) for r in t.feature_store.select("user_code", "txn_id").collect()}
    asked = [r for r in decisions.decision_output_job(spark, sf001).collect() if r.requested_txn_id is not None]
    assert set(rows) == feed | stored | {(r.user_code, r.requested_txn_id) for r in asked}
    assert {k for k, r in rows.items() if r.in_feed} == feed and {k for k, r in rows.items() if r.has_features} == stored
    assert sum(r.requests for r in rows.values()) == len(asked)
    for r in asked:
        row = rows[(r.user_code, r.requested_txn_id)]
        assert (row.decision, row.outcome) == (r.decision, "DECIDED" if r.match_kind == "EXACT" else "OTHER_DATA")
    assert all(r.outcome == "NOT_REQUESTED" and r.decision is None for r in rows.values() if not r.requests)
