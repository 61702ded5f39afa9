"""The ranking of open cases: thresholds are learned, and few or one-sided answers have defined scores."""

import random

from tests.test_rules import features
from tollgate.plans import decisions


def cases(spark, n, first=0, decide=lambda amount: "REJECT" if amount is not None and amount > 700 else "PASS"):
    """Cases made up for the test: the reviewer rejects amounts above a threshold."""
    draw = random.Random(first)
    rows = [{"user_code": f"u{i % 50}", "txn_id": f"t{i}", "withdrawal_amount": None if i % 40 == 0 else draw.uniform(0, 1000),
             "ip_density": draw.randrange(9) if i % 3 else None, "is_new_ip": draw.random() < 0.5} for i in range(first, first + n)]
    answers = spark.createDataFrame([(r["txn_id"], decide(r["withdrawal_amount"])) for r in rows], "txn_id string, final_decision string")
    return features(spark, rows).join(answers, "txn_id")


def test_every_open_case_has_one_score(spark, sf001):
    calls = decisions.review_call_job(spark, sf001).where("outcome = 'NO_ANSWER'").select("user_code", "txn_id").collect()
    scores = decisions.review_triage_job(spark, sf001).collect()
    assert {(r.user_code, r.txn_id) for r in scores} == set(map(tuple, calls)) and len(scores) == len(set(map(tuple, calls))) > 0
