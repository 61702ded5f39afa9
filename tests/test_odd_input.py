"""Odd input that must not end a job. All rows here are made up for the test."""

from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.operators import features, rules
from tollgate.operators.requests import TriggerInput
from tollgate.sources.cdc import event_time_watermark


def test_text_after_a_json_value_is_an_error(spark):
    texts = ['{"a":1}', ' {"a":1}\n', "[1,2]", "7", '{"a":1} xyz', '{"a":1}]x', "1,2", "", None, '{"a":1}{"b":2}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = rows.where(J.parse("t").isNotNull()).select("i").collect()
    assert sorted(r.i for r in parsed) == [0, 1, 2, 3]


def test_extreme_times_give_nulls_and_leave_other_rows_alone(spark):
    day = 86_400_000
    times = [1_772_323_200_000, 1_772_323_200_000_000_000, 2**63 - 1, -2**63, None]
    rows = spark.createDataFrame([(t,) for t in times], "create_at long").selectExpr(
        "*", f"1772323200000 - {3 * day}L as profile_create_at", "-5L as last_deposit_ts", "7L as streaming_last_deposit_ts",
        "1772323140000L as last_login_ts")
    found = rows.select("create_at", *[c.alias(n) for n, c in features.time_features().items()]).collect()
    assert (found[0].account_maturity, found[0].time_since_user_login) == (3, 1)
    assert found[2].account_maturity is None
    events = event_time_watermark(rows).select("event_time").collect()
    assert [r.event_time is None for r in events] == [False, True, True, True, True]


def test_more_than_two_thousand_rules_load(spark):
    table = spark.range(2001).select(
        F.col("id").cast("int").alias("rule_id"), F.lit("r").alias("rule_name"), F.lit("true").alias("logic_expression"),
        F.lit("PASS").alias("action"), F.lit("n").alias("narrative"), F.lit(1).alias("priority"), F.lit("ACTIVE").alias("status"))
    assert len(rules.load_active_rules(table)) == 2001


def test_a_row_error_in_a_rule_is_no_hit_in_another_session(spark):
    other = spark.newSession()
    rows = other.createDataFrame([(0,), (2,)], "ip_density int")
    rule = rules.Rule(1, 1, "ratio", "1 / ip_density < 1", "HOLD", "n")
    hits = rules.with_first_hit(spark, rows, [rule]).select("ip_density", "hit.rule_id").collect()
    assert {r.ip_density: r.rule_id for r in hits} == {0: None, 2: 1}


def test_a_repeated_delivery_counts_once(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/handler_invocations.parquet")
    assert TriggerInput(calls.union(calls)).invocations.count() == calls.count()
