"""What would change if single rules were switched on or off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import review as RV
from tollgate.operators import rules as RU
from tollgate.session import written
from tollgate.sources.tables import FEATURE_COLUMNS

CHANGES = {"to_pass": "PASS", "to_hold": "HOLD", "to_reject": "REJECT"}


def _decision(place: Column, actions: list[str | None], reviewed: Column) -> Column:
    """The decision that the rule at ``place`` leads to; no rule, or an unknown action, passes."""
    action = F.get(F.array(*[F.lit(a).cast("string") for a in actions]), place)
    return F.when(action == "HOLD", reviewed).when(action == "REJECT", action).otherwise(F.lit("PASS"))


def rule_whatif(spark: SparkSession, features: DataFrame, rules: DataFrame, responses: DataFrame) -> DataFrame:
    """For each valid rule, how many stored rows would be decided otherwise if it alone were switched.

    All rules are evaluated once on each row. Taking out a rule matters where it is the first hit, and
    putting one in where it would be; only these cases are decided again. ``to_pass``, ``to_hold`` and ``to_reject`` count
    the rows by the decision they would get. A held row takes its recorded review, or stays held without one.
    """
    ordered = RU.load_active_rules(rules.withColumn("status", F.lit("ACTIVE")))
    valid, _ = RU.split_rules(spark, ordered)
    in_force = {r.rule_id for r in rules.where("status = 'ACTIVE'").select("rule_id").collect()}
    listed = [(r.rule_id, r.rule_name, r.rule_id in in_force) for r in valid]
    table = spark.createDataFrame(listed, "rule_id int, rule_name string, in_force boolean")
    if not valid:
        return table.select("*", *[F.lit(0).cast("long").alias(c) for c in CHANGES])

    hits = RU.with_hits(RU.rule_inputs(features.select(*FEATURE_COLUMNS)), valid, "hits", RU.all_hits)
    active = F.array(*[F.lit(i) for i, r in enumerate(valid) if r.rule_id in in_force]).cast("array<int>")
    hits = written(hits.select("user_code", "txn_id", "hits", F.array_intersect("hits", active).alias("live")).where(F.size("hits") > 0), "hits")
    first, second = F.get("live", F.lit(0)), F.get("live", F.lit(1))
    switched = F.filter(F.transform("hits", lambda p: F.when(p == first, F.struct(p.alias("rule"), second.alias("then"))).when(
        ~F.array_contains("live", p) & (first.isNull() | (p < first)), F.struct(p.alias("rule"), p.alias("then")))), lambda s: s.isNotNull())
    cases = hits.select("user_code", "txn_id", first.alias("now"), F.inline(switched))
    held = F.array(*[F.lit(i) for i, r in enumerate(valid) if r.action == "HOLD"]).cast("array<int>")
    asked = cases.where(F.array_contains(held, F.col("now")) | F.array_contains(held, F.col("then"))).select("user_code", "txn_id").distinct()
    reviews = written(RV.verdicts(RV.review_call(asked, responses)).select("user_code", "txn_id", "final_decision"), "reviews")
    reviewed, actions = F.coalesce("final_decision", F.lit("HOLD")), [r.action for r in valid]
    decided = cases.join(reviews, ["user_code", "txn_id"], "left").select(
        "rule", _decision(F.col("now"), actions, reviewed).alias("old"), _decision(F.col("then"), actions, reviewed).alias("new"))
    counts = decided.where("old != new").groupBy(F.get(F.array(*[F.lit(r.rule_id) for r in valid]), F.col("rule")).alias("rule_id")).agg(
        *[F.count_if(F.col("new") == d).alias(c) for c, d in CHANGES.items()])
    return table.join(counts, "rule_id", "left").select(
        "rule_id", "rule_name", "in_force", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in CHANGES])
