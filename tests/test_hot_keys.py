"""Joins with the wide lookup tables let Spark split the partitions of hot keys."""

from tollgate.operators import decisions
from tollgate.plans import features
from tollgate.sources.tables import FEATURE_SCHEMA

TINY = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.01",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def executed_plan(spark, run):
    """The final plan of a job whose partitions all count as skewed."""
    before = {k: spark.conf.get(k, None) for k in TINY}
    for k, v in TINY.items():
        spark.conf.set(k, v)
    try:
        rows = run()
        rows.collect()
        return rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_lookup_joins_split_hot_keys(spark, sf01):
    plan = executed_plan(spark, lambda: features.risk_features_job(spark, sf01))
    assert plan.count("SortMergeJoin(skew=true)") >= 4, plan


def test_the_latest_row_of_a_hot_user_joins_in_parts(spark):
    """One user has most requests, and none of them names a stored transaction."""
    requests = spark.range(60000).selectExpr("id AS invocation_id", "0 AS rec_pos", "0 AS row_pos",
                                             "string(if(id % 10 < 8, 1, id % 500)) AS user_code", "concat('t', id) AS txn_id").repartition(8)
    stored = spark.createDataFrame([], FEATURE_SCHEMA).unionByName(spark.range(500).selectExpr(
        "string(id) AS user_code", "'x' AS txn_id", "timestamp_seconds(id) AS update_time"), allowMissingColumns=True)
    plan = executed_plan(spark, lambda: decisions.request_feature_fallback(requests, stored))
    assert "SortMergeJoin(skew=true)" in plan, plan
