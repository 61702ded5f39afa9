"""Decisions: match requests to stored features, apply the rules, review HOLDs.

The flow per request:

1. Match the feature row by (user_code, txn_id) as text; without an exact
   match take the user's latest row and its txn id; without any row the
   request is held as NO_DATA.
2. Apply the first-matching rule to the zero-filled row. PASS and REJECT
   are final; HOLD goes to the reviewer; any other action, or no hit, is a
   default PASS.
3. Emit one result per request, one or two log stages, and an alert for a
   final HOLD or REJECT.

Only the feature rows of the requesting users are read (a semi-join on
``user_code``), so a batch of requests never shuffles the whole feature
store; the per-user latest row is an algebraic ``max_by`` that a hot user
cannot skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import review as RV
from tollgate.operators import rules as RU
from tollgate.operators.requests import REQUEST_KEY
from tollgate.session import work_dir, written
from tollgate.sources.tables import FEATURE_COLUMNS, FEATURE_SCHEMA

NO_DATA_REASON = "Risk Data Not Found"
NO_DATA_NARRATIVE = "Risk data not found in rt.risk_features."
DEFAULT_PASS_NARRATIVE = "No whitelist/blacklist/greylist or dynamic rule triggered. Default PASS."
ALERT_TITLE = "🚨 Risk Decision: "

NO_DATA = "NO_DATA"
RULE_ENGINE_RULES = "RULE_ENGINE_RULES"
AI_AGENT_REVIEW = "AI_AGENT_REVIEW"
RULE_ENGINE_DEFAULT_PASS = "RULE_ENGINE_DEFAULT_PASS"

STAGE_TYPE = ("struct<decision:string,primary_threat:string,risk_score:int,decision_source:string,"
              "narrative:string,confidence:double,rule_alignment:string>")

LOG_KEY = REQUEST_KEY + ["stage"]

OUTPUT_COLUMNS = REQUEST_KEY + ["user_code", "txn_id", "requested_txn_id", "match_kind", "decision", "reasons",
                                "risk_score", "primary_threat", "decision_source", "withdrawal_amount",
                                "withdraw_currency"]


def latest_features_per_user(features: DataFrame) -> DataFrame:
    """Each user's latest row: greatest update_time, a null time first, ties by txn_id."""
    order = F.struct(F.col("update_time").isNull(), F.col("update_time"), F.col("txn_id"))
    return (features.groupBy("user_code")
            .agg(F.max_by(F.struct("txn_id", "update_time"), order).alias("l"))
            .select("user_code", F.col("l.txn_id").alias("txn_id"), F.col("l.update_time").alias("update_time")))


def candidate_features(requests: DataFrame, features: DataFrame, folder: str | None = None) -> DataFrame:
    """Feature rows of the users that have requests, written once for all joins with them.

    The users are written too: only a join of two tables lets Spark split the rows of a hot user.
    """
    users = written(requests.select("user_code").distinct(), "requesting_users", folder)
    return written(features.join(users, "user_code", "left_semi"), "candidate_features", folder)


def request_feature_join(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Exact (user_code, txn_id) match of each request, with a few matched columns."""
    f = candidate_features(requests, features).select(
        "user_code", F.col("txn_id").alias("_ftxn"), "update_time", "withdrawal_amount", "withdraw_currency",
        F.lit(True).alias("_m"))
    r = requests.select(*REQUEST_KEY, "user_code", "txn_id")
    j = r.join(f, (r["user_code"] == f["user_code"]) & (r["txn_id"] == f["_ftxn"]), "left")
    return j.select(*REQUEST_KEY, r["user_code"], "txn_id", F.coalesce(F.col("_m"), F.lit(False)).alias("matched"),
                    "update_time", "withdrawal_amount", "withdraw_currency")


def match_requests(requests: DataFrame, cand: DataFrame, folder: str | None = None) -> DataFrame:
    """Resolve each request to the key of one of its candidate feature rows: EXACT, LATEST or NONE."""
    exact = cand.select(F.col("user_code").alias("_eu"), F.col("txn_id").alias("_et"))
    latest = latest_features_per_user(cand).select("user_code", F.col("txn_id").alias("_lt"))
    latest = written(latest, "latest_per_user", folder)
    r = requests.select(*REQUEST_KEY, "user_code", F.col("txn_id").alias("requested_txn_id"))
    r = r.join(exact, (r["user_code"] == exact["_eu"]) & (r["requested_txn_id"] == exact["_et"]), "left")
    r = r.join(latest, "user_code", "left")
    kind = (F.when(F.col("_et").isNotNull(), F.lit("EXACT"))
            .when(F.col("_lt").isNotNull(), F.lit("LATEST")).otherwise(F.lit("NONE")))
    return r.select(*REQUEST_KEY, "user_code", "requested_txn_id",
                    F.when(kind == "LATEST", F.col("_lt")).otherwise(F.col("requested_txn_id")).alias("txn_id"),
                    kind.alias("match_kind"))


def request_feature_fallback(requests: DataFrame, features: DataFrame) -> DataFrame:
    return match_requests(requests, candidate_features(requests, features)).select(*REQUEST_KEY, "user_code", "requested_txn_id", "txn_id",
                                                     "match_kind")


def requests_with_features(requests: DataFrame, features: DataFrame, folder: str | None = None) -> DataFrame:
    """Resolved requests with the 43 stored feature columns (null for NONE).

    Tables for the joins are written under ``folder``, by default a new one.
    """
    cand = candidate_features(requests, features, folder)
    resolved = match_requests(requests, cand, folder)
    cand = cand.select(*[F.col(c).alias(f"_f_{c}") for c in FEATURE_COLUMNS])
    j = resolved.join(cand, (resolved["user_code"] == cand["_f_user_code"]) & (resolved["txn_id"] == cand["_f_txn_id"]),
                      "left")
    feature_cols = [F.col(f"_f_{c}").alias(c) for c in FEATURE_COLUMNS if c not in ("user_code", "txn_id")]
    return j.select(*REQUEST_KEY, "user_code", "txn_id", "requested_txn_id", "match_kind", *feature_cols)


def _stage(decision, threat, score, source, narrative, confidence, alignment=None) -> Column:
    def lit(v, t):
        return v if isinstance(v, Column) else F.lit(v).cast(t)
    return F.struct(lit(decision, "string").alias("decision"), lit(threat, "string").alias("primary_threat"),
                    lit(score, "int").alias("risk_score"), lit(source, "string").alias("decision_source"),
                    lit(narrative, "string").alias("narrative"), lit(confidence, "double").alias("confidence"),
                    lit(alignment, "string").alias("rule_alignment"))


def no_data_stage() -> Column:
    return _stage("HOLD", "UNKNOWN", 0, NO_DATA, NO_DATA_NARRATIVE, 0.0)


def default_pass_stage() -> Column:
    return _stage("PASS", "NONE", 0, RULE_ENGINE_DEFAULT_PASS, DEFAULT_PASS_NARRATIVE, 0.0)


def rule_stage() -> Column:
    h = F.col("hit")
    return _stage(h["action"], RU.RULE_HIT, RU.RULE_SCORE, RULE_ENGINE_RULES, h["narrative"], 1.0)


def review_stage() -> Column:
    v = F.col("verdict")
    return _stage(v["final_decision"], v["primary_threat"], v["risk_score"], AI_AGENT_REVIEW, v["narrative"],
                  v["confidence"], v["rule_alignment"])


def decide_rows(spark: SparkSession, rows: DataFrame, rules: list[RU.Rule], responses: DataFrame,
                reviewer_configured: bool = True) -> DataFrame:
    """Decide requests that carry their resolved feature row.

    ``rows`` has the request key, ``user_code``, ``txn_id``,
    ``requested_txn_id``, ``match_kind`` and the feature columns. Adds the
    ``hit``, ``verdict``, ``stage1``, ``stage2`` and ``final`` structs and a
    ``features_snapshot`` text.
    """
    others = [c for c in rows.columns if c not in FEATURE_COLUMNS]
    originals = "struct(" + ", ".join(f"`{c}`" for c in FEATURE_COLUMNS) + ") AS _orig"
    staged = rows.selectExpr(*[f"`{c}`" for c in others], originals, *RU.zero_filled_sql(FEATURE_SCHEMA.fields))
    staged = RU.with_first_hit(spark, staged, rules)
    matched = F.col("match_kind") != "NONE"
    staged = staged.select(*others, "_orig", F.when(matched, F.col("hit")).alias("hit"))
    staged = staged.selectExpr(*[f"`{c}`" for c in others], "hit", *[f"_orig.`{c}` AS `{c}`" for c in FEATURE_COLUMNS])
    # Materialised once: the review lookup and the final assembly both read it.
    work_dir(spark)
    staged = staged.checkpoint()

    holds = staged.where(F.col("hit.action") == "HOLD").select("user_code", "txn_id").distinct()
    calls = RV.review_call(holds, responses)
    verdicts = RV.verdicts(calls, reviewer_configured).select(
        F.col("user_code").alias("_vu"), F.col("txn_id").alias("_vt"),
        F.struct(*RV.VERDICT_COLUMNS).alias("verdict"))
    j = staged.join(verdicts, (staged["user_code"] == verdicts["_vu"]) & (staged["txn_id"] == verdicts["_vt"])
                    & (F.col("hit.action") == "HOLD"), "left").drop("_vu", "_vt")

    action = F.col("hit.action")
    stage1 = (F.when(~matched, no_data_stage())
              .when(F.col("hit").isNotNull(), rule_stage())
              .otherwise(default_pass_stage()))
    stage2 = (F.when(matched & (action == "HOLD"), review_stage())
              .when(matched & F.col("hit").isNotNull() & ~F.coalesce(action.isin("PASS", "REJECT", "HOLD"), F.lit(False)),
                    default_pass_stage()))
    snapshot = F.when(matched, RV.features_json()).otherwise(F.lit("{}"))
    return j.select("*", stage1.cast(STAGE_TYPE).alias("stage1"), stage2.cast(STAGE_TYPE).alias("stage2"),
                    snapshot.alias("features_snapshot")).withColumn(
        "final", F.coalesce(F.col("stage2"), F.col("stage1")))


def decision_output(decided: DataFrame) -> DataFrame:
    """One result per request from its final stage."""
    f = F.col("final")
    reason = F.when(f["decision_source"] == NO_DATA, F.lit(NO_DATA_REASON)).otherwise(f["narrative"])
    return decided.select(*REQUEST_KEY, "user_code", "txn_id", "requested_txn_id", "match_kind",
                          f["decision"].alias("decision"), F.array(reason).alias("reasons"),
                          f["risk_score"].alias("risk_score"), f["primary_threat"].alias("primary_threat"),
                          f["decision_source"].alias("decision_source"), "withdrawal_amount", "withdraw_currency")


def decision_log(decided: DataFrame) -> DataFrame:
    """One log row per decision stage, keyed by request and stage number."""
    stages = F.filter(F.array(F.struct(F.lit(1).alias("stage"), F.col("stage1").alias("s")),
                              F.struct(F.lit(2).alias("stage"), F.col("stage2").alias("s"))),
                      lambda x: x["s"].isNotNull())
    e = decided.select(*REQUEST_KEY, "user_code", "txn_id", "features_snapshot", F.explode(stages).alias("e"))
    s = F.col("e.s")
    return e.select(*REQUEST_KEY, F.col("e.stage").alias("stage"), "user_code", "txn_id",
                    s["decision"].alias("decision"), s["primary_threat"].alias("primary_threat"),
                    s["confidence"].alias("confidence"), s["narrative"].alias("narrative"), "features_snapshot",
                    s["decision_source"].alias("decision_source"), s["narrative"].alias("llm_reasoning"))


def decision_confidence(decided: DataFrame) -> DataFrame:
    """Logged confidence of every stage."""
    return decision_log(decided).select(*REQUEST_KEY, "stage", "decision_source", "confidence")


def alertable_filter(results: DataFrame) -> DataFrame:
    """Final results that alert: decision exactly HOLD or REJECT."""
    return results.where(F.col("decision").isin("HOLD", "REJECT"))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def alert_outbox(results: DataFrame) -> DataFrame:
    """An alert card for each final HOLD or REJECT result."""
    rows = alertable_filter(results).select(
        *REQUEST_KEY, F.concat(F.lit(ALERT_TITLE), F.col("decision")).alias("title"), "user_code", "txn_id",
        F.col("withdraw_currency").alias("token"), F.col("withdrawal_amount").alias("amount"), "primary_threat",
        "risk_score", F.element_at("reasons", 1).alias("reason"), "decision_source")
    fields = [("User", "user_code"), ("Transaction", "txn_id"), ("Token", "token"), ("Amount", "amount"),
              ("Threat", "primary_threat"), ("Risk score", "risk_score"), ("Reason", "reason"),
              ("Source", "decision_source")]
    card = F.to_json(F.struct(
        F.col("title").alias("title"),
        F.array(*[F.struct(F.lit(label).alias("label"), _text(F.col(col)).alias("value"))
                  for label, col in fields]).alias("fields")))
    return rows.withColumn("card_json", card)


def no_data_hold(decided: DataFrame) -> DataFrame:
    """Requests held because their user has no feature row."""
    s = F.col("stage1")
    return decided.where(F.col("match_kind") == "NONE").select(
        *REQUEST_KEY, s["decision"].alias("decision"), s["primary_threat"].alias("primary_threat"),
        s["risk_score"].alias("risk_score"), s["decision_source"].alias("decision_source"),
        F.lit(NO_DATA_REASON).alias("reason"), s["narrative"].alias("narrative"),
        s["confidence"].alias("confidence"), "features_snapshot")


def default_pass(decided: DataFrame) -> DataFrame:
    """Requests passed by default: no hit, or a hit with an action other than PASS, HOLD or REJECT."""
    f = F.col("final")
    return decided.where(f["decision_source"] == RULE_ENGINE_DEFAULT_PASS).select(
        *REQUEST_KEY, f["decision"].alias("decision"), f["primary_threat"].alias("primary_threat"),
        f["risk_score"].alias("risk_score"), f["decision_source"].alias("decision_source"),
        f["narrative"].alias("narrative"), f["confidence"].alias("confidence"),
        F.col("hit").isNotNull().alias("after_hit"))


def rescore_rows(features: DataFrame) -> DataFrame:
    """Every stored feature row as an exact request for its own key."""
    return features.select(F.lit(None).cast("bigint").alias("invocation_id"),
                           F.lit(None).cast("int").alias("rec_pos"), F.lit(None).cast("int").alias("row_pos"),
                           F.col("txn_id").alias("requested_txn_id"), F.lit("EXACT").alias("match_kind"),
                           *FEATURE_COLUMNS)


def rescore_output(decided: DataFrame) -> DataFrame:
    f = F.col("final")
    return decided.select("user_code", "txn_id", F.col("hit.rule_id").alias("hit_rule_id"),
                          f["decision"].alias("decision"), f["risk_score"].alias("risk_score"),
                          f["primary_threat"].alias("primary_threat"), f["decision_source"].alias("decision_source"),
                          f["narrative"].alias("reason"))


def decision_summary(results: DataFrame) -> DataFrame:
    """Final decisions counted by source, decision and threat, with alerts and distinct users.

    An algebraic aggregation over few groups: partial counts per task, one
    small shuffle, whatever the number of requests.
    """
    alerting = F.col("decision").isin("HOLD", "REJECT")
    return (results.groupBy("decision_source", "decision", "primary_threat")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(alerting).alias("alerts"),
                 F.count_distinct("user_code").alias("users")))


def screening_audit(withdrawals: DataFrame, features: DataFrame, results: DataFrame) -> DataFrame:
    """Every withdrawal in the current table, the feature table or a request, with how it was screened.

    Withdrawals are pairs of ``user_code`` and ``txn_id`` as text, and nulls are equal. ``outcome`` is NOT_REQUESTED,
    DECIDED on the withdrawal's own features, or OTHER_DATA. One grouping of all three inputs, so no
    side is lost and no join is needed.
    """
    feed = withdrawals.select(F.col("user_code").cast("string").alias("user_code"),
                              F.coalesce("code", "id").cast("string").alias("txn_id"), F.struct("id", "status").alias("feed"))
    stored = features.select("user_code", "txn_id", F.lit(True).alias("stored"))
    asked = results.where(F.col("requested_txn_id").isNotNull()).select(
        "user_code", F.col("requested_txn_id").alias("txn_id"), F.struct("match_kind", "decision").alias("request"))
    rows = feed.unionByName(stored, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    known = rows.groupBy("user_code", "txn_id").agg(
        F.max("feed.id").isNotNull().alias("in_feed"), F.max_by("feed.status", "feed.id").alias("feed_status"),
        F.coalesce(F.max("stored"), F.lit(False)).alias("has_features"), F.count("request").alias("requests"),
        F.max("request").alias("request"))
    outcome = (F.when(F.col("requests") == 0, "NOT_REQUESTED").when(F.col("request.match_kind") == "EXACT", "DECIDED").otherwise("OTHER_DATA"))
    return known.select("user_code", "txn_id", "in_feed", "feed_status", "has_features", "requests", outcome.alias("outcome"),
                        F.col("request.decision").alias("decision"))
