"""Jobs of the decision path: rules, reviews, decisions, logs and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import alerts as AL
from tollgate.operators import decisions as DC
from tollgate.operators import enrichment as EN
from tollgate.operators import requests as RQ
from tollgate.operators import review as RV
from tollgate.operators import rules as RU
from tollgate.operators import tables as TB
from tollgate.operators import triage as TR
from tollgate.operators import what_if as WI
from tollgate.operators import withdrawals as WD
from tollgate.session import run_all, run_dir, apply_session_rules, work_dir, written
from tollgate.sources.tables import FEATURE_COLUMNS, Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    apply_session_rules(spark)
    return Tables(spark, tables_dir)


def active_rules_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules in force, in evaluation order."""
    return RU.active_rules_scan(_tables(spark, tables_dir).risk_rules)


def invalid_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active rules whose predicate cannot run on the feature schema."""
    return RU.invalid_rules(spark, _tables(spark, tables_dir).risk_rules)


def rule_inputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored feature rows with nulls replaced by typed zeros, as rules see them."""
    return RU.rule_inputs(_tables(spark, tables_dir).feature_store)


def rule_first_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First matching active rule of every stored feature row."""
    t = _tables(spark, tables_dir)
    return RU.rule_first_match(spark, t.feature_store, t.risk_rules)


def rule_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored feature rows each active rule decides first."""
    t = _tables(spark, tables_dir)
    return RU.rule_backtest(spark, t.feature_store, t.risk_rules)


def latest_features_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most recent stored feature row."""
    return DC.latest_features_per_user(_tables(spark, tables_dir).feature_store)


def _requests(t: Tables, trig: RQ.TriggerInput | None = None) -> DataFrame:
    """Accepted decision requests, checkpointed: the decoding runs once and the
    decision steps that reuse the requests read the checkpoint."""
    work_dir(t.spark)
    return RQ.accepted_requests(t.handler_invocations, trig).checkpoint()


def request_feature_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact feature-row match of every accepted decision request."""
    t = _tables(spark, tables_dir)
    return DC.request_feature_join(_requests(t), t.feature_store)


def request_feature_fallback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature-row key of every request, falling back to the user's latest row."""
    t = _tables(spark, tables_dir)
    return DC.request_feature_fallback(_requests(t), t.feature_store)


def _held_rows(spark: SparkSession, t: Tables) -> DataFrame:
    """Stored feature rows whose first matching rule says HOLD, with the hit."""
    valid, _ = RU.split_rules(spark, RU.load_active_rules(t.risk_rules))
    features = t.feature_store
    zero = RU.rule_inputs(features.select(*FEATURE_COLUMNS, F.struct(*FEATURE_COLUMNS).alias("_orig")))
    hits = RU.with_first_hit(spark, zero, valid).where(F.col("hit.action") == "HOLD")
    return hits.select(*[F.col(f"_orig.{c}").alias(c) for c in FEATURE_COLUMNS], "hit")


def review_case_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer case and prompt of every stored feature row held by a rule."""
    return RV.review_case(_held_rows(spark, _tables(spark, tables_dir)))


def review_call_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded reviewer answer of every held case."""
    t = _tables(spark, tables_dir)
    cases = _held_rows(spark, t).select("user_code", "txn_id")
    return RV.review_call(cases, t.service_responses)


def review_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised verdicts of the answered held cases."""
    return RV.review_normalize(review_call_job(spark, tables_dir))


def review_fallback_job(spark: SparkSession, tables_dir: str, reviewer_configured: bool = True) -> DataFrame:
    """Fallback verdicts of the held cases without a usable answer."""
    return RV.review_fallback(review_call_job(spark, tables_dir), reviewer_configured)


def _triage(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scores of the open cases, and how well the same model ranks answered cases kept out of learning."""
    t = _tables(spark, tables_dir)
    held = written(_held_rows(spark, t).drop("hit").dropDuplicates(TR.CASE_KEY), "held_cases")
    calls = written(RV.review_call(held, t.service_responses), "reviewer_answers")
    answers = RV.review_normalize(calls).select(*TR.CASE_KEY, "final_decision")
    model, quality = TR.learn_rejections(written(held.join(answers, TR.CASE_KEY), "answered_cases"))
    unanswered = calls.where(F.col("outcome") == "NO_ANSWER").select(*TR.CASE_KEY)
    return TR.score_open_cases(held.join(unanswered, TR.CASE_KEY), model), quality


def review_triage_job(spark: SparkSession, tables_dir: str, quality_dir: str | None = None) -> DataFrame:
    """Held cases without a reviewer answer, scored by how likely the reviewer would have rejected them.

    The measured quality of the ranking is written to ``quality_dir``, by default a folder of this run.
    """
    scores, quality = _triage(spark, tables_dir)
    quality.write.mode("append").parquet(quality_dir or f"{run_dir(spark, 'review_triage')}/quality")
    return scores


def triage_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the triage ranks a rejected case above another one, on answered cases that it did not learn from."""
    return _triage(spark, tables_dir)[1]


def ai_review_live_job(spark: SparkSession, tables_dir: str, reviewer: RV.Reviewer | None = None,
                       concurrency: int = 8) -> DataFrame:
    """Ask the live reviewer about every held case and store each answer once.

    Without a configured reviewer every case records ``API_KEY_MISSING``
    and later reads as the not-configured fallback.
    """
    cases = RV.review_case(_held_rows(spark, _tables(spark, tables_dir))).repartition(concurrency)
    path = f"{run_dir(spark, 'ai_review_live')}/responses"
    RV.ai_review_live(cases, reviewer).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decided_requests(spark: SparkSession, t: Tables, reviewer_configured: bool = True,
                     trig: RQ.TriggerInput | None = None) -> DataFrame:
    """Every accepted decision request, decided (stages, hit, verdict, snapshot)."""
    valid, _ = RU.split_rules(spark, RU.load_active_rules(t.risk_rules))
    rows = DC.requests_with_features(_requests(t, trig), t.feature_store)
    return DC.decide_rows(spark, rows, valid, t.service_responses, reviewer_configured)


def _decided(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decided_requests(spark, _tables(spark, tables_dir))


def no_data_hold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests held because their user has no feature row."""
    return DC.no_data_hold(_decided(spark, tables_dir))


def default_pass_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests passed by default."""
    return DC.default_pass(_decided(spark, tables_dir))


def decision_log_job(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append the log rows of every decision stage to the decision log and return the whole log.

    Rows that the log in ``log_dir`` holds already are not added again, so a run may be repeated.
    """
    log = log_dir or f"{run_dir(spark, 'decision_log')}/log"
    return TB.append_missing(DC.decision_log(_decided(spark, tables_dir)), log, DC.LOG_KEY)


def decision_log_replay_job(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Deliver all invocations in two runs that share one log, and return the log after the second."""
    log = log_dir or f"{run_dir(spark, 'decision_log_replay')}/log"
    decision_log_job(spark, tables_dir, log)
    return decision_log_job(spark, tables_dir, log)


def decision_confidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged confidence of every decision stage."""
    return DC.decision_confidence(_decided(spark, tables_dir))


def decision_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result per decision request."""
    return DC.decision_output(_decided(spark, tables_dir))


def alertable_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final results that raise an alert."""
    return DC.alertable_filter(decision_output_job(spark, tables_dir))


def alert_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert cards of final HOLD and REJECT results."""
    return DC.alert_outbox(decision_output_job(spark, tables_dir))


def decide_job(spark: SparkSession, tables_dir: str, reviewer_configured: bool = True, log_dir: str | None = None) -> DataFrame:
    """Decide every accepted request and write the log, the outbox and the dead letters.

    Log rows go to the log in ``log_dir``, a new one by default; rows that it holds stay as they are.

    The decided requests are written once and every output is derived from
    that table, so the review and rule work runs once and each request's
    results are written once even when tasks are retried (every write
    replaces its own folder of this run).
    """
    t = _tables(spark, tables_dir)
    base = run_dir(spark, "decide")
    trig = RQ.TriggerInput(t.handler_invocations)
    decided = decided_requests(spark, t, reviewer_configured, trig)
    decided.write.mode("overwrite").parquet(f"{base}/decided")
    decided = spark.read.parquet(f"{base}/decided")
    results = DC.decision_output(decided)
    dead = RQ.reject_routing(t.handler_invocations, trig).where(F.col("reason").isNotNull())
    run_all([
        lambda: TB.append_missing(DC.decision_log(decided), log_dir or f"{base}/decision_log", DC.LOG_KEY),
        lambda: DC.alert_outbox(results).write.mode("overwrite").parquet(f"{base}/alert_outbox"),
        lambda: dead.write.mode("overwrite").parquet(f"{base}/dead_letter"),
    ])
    return results


def alert_delivery_job(spark: SparkSession, tables_dir: str, sender: AL.Sender | None = None) -> DataFrame:
    """Write the outbox, then deliver each card through the sender, at least once.

    Without a sender the cards are dropped as JSON files into a folder of
    this run under the shared work folder (Spark's writer, so the folder
    may be on any cluster file system).
    """
    base = run_dir(spark, "alert_delivery")
    DC.alert_outbox(decision_output_job(spark, tables_dir)).write.mode("overwrite").parquet(f"{base}/outbox")
    outbox = spark.read.parquet(f"{base}/outbox")
    if sender is None:
        return AL.drop_to_folder(outbox, f"{base}/delivered")
    return AL.alert_delivery(outbox, sender)


def rescore_features_job(spark: SparkSession, tables_dir: str, reviewer_configured: bool = True) -> DataFrame:
    """Re-decide every stored feature row under the current rules and recorded reviews."""
    t = _tables(spark, tables_dir)
    valid, _ = RU.split_rules(spark, RU.load_active_rules(t.risk_rules))
    decided = DC.decide_rows(spark, DC.rescore_rows(t.feature_store), valid, t.service_responses,
                             reviewer_configured)
    return DC.rescore_output(decided)


def sanctions_lookback_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Withdrawals scored before their destination was known to be sanctioned, decided with that knowledge.

    The chain is ignored, as the provider screens an address alone. A failed
    recheck keeps the stored flag and so hides nothing.
    """
    t = _tables(spark, tables_dir)
    screened = EN.sanctions_upsert(t.sanctions_cache, EN.sanctions_results(t.service_responses, as_of), as_of,
                                   keep_on_error=True)
    known = written(screened.where("is_sanctioned").select("destination_address").distinct(), "sanctioned")
    affected = t.feature_store.where(~F.col("is_sanctioned")).join(known, "destination_address", "left_semi")
    valid, _ = RU.split_rules(spark, RU.load_active_rules(t.risk_rules))
    old = DC.decide_rows(spark, DC.rescore_rows(affected), valid, t.service_responses)
    knowing = {"is_sanctioned": F.lit(True), "sanctions_status": F.lit("CHECKED")}
    again = old.select(*RQ.REQUEST_KEY, "requested_txn_id", "match_kind", F.col("sanctions_status").alias("scored_status"),
                       F.col("final.decision").alias("old_decision"),
                       *[knowing.get(c, F.col(c)).alias(c) for c in FEATURE_COLUMNS])
    new = DC.decide_rows(spark, again, valid, t.service_responses)
    return new.select("user_code", "txn_id", "destination_address", "withdrawal_amount", "withdraw_currency",
                      "scored_status", "old_decision", F.col("final.decision").alias("new_decision"))


def decision_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final decisions of all requests by source, decision and threat, with alert counts."""
    return DC.decision_summary(decision_output_job(spark, tables_dir))


def rule_whatif_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each rule, how many decisions on stored rows would change if it were switched on or off."""
    t = _tables(spark, tables_dir)
    return WI.rule_whatif(spark, t.feature_store, t.risk_rules, t.service_responses)


def screening_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each known withdrawal was screened on its own data, on other data or not at all."""
    t = _tables(spark, tables_dir)
    current = WD.withdrawal_changes(t.withdraw_messages).where(~F.col(TB.DELETED))
    return DC.screening_audit(current, t.feature_store, decision_output_job(spark, tables_dir))
