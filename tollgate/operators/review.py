"""Review of rule HOLDs: the case sent to the reviewer and its verdict.

The reviewer is an external language model. Its recorded answers are read
from the service response table (one row per attempt), so verdicts can be
replayed and audited; a live reviewer is called through ``ai_review_live``
with an injected client, and its answers are stored before anything
branches on them.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.sources.tables import FEATURE_COLUMNS

DECISIONS = ("PASS", "HOLD", "REJECT")
MAX_ATTEMPTS = 3
REVIEW_TIMEOUT_SECONDS = 30

NO_ANSWER_NARRATIVE = "AI unavailable or invalid response. Keeping HOLD for manual review."
NOT_CONFIGURED_NARRATIVE = "AI config missing. Keeping HOLD for manual review."
DEFAULT_REVIEW_NARRATIVE = "AI evaluation."
AGREES_WITH_RULE = "AGREES_WITH_RULE"

REVIEW_INSTRUCTIONS = (
    "You review cryptocurrency withdrawals that a rule engine put on HOLD. The case JSON below holds the "
    "withdrawal's risk features and the rule that fired. Decide whether to PASS, HOLD or REJECT it and answer "
    "with one JSON object only: {\"final_decision\": \"PASS\"|\"HOLD\"|\"REJECT\", \"primary_threat\": "
    "\"AML\"|\"SCAM\"|\"ATO\"|\"INTEGRITY\"|\"NONE\", \"risk_score\": integer 0-100, \"confidence\": number "
    "0-1, \"narrative\": short reason, \"rule_alignment\": \"AGREES_WITH_RULE\"|\"OVERRIDES_TO_PASS\"|"
    "\"OVERRIDES_TO_REJECT\"}."
)

VERDICT_COLUMNS = ["final_decision", "primary_threat", "risk_score", "confidence", "narrative", "rule_alignment"]


def features_json(cols: list[str] | None = None) -> Column:
    """The stored feature row as a JSON object, nulls kept."""
    cols = cols or FEATURE_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def review_case(holds: DataFrame) -> DataFrame:
    """Reviewer case of each rule HOLD: the feature row and the rule engine's context.

    ``holds`` carries the 43 feature columns and a ``hit`` struct.
    """
    case = F.to_json(F.struct(
        F.struct(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features"),
        F.struct(F.lit("HOLD").alias("initial_decision"), F.col("hit.rule_id").alias("rule_id"),
                 F.col("hit.rule_name").alias("rule_name"), F.col("hit.narrative").alias("rule_narrative"))
        .alias("rule_engine")), {"ignoreNullFields": "false"})
    return holds.select("user_code", "txn_id", case.alias("case_json"),
                        F.concat(F.lit(REVIEW_INSTRUCTIONS + "\n\nThe withdrawal and its rule:\n"), case).alias("prompt"))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# Text that counts as a number: whole for scores, any decimal number for confidences.
WHOLE_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
VERDICT_NUMBERS = {"risk_score": WHOLE_TEXT, "confidence": DECIMAL_TEXT}


def _numeric_or_absent(f: J.Fields, name: str) -> Column:
    """The member is absent, null, a JSON number or the text of one."""
    t = f.t(name)
    text_ok = J.as_string(f.v(name)).rlike(VERDICT_NUMBERS[name])
    return (f.v(name).isNull() | (t == "VOID") | J._numeric_type(t)
            | ((t == "STRING") & F.coalesce(text_ok, F.lit(False))))


def classify_attempts(responses: DataFrame) -> DataFrame:
    """Each recorded reviewer attempt as ANSWER, RETRY or STOP, with the cleaned text.

    RETRY: an error or non-200 status, a body that is not a JSON object, a
    missing answer text, text that is not a JSON object once code fences
    are removed, or a non-numeric score or confidence. STOP: an empty or
    missing ``candidates`` list, which ends the attempts without an answer.
    """
    failed = F.col("error").isNotNull() | ~F.coalesce(F.col("http_status") == 200, F.lit(False))
    base = responses.select("response_id", "txn_id", "attempt", "requested_at", failed.alias("_failed"),
                            J.parse("body").alias("_b"))
    base = base.select("*", J.vtype(F.col("_b")).alias("_bt"),
                       J.member(F.col("_b"), "candidates").alias("_c"),
                       F.try_variant_get(F.col("_b"), "$.candidates[0].content.parts[0].text", "variant").alias("_tv"))
    base = base.select("*", J.vtype(F.col("_c")).alias("_ct"), J.vtype(F.col("_tv")).alias("_tt"))
    text = F.when(F.col("_tt") == "STRING", J.as_string(F.col("_tv")))
    clean = _strip(F.replace(F.replace(_strip(text), F.lit("```json"), F.lit("")), F.lit("```"), F.lit("")))
    base = base.select("*", clean.alias("_clean"))
    base = base.select("*", J.parse("_clean").alias("_v"))
    base = base.select("*", J.vtype(F.col("_v")).alias("_vt"))
    staged, f = J.Fields.add(base, F.col("_v"), ["risk_score", "confidence"], "_n_")
    c_type = F.col("_ct")
    empty = (F.col("_c").isNull() | (c_type == "VOID")
             | (c_type.startswith("ARRAY") & (F.size(J.as_array(F.col("_c"))) == 0)))
    status = (F.when(F.col("_failed") | ~F.coalesce(F.col("_bt").startswith("OBJECT"), F.lit(False)), F.lit("RETRY"))
              .when(empty, F.lit("STOP"))
              .when(F.col("_clean").isNull() | ~F.coalesce(F.col("_vt").startswith("OBJECT"), F.lit(False)),
                    F.lit("RETRY"))
              .when(~_numeric_or_absent(f, "risk_score") | ~_numeric_or_absent(f, "confidence"),
                    F.lit("RETRY"))
              .otherwise(F.lit("ANSWER")))
    return staged.select("response_id", "txn_id", "attempt", "requested_at", status.alias("status"),
                         F.when(status == "ANSWER", F.col("_clean")).alias("verdict_text"))


def review_call(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """The reviewer answer of each case, from up to three recorded attempts in order.

    Only responses of the cases' transactions are read (a semi-join), one
    response per attempt (the latest), and the first attempt that is not a
    retry decides: ANSWER, or NO_ANSWER when it said nothing or all failed.
    """
    wanted = cases.select("txn_id").distinct()
    recorded = (responses.where((F.col("service") == "REVIEW") & F.col("attempt").between(1, MAX_ATTEMPTS))
                .join(wanted, "txn_id", "left_semi"))
    attempts = classify_attempts(recorded)
    latest = (attempts.groupBy("txn_id", "attempt")
              .agg(F.max_by(F.struct("status", "verdict_text"), F.struct("requested_at", "response_id")).alias("a")))
    decisive = (latest.where(F.col("a.status") != "RETRY")
                .groupBy("txn_id")
                .agg(F.min_by(F.struct(F.col("a.status").alias("status"), F.col("attempt"),
                                       F.col("a.verdict_text").alias("verdict_text")), F.col("attempt")).alias("d")))
    answered = F.col("d.status") == "ANSWER"
    return (cases.select("user_code", "txn_id").join(decisive, "txn_id", "left")
            .select("user_code", "txn_id",
                    F.when(F.coalesce(answered, F.lit(False)), F.lit("ANSWER")).otherwise(F.lit("NO_ANSWER"))
                    .alias("outcome"),
                    F.when(answered, F.col("d.attempt")).cast("int").alias("used_attempt"),
                    F.when(answered, F.col("d.verdict_text")).alias("verdict_text")))


def _number(f: J.Fields, name: str) -> Column:
    t, v = f.t(name), f.v(name)
    return (F.when(J._numeric_type(t), J.as_double(v))
            .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("double"))
            .when(t == "STRING", F.when(J.as_string(v) == "", F.lit(0.0)).otherwise(J.as_string(v).try_cast("double"))))


def _text_or_default(f: J.Fields, name: str, default: str) -> Column:
    return (F.when(f.v(name).isNull(), F.lit(default)).when(f.t(name) == "VOID", F.lit(None).cast("string"))
            .otherwise(f.text(name)))


VERDICT_FIELDS = ["final_decision", "primary_threat", "risk_score", "confidence", "narrative", "rule_alignment"]


def with_verdict(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the normalised verdict fields of the answer text in ``text_col``."""
    parsed = df.select(*keep, J.parse(text_col).alias("_verdict"))
    staged, f = J.Fields.add(parsed, F.col("_verdict"), VERDICT_FIELDS, "_r_")
    decision = f.v("final_decision")
    staged = staged.select(*keep, *f.columns(), _number(f, "risk_score").alias("_score"),
                           _number(f, "confidence").alias("_conf"))
    score, conf = F.col("_score"), F.col("_conf")
    return staged.select(
        *keep,
        F.when((f.t("final_decision") == "STRING") & J.as_string(decision).isin(*DECISIONS), J.as_string(decision))
        .otherwise(F.lit("HOLD")).alias("final_decision"),
        _text_or_default(f, "primary_threat", "NONE").alias("primary_threat"),
        F.when(score.isNull() | (score == 0), F.lit(0)).otherwise(score.try_cast("int")).cast("int").alias("risk_score"),
        F.when(conf.isNull() | (conf == 0), F.lit(0.7)).otherwise(conf).alias("confidence"),
        _text_or_default(f, "narrative", DEFAULT_REVIEW_NARRATIVE).alias("narrative"),
        _text_or_default(f, "rule_alignment", AGREES_WITH_RULE).alias("rule_alignment"),
    )


def review_normalize(calls: DataFrame) -> DataFrame:
    """Verdicts of answered cases; unknown or lower-case decisions become HOLD."""
    return with_verdict(calls.where(F.col("outcome") == "ANSWER"), "verdict_text", ["user_code", "txn_id"])


def fallback_columns(configured: bool = True) -> list[Column]:
    if configured:
        values = ("HOLD", "AI_NET_ERR", -1, 0.5, NO_ANSWER_NARRATIVE, AGREES_WITH_RULE)
    else:
        values = ("HOLD", "NONE", 0, 0.5, NOT_CONFIGURED_NARRATIVE, AGREES_WITH_RULE)
    types = ("string", "string", "int", "double", "string", "string")
    return [F.lit(v).cast(t).alias(n) for v, t, n in zip(values, types, VERDICT_COLUMNS)]


def review_fallback(calls: DataFrame, reviewer_configured: bool = True) -> DataFrame:
    """HOLD verdicts for cases without a usable answer (every case when not configured)."""
    rows = calls if not reviewer_configured else calls.where(F.col("outcome") == "NO_ANSWER")
    return rows.select("user_code", "txn_id", *fallback_columns(reviewer_configured))


def verdicts(calls: DataFrame, reviewer_configured: bool = True) -> DataFrame:
    """One verdict per case in one pass: the normalised answer, else the fallback."""
    if not reviewer_configured:
        return review_fallback(calls, False)
    answered = with_verdict(calls, "verdict_text", ["user_code", "txn_id", "outcome"])
    ok = F.col("outcome") == "ANSWER"
    return answered.select("user_code", "txn_id", *[F.when(ok, F.col(n)).otherwise(fb).alias(n)
                                                    for n, fb in zip(VERDICT_COLUMNS, fallback_columns(True))])


# A live reviewer: takes the prompt text and a timeout in seconds, returns the response body text.
Reviewer = Callable[[str, float], str]


def ai_review_live(cases: DataFrame, reviewer: Reviewer | None, max_attempts: int = MAX_ATTEMPTS,
                   pause_seconds: float = 1.0, timeout_seconds: float = REVIEW_TIMEOUT_SECONDS) -> DataFrame:
    """Ask a reviewer for each case with up to three attempts; one row per attempt.

    Runs in ``mapInPandas`` on the executors; bound the number of concurrent
    calls by repartitioning ``cases`` before calling. The rows have the
    columns of the recorded service responses (plus ``user_code``), so
    ``review_call`` reads them the same way once they are stored. A
    reviewer raises on failure or after its timeout. A body without a usable verdict is
    tried again, by the same conditions as in ``classify_attempts``.
    Without a reviewer nothing is called and each case gets one attempt
    with the error ``API_KEY_MISSING``.
    """
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for user_code, txn_id, prompt in zip(pdf["user_code"], pdf["txn_id"], pdf["prompt"]):
                for attempt in range(1, max_attempts + 1):
                    started = pd.Timestamp.now(tz="UTC")
                    status, body, error = None, None, None
                    if reviewer is None:
                        error = "API_KEY_MISSING"
                    else:
                        try:
                            body = reviewer(prompt, timeout_seconds)
                            status = 200
                        except Exception as exc:
                            error = f"EXC_{type(exc).__name__}"
                    out.append((user_code, txn_id, attempt, started, status, body, error))
                    if reviewer is None or _usable_body(body):
                        break
                    time.sleep(pause_seconds)
            yield pd.DataFrame(out, columns=["user_code", "txn_id", "attempt", "requested_at", "http_status",
                                             "body", "error"])
    schema = ("user_code string, txn_id string, attempt int, requested_at timestamp, http_status int, "
              "body string, error string")
    rows = cases.select("user_code", "txn_id", "prompt").mapInPandas(call, schema)
    return rows.select(F.xxhash64("txn_id", "attempt", "requested_at").alias("response_id"),
                       F.lit("REVIEW").alias("service"), F.lit(None).cast("string").alias("chain"),
                       F.lit(None).cast("string").alias("address"), "txn_id", "attempt", "requested_at",
                       "http_status", "body", "error", "user_code")


def _usable_body(body: str | None) -> bool:
    """Whether a live answer ends the attempts: a readable verdict, or no candidates at all."""
    try:
        answer = json.loads(body or "")
        if not isinstance(answer, dict):
            return False
        if not answer.get("candidates"):
            return True
        text = answer["candidates"][0]["content"]["parts"][0]["text"]
        verdict = json.loads(text.replace("```json", "").replace("```", ""))
        return all(_is_number(verdict.get(name), text) for name, text in VERDICT_NUMBERS.items())
    except (ValueError, TypeError, LookupError, AttributeError):
        return False


def _is_number(value: object, text: str) -> bool:
    """Whether a verdict's member is absent, null, a number or the text of one."""
    if isinstance(value, str):
        return re.search(text, value) is not None
    return value is None or (isinstance(value, (int, float)) and not isinstance(value, bool))
