"""Prioritised decision rules.

A rule is a row of the rule table whose ``logic_expression`` is a Spark SQL
boolean over the feature columns. Rules are compiled once per batch into a
single ``coalesce(when(p1, 1), when(p2, 2), ...)`` column: the first true
predicate wins, evaluation stops there, and the whole classifier runs as one
projection inside whole-stage codegen.

Error isolation: each predicate is analysed against the feature schema
first, and one that does not parse, names a missing column or function, or
is not boolean is reported and skipped. A predicate that calculates or calls a
function can fail on single rows (an overflow, a division by zero, a bad cast). It is
analysed in ANSI mode, in which such a row is an error, and evaluated inside
``try_to_binary``, which turns the error into null: no hit on that row.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tollgate.sources.tables import FEATURE_SCHEMA

RULE_HIT = "RULE_HIT"
RULE_SCORE = 100


@dataclass(frozen=True)
class Rule:
    eval_order: int
    rule_id: int
    rule_name: str | None
    logic_expression: str | None
    action: str | None
    narrative: str | None


@contextmanager
def arithmetic(spark: SparkSession, strict: bool):
    """Analyse expressions with ANSI mode on (``strict``) or off, restoring the setting after."""
    key = "spark.sql.ansi.enabled"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(strict).lower())
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


@contextmanager
def quiet_analysis_errors():
    """Silence PySpark's query-context loggers while a predicate is probed.

    A rule that fails analysis is an expected, reported outcome; without
    this every such rule would print a full JVM stack trace at ERROR level.
    """
    loggers = [PySparkLogger.getLogger(n) for n in ("SQLQueryContextLogger", "DataFrameQueryContextLogger")]
    before = [lg.disabled for lg in loggers]
    for lg in loggers:
        lg.disabled = True
    try:
        yield
    finally:
        for lg, was in zip(loggers, before):
            lg.disabled = was


def active_rules_scan(rules: DataFrame) -> DataFrame:
    """Rules in force (status exactly ACTIVE) with their 1-based evaluation order.

    Order: priority ascending with nulls last, then rule_id. The rule table
    is a small configuration table, so a global ordering is cheap.
    """
    order = Window.orderBy(F.asc_nulls_last("priority"), F.asc("rule_id"))
    return (rules.where(F.col("status") == "ACTIVE")
            .select(F.row_number().over(order).cast("int").alias("eval_order"), "rule_id", "rule_name",
                    "logic_expression", "action", "narrative", "priority", "status"))


def load_active_rules(rules: DataFrame) -> list[Rule]:
    """Collect the active rules in evaluation order; the table must stay small."""
    rows = active_rules_scan(rules).collect()
    return [Rule(r.eval_order, r.rule_id, r.rule_name, r.logic_expression, r.action, r.narrative)
            for r in sorted(rows, key=lambda r: r.eval_order)]


def zero_frame(spark: SparkSession) -> DataFrame:
    """An empty frame with the feature schema, to analyse predicates against."""
    return spark.createDataFrame([], FEATURE_SCHEMA)


def is_valid(spark: SparkSession, rule: Rule, probe: DataFrame) -> bool:
    """True when the predicate parses, resolves and is boolean on the feature schema."""
    if not rule.logic_expression or not rule.logic_expression.strip():
        return False
    try:
        with arithmetic(spark, strict=False), quiet_analysis_errors():
            field = probe.select(F.expr(rule.logic_expression).alias("p")).schema["p"]
    except Exception:
        return False
    return isinstance(field.dataType, BooleanType)


def split_rules(spark: SparkSession, rules: list[Rule]) -> tuple[list[Rule], list[Rule]]:
    """(valid, invalid) active rules, each list in evaluation order."""
    probe = zero_frame(spark)
    valid, invalid = [], []
    for r in rules:
        (valid if is_valid(spark, r, probe) else invalid).append(r)
    return valid, invalid


def invalid_rules(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """Active rules whose predicate cannot be evaluated on the feature schema."""
    _, bad = split_rules(spark, load_active_rules(rules))
    ids = [r.rule_id for r in bad]
    return active_rules_scan(rules).where(F.col("rule_id").isin(ids)).select("rule_id", "rule_name")


def zero_sql(data_type) -> str:
    """SQL text of the typed zero a rule sees instead of null."""
    name = data_type.simpleString()
    if name in ("int", "bigint", "smallint", "tinyint"):
        return f"CAST(0 AS {name})"
    if name in ("double", "float"):
        return f"CAST(0.0 AS {name})"
    if name == "boolean":
        return "false"
    if name == "timestamp":
        return "timestamp_seconds(0)"
    return "''"


def zero_filled_sql(fields) -> list[str]:
    """``coalesce(col, zero) AS col`` for each field, as SQL text (one expression each)."""
    return [f"coalesce(`{f.name}`, {zero_sql(f.dataType)}) AS `{f.name}`" for f in fields]



def rule_inputs(features: DataFrame) -> DataFrame:
    """Feature rows with every null replaced by its type's zero, for rule evaluation."""
    names = set(FEATURE_SCHEMA.fieldNames())
    return features.selectExpr(*[zero_filled_sql([f])[0] if f.name in names else f"`{f.name}`"
                                 for f in features.schema.fields])


def can_fail(rule: Rule) -> bool:
    """Whether a predicate may raise an error on a row: it calculates or calls something."""
    return re.search(r"[-+*/%(]", rule.logic_expression) is not None


def guarded(rule: Rule, columns: list[str]) -> Column:
    """Whether a predicate holds, null on rows where it raises an error.

    Spark may calculate an expression that occurs twice ahead of, and so outside, the guard. It
    leaves the bodies of lambda functions alone, so the columns are handed to the
    predicate as lambda variables of the same names.
    """
    body = f"{rule.logic_expression}\n"
    for name in columns:
        if re.search(rf"\b{re.escape(name)}\b", body, re.IGNORECASE):
            body = f"exists(array(`{name}`), `{name}` -> {body})"
    return F.try_to_binary(F.expr(body).cast("string"), F.lit("utf-8")).cast("string") == "true"


def hit_struct(rules: list[Rule], holds: list[Column]) -> Column:
    """The first rule that holds as a struct, null when none does."""
    if not rules:
        return F.lit(None).cast("struct<rule_id:int,rule_name:string,action:string,narrative:string>")
    table = F.array(*[F.struct(F.lit(r.rule_id).cast("int").alias("rule_id"),
                               F.lit(r.rule_name).cast("string").alias("rule_name"),
                               F.lit(r.action).cast("string").alias("action"),
                               F.lit(f"[Rule #{r.rule_id}] {r.narrative}").alias("narrative"))
                      for r in rules])
    first = F.coalesce(*[F.when(held, F.lit(i + 1)) for i, held in enumerate(holds)])
    return F.when(first.isNotNull(), F.element_at(table, first))


def all_hits(rules: list[Rule], holds: list[Column]) -> Column:
    """The places of all rules that hold, in evaluation order."""
    places = [F.when(held, F.lit(i)) for i, held in enumerate(holds)]
    return F.array_compact(F.array(*places)) if rules else F.array().cast("array<int>")


def with_hits(inputs: DataFrame, rules: list[Rule], name: str, combine: Callable[[list[Rule], list[Column]], Column]) -> DataFrame:
    """Add what ``combine`` makes of whether each rule holds on a row.

    A micro-batch belongs to a session of its own, so the arithmetic mode is set
    on the session of the rows. A guarded predicate that is valid only with
    ANSI mode off, such as one that adds a number to a text, is evaluated that way.
    """
    session, columns = inputs.sparkSession, inputs.columns
    holds, guards = [], {}
    for place, rule in enumerate(rules):
        holds.append(F.expr(rule.logic_expression))
        if can_fail(rule):
            guard = guarded(rule, columns)
            try:
                with arithmetic(session, strict=True), quiet_analysis_errors():
                    inputs.select(guard)
            except AnalysisException:
                continue
            guards[f"_holds_{place}"], holds[place] = guard, F.col(f"_holds_{place}")
    if guards:
        with arithmetic(session, strict=True):
            inputs = inputs.withColumns(guards)
    with arithmetic(session, strict=False):
        return inputs.withColumn(name, combine(rules, holds)).drop(*guards)


def with_first_hit(spark: SparkSession, inputs: DataFrame, rules: list[Rule], name: str = "hit") -> DataFrame:
    """Add the first-matching rule of each row as struct column ``name``."""
    return with_hits(inputs, rules, name, hit_struct)


def rule_first_match(spark: SparkSession, features: DataFrame, rules: DataFrame) -> DataFrame:
    """First active valid rule that holds for each stored feature row."""
    valid, _ = split_rules(spark, load_active_rules(rules))
    hits = with_first_hit(spark, rule_inputs(features), valid)
    h = F.col("hit")
    return hits.select("user_code", "txn_id",
                       h["rule_id"].alias("hit_rule_id"), h["rule_name"].alias("hit_rule_name"),
                       h["action"].alias("action"),
                       F.when(h.isNotNull(), F.lit(RULE_HIT)).alias("primary_threat"),
                       F.when(h.isNotNull(), F.lit(RULE_SCORE)).alias("risk_score"),
                       h["narrative"].alias("narrative"))


def rule_backtest(spark: SparkSession, features: DataFrame, rules: DataFrame) -> DataFrame:
    """First hits per valid active rule over all feature rows, plus a NO_HIT row."""
    valid, _ = split_rules(spark, load_active_rules(rules))
    hits = with_first_hit(spark, rule_inputs(features).select(*FEATURE_SCHEMA.fieldNames()), valid)
    counts = hits.groupBy(F.col("hit.rule_id").alias("rule_id")).agg(F.count(F.lit(1)).alias("first_hits"))
    listed = (active_rules_scan(rules).where(F.col("rule_id").isin([r.rule_id for r in valid]))
              .select("rule_id", "rule_name", "action")
              .unionByName(spark.range(1).select(F.lit(None).cast("int").alias("rule_id"),
                                                 F.lit("NO_HIT").alias("rule_name"),
                                                 F.lit(None).cast("string").alias("action"))))
    return (listed.join(counts, listed["rule_id"].eqNullSafe(counts["rule_id"]), "left")
            .select(listed["rule_id"], "rule_name", "action",
                    F.coalesce(F.col("first_hits"), F.lit(0)).cast("bigint").alias("first_hits")))
