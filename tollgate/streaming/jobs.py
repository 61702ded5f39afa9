"""The streaming jobs: change feed, features, enrichment and decisions.

Each job processes the input that is there, then returns its table. With ``every``, a
trigger interval, it keeps running until its query is stopped. Jobs on the change feed
read ``messages`` when given, such as ``kafka_message_stream``, else the message table.
Tables that only serve one micro-batch go to ``work`` in the job's state folder, where the
next batch overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import decisions as DC
from tollgate.operators import enrichment as EN
from tollgate.operators import features as FT
from tollgate.operators import requests as RQ
from tollgate.operators import rules as RU
from tollgate.operators import tables as TB
from tollgate.operators import upserts as UP
from tollgate.operators import withdrawals as WD
from tollgate.plans.features import feature_sources
from tollgate.plans.tables import read_lookups
from tollgate.session import run_all, run_dir, apply_session_rules
from tollgate.sources import cdc
from tollgate.sources.tables import FEATURE_COLUMNS, SCHEMAS, Tables, read_stream
from tollgate.streaming.rulebook import RuleBook
from tollgate.streaming.runner import run

CACHE_KEY = ["chain", "destination_address"]
CACHE_ORDER = ["_batch"]


def invocation_stream(spark: SparkSession, tables_dir: str, handlers: tuple[str, ...]) -> DataFrame:
    return read_stream(spark, tables_dir, "handler_invocations").where(F.col("handler").isin(*handlers))


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stream(spark, tables_dir, "withdraw_messages")


# The change feed itself.

def cdc_stream_source(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                      messages: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Land the withdrawal topic, from the earliest offset, as a table of raw messages.

    Each micro-batch drops redeliveries of the same (partition, offset) and
    writes its messages into its own batch folder; the offsets are
    checkpointed, so a restart resumes after the last committed batch.
    """
    apply_session_rules(spark)
    state = state_dir or run_dir(spark, "cdc_stream_source")
    landed = TB.ChangeLog(spark, f"{state}/messages")

    def land(batch: DataFrame, batch_id: int) -> None:
        landed.write(batch_id, cdc.distinct_messages(batch))

    run(messages if messages is not None else message_stream(spark, tables_dir), land, f"{state}/checkpoint", every)
    rows = landed.read()
    if rows is None:
        return spark.createDataFrame([], SCHEMAS["withdraw_messages"])
    return cdc.distinct_messages(rows.select("topic_partition", "msg_offset", "broker_ts", "msg_key", "value"))


def stream_event_times(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       messages: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Stream the row images with their event time and a declared watermark into a table.

    The stream keeps no state, so images that arrive after the watermark are kept like all others. A message
    delivered again gives equal rows, which reading the table merges.
    """
    apply_session_rules(spark)
    state = state_dir or run_dir(spark, "event_times")
    source = messages if messages is not None else message_stream(spark, tables_dir)
    images = cdc.event_time_watermark(cdc.cdc_typed_rows(source)).select(*cdc.IMAGE_KEY, "create_at", "event_time")
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = images.writeStream.format("parquet").option("checkpointLocation", f"{state}/checkpoint")
    writer.trigger(**trigger).start(f"{state}/images").awaitTermination()
    return spark.read.schema(images.schema).parquet(f"{state}/images").distinct()


def withdrawals_current(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        messages: DataFrame | None = None, every: str | None = None, compact_every: int = 50) -> DataFrame:
    """Keep a table of all withdrawals as the source database has them now, one row per id.

    Each micro-batch writes the newest change of every withdrawal it mentions. Changes are
    ordered by their time in the source database, so neither late nor repeated messages
    alter the result, and a deleted withdrawal stays deleted.
    """
    apply_session_rules(spark)
    state = state_dir or run_dir(spark, "withdrawals_current")
    table = TB.KeyedTable(spark, spark.createDataFrame([], WD.COLUMNS), f"{state}/withdrawals", WD.KEY, WD.ORDER, compact_every)
    run(messages if messages is not None else message_stream(spark, tables_dir),
        lambda batch, batch_id: table.write(batch_id, WD.withdrawal_changes(batch)), f"{state}/checkpoint", every)
    return table.current()


# Features.

def stream_features(spark: SparkSession, tables_dir: str, as_of=None, apply_deletes: bool = False,
                    state_dir: str | None = None, lookups_dir: str | None = None,
                    messages: DataFrame | None = None, every: str | None = None, compact_every: int = 50) -> DataFrame:
    """Continuously upsert feature rows of the change feed into the feature table.

    Each micro-batch decodes its messages (unparsable ones yield nothing),
    re-reads the lookup tables, computes feature rows of its INSERT and
    UPDATE images and writes them, with their source order key, as the
    batch's change set. The table is the stored feature rows merged with
    all change sets, the latest message winning per key; the 10 s
    watermark is informational and drops no late row.

    The activity ledger is summarised once when the job starts. With ``lookups_dir`` each batch
    reads the latest published lookup tables instead, which ``stream_dimensions`` keeps
    current. Either way a batch costs work in proportion to its messages and
    the keyed tables it joins, not to the ledger.
    """
    apply_session_rules(spark)
    state = state_dir or run_dir(spark, "stream_features")
    base = Tables(spark, tables_dir).feature_store.select(*FEATURE_COLUMNS)
    table = TB.KeyedTable(spark, base, f"{state}/feature_store", UP.FEATURE_KEY, UP.ORDER, compact_every)

    summaries = None if lookups_dir else FT.summarise_activity(feature_sources(Tables(spark, tables_dir), as_of))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        t = Tables(spark, tables_dir)
        images = cdc.decoded_images(batch)
        src = feature_sources(t, as_of)
        src.summaries = summaries
        src.lookup_folder = f"{state}/lookups"
        if lookups_dir:
            src.lookups = read_lookups(spark, lookups_dir)
        table.write(batch_id, UP.feature_changes(images, src, apply_deletes))

    run(messages if messages is not None else message_stream(spark, tables_dir), upsert, f"{state}/checkpoint", every)
    return table.current()


# Enrichment.

class CacheTables:
    """The two enrichment caches as keyed tables: base, snapshots and change sets."""

    def __init__(self, spark: SparkSession, tables_dir: str, state: str, compact_every: int = 50):
        self.spark = spark
        self.work = f"{state}/work"
        t = Tables(spark, tables_dir)
        self.sanctions = TB.KeyedTable(spark, t.sanctions_cache.select(*EN.SANCTIONS_COLUMNS),
                                       f"{state}/sanctions_cache", CACHE_KEY, CACHE_ORDER, compact_every)
        self.age = TB.KeyedTable(spark, t.age_cache.select(*EN.AGE_COLUMNS), f"{state}/age_cache", CACHE_KEY,
                                 CACHE_ORDER, compact_every)

    def current(self, before: int | None = None) -> tuple[DataFrame, DataFrame]:
        return self.sanctions.current(before), self.age.current(before)

    def refresh(self, keys: DataFrame, responses: DataFrame, as_of, batch_id: int) -> None:
        """Refresh the due keys of one batch against the caches the earlier batches left."""
        sanc, age = self.current(before=batch_id)
        s_res = EN.due_sanctions_results(keys, sanc, responses, as_of)
        a_res = EN.due_age_results(keys, age, responses, as_of)
        tag = [F.lit(batch_id).cast("bigint").alias("_batch"), F.lit(False).alias(TB.DELETED)]
        self.sanctions.write(batch_id, EN.sanctions_upsert(sanc, s_res, as_of, changed_only=True, folder=self.work).select("*", *tag))
        self.age.write(batch_id, EN.address_age_upsert(age, a_res, as_of, changed_only=True, folder=self.work).select("*", *tag))


def stream_enrichment(spark: SparkSession, tables_dir: str, as_of=None, state_dir: str | None = None,
                      compact_every: int = 50, every: str | None = None) -> DataFrame:
    """Continuously refresh both caches for the destinations the enrichment handler receives.

    Per micro-batch: decode the trigger payloads, send rejects to a
    dead-letter table, count handled rows per invocation, look up each
    distinct due key once, and write the changed cache rows. Returns both
    caches after the last batch.
    """
    apply_session_rules(spark)
    state = state_dir or run_dir(spark, "stream_enrichment")
    caches = CacheTables(spark, tables_dir, state, compact_every)
    dead = TB.ChangeLog(spark, f"{state}/dead_letter")
    counts = TB.ChangeLog(spark, f"{state}/handled_rows")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        trig = RQ.TriggerInput(batch)
        run_all([lambda: dead.write(batch_id, RQ.enrichment_rejects(batch, trig)),
                 lambda: counts.write(batch_id, RQ.enrichment_row_count(batch, trig))])
        keys = RQ.enrichment_keys(batch, trig).checkpoint()
        caches.refresh(keys, Tables(spark, tables_dir).service_responses, as_of, batch_id)

    run(invocation_stream(spark, tables_dir, ("enrichment",)), enrich, f"{state}/checkpoint", every)
    sanc, age = caches.current()
    return EN.caches_as_rows(sanc, age)


# Decisions.

def stream_decisions(spark: SparkSession, tables_dir: str, reviewer_configured: bool = True,
                     state_dir: str | None = None, rulebook: RuleBook | None = None,
                     every: str | None = None, log_dir: str | None = None) -> DataFrame:
    """Continuously decide decision handler invocations.

    Features, rules and recorded reviews are read again for every
    micro-batch. Each batch writes its results, alert outbox and
    dead letters into its own folders, so a request is decided once even
    when a batch is replayed after a restart. Log rows are appended to the log in ``log_dir``, which
    other jobs may have begun, unless it holds them. The ids of handled invocations are
    kept too: one that is delivered again in a later batch is left out.
    """
    apply_session_rules(spark)
    state = state_dir or run_dir(spark, "stream_decisions")
    book = rulebook or RuleBook(lambda: Tables(spark, tables_dir).risk_rules, ttl_seconds=0)
    log = log_dir or f"{state}/decision_log"
    out = {n: TB.ChangeLog(spark, f"{state}/{n}") for n in ("results", "alert_outbox", "dead_letter")}
    handled = TB.ChangeLog(spark, f"{state}/handled")

    def decide(batch: DataFrame, batch_id: int) -> None:
        t = Tables(spark, tables_dir)
        earlier = handled.read(before=batch_id)
        if earlier is not None:
            batch = batch.join(earlier, "invocation_id", "left_anti").checkpoint()
        trig = RQ.TriggerInput(batch)
        requests = RQ.accepted_requests(batch, trig).checkpoint()
        rows = DC.requests_with_features(requests, t.feature_store, f"{state}/work")
        decided = DC.decide_rows(spark, rows, book.rules(spark), t.service_responses, reviewer_configured)
        decided = decided.checkpoint()
        results = DC.decision_output(decided)
        run_all([lambda: out["results"].write(batch_id, results),
                 lambda: TB.append_missing(DC.decision_log(decided), log, DC.LOG_KEY),
                 lambda: out["alert_outbox"].write(batch_id, DC.alert_outbox(results)),
                 lambda: handled.write(batch_id, batch.select("invocation_id").distinct()),
                 lambda: out["dead_letter"].write(batch_id,
                                                  RQ.reject_routing(batch, trig).where(F.col("reason").isNotNull()))])

    run(invocation_stream(spark, tables_dir, ("decision_trigger", "decision_http")), decide, f"{state}/checkpoint", every)
    if out["results"].read() is None:
        decide(spark.createDataFrame([], SCHEMAS["handler_invocations"]), 0)  # no input yet: empty tables
    return out["results"].read().select(*DC.OUTPUT_COLUMNS)


def rule_refresh(spark: SparkSession, tables_dir: str, ttl_seconds: float = 300.0) -> DataFrame:
    """The rule set a micro-batch would use now: the valid active rules in order.

    Backed by a ``RuleBook``, which re-reads the rule table at most every
    ``ttl_seconds`` and keeps the last good set when a reload fails.
    """
    book = RuleBook(lambda: Tables(spark, tables_dir).risk_rules, ttl_seconds)
    valid = {r.rule_id for r in book.rules(spark)}
    scan = RU.active_rules_scan(Tables(spark, tables_dir).risk_rules)
    return scan.withColumn("in_force", F.col("rule_id").isin(list(valid)))


# Everything in one stream.

def withdrawal_risk_stream(spark: SparkSession, tables_dir: str, as_of=None, reviewer_configured: bool = True,
                           state_dir: str | None = None, messages: DataFrame | None = None,
                           every: str | None = None) -> DataFrame:
    """One micro-batch pipeline: enrich destinations, upsert features, decide inserts.

    Per batch of change messages: (1) refresh the sanctions and age caches
    for the batch's destinations, so new addresses are scored with fresh
    results; (2) compute feature rows against the refreshed caches and
    write them as the batch's feature change set; (3) decide every INSERT
    image against the feature table as it stands after this batch, and
    write results, log rows and alerts. Returns all results.
    """
    apply_session_rules(spark)
    state = state_dir or run_dir(spark, "withdrawal_risk_stream")
    caches = CacheTables(spark, tables_dir, state)
    feature_table = TB.KeyedTable(spark, Tables(spark, tables_dir).feature_store.select(*FEATURE_COLUMNS),
                                  f"{state}/feature_store", UP.FEATURE_KEY, UP.ORDER)
    book = RuleBook(lambda: Tables(spark, tables_dir).risk_rules)
    summaries = FT.summarise_activity(feature_sources(Tables(spark, tables_dir), as_of))
    out = {n: TB.ChangeLog(spark, f"{state}/{n}") for n in ("results", "decision_log", "alert_outbox")}

    def step(batch: DataFrame, batch_id: int) -> None:
        t = Tables(spark, tables_dir)
        images = cdc.decoded_images(batch).checkpoint()
        keys = images.where(F.col("op").isin("INSERT", "UPDATE")).select(
            F.upper(F.coalesce(F.nullif("chain", F.lit("")), F.nullif("withdraw_currency", F.lit("")), F.lit("UNKNOWN"))).alias("chain"),
            F.col("address"),
            F.when(F.col("address").isNull() | (F.col("address") == ""), F.lit("SKIP_NO_ADDRESS"))
            .otherwise(F.lit("OK")).alias("status"))
        caches.refresh(keys, t.service_responses, as_of, batch_id)
        sanc, age = caches.current(before=batch_id + 1)
        src = feature_sources(t, as_of)
        src.lookup_folder, src.summaries = f"{state}/lookups", summaries
        src.sanctions, src.age = sanc, age
        feature_table.write(batch_id, UP.feature_changes(images, src))
        features = feature_table.current(before=batch_id + 1)
        # Requests are keyed by message position: (msg_offset, topic_partition, pos)
        # stand in the request key columns and are renamed back on output.
        inserts = images.where((F.col("op") == "INSERT") & F.col("user_code").isNotNull()).select(
            F.col("msg_offset").alias("invocation_id"), F.col("topic_partition").alias("rec_pos"),
            F.col("pos").alias("row_pos"), F.col("user_code").cast("string").alias("user_code"),
            F.coalesce(F.col("code"), F.col("id")).cast("string").alias("txn_id"))
        earlier = out["results"].read(before=batch_id)
        if earlier is not None:  # a message delivered again in a later batch was decided before
            inserts = inserts.join(earlier.select(*RQ.REQUEST_KEY), RQ.REQUEST_KEY, "left_anti")
        rows = DC.requests_with_features(inserts, features, f"{state}/work")
        decided = DC.decide_rows(spark, rows, book.rules(spark), t.service_responses, reviewer_configured).checkpoint()
        results = DC.decision_output(decided)
        run_all([lambda: out["results"].write(batch_id, results),
                 lambda: out["decision_log"].write(batch_id, DC.decision_log(decided)),
                 lambda: out["alert_outbox"].write(batch_id, DC.alert_outbox(results))])

    run(messages if messages is not None else message_stream(spark, tables_dir), step, f"{state}/checkpoint", every)
    if out["results"].read() is None:
        step(spark.createDataFrame([], SCHEMAS["withdraw_messages"]), 0)  # no input yet: empty tables
    return out["results"].read().select(F.col("rec_pos").alias("topic_partition"), F.col("invocation_id").alias("msg_offset"),
                          F.col("row_pos").alias("pos"), *DC.OUTPUT_COLUMNS[3:])
