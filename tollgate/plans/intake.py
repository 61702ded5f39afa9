"""Jobs of the handler intake: trigger payloads, direct requests, rejects and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import requests as R
from tollgate.session import run_dir, apply_session_rules
from tollgate.sources import triggers as T
from tollgate.sources.tables import Tables


def _invocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_session_rules(spark)
    return Tables(spark, tables_dir).handler_invocations


def trigger_batch_unnest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of trigger payloads, with payload-level rejects."""
    return T.trigger_batch_unnest(_invocations(spark, tables_dir))


def cdc_payload_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each trigger record decodes into a change message."""
    trig = R.TriggerInput(_invocations(spark, tables_dir))
    return trig.decoded.select("invocation_id", "rec_pos", "decoded_from", "invalid", "msg_type", "row_count")


def cdc_rows_explode_job(spark: SparkSession, tables_dir: str, first_only: bool = False) -> DataFrame:
    """Row images of decoded trigger messages."""
    trig = R.TriggerInput(_invocations(spark, tables_dir))
    rows = T.cdc_rows_explode(trig.decoded, first_only)
    return rows.select("invocation_id", "handler", "rec_pos", "row_pos", "msg_type", "row_json")


def insert_only_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages kept by the insert-only filter."""
    trig = R.TriggerInput(_invocations(spark, tables_dir))
    return T.insert_only_filter(trig.decoded).select("invocation_id", "rec_pos", "msg_type")


def request_log_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field maps of direct decision requests."""
    return T.request_log_normalize(_invocations(spark, tables_dir))


def request_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and transaction keys of every decision request."""
    return R.request_keys(_invocations(spark, tables_dir))


def reject_routing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decision input with its reject reason, accepted ones with none."""
    return R.reject_routing(_invocations(spark, tables_dir))


def enrichment_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment inputs that were not processed, written to a dead-letter table."""
    rejects = R.enrichment_rejects(_invocations(spark, tables_dir))
    path = f"{run_dir(spark, 'enrichment_rejects')}/dead_letter"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def enrichment_row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row images handled per enrichment invocation."""
    return R.enrichment_row_count(_invocations(spark, tables_dir))


def address_key_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment keys of every enrichment row image."""
    return R.enrichment_keys(_invocations(spark, tables_dir))


def chain_name_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider chain name of every chain code seen by the enrichment handler."""
    return R.chain_name_map(R.enrichment_keys(_invocations(spark, tables_dir)))
