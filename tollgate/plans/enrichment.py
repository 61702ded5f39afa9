"""Jobs of the address enrichment path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import enrichment as EN
from tollgate.operators import requests as RQ
from tollgate.session import run_all, run_dir, apply_session_rules, work_dir
from tollgate.sources import cdc
from tollgate.sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    apply_session_rules(spark)
    return Tables(spark, tables_dir)


def sanctions_screen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading of every recorded sanctions response."""
    return EN.sanctions_screen(_tables(spark, tables_dir).service_responses)


def address_age_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Reading of every recorded wallet-age response."""
    return EN.address_age(_tables(spark, tables_dir).service_responses, as_of)


def _keys(t: Tables) -> DataFrame:
    return RQ.enrichment_keys(t.handler_invocations)


def stale_sanctions_keys_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Enrichment keys whose sanctions status is due for a check."""
    t = _tables(spark, tables_dir)
    return EN.stale_sanctions_keys(_keys(t), t.sanctions_cache, as_of)


def stale_age_keys_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Enrichment keys whose wallet age is due for a check."""
    t = _tables(spark, tables_dir)
    return EN.stale_age_keys(_keys(t), t.age_cache, as_of)


def sanctions_upsert_job(spark: SparkSession, tables_dir: str, as_of=None, keep_on_error: bool = False) -> DataFrame:
    """Sanctions cache after merging the latest recorded screening per key."""
    t = _tables(spark, tables_dir)
    return EN.sanctions_upsert(t.sanctions_cache, EN.sanctions_results(t.service_responses, as_of), as_of,
                               keep_on_error)


def address_age_upsert_job(spark: SparkSession, tables_dir: str, as_of=None,
                           keep_on_error: bool = False) -> DataFrame:
    """Age cache after merging the latest recorded wallet age per key."""
    t = _tables(spark, tables_dir)
    return EN.address_age_upsert(t.age_cache, EN.age_results(t.service_responses, as_of), as_of, keep_on_error)


def write_caches(spark: SparkSession, sanctions: DataFrame, age: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write both caches as new table versions in ``folder`` and read them back."""
    run_all([lambda: sanctions.write.mode("overwrite").parquet(f"{folder}/sanctions_cache"),
             lambda: age.write.mode("overwrite").parquet(f"{folder}/age_cache")])
    return spark.read.parquet(f"{folder}/sanctions_cache"), spark.read.parquet(f"{folder}/age_cache")


def enrich_addresses_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Refresh the due keys of both caches from recorded responses and write new cache versions."""
    t = _tables(spark, tables_dir)
    work_dir(spark)
    keys = _keys(t).checkpoint()
    sanc, age = EN.enrich_addresses(keys, t.sanctions_cache, t.age_cache, t.service_responses, as_of)
    sanc, age = write_caches(spark, sanc, age, run_dir(spark, "enrich_addresses"))
    return EN.caches_as_rows(sanc, age)


def provider_fetch_job(spark: SparkSession, tables_dir: str, sanctions_client: EN.Client | None = None,
                       age_client: EN.Client | None = None, as_of=None, concurrency: int = 8, calls_at_once: int = 8,
                       calls_per_second: float | None = None) -> DataFrame:
    """Call each provider once per key due in its own cache and store the answers.

    ``concurrency`` tasks have ``calls_at_once`` calls under way each, and together begin at most
    ``calls_per_second``.

    Without configured clients nothing is called and every key records
    ``API_KEY_MISSING``, which is what the handler does without credentials.
    """
    t = _tables(spark, tables_dir)
    keys = _keys(t)
    due = (EN.stale_sanctions_keys(keys, t.sanctions_cache, as_of).withColumn("sanctions_due", F.lit(True))
           .unionByName(EN.stale_age_keys(keys, t.age_cache, as_of).withColumn("age_due", F.lit(True)),
                        allowMissingColumns=True)
           .groupBy("chain", "address").agg(F.max("sanctions_due").alias("sanctions_due"), F.max("age_due").alias("age_due")))
    path = f"{run_dir(spark, 'provider_fetch')}/responses"
    each = calls_per_second / concurrency if calls_per_second else None
    EN.provider_fetch(due.repartition(concurrency), sanctions_client, age_client, calls_at_once=calls_at_once,
                      calls_per_second=each).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def enrichment_coverage_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per chain, the withdrawal destinations of the feed with fresh sanctions and age results."""
    t = _tables(spark, tables_dir)
    images = cdc.decoded_images(t.withdraw_messages)
    return EN.enrichment_coverage(images, t.sanctions_cache, t.age_cache, as_of)
