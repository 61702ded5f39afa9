"""Streaming jobs equal their batch forms, also across a restart with new input."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from tests.compare import rows
from tollgate.plans import decisions, enrichment, tables
from tollgate.session import work_dir
from tollgate.sources.tables import SCHEMAS
from tollgate.streaming import jobs as S


def sorted_rows(df):
    pdf = df.toPandas()
    return rows(pdf, list(pdf.columns))


def wait_for(happened, seconds: float = 60) -> None:
    end = time.monotonic() + seconds
    while not happened() and time.monotonic() < end:
        time.sleep(0.2)


def split_feed(src: str, dst: str, table: str = "withdraw_messages"):
    """A copy of the table folder with half of one table; returns the other half and that table's folder."""
    os.makedirs(dst, exist_ok=True)
    for name in SCHEMAS:
        if name != table:
            os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    msgs = pq.read_table(os.path.join(src, f"{table}.parquet")).to_pandas()
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder)
    half = len(msgs) // 2
    msgs.iloc[:half].to_parquet(os.path.join(folder, "part-0.parquet"), index=False)
    return msgs.iloc[half:], folder


def test_stream_features_resume_equals_batch(spark, sf001, tmp_path):
    rest, folder = split_feed(sf001, str(tmp_path / "tables"))
    state = str(tmp_path / "state")
    first = S.stream_features(spark, str(tmp_path / "tables"), state_dir=state).count()
    rest.to_parquet(os.path.join(folder, "part-1.parquet"), index=False)
    resumed = S.stream_features(spark, str(tmp_path / "tables"), state_dir=state)
    batch = tables.feature_upsert_job(spark, sf001)
    assert first > 0
    assert sorted_rows(resumed) == sorted_rows(batch)
    again = S.stream_features(spark, str(tmp_path / "tables"), state_dir=state)
    assert again.count() == batch.count()


def test_stream_decisions_equal_batch(spark, sf001, tmp_path):
    streamed = S.stream_decisions(spark, sf001, state_dir=str(tmp_path / "d"))
    batch = decisions.decision_output_job(spark, sf001)
    assert sorted_rows(streamed) == sorted_rows(batch)


def test_stream_enrichment_equals_batch(spark, sf001, tmp_path):
    streamed = S.stream_enrichment(spark, sf001, state_dir=str(tmp_path / "e"))
    batch = enrichment.enrich_addresses_job(spark, sf001)
    assert sorted_rows(streamed) == sorted_rows(batch)


def test_source_lands_each_message_once(spark, sf001, tmp_path):
    landed = S.cdc_stream_source(spark, sf001, state_dir=str(tmp_path / "c"))
    raw = spark.read.parquet(os.path.join(sf001, "withdraw_messages.parquet"))
    assert landed.count() == raw.dropDuplicates(["topic_partition", "msg_offset"]).count()


def test_stream_features_with_published_lookups(spark, sf001, tmp_path):
    published = str(tmp_path / "lookups")
    tables.dimension_refresh_job(spark, sf001, publish_dir=published)
    streamed = S.stream_features(spark, sf001, state_dir=str(tmp_path / "f"), lookups_dir=published)
    batch = tables.feature_upsert_job(spark, sf001)
    assert sorted_rows(streamed) == sorted_rows(batch)


def test_one_stream_pipeline_decides_every_insert(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from tollgate.sources import cdc
    from tollgate.sources.tables import read_table
    results = S.withdrawal_risk_stream(spark, sf001, state_dir=str(tmp_path / "w"))
    images = cdc.decoded_images(read_table(spark, sf001, "withdraw_messages"))
    inserts = images.where((F.col("op") == "INSERT") & F.col("user_code").isNotNull())
    assert results.count() == inserts.count()
    assert results.select("topic_partition", "msg_offset", "pos").distinct().count() == results.count()
    decided = {r.decision for r in results.select("decision").distinct().collect()}
    assert decided <= {"PASS", "HOLD", "REJECT"}
    exact = results.where(F.col("match_kind") == "EXACT").count()
    assert exact > 0


def test_invocations_delivered_again_are_decided_once(spark, sf001, tmp_path):
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    _, added = split_feed(sf001, folder, "handler_invocations")
    first = S.stream_decisions(spark, folder, state_dir=state).count()
    pq.write_table(pq.read_table(os.path.join(sf001, "handler_invocations.parquet")), os.path.join(added, "part-1.parquet"))
    resumed = S.stream_decisions(spark, folder, state_dir=state)
    assert 0 < first < resumed.count()
    assert sorted_rows(resumed) == sorted_rows(decisions.decision_output_job(spark, sf001))
    assert spark.read.parquet(f"{state}/decision_log").count() == decisions.decision_log_job(spark, sf001).count()


def test_decisions_without_input_are_an_empty_table(spark, sf001, tmp_path):
    folder = str(tmp_path / "tables")
    _, invocations = split_feed(sf001, folder, "handler_invocations")
    none = pq.read_table(os.path.join(invocations, "part-0.parquet")).slice(0, 0)
    pq.write_table(none, os.path.join(invocations, "part-0.parquet"))
    assert S.stream_decisions(spark, folder, state_dir=str(tmp_path / "state")).count() == 0


def test_a_running_source_takes_up_new_files(spark, sf001, tmp_path):
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    rest, added = split_feed(sf001, folder)
    rest.to_parquet(os.path.join(str(tmp_path), "late.parquet"), index=False)
    with ThreadPoolExecutor(1) as pool:
        landed = pool.submit(S.cdc_stream_source, spark, folder, state, every="1 second")
        wait_for(lambda: os.path.exists(f"{state}/messages/batch=0/_SUCCESS"))
        os.replace(os.path.join(str(tmp_path), "late.parquet"), os.path.join(added, "part-1.parquet"))
        wait_for(lambda: os.path.exists(f"{state}/checkpoint/commits/1"))
        for query in spark.streams.active:
            query.stop()
        raw = spark.read.parquet(os.path.join(sf001, "withdraw_messages.parquet"))
        assert landed.result(60).count() == raw.dropDuplicates(["topic_partition", "msg_offset"]).count()


def test_streamed_event_times_equal_the_batch_with_late_rows(spark, sf001, tmp_path):
    from tollgate.plans import features
    rest, folder = split_feed(sf001, str(tmp_path / "tables"))
    state = str(tmp_path / "state")
    first = S.stream_event_times(spark, str(tmp_path / "tables"), state_dir=state).count()
    rest.to_parquet(os.path.join(folder, "part-1.parquet"), index=False)
    streamed = S.stream_event_times(spark, str(tmp_path / "tables"), state_dir=state)
    batch = features.event_time_watermark_job(spark, sf001)
    assert 0 < first < batch.count() and sorted_rows(streamed) == sorted_rows(batch)


def test_messages_delivered_again_are_decided_once(spark, sf001, tmp_path):
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    _, added = split_feed(sf001, folder)
    first = S.withdrawal_risk_stream(spark, folder, state_dir=state).count()
    pq.write_table(pq.read_table(os.path.join(sf001, "withdraw_messages.parquet")), os.path.join(added, "part-1.parquet"))
    resumed = S.withdrawal_risk_stream(spark, folder, state_dir=state)
    keys = resumed.select("topic_partition", "msg_offset", "pos")
    assert 0 < first < resumed.count() == keys.distinct().count()
    assert resumed.count() == S.withdrawal_risk_stream(spark, sf001, state_dir=str(tmp_path / "whole")).count()


def test_batches_share_one_work_folder(spark, sf001, tmp_path):
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    rest, added = split_feed(sf001, folder, "handler_invocations")
    common = f"{work_dir(spark)}/intermediate".removeprefix("file:")
    before = os.listdir(common) if os.path.isdir(common) else []
    for _ in range(2):
        caches = S.stream_enrichment(spark, folder, state_dir=f"{state}/enrichment")
        results = S.stream_decisions(spark, folder, state_dir=f"{state}/decisions")
        rest.to_parquet(os.path.join(added, "part-1.parquet"), index=False)
    assert sorted(os.listdir(common) if os.path.isdir(common) else []) == sorted(before)
    assert sorted(os.listdir(f"{state}/enrichment/work")) == ["age_results", "sanctions_results"]
    assert sorted_rows(results) == sorted_rows(decisions.decision_output_job(spark, sf001))
    assert sorted_rows(caches) == sorted_rows(enrichment.enrich_addresses_job(spark, sf001))
