"""Decisions taken again with later sanctions results, and the scan of all lookup tables."""

from collections import Counter

from tollgate.plans import decisions, enrichment, tables
from tollgate.sources.tables import read_table


def test_lookback_finds_rows_scored_too_early(spark, sf01):
    cache = enrichment.sanctions_upsert_job(spark, sf01, keep_on_error=True).collect()
    known = {r.destination_address for r in cache if r.is_sanctioned}
    stored = read_table(spark, sf01, "feature_store").collect()
    expected = {(r.user_code, r.txn_id) for r in stored if r.is_sanctioned is False and r.destination_address in known}
    old = {(r.user_code, r.txn_id): r.decision for r in decisions.rescore_features_job(spark, sf01).collect()}
    rows = decisions.sanctions_lookback_job(spark, sf01).collect()
    assert expected and sorted((r.user_code, r.txn_id) for r in rows) == sorted(expected)
    assert all(r.old_decision == old[r.user_code, r.txn_id] for r in rows)
    assert any(r.new_decision != r.old_decision for r in rows)


def test_scan_counts_rows_of_each_key(spark, sf001):
    rows = tables.dimension_scan_job(spark, sf001).collect()
    counts = Counter((r.table_name, r.key_1, r.key_2) for r in rows)
    assert all(r.key_rows == counts[r.table_name, r.key_1, r.key_2] for r in rows)
    watchlist = read_table(spark, sf001, "watchlist").where("list_name = 'GREYLIST'").count()
    assert sum(r.table_name == "GREYLIST" for r in rows) == watchlist
    assert len({r.table_name for r in rows}) == 24
