"""Enrichment: due keys, response readings and cache merges."""

import json

import pytest

from tests.helpers import AS_OF, at, frame
from tollgate.operators import enrichment as EN


def keys(spark, pairs):
    return spark.createDataFrame([(c, a, "OK") for c, a in pairs], "chain string, address string, status string")


def test_due_keys_boundaries(spark):
    cache = frame(spark, "sanctions_cache", [
        {"chain": "BTC", "destination_address": "fresh", "sanctions_status": "CHECKED", "last_checked_at": at(hours=-24)},
        {"chain": "BTC", "destination_address": "old", "sanctions_status": "CHECKED",
         "last_checked_at": at(hours=-24, milliseconds=-1)},
        {"chain": "BTC", "destination_address": "err", "sanctions_status": "ERROR", "last_checked_at": AS_OF},
        {"chain": "BTC", "destination_address": "empty", "sanctions_status": "", "last_checked_at": AS_OF},
        {"chain": "BTC", "destination_address": "nocheck", "sanctions_status": "CHECKED", "last_checked_at": None},
        {"chain": "btc", "destination_address": "case", "sanctions_status": "CHECKED", "last_checked_at": AS_OF},
    ])
    k = keys(spark, [("BTC", a) for a in ["fresh", "old", "err", "empty", "nocheck", "case", "new"]])
    due = {r.address for r in EN.stale_sanctions_keys(k, cache, AS_OF).collect()}
    assert due == {"old", "err", "empty", "nocheck", "case", "new"}


def test_sanctions_reading(spark):
    rows = frame(spark, "service_responses", [
        {"response_id": 1, "service": "SANCTIONS", "http_status": 200, "body": '{"identifications": [{"n": 1}]}'},
        {"response_id": 2, "service": "SANCTIONS", "http_status": 200, "body": '{"identifications": null}'},
        {"response_id": 3, "service": "SANCTIONS", "http_status": 429, "body": None},
        {"response_id": 4, "service": "SANCTIONS", "http_status": None, "error": "EXC_timed out"},
        {"response_id": 5, "service": "SANCTIONS", "http_status": 200, "body": "<html>"},
    ])
    got = {r.response_id: (r.is_sanctioned, r.status, r.error_code) for r in EN.sanctions_screen(rows).collect()}
    assert got[1] == (True, "CHECKED", None) and got[2] == (False, "CHECKED", None)
    assert got[3] == (False, "ERROR", "HTTP_429") and got[4] == (False, "ERROR", "EXC_timed out")
    assert got[5][1] == "ERROR" and got[5][2].startswith("EXC_")


def age_body(addr, key, field, value):
    return json.dumps({"data": {addr: {key: {field: value}}}})


def test_address_age_reading(spark):
    rows = frame(spark, "service_responses", [
        {"response_id": 1, "service": "ADDRESS_AGE", "address": "a", "http_status": 200,
         "body": age_body("a", "address", "first_seen_receiving", "2026-02-28T00:00:00Z")},
        {"response_id": 2, "service": "ADDRESS_AGE", "address": "a", "http_status": 200,
         "body": age_body("a", "address_data", "first_seen", "2026-02-28T08:00:00+08:00")},
        {"response_id": 3, "service": "ADDRESS_AGE", "address": "a", "http_status": 200,
         "body": age_body("a", "address", "first_seen", "2026-02-28 12:00:00")},
        {"response_id": 4, "service": "ADDRESS_AGE", "address": "a", "http_status": 200, "body": '{"data": {}}'},
        {"response_id": 5, "service": "ADDRESS_AGE", "address": "a", "http_status": 200,
         "body": age_body("a", "address", "first_seen", "not-a-date")},
        {"response_id": 6, "service": "ADDRESS_AGE", "address": "a", "http_status": 500},
    ])
    got = {r.response_id: (r.age_hours, r.status) for r in EN.address_age(rows, AS_OF).collect()}
    assert got[1] == (24.0, "CHECKED") and got[2] == (24.0, "CHECKED") and got[3] == (12.0, "CHECKED")
    assert got[4] == (0.0, "CHECKED") and got[5] == (0.0, "CHECKED") and got[6] == (None, "ERROR")


def test_address_age_falls_back_on_falsy_members(spark):
    def body(entry):
        return json.dumps({"data": entry})
    rows = frame(spark, "service_responses", [
        {"response_id": 1, "service": "ADDRESS_AGE", "address": "a", "http_status": 200,
         "body": body({"a": {"address": {}, "address_data": {"first_seen": "2026-02-28T00:00:00Z"}}})},
        {"response_id": 2, "service": "ADDRESS_AGE", "address": "a", "http_status": 200,
         "body": body({"a": {"address": {"first_seen_receiving": "", "first_seen": "2026-02-28T12:00:00Z"}}})},
        {"response_id": 3, "service": "ADDRESS_AGE", "address": "a", "http_status": 200,
         "body": body({"b": {"address": {"first_seen": "2026-02-28T00:00:00Z"}}})},
        {"response_id": 4, "service": "ADDRESS_AGE", "address": "a", "http_status": 200,
         "body": body({"a": {"address": None, "address_data": None}})},
    ])
    got = {r.response_id: (r.age_hours, r.status) for r in EN.address_age(rows, AS_OF).collect()}
    assert got == {1: (24.0, "CHECKED"), 2: (12.0, "CHECKED"), 3: (0.0, "CHECKED"), 4: (0.0, "CHECKED")}


@pytest.mark.parametrize("keep", [False, True])
def test_sanctions_merge_idempotent(spark, keep):
    cache = frame(spark, "sanctions_cache", [
        {"chain": "BTC", "destination_address": "a", "is_sanctioned": True, "sanctions_status": "CHECKED"},
        {"chain": "BTC", "destination_address": "b", "is_sanctioned": False, "sanctions_status": "PENDING"}])
    results = spark.createDataFrame([("BTC", "a", False, "ERROR", "HTTP_500"), ("ETH", "c", True, "CHECKED", None)],
                                    "chain string, address string, is_sanctioned boolean, status string, "
                                    "error_code string")
    once = EN.sanctions_upsert(cache, results, AS_OF, keep)
    twice = EN.sanctions_upsert(once, results, AS_OF, keep)
    rows = {(r.chain, r.destination_address): r for r in twice.collect()}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert rows[("BTC", "a")].is_sanctioned is keep and rows[("BTC", "a")].last_error == "HTTP_500"
    assert rows[("BTC", "b")].sanctions_status == "PENDING" and rows[("BTC", "b")].last_checked_at is None
    assert rows[("ETH", "c")].is_sanctioned is True


def test_age_merge_keeps_first_seen(spark):
    cache = frame(spark, "age_cache", [
        {"chain": "BTC", "destination_address": "a", "destination_age_hours": 5.0, "age_status": "CHECKED",
         "first_seen_at": at(days=-10)}])
    results = spark.createDataFrame([("BTC", "a", 1.0, at(days=-1), "CHECKED", None)],
                                    "chain string, address string, age_hours double, first_seen_at timestamp, "
                                    "status string, error_code string")
    row = EN.address_age_upsert(cache, results, AS_OF).first()
    assert row.destination_age_hours == 1.0 and row.first_seen_at == at(days=-10).replace(tzinfo=None)


def test_unmapped_chain_fails_before_call(spark):
    k = keys(spark, [("SOL", "s"), ("BTC", "b")])
    age = frame(spark, "age_cache", [])
    responses = frame(spark, "service_responses", [
        {"response_id": 1, "service": "ADDRESS_AGE", "chain": "SOL", "address": "s", "http_status": 200,
         "requested_at": at(hours=-1), "body": '{"data": {}}'}])
    got = {r.address: (r.status, r.error_code) for r in EN.due_age_results(k, age, responses, AS_OF).collect()}
    assert got == {"s": ("ERROR", "UNMAPPED_CHAIN_SOL")}


def test_coverage_counts(spark):
    from tests.helpers import image_frame
    images = image_frame(spark, [
        {"chain": "BTC", "address": "a"}, {"chain": "BTC", "address": "b"}, {"chain": "btc", "address": "a"},
        {"chain": "BTC", "address": None}, {"chain": "BTC", "address": "a", "op": "DELETE"}])
    sanc = frame(spark, "sanctions_cache", [
        {"chain": "BTC", "destination_address": "a", "sanctions_status": "CHECKED", "last_checked_at": at(hours=-1)},
        {"chain": "BTC", "destination_address": "b", "sanctions_status": "CHECKED", "last_checked_at": at(hours=-25)}])
    age = frame(spark, "age_cache", [
        {"chain": "BTC", "destination_address": "a", "age_status": "ERROR", "last_checked_at": at(hours=-1)}])
    got = {r.chain: tuple(r)[1:] for r in EN.enrichment_coverage(images, sanc, age, AS_OF).collect()}
    assert got == {"BTC": (2, 1, 0, 0), "btc": (1, 0, 0, 1)}
