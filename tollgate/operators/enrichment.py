"""Address enrichment: sanctions screening and wallet age per (chain, address).

The provider calls of a handler are re-aimed as jobs over a frame of
distinct due keys. Fetching (``provider_fetch``, through an injected
client) is separate from reading a response (``sanctions_screen``,
``address_age``), so the reading is plain column logic that runs on
recorded responses as well as on live ones. Results are merged into the
two caches as new versions of the keyed tables.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.config import RECHECK_INTERVAL_HOURS
from tollgate.functions import json as J
from tollgate.functions.time import ts
from tollgate.operators.requests import chain_name
from tollgate.session import written

SANCTIONS = "SANCTIONS"
ADDRESS_AGE = "ADDRESS_AGE"
CHECKED = "CHECKED"
ERROR = "ERROR"
DUE_STATUSES = ("", "PENDING", "ERROR")
PROVIDER_TIMEOUT_SECONDS = 5

SANCTIONS_COLUMNS = ["chain", "destination_address", "is_sanctioned", "sanctions_status", "last_checked_at",
                     "last_error"]
AGE_COLUMNS = ["chain", "destination_address", "destination_age_hours", "age_status", "first_seen_at",
               "last_checked_at", "last_error"]
CACHE_COLUMNS = ["cache", "chain", "destination_address", "is_sanctioned", "sanctions_status",
                 "destination_age_hours", "age_status", "first_seen_at", "last_checked_at", "last_error"]


def usable_keys(keys: DataFrame) -> DataFrame:
    """Distinct (chain, address) of the normalised keys that carry an address."""
    return keys.where(F.col("status") == "OK").select("chain", "address").distinct()


def _stale(keys: DataFrame, cache: DataFrame, status_col: str, as_of) -> DataFrame:
    fresh = cache.where(
        F.col(status_col).isNotNull() & ~F.col(status_col).isin(*DUE_STATUSES)
        & F.col("last_checked_at").isNotNull()
        & (F.col("last_checked_at") >= ts(as_of, timedelta(hours=RECHECK_INTERVAL_HOURS))))
    fresh = fresh.select(F.col("chain").alias("_fc"), F.col("destination_address").alias("_fa"))
    return keys.join(fresh, (keys["chain"] == fresh["_fc"]) & (keys["address"] == fresh["_fa"]), "left_anti")


def stale_sanctions_keys(keys: DataFrame, sanctions_cache: DataFrame, as_of=None) -> DataFrame:
    """Keys whose sanctions status must be checked again at ``as_of``.

    Due: no cache row, a status that is null, empty, PENDING or ERROR, no
    check time, or a check strictly more than 24 hours old.
    """
    return _stale(usable_keys(keys), sanctions_cache, "sanctions_status", as_of)


def stale_age_keys(keys: DataFrame, age_cache: DataFrame, as_of=None) -> DataFrame:
    """Keys whose wallet age must be checked again, decided on the age cache alone."""
    return _stale(usable_keys(keys), age_cache, "age_status", as_of)


def error_code(body: Column) -> Column:
    """Error code of a recorded provider response (``body`` parsed); null when usable."""
    return (F.when(F.col("error").isNotNull(), F.col("error"))
            .when(~F.coalesce(F.col("http_status") == 200, F.lit(False)),
                  F.concat(F.lit("HTTP_"), F.coalesce(F.col("http_status").cast("string"), F.lit("None"))))
            .when(~J.is_object(body), F.lit("EXC_JSONDecodeError")))


def _parsed(responses: DataFrame, service: str) -> DataFrame:
    """Responses of one service with the body parsed once, in its own projection."""
    return responses.where(F.col("service") == service).select(
        "response_id", "chain", "address", "error", "http_status", J.parse("body").alias("_b"))


def sanctions_screen(responses: DataFrame) -> DataFrame:
    """Sanctioned when ``identifications`` is a non-empty list; any error gives false and ERROR."""
    body = F.col("_b")
    ids = J.as_array(J.member(body, "identifications"))
    staged = _parsed(responses, SANCTIONS).select(
        "response_id", "chain", "address", error_code(body).alias("error_code"),
        F.coalesce(F.size(ids) > 0, F.lit(False)).alias("_hit"))
    failed = F.col("error_code").isNotNull()
    return staged.select("response_id", "chain", "address",
                         F.when(failed, F.lit(False)).otherwise(F.col("_hit")).alias("is_sanctioned"),
                         F.when(failed, F.lit(ERROR)).otherwise(F.lit(CHECKED)).alias("status"),
                         "error_code")


def first_seen_text(parsed: DataFrame) -> DataFrame:
    """Adds ``_seen_text``: the first-seen time text of ``data[address]`` in each parsed body.

    Each level (the address's entry, its metadata object, the time members)
    is extracted once in its own projection, so the map lookup and the
    member reads are not repeated inside every branch of the truthiness
    tests that pick among them.
    """
    keep = [c for c in parsed.columns if c != "_b"]
    entry = F.try_element_at(J.as_object_map(J.member(F.col("_b"), "data")), F.col("address"))
    staged = parsed.select(*keep, entry.alias("_entry"))
    staged, e = J.Fields.add(staged, F.col("_entry"), ["address", "address_data"], "_e_")
    meta = F.coalesce(F.when(e.truthy("address"), e.v("address")),
                      F.when(e.truthy("address_data"), e.v("address_data")))
    staged = staged.select(*keep, meta.alias("_meta"))
    staged, m = J.Fields.add(staged, F.col("_meta"), ["first_seen_receiving", "first_seen"], "_m_")
    return staged.select(*keep, m.first_truthy_text(["first_seen_receiving", "first_seen"]).alias("_seen_text"))


def address_age(responses: DataFrame, as_of=None) -> DataFrame:
    """Hours from the first-seen time to ``as_of``, with the unknown-wallet fallbacks.

    An error gives null and ERROR. A missing entry, or a missing or
    unparsable time, gives 0.0 and CHECKED. Times are read with their zone
    or offset, and as UTC without one (the session runs in UTC).
    """
    parsed = _parsed(responses, ADDRESS_AGE)
    parsed = parsed.select("response_id", "chain", "address", error_code(F.col("_b")).alias("error_code"), "_b")
    staged = first_seen_text(parsed).select("response_id", "chain", "address", "error_code",
                                            F.try_to_timestamp(F.col("_seen_text")).alias("_seen"))
    failed = F.col("error_code").isNotNull()
    hours = (F.unix_micros(ts(as_of)) - F.unix_micros(F.col("_seen"))).cast("double") / 3.6e9
    return staged.select("response_id", "chain", "address",
                         F.when(failed, F.lit(None).cast("double"))
                         .otherwise(F.coalesce(hours, F.lit(0.0))).alias("age_hours"),
                         F.when(failed, F.lit(None).cast("timestamp")).otherwise(F.col("_seen")).alias("first_seen_at"),
                         F.when(failed, F.lit(ERROR)).otherwise(F.lit(CHECKED)).alias("status"),
                         "error_code")


def latest_responses(responses: DataFrame, service: str, key: list[str], as_of=None,
                     wanted: DataFrame | None = None) -> DataFrame:
    """The latest response per key with ``requested_at <= as_of`` (ties: higher response_id).

    With ``wanted`` (a frame of ``key`` columns) only those keys are read.
    The winner is found on ids and times alone (a hash aggregate), then its
    row, body included, is fetched by ``response_id``, so response bodies are
    never shuffled through the aggregation.
    """
    rows = responses.where((F.col("service") == service) & (F.col("requested_at") <= ts(as_of)))
    if wanted is not None:
        rows = rows.join(wanted.select(*key).distinct(), key, "left_semi")
    winners = (rows.groupBy(*key)
               .agg(F.max_by("response_id", F.struct("requested_at", "response_id")).alias("response_id"))
               .select("response_id"))
    return rows.join(winners, "response_id", "left_semi")


def sanctions_results(responses: DataFrame, as_of=None) -> DataFrame:
    """Screened latest SANCTIONS response per (chain, address)."""
    return sanctions_screen(latest_responses(responses, SANCTIONS, ["chain", "address"], as_of))


def age_results(responses: DataFrame, as_of=None, wanted: DataFrame | None = None) -> DataFrame:
    """Read latest ADDRESS_AGE response per (chain, address)."""
    return address_age(latest_responses(responses, ADDRESS_AGE, ["chain", "address"], as_of, wanted), as_of)


def _merge(cache: DataFrame, results: DataFrame, merged: Callable[[], list[Column]],
           columns: list[str]) -> DataFrame:
    """Replace or add the cache rows of the result keys; other rows pass through.

    The result keys of a batch are few, so both joins against the cache can
    run as broadcast joins that stream the cache without shuffling it: an
    anti-join keeps the untouched rows, a semi-join picks the touched ones.
    """
    keys = results.select(F.col("_nc"), F.col("_na")).distinct()
    untouched = cache.join(keys, _on(cache, keys), "left_anti").select(*columns)
    return untouched.unionByName(_changed(cache, results, merged))


def _on(c: DataFrame, k: DataFrame) -> Column:
    return (c["chain"] == k["_nc"]) & (c["destination_address"] == k["_na"])


def _changed(cache: DataFrame, results: DataFrame, merged: Callable[[], list[Column]]) -> DataFrame:
    """The merged rows of the result keys only."""
    keys = results.select(F.col("_nc"), F.col("_na")).distinct()
    touched = cache.join(keys, _on(cache, keys), "left_semi")
    return results.join(touched, _on(touched, results), "left").select(*merged())


def sanctions_upsert(cache: DataFrame, results: DataFrame, as_of=None, keep_on_error: bool = False,
                     changed_only: bool = False, folder: str | None = None) -> DataFrame:
    """Merge screening results into the sanctions cache by exact (chain, destination_address).

    ``results`` has ``chain, address, is_sanctioned, status, error_code``,
    one row per key. A result replaces flag, status and error and sets the
    check time to ``as_of``; other rows are unchanged. With
    ``keep_on_error`` a failed check keeps the stored flag. Idempotent:
    merging the same results again gives the same table. ``changed_only``
    returns just the rows of the result keys, as a change set. The results are
    written under ``folder``, by default a new one.
    """
    new = written(results, "sanctions_results", folder).select(F.col("chain").alias("_nc"), F.col("address").alias("_na"),
                         F.col("is_sanctioned").alias("_ns"), F.col("status").alias("_nst"),
                         F.col("error_code").alias("_ne"))

    def merged() -> list[Column]:
        flag = F.col("_ns")
        if keep_on_error:
            flag = F.when(F.col("_nst") == ERROR, F.coalesce(F.col("is_sanctioned"), F.lit(False))).otherwise(flag)
        return [F.col("_nc").alias("chain"), F.col("_na").alias("destination_address"), flag.alias("is_sanctioned"),
                F.col("_nst").alias("sanctions_status"), ts(as_of).alias("last_checked_at"),
                F.col("_ne").alias("last_error")]

    if changed_only:
        return _changed(cache.select(*SANCTIONS_COLUMNS), new, merged)
    return _merge(cache.select(*SANCTIONS_COLUMNS), new, merged, SANCTIONS_COLUMNS)


def address_age_upsert(cache: DataFrame, results: DataFrame, as_of=None, keep_on_error: bool = False,
                       changed_only: bool = False, folder: str | None = None) -> DataFrame:
    """Merge wallet-age results into the age cache; a stored first-seen time is kept.

    ``results`` has ``chain, address, age_hours, first_seen_at, status,
    error_code``, one row per key. Age, status and error come from the
    result, nulls included (unless ``keep_on_error`` and the check failed),
    the check time becomes ``as_of``, and ``first_seen_at`` keeps the stored
    value when there is one. ``changed_only`` returns just the rows of the
    result keys, as a change set. The results are written under ``folder``, by
    default a new one.
    """
    new = written(results, "age_results", folder).select(F.col("chain").alias("_nc"), F.col("address").alias("_na"),
                         F.col("age_hours").alias("_nh"), F.col("status").alias("_nst"),
                         F.col("first_seen_at").alias("_nf"), F.col("error_code").alias("_ne"))

    def merged() -> list[Column]:
        hours = F.col("_nh")
        if keep_on_error:
            hours = F.when(F.col("_nst") == ERROR, F.col("destination_age_hours")).otherwise(hours)
        return [F.col("_nc").alias("chain"), F.col("_na").alias("destination_address"),
                hours.alias("destination_age_hours"), F.col("_nst").alias("age_status"),
                F.coalesce(F.col("first_seen_at"), F.col("_nf")).alias("first_seen_at"),
                ts(as_of).alias("last_checked_at"), F.col("_ne").alias("last_error")]

    if changed_only:
        return _changed(cache.select(*AGE_COLUMNS), new, merged)
    return _merge(cache.select(*AGE_COLUMNS), new, merged, AGE_COLUMNS)


def due_sanctions_results(keys: DataFrame, sanctions_cache: DataFrame, responses: DataFrame,
                          as_of=None) -> DataFrame:
    """Screening results of the due keys, from the latest response for the address.

    The sanctions provider is asked by address alone, so any chain's
    response for the address serves. Due keys without a response get no
    result and stay as they are.
    """
    due = stale_sanctions_keys(keys, sanctions_cache, as_of)
    latest = latest_responses(responses, SANCTIONS, ["address"], as_of, due)
    screened = sanctions_screen(latest).select(F.col("address").alias("_ra"), "is_sanctioned", "status",
                                               "error_code")
    return due.join(screened, due["address"] == screened["_ra"], "inner").drop("_ra")


def due_age_results(keys: DataFrame, age_cache: DataFrame, responses: DataFrame, as_of=None) -> DataFrame:
    """Wallet-age results of the due keys; chains the provider cannot map fail before any call."""
    due = stale_age_keys(keys, age_cache, as_of)
    mapped = chain_name(F.col("chain")).isNotNull()
    unmapped = due.where(~mapped).select(
        "chain", "address", F.lit(None).cast("double").alias("age_hours"),
        F.lit(None).cast("timestamp").alias("first_seen_at"), F.lit(ERROR).alias("status"),
        F.concat(F.lit("UNMAPPED_CHAIN_"), F.col("chain")).alias("error_code"))
    read = age_results(responses, as_of, due).select(
        F.col("chain").alias("_rc"), F.col("address").alias("_ra"), "age_hours", "first_seen_at", "status",
        "error_code")
    callable_keys = due.where(mapped)
    answered = (callable_keys.join(read, (callable_keys["chain"] == read["_rc"])
                                   & (callable_keys["address"] == read["_ra"]), "inner").drop("_rc", "_ra"))
    return unmapped.unionByName(answered)


def enrich_addresses(keys: DataFrame, sanctions_cache: DataFrame, age_cache: DataFrame, responses: DataFrame,
                     as_of=None, keep_on_error: bool = False) -> tuple[DataFrame, DataFrame]:
    """(sanctions cache, age cache) after refreshing the due keys of ``keys``."""
    sanc = sanctions_upsert(sanctions_cache, due_sanctions_results(keys, sanctions_cache, responses, as_of),
                            as_of, keep_on_error)
    age = address_age_upsert(age_cache, due_age_results(keys, age_cache, responses, as_of), as_of, keep_on_error)
    return sanc, age


def caches_as_rows(sanctions_cache: DataFrame, age_cache: DataFrame) -> DataFrame:
    """Both caches as one frame with a ``cache`` column; columns a cache lacks are null."""
    s = sanctions_cache.select(F.lit(SANCTIONS).alias("cache"), *SANCTIONS_COLUMNS)
    a = age_cache.select(F.lit(ADDRESS_AGE).alias("cache"), *AGE_COLUMNS)
    return s.unionByName(a, allowMissingColumns=True).select(*CACHE_COLUMNS)


# A provider client: takes (chain, address, timeout_seconds) and returns
# (http_status, body); it raises on a transport failure or a timeout.
Client = Callable[[str | None, str | None, float], tuple[int, str]]


class Pace:
    """Spaces calls of several threads so that no more than ``per_second`` begin in a second."""

    def __init__(self, per_second: float | None):
        self._gap = 1 / per_second if per_second else 0.0
        self._next = time.monotonic()
        self._lock = threading.Lock()

    def wait(self) -> None:
        with self._lock:
            at = max(self._next, time.monotonic())
            self._next = at + self._gap
        time.sleep(max(0.0, at - time.monotonic()))


def _ask(client: Client, chain: str | None, address: str, timeout_seconds: float) -> tuple[int | None, str | None, str | None]:
    """Status, body and error code of one call."""
    begun = time.monotonic()
    try:
        status, body = client(chain, address, timeout_seconds)
    except Exception as exc:
        code = getattr(exc, "code", None)
        return None, None, f"HTTPError_{code}" if isinstance(code, int) else f"EXC_{type(exc).__name__}"
    if time.monotonic() - begun > timeout_seconds:
        return None, None, "EXC_timed out"
    return status, body, None if status == 200 else f"HTTP_{status}"


def provider_fetch(keys: DataFrame, sanctions_client: Client | None, age_client: Client | None,
                   timeout_seconds: float = PROVIDER_TIMEOUT_SECONDS, calls_at_once: int = 8,
                   calls_per_second: float | None = None) -> DataFrame:
    """Call each provider once per key that is due with it; failures become error codes, never exceptions.

    ``keys`` has ``chain`` and ``address``, and may have the flags ``sanctions_due`` and
    ``age_due``. Without a flag every key is due.

    Runs in ``mapInPandas`` on the executors. Every task has up to ``calls_at_once`` calls under way and
    begins at most ``calls_per_second``; repartition ``keys`` first to set the number of tasks. Codes:
    ``API_KEY_MISSING`` without a client, ``NO_ADDRESS``,
    ``UNMAPPED_CHAIN_<chain>`` (wallet age, before any call), ``HTTP_<n>``
    for another status, ``HTTPError_<n>`` for an exception with the HTTP status
    as its ``code``, ``EXC_<type>`` for any other and for a call slower than the timeout. Rows have the columns of the recorded service
    responses, so the readers above take them as they are once stored.
    """
    clients = {SANCTIONS: sanctions_client, ADDRESS_AGE: age_client}

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pace = Pace(calls_per_second)

        def answer(call: tuple) -> tuple:
            service, chain, address, name = call
            status, body, error = None, None, None
            if clients[service] is None:
                error = "API_KEY_MISSING"
            elif not address:
                error = "NO_ADDRESS"
            elif service == ADDRESS_AGE and name is None:
                error = f"UNMAPPED_CHAIN_{chain}"
            else:
                pace.wait()
            started = pd.Timestamp.now(tz="UTC")
            if error is None:
                status, body, error = _ask(clients[service], name if service == ADDRESS_AGE else chain, address, timeout_seconds)
            return service, chain, address, 1, started, status, body, error

        with ThreadPoolExecutor(calls_at_once) as pool:
            for pdf in batches:
                calls = [(service, chain, address, name) for chain, address, name, *due in pdf.itertuples(index=False, name=None)
                         for service, wanted in zip(clients, due) if wanted]
                yield pd.DataFrame(list(pool.map(answer, calls)), columns=[
                    "service", "chain", "address", "attempt", "requested_at", "http_status", "body", "error"])

    schema = ("service string, chain string, address string, attempt int, requested_at timestamp, "
              "http_status int, body string, error string")
    due = [(F.coalesce(F.col(c), F.lit(False)) if c in keys.columns else F.lit(True)).alias(c)
           for c in ("sanctions_due", "age_due")]
    rows = keys.select("chain", "address", chain_name(F.col("chain")).alias("chain_name"), *due).mapInPandas(fetch, schema)
    return rows.select(F.xxhash64("service", "chain", "address", "requested_at").alias("response_id"), "service",
                       "chain", "address", F.lit(None).cast("string").alias("txn_id"), "attempt", "requested_at",
                       "http_status", "body", "error")


def enrichment_coverage(images: DataFrame, sanctions_cache: DataFrame, age_cache: DataFrame, as_of=None) -> DataFrame:
    """Per chain, how many withdrawal destinations have fresh cache results at ``as_of``.

    ``images`` are typed row images; INSERT and UPDATE images with an
    address count. A result is fresh when its status is CHECKED and it was
    checked within the last 24 hours. Lookups are exact on (chain, address),
    as in the feature job, so a lower-case chain counts as uncovered.
    """
    since = ts(as_of, timedelta(hours=RECHECK_INTERVAL_HOURS))

    def fresh(cache: DataFrame, status: str, name: str) -> DataFrame:
        ok = (F.col(status) == CHECKED) & (F.col("last_checked_at") >= since)
        return cache.select(F.col("chain").alias(f"_{name}c"), F.col("destination_address").alias(f"_{name}a"),
                            F.coalesce(ok, F.lit(False)).alias(f"{name}_fresh"))

    w = images.where(F.col("op").isin("INSERT", "UPDATE") & F.col("address").isNotNull()).select("chain", "address")
    s = fresh(sanctions_cache, "sanctions_status", "s")
    a = fresh(age_cache, "age_status", "a")
    j = (w.join(s, (w["chain"] == s["_sc"]) & (w["address"] == s["_sa"]), "left")
         .join(a, (w["chain"] == a["_ac"]) & (w["address"] == a["_aa"]), "left"))
    return j.groupBy("chain").agg(
        F.count(F.lit(1)).alias("withdrawals"),
        F.count_if(F.coalesce(F.col("s_fresh"), F.lit(False))).alias("sanctions_fresh"),
        F.count_if(F.coalesce(F.col("a_fresh"), F.lit(False))).alias("age_fresh"),
        F.count_if(F.col("_sc").isNull() & F.col("_ac").isNull()).alias("not_cached"))
