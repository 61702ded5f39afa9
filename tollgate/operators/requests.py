"""From decoded handler input to decision requests and enrichment keys.

Truthiness follows the handlers' contract: a field counts when it is not
null, not ``''``, not numeric 0 and not false; the string ``"0"`` counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions import json as J
from tollgate.session import work_dir
from tollgate.sources import triggers as T

SKIPPED_INVALID_VALUE = "SKIPPED_INVALID_VALUE"
SKIPPED_NON_INSERT = "SKIPPED_NON_INSERT"
SKIPPED_EMPTY_DATA = "SKIPPED_EMPTY_DATA"
SKIPPED_NO_USER_CODE = "SKIPPED_NO_USER_CODE"
PARSE_ERROR = "PARSE_ERROR"
MISSING_USER_CODE = "MISSING_USER_CODE"

REQUEST_KEY = ["invocation_id", "rec_pos", "row_pos"]

# Field names read from a trigger row image and from a direct request, in
# order of preference.
TRIGGER_USER_FIELDS = ["user_code", "userCode"]
TRIGGER_TXN_FIELDS = ["code", "transaction_id", "id"]
HTTP_USER_FIELDS = ["user_code"]
HTTP_TXN_FIELDS = ["txn_id", "txnId", "code", "id"]

# Enrichment key fields, in order of preference.
ADDRESS_FIELDS = ["address", "withdraw_address"]
CHAIN_FIELDS = ["chain", "network", "withdraw_chain", "withdraw_currency"]

# Wallet-age provider chain names by upper-case chain code.
CHAIN_NAMES = {"BTC": "bitcoin", "ETH": "ethereum", "TRX": "tron", "LTC": "litecoin", "BCH": "bitcoin-cash"}


class TriggerInput:
    """The decoding stages of handler payloads, computed once and shared.

    Decoded records and parsed direct requests are checkpointed: several
    outputs (requests, rejects, counts) read them, and filters on decoded
    columns then apply to stored values instead of being pushed down into,
    and re-evaluating, the whole decoding expression. (Records need no
    checkpoint: filters on exploded columns stop at the explode.)
    """

    def __init__(self, invocations: DataFrame):
        work_dir(invocations.sparkSession)
        # A delivery that is repeated has the same id and counts once.
        self.invocations = invocations.dropDuplicates(["invocation_id"])
        self.records = T.trigger_batch_unnest(self.invocations)
        self.decoded = T.cdc_payload_decode(self.records).checkpoint()
        self.rows = T.cdc_rows_explode(self.decoded)
        self._http: DataFrame | None = None

    @property
    def http(self) -> DataFrame:
        """Parsed direct requests."""
        if self._http is None:
            self._http = T.request_log_normalize(self.invocations).checkpoint()
        return self._http

    def kept_rows(self, handler: str) -> DataFrame:
        """Row images of one handler whose message passes the insert-only filter."""
        return self.rows.where((F.col("handler") == handler) & T.is_insert(F.col("msg_type")))

    def record_rejects(self, handler: str) -> DataFrame:
        """Payload and record rejects of one handler, before any row image exists."""
        payload = (self.records.where((F.col("handler") == handler) & F.col("reject_reason").isNotNull())
                   .select("invocation_id", F.lit(None).cast("int").alias("rec_pos"),
                           F.col("reject_reason").alias("reason")))
        d = self.decoded.where(F.col("handler") == handler)
        reason = (F.when(F.col("invalid"), F.lit(SKIPPED_INVALID_VALUE))
                  .when(~T.is_insert(F.col("msg_type")), F.lit(SKIPPED_NON_INSERT))
                  .when(F.col("object_rows") == 0, F.lit(SKIPPED_EMPTY_DATA)))
        records = d.select("invocation_id", "rec_pos", reason.alias("reason")).where(F.col("reason").isNotNull())
        return payload.unionByName(records)


def trigger_request_keys(rows: DataFrame) -> DataFrame:
    """Request keys of decision trigger row images."""
    staged, f = J.Fields.add(rows.select("invocation_id", "rec_pos", "row_pos", "row"), F.col("row"),
                             TRIGGER_USER_FIELDS + TRIGGER_TXN_FIELDS, "_k_")
    return staged.select("invocation_id", "rec_pos", "row_pos", F.lit("TRIGGER").alias("source"),
                         f.first_truthy_text(TRIGGER_USER_FIELDS).alias("user_code"),
                         f.first_truthy_text(TRIGGER_TXN_FIELDS).alias("txn_id"))


def http_request_keys(requests: DataFrame) -> DataFrame:
    """Request keys of parsed direct requests."""
    parsed = (requests.where(~F.col("parse_error"))
              .select("invocation_id", J.parse("fields_json").alias("_fields")))
    staged, f = J.Fields.add(parsed, F.col("_fields"), HTTP_USER_FIELDS + HTTP_TXN_FIELDS, "_k_")
    return staged.select("invocation_id", F.lit(0).alias("rec_pos"), F.lit(0).alias("row_pos"),
                         F.lit("HTTP").alias("source"),
                         f.first_truthy_text(HTTP_USER_FIELDS).alias("user_code"),
                         f.first_truthy_text(HTTP_TXN_FIELDS).alias("txn_id"))


def request_keys(invocations: DataFrame, trig: TriggerInput | None = None) -> DataFrame:
    """``(user_code, txn_id)`` of every trigger row image and direct request."""
    trig = trig or TriggerInput(invocations)
    from_trigger = trigger_request_keys(trig.kept_rows("decision_trigger"))
    from_http = http_request_keys(trig.http)
    return from_trigger.unionByName(from_http)


def reject_routing(invocations: DataFrame, trig: TriggerInput | None = None) -> DataFrame:
    """Every decision input with its reject reason; accepted requests have none."""
    trig = trig or TriggerInput(invocations)
    pre = (trig.record_rejects("decision_trigger")
           .select("invocation_id", "rec_pos", F.lit(None).cast("int").alias("row_pos"),
                   F.lit("decision_trigger").alias("handler"), "reason"))
    trig_rows = (trigger_request_keys(trig.kept_rows("decision_trigger"))
                 .select(*REQUEST_KEY, F.lit("decision_trigger").alias("handler"),
                         F.when(F.col("user_code").isNull(), F.lit(SKIPPED_NO_USER_CODE)).alias("reason")))
    http = trig.http
    http_errors = (http.where(F.col("parse_error"))
                   .select("invocation_id", F.lit(None).cast("int").alias("rec_pos"),
                           F.lit(None).cast("int").alias("row_pos"), F.lit(T.HTTP_HANDLER).alias("handler"),
                           F.lit(PARSE_ERROR).alias("reason")))
    http_rows = (http_request_keys(http)
                 .select(*REQUEST_KEY, F.lit(T.HTTP_HANDLER).alias("handler"),
                         F.when(F.col("user_code").isNull(), F.lit(MISSING_USER_CODE)).alias("reason")))
    return pre.unionByName(trig_rows).unionByName(http_errors).unionByName(http_rows)


def accepted_requests(invocations: DataFrame, trig: TriggerInput | None = None) -> DataFrame:
    """Request keys that carry a user code: the requests to decide."""
    return request_keys(invocations, trig).where(F.col("user_code").isNotNull())


def enrichment_rejects(invocations: DataFrame, trig: TriggerInput | None = None) -> DataFrame:
    """Enrichment inputs that were not processed, with the reason."""
    trig = trig or TriggerInput(invocations)
    return trig.record_rejects("enrichment")


def address_key_normalize(rows: DataFrame) -> DataFrame:
    """``(chain, address)`` of each enrichment row image, or ``SKIP_NO_ADDRESS``."""
    staged, f = J.Fields.add(rows.select("invocation_id", "rec_pos", "row_pos", "row"), F.col("row"),
                             ADDRESS_FIELDS + CHAIN_FIELDS, "_a_")
    keyed = staged.select("invocation_id", "rec_pos", "row_pos",
                          F.upper(F.coalesce(f.first_truthy_text(CHAIN_FIELDS), F.lit("UNKNOWN"))).alias("chain"),
                          f.first_truthy_text(ADDRESS_FIELDS).alias("address"))
    return keyed.select("*", F.when(F.col("address").isNull(), F.lit("SKIP_NO_ADDRESS"))
                        .otherwise(F.lit("OK")).alias("status"))


def enrichment_keys(invocations: DataFrame, trig: TriggerInput | None = None) -> DataFrame:
    """Normalised keys of every enrichment row image."""
    trig = trig or TriggerInput(invocations)
    return address_key_normalize(trig.kept_rows("enrichment"))


def enrichment_row_count(invocations: DataFrame, trig: TriggerInput | None = None) -> DataFrame:
    """Row images handled per enrichment invocation, skipped ones included."""
    keys = enrichment_keys(invocations, trig)
    counts = keys.groupBy("invocation_id").agg(F.count(F.lit(1)).alias("handled_rows"))
    inv = invocations.where(F.col("handler") == "enrichment").select("invocation_id").distinct()
    return (inv.join(counts, "invocation_id", "left")
            .select("invocation_id", F.coalesce(F.col("handled_rows"), F.lit(0)).cast("bigint").alias("handled_rows")))


def chain_name(chain) -> F.Column:
    """Provider chain name of a chain code, case-insensitive; null when unmapped."""
    pairs = []
    for code, name in CHAIN_NAMES.items():
        pairs += [F.lit(code), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), F.upper(chain))


def chain_name_map(keys: DataFrame) -> DataFrame:
    """Provider chain name, or ``UNMAPPED_CHAIN_<chain>``, per distinct chain of usable keys."""
    chains = keys.where(F.col("status") == "OK").select("chain").distinct()
    name = chain_name(F.col("chain"))
    return chains.select("chain", name.alias("chain_name"),
                         F.when(name.isNull(), F.concat(F.lit("UNMAPPED_CHAIN_"), F.col("chain"))).alias("error"))
