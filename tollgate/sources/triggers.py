"""Handler payloads: trigger batches of change messages and direct requests.

A trigger payload is a JSON list of records ``{"value": v}`` where ``v`` is
a change message as base64 text, as JSON text, or embedded as an object. A
direct request is ``{"body": ..., "isBase64Encoded": ...}`` whose body holds
JSON or form fields, or a bare JSON object. Everything is decoded with
column expressions (``try_parse_json``, ``try_to_binary``,
``try_validate_utf8``, higher-order functions), so a bad record becomes a
labelled row instead of a failed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions import json as J

TRIGGER_HANDLERS = ("enrichment", "decision_trigger")
HTTP_HANDLER = "decision_http"

INVALID_EVENT = "INVALID_EVENT"
SKIP_NOT_LIST = "SKIP_NOT_LIST"


def trigger_batch_unnest(invocations: DataFrame) -> DataFrame:
    """One row per record of each trigger payload, or one reject row per payload.

    A payload that is not JSON is ``INVALID_EVENT``; JSON that is not a list
    is ``SKIP_NOT_LIST``. Records that are not objects, or whose ``value``
    is null or missing, are dropped. ``value`` is the member's text when it
    is a JSON string, else its JSON text; ``value_is_object`` tells which.
    """
    p = J.parse("payload")
    reason = F.when(p.isNull(), F.lit(INVALID_EVENT)).when(~J.is_array(p), F.lit(SKIP_NOT_LIST))
    slots = (F.when(J.is_array(p), F.transform(J.as_array(p), lambda r: F.struct(
        r.alias("rec"), F.lit(None).cast("string").alias("reason"))))
        .otherwise(F.array(F.struct(F.lit(None).cast("variant").alias("rec"), reason.alias("reason")))))
    exploded = (invocations.where(F.col("handler").isin(*TRIGGER_HANDLERS))
                .select("invocation_id", "handler", F.posexplode(slots).alias("rec_pos", "slot")))
    rec = F.col("slot.rec")
    val = J.member(rec, "value")
    return (exploded
            .where(F.col("slot.reason").isNotNull() | (J.is_object(rec) & ~J.is_json_null(val)))
            .select("invocation_id", "handler",
                    F.when(F.col("slot.reason").isNull(), F.col("rec_pos")).cast("int").alias("rec_pos"),
                    J.scalar_text(val).alias("value"),
                    F.when(F.col("slot.reason").isNull(), J.is_object(val)).alias("value_is_object"),
                    F.col("slot.reason").alias("reject_reason")))



def cdc_payload_decode(records: DataFrame) -> DataFrame:
    """Decode each trigger record into a change message.

    Keeps ``msg`` (VARIANT) for the steps after it, plus ``object_rows``,
    the number of JSON objects in its ``data`` list.
    """
    text64 = F.try_validate_utf8(F.try_to_binary(F.col("value"), F.lit("base64")).cast("string"))
    parsed = (records.where(F.col("reject_reason").isNull())
              .select("invocation_id", "handler", "rec_pos", J.parse(text64).alias("_b64"), J.parse("value").alias("_plain"))
              .select("*", J.is_object(F.col("_b64")).alias("_b64_ok"), J.is_object(F.col("_plain")).alias("_plain_ok")))
    decoded = parsed.select(
        "invocation_id", "handler", "rec_pos",
        F.when(F.col("_b64_ok"), F.col("_b64")).when(F.col("_plain_ok"), F.col("_plain")).alias("msg"),
        F.when(F.col("_b64_ok"), F.lit("BASE64")).when(F.col("_plain_ok"), F.lit("JSON")).alias("decoded_from"))
    decoded = decoded.select("*", J.member(F.col("msg"), "data").alias("_data"))
    decoded = decoded.select("*", J.as_array(F.col("_data")).alias("_rows"))
    rows = F.col("_rows")
    return decoded.select(
        "invocation_id", "handler", "rec_pos", "decoded_from",
        F.col("decoded_from").isNull().alias("invalid"),
        J.as_string(J.member(F.col("msg"), "type")).alias("msg_type"),
        F.when(rows.isNotNull(), F.size(rows)).cast("int").alias("row_count"),
        F.when(rows.isNotNull(), F.size(F.filter(rows, J.is_object))).otherwise(F.lit(0))
        .cast("int").alias("object_rows"),
        "msg",
    )


def is_insert(msg_type: Column) -> Column:
    """Kept by the insert-only filter: type missing, empty or exactly INSERT."""
    return msg_type.isNull() | msg_type.isin("", "INSERT")


def insert_only_filter(decoded: DataFrame) -> DataFrame:
    """Decoded messages of type INSERT, empty or missing; case and spaces count."""
    return decoded.where(~F.col("invalid") & is_insert(F.col("msg_type")))


def cdc_rows_explode(decoded: DataFrame, first_only: bool = False) -> DataFrame:
    """Row images of decoded messages, one per JSON object in ``data``.

    With ``first_only`` only row 0 of record 0 of each invocation is kept,
    the way the decision trigger reads a batch.
    """
    rows = (decoded.where(~F.col("invalid"))
            .select("invocation_id", "handler", "rec_pos", "msg_type",
                    F.posexplode(J.as_array(J.member(F.col("msg"), "data"))).alias("row_pos", "row"))
            .where(J.is_object(F.col("row"))))
    if first_only:
        rows = rows.where((F.col("rec_pos") == 0) & (F.col("row_pos") == 0))
    return rows.select("invocation_id", "handler", "rec_pos", F.col("row_pos").cast("int").alias("row_pos"),
                       "msg_type", F.to_json("row").alias("row_json"), "row")


_FORM_FIELDS = """
aggregate(
  filter(split({text}, '&'), x -> instr(x, '=') > 0 AND length(substr(x, instr(x, '=') + 1)) > 0),
  cast(map() AS map<string, string>),
  (acc, x) -> CASE
    WHEN map_contains_key(acc, coalesce(try_url_decode(substr(x, 1, instr(x, '=') - 1)),
                                        substr(x, 1, instr(x, '=') - 1))) THEN acc
    ELSE map_concat(acc, map(
      coalesce(try_url_decode(substr(x, 1, instr(x, '=') - 1)), substr(x, 1, instr(x, '=') - 1)),
      coalesce(try_url_decode(substr(x, instr(x, '=') + 1)), substr(x, instr(x, '=') + 1))))
  END)
"""


def form_fields(text_sql: str) -> Column:
    """``a=1&b=2`` as a map: URL-decoded, blank values skipped, first value of a name wins."""
    return F.expr(_FORM_FIELDS.format(text=text_sql))


def request_log_normalize(invocations: DataFrame) -> DataFrame:
    """Each direct request as a JSON field map, or ``parse_error``.

    A ``body`` member is read (base64-decoded first when
    ``isBase64Encoded`` is true) as a JSON object when it parses as one,
    else as form fields. Without a body the object itself is the map.
    """
    p = J.parse("payload")
    body = J.member(p, "body")
    base = invocations.where(F.col("handler") == HTTP_HANDLER).select(
        "invocation_id", p.alias("_p"),
        (J.is_object(p) & body.isNotNull()).alias("_has_body"),
        F.when(J.is_string(body), J.as_string(body)).when(J.is_json_null(body), F.lit(""))
        .otherwise(F.to_json(body)).alias("_body"),
        F.coalesce(F.try_variant_get(p, "$.isBase64Encoded", "boolean"), F.lit(False)).alias("_b64"))
    need64 = F.col("_has_body") & F.col("_b64") & (F.col("_body") != "")
    decoded64 = F.try_validate_utf8(F.try_to_binary(F.col("_body"), F.lit("base64")).cast("string"))
    staged = base.select(
        "invocation_id", "_p", "_has_body",
        F.when(need64, decoded64).otherwise(F.col("_body")).alias("_text"),
        (need64 & decoded64.isNull()).alias("_bad64"))
    j = J.parse("_text")
    fields = (F.when(~J.is_object(F.col("_p")), F.lit(None).cast("string"))
              .when(~F.col("_has_body"), F.to_json(F.col("_p")))
              .when(F.col("_bad64"), F.lit(None).cast("string"))
              .when(J.is_object(j), F.to_json(j))
              .otherwise(F.to_json(form_fields("_text"))))
    error = ~J.is_object(F.col("_p")) | (F.col("_has_body") & F.col("_bad64"))
    return staged.select("invocation_id", fields.alias("fields_json"), error.alias("parse_error"))
