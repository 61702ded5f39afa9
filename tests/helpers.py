"""Small frames with the input tables' schemas, for hand-built test rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from tollgate.sources.tables import SCHEMAS, schema_of

AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)
AS_OF_MS = int(AS_OF.timestamp() * 1000)


def at(**delta) -> datetime:
    """``as_of`` shifted by a timedelta given as keyword arguments."""
    return AS_OF + timedelta(**delta)


def frame(spark, table: str, rows: list[dict]):
    schema = schema_of(SCHEMAS[table])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def image_frame(spark, rows: list[dict]):
    """Typed withdrawal row images, as the change-feed decoder returns them."""
    ddl = ("topic_partition INT, msg_offset BIGINT, pos INT, broker_ts TIMESTAMP, op STRING, id BIGINT, "
           "code BIGINT, user_code BIGINT, create_at BIGINT, withdraw_amount STRING, address STRING, "
           "withdraw_currency STRING, exchange_rate STRING, chain STRING")
    schema = schema_of(ddl)
    full = []
    for i, r in enumerate(rows):
        base = {"topic_partition": 0, "msg_offset": i, "pos": 0, "op": "INSERT", "id": 100 + i}
        base.update(r)
        full.append(tuple(base.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)
