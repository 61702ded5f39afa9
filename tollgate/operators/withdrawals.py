"""The withdrawal table of the source database, rebuilt from its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators import tables as TB
from tollgate.sources import cdc

KEY = ["id"]

# Newest last: the time of the change in the source database, then where its message lies in the feed.
ORDER = ["es", "src_broker_ts", "src_msg_offset", "src_topic_partition", "src_pos"]

COLUMNS = ("id BIGINT, code BIGINT, user_code BIGINT, create_at BIGINT, withdraw_amount STRING, address STRING, "
           "withdraw_currency STRING, exchange_rate STRING, chain STRING, status STRING, es BIGINT")


def withdrawal_changes(messages: DataFrame) -> DataFrame:
    """The newest change of each withdrawal in some messages, a deletion as a tombstone.

    Images without an id, and those of other message types than INSERT, UPDATE and DELETE,
    change nothing. A missing ``es`` counts as the oldest time.
    """
    images = cdc.cdc_typed_rows(messages, with_state=True)
    known = images.where(F.col("id").isNotNull() & F.col("op").isin("INSERT", "UPDATE", "DELETE"))
    source = [F.col(c).alias(f"src_{c}") for c in ("broker_ts", "msg_offset", "topic_partition", "pos")]
    rows = known.select(*[item.split()[0] for item in COLUMNS.split(", ")], *source, (F.col("op") == "DELETE").alias(TB.DELETED))
    return TB.latest_per_key(rows, KEY, ORDER)
