"""Feature table upserts by (user_code, txn_id).

For a key written several times the row from the latest message wins,
ordered by ``broker_ts``, then ``msg_offset``, then ``pos``. The order key
is kept with every change so that change sets written by different batches
merge correctly whatever order they were written in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators import features as FT
from tollgate.operators import tables as TB
from tollgate.sources.tables import FEATURE_COLUMNS

FEATURE_KEY = ["user_code", "txn_id"]
ORDER = ["src_broker_ts", "src_msg_offset", "src_pos"]


def feature_changes(images: DataFrame, src: FT.FeatureSources, apply_deletes: bool = False) -> DataFrame:
    """Feature rows of INSERT and UPDATE images with their order key.

    With ``apply_deletes`` a DELETE image of a user with a profile adds a
    tombstone for its key.
    """
    order = [F.col("broker_ts").alias("src_broker_ts"), F.col("msg_offset").alias("src_msg_offset"),
             F.col("pos").alias("src_pos")]
    kept = images.where(F.col("op").isin("INSERT", "UPDATE"))
    rows = FT.attach_all(kept, src).select(*FT.feature_row(src.as_of), *order, F.lit(False).alias(TB.DELETED))
    if not apply_deletes:
        return rows
    profiles = src.profiles.select("user_code")
    deletes = (images.where(F.col("op") == "DELETE").join(profiles, "user_code", "left_semi")
               .select(*[c.alias(n) for n, c in FT.feature_keys().items()], *order))
    return rows.unionByName(TB.tombstones(deletes, rows.columns[:-1], FEATURE_KEY, ORDER))


def feature_upsert(target: DataFrame, changes: DataFrame) -> DataFrame:
    """The feature table after applying ``changes`` (latest change per key wins)."""
    return TB.merge_on_read(target.select(*FEATURE_COLUMNS), changes, FEATURE_KEY, ORDER)
