"""Lookup tables kept current from the activity ledger as it arrives.

Arriving rows are kept by the day they happened, and the latest times of each account by day as well.
A refresh reads the days that its windows touch and one row per account, kind and earlier day, so it never
reads the ledger's history. Copies of a row are equal, and both states ignore them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.time import as_datetime
from tollgate.operators import dimensions as D
from tollgate.operators import tables as TB
from tollgate.plans.tables import LOOKUP_KEYS, lookup_tables, publish_lookups, read_lookups
from tollgate.session import apply_session_rules, run_dir
from tollgate.sources.tables import SCHEMAS, Tables, read_stream
from tollgate.streaming.runner import run

VALUES = ("structuring_count INT, fan_in_count INT, fan_out_count INT, avg_price DOUBLE, trade_vol_24h DOUBLE, "
          "distinct_users_24h INT, user_count INT, last_deposit_ts BIGINT, cluster_newness_ratio DOUBLE, avg_amount DOUBLE, "
          "stddev_amount DOUBLE, last_trade_ts BIGINT, last_login_ts BIGINT")

LATEST_KEY = ["user_code", "kind", "day"]


def _day(time) -> int:
    return as_datetime(time).toordinal() - 719163


class ActivityState:
    """The ledger as it has arrived: rows by day, and each account's latest time of each kind and day."""

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 50):
        self.spark = spark
        self.rows = TB.ChangeLog(spark, f"{folder}/activity")
        none = spark.createDataFrame([], "user_code BIGINT, kind STRING, day INT, event_time TIMESTAMP")
        self.latest = TB.KeyedTable(spark, none, f"{folder}/latest", LATEST_KEY, ["latest"], compact_every)

    def add(self, batch_id: int, batch: DataFrame) -> None:
        dated = batch.distinct().withColumn("day", F.unix_date(F.to_date("event_time")))
        self.rows.write(batch_id, dated.repartition("day", F.pmod("activity_id", F.lit(8))), partition_by=["day"])
        written = self.rows.read(before=batch_id + 1, after=batch_id - 1)
        times = written.groupBy(*LATEST_KEY).agg(F.max("event_time").alias("event_time"))
        self.latest.write(batch_id, times.select("*", F.col("event_time").alias("latest"), F.lit(False).alias(TB.DELETED)))

    def lookups(self, profiles: DataFrame, as_of, before: int | None = None) -> dict[str, DataFrame]:
        """All lookup tables at ``as_of``."""
        rows = self.rows.read(before)
        if rows is None:
            rows = self.spark.createDataFrame([], SCHEMAS["account_activity"]).withColumn("day", F.lit(0))
        today, now = F.lit(_day(as_of)), as_datetime(as_of)
        past = self.latest.current(before).where(F.col("day") < today)
        columns = ["user_code", "kind", "event_time"]
        return lookup_tables(rows.where(F.col("day") >= _day(now - D.DAY)), profiles, as_of,
                             quarter=rows.where(F.col("day") >= _day(now - D.QUARTER)),
                             latest=past.select(columns).unionByName(rows.where(F.col("day") >= today).select(columns)))


def stream_dimensions(spark: SparkSession, tables_dir: str, as_of=None, state_dir: str | None = None,
                      every: str | None = None, compact_every: int = 50, max_files: int = 1000) -> DataFrame:
    """Keep all activity-derived lookup tables current and return them as rows of one table.

    After every micro-batch the tables are published under ``<state_dir>/lookups``, where
    ``stream_features`` finds them (``lookups_dir``). A run at a later ``as_of`` publishes them anew even if nothing arrived.
    Returns ``table_name``, ``key_1`` (the key as text) and the tables' values; rows without a key are left out.
    """
    apply_session_rules(spark)
    folder = state_dir or run_dir(spark, "stream_dimensions")
    state = ActivityState(spark, folder, compact_every)
    published = []

    def refresh(batch: DataFrame, batch_id: int) -> None:
        state.add(batch_id, batch)
        publish_lookups(state.lookups(Tables(spark, tables_dir).user_profiles, as_of, before=batch_id + 1), f"{folder}/lookups", as_of)
        published.append(batch_id)

    run(read_stream(spark, tables_dir, "account_activity", max_files), refresh, f"{folder}/checkpoint", every)
    if not published:
        publish_lookups(state.lookups(Tables(spark, tables_dir).user_profiles, as_of), f"{folder}/lookups", as_of)

    def scan(name: str, table: DataFrame) -> DataFrame:
        values = [(F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c)
                  for c, kind in (item.split() for item in VALUES.split(", "))]
        key = F.col(LOOKUP_KEYS[name])
        return table.where(key.isNotNull()).select(F.lit(name).alias("table_name"), key.cast("string").alias("key_1"), *values)

    return reduce(DataFrame.unionByName, [scan(*item) for item in read_lookups(spark, f"{folder}/lookups").items()])
