"""Jobs that publish keyed tables: feature upserts, lookup refresh, key checks."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.time import as_datetime, ts
from tollgate.operators import devices as DV
from tollgate.operators import dimensions as D
from tollgate.operators import tables as TB
from tollgate.operators import upserts as UP
from tollgate.plans.features import feature_sources
from tollgate.session import apply_session_rules, run_all, run_dir, written
from tollgate.sources import cdc
from tollgate.sources.tables import Tables


def feature_upsert_job(spark: SparkSession, tables_dir: str, as_of=None, apply_deletes: bool = False) -> DataFrame:
    """Merge the feature rows of the change feed into the feature table.

    The merged table is written to a new folder (never over the table being
    read) and its key is checked for uniqueness before it is returned.
    """
    apply_session_rules(spark)
    t = Tables(spark, tables_dir)
    images = cdc.decoded_images(t.withdraw_messages)
    folder = run_dir(spark, "feature_upsert")
    changes = written(UP.feature_changes(images, feature_sources(t, as_of), apply_deletes), "changes", folder)
    merged = UP.feature_upsert(t.feature_store, changes)
    path = f"{folder}/feature_store"
    merged.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    TB.assert_unique(out, UP.FEATURE_KEY, "feature_store")
    return out


# The activity-derived lookup tables and their keys.
LOOKUP_KEYS = {
    "dim_fan_in_24h": "destination_address", "dim_deposit_fan_out_24h": "source_address", "dim_ip_stats_24h": "ip",
    "dim_device_density_24h": "device_id", "dim_ip_newness_24h": "ip", "dim_structuring_24h": "user_code",
    "dim_trade_volume_24h": "user_code", "dim_withdrawal_stats_90d": "user_code", "dim_last_deposit": "user_code",
    "dim_streaming_last_deposit": "user_code", "dim_last_trade": "user_code", "dim_last_login": "user_code",
    "dim_market_prices": "symbol",
}


def lookup_tables(activity: DataFrame, profiles: DataFrame, as_of=None, quarter: DataFrame | None = None,
                  latest: DataFrame | None = None) -> dict[str, DataFrame]:
    """The activity-derived lookup tables by name.

    ``activity`` may be cut to the last 24 hours if ``quarter`` has the last 90 days, and ``latest`` each
    account's latest times (``user_code``, ``kind``, ``event_time``).
    """
    quarter = activity if quarter is None else quarter
    latest = activity if latest is None else latest
    return {
        "dim_fan_in_24h": D.fan_in_24h(activity, as_of),
        "dim_deposit_fan_out_24h": D.deposit_fan_out_24h(activity, as_of),
        "dim_ip_stats_24h": D.ip_stats_24h(activity, as_of),
        "dim_device_density_24h": D.device_density_24h(activity, as_of),
        "dim_ip_newness_24h": D.ip_newness_24h(activity, profiles, as_of),
        "dim_structuring_24h": D.structuring_24h(activity, as_of),
        "dim_trade_volume_24h": D.trade_volume_24h(activity, as_of),
        "dim_withdrawal_stats_90d": D.withdrawal_stats_90d(quarter, as_of),
        "dim_last_deposit": D.last_deposit(latest, as_of),
        "dim_streaming_last_deposit": D.streaming_last_deposit(latest, as_of),
        "dim_last_trade": D.last_trade(latest, as_of),
        "dim_last_login": D.last_login(latest, as_of),
        "dim_market_prices": D.market_prices(activity, as_of),
    }


def publish_lookups(tables: dict[str, DataFrame], publish_dir: str, as_of=None) -> dict[str, str]:
    """Write each table into a new folder ``<publish_dir>/<name>/as_of=<time>.<run>``; returns the folders.

    A reader sees a table only once its write has committed, and what was published before, also for the
    same time, stays readable until then (``read_lookups`` picks the latest complete one).
    """
    stamp = f"{as_datetime(as_of):%Y-%m-%dT%H-%M-%SZ}.{time.time_ns()}"
    paths = {name: f"{publish_dir.rstrip('/')}/{name}/as_of={stamp}" for name in tables}

    def publish(name: str, table: DataFrame):
        return lambda: table.withColumn("as_of", ts(as_of)).write.parquet(paths[name])

    run_all([publish(name, table) for name, table in tables.items()])
    return paths


def dimension_refresh_job(spark: SparkSession, tables_dir: str, as_of=None, publish_dir: str | None = None) -> DataFrame:
    """Rebuild every activity-derived lookup table at ``as_of``, publish it, and return the row counts."""
    apply_session_rules(spark)
    t = Tables(spark, tables_dir)
    paths = publish_lookups(lookup_tables(t.account_activity, t.user_profiles, as_of),
                            publish_dir or run_dir(spark, "lookup_tables"), as_of)
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, path in paths.items()]
    return reduce(DataFrame.unionByName, counts)


def device_refresh_job(spark: SparkSession, tables_dir: str, as_of=None, new_hours: float = 24) -> DataFrame:
    """Write the device table with each account's latest login IP and device, one row per account."""
    apply_session_rules(spark)
    t = Tables(spark, tables_dir)
    table = written(DV.refreshed_devices(t.device_cache, t.account_activity, as_of, new_hours), "device_cache")
    TB.assert_unique(table, ["user_code"], "device_cache")
    return table


KEYED_INPUTS = {
    "user_profiles": ["user_code"],
    "device_cache": ["user_code"],
    "travel_flags": ["user_code"],
    "sanctions_cache": ["chain", "destination_address"],
    "age_cache": ["chain", "destination_address"],
    "feature_store": ["user_code", "txn_id"],
    "watchlist": ["list_name", "entity_type", "entity_value"],
}


def dimension_key_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key value that occurs more than once in a keyed input table."""
    t = Tables(spark, tables_dir)
    parts = [TB.duplicate_keys(getattr(t, name).select(*key), key, name) for name, key in KEYED_INPUTS.items()]
    return reduce(DataFrame.unionByName, parts)


LIST_NAMES = ["WHITELIST_USER", "WHITELIST_ADDRESS", "BLACKLIST_USER", "BLACKLIST_ADDRESS", "BLACKLIST_IP", "GREYLIST"]

SCAN_COLUMNS = (
    "create_at BIGINT, total_balance_sum DOUBLE, last_ip STRING, last_device_id STRING, session_risk_score INT, "
    "is_new_device BOOLEAN, is_new_ip BOOLEAN, structuring_count INT, fan_in_count INT, fan_out_count INT, "
    "avg_price DOUBLE, trade_vol_24h DOUBLE, distinct_users_24h INT, user_count INT, last_deposit_ts BIGINT, "
    "cluster_newness_ratio DOUBLE, avg_amount DOUBLE, stddev_amount DOUBLE, last_trade_ts BIGINT, "
    "last_login_ts BIGINT, is_impossible_travel BOOLEAN, is_sanctioned BOOLEAN, sanctions_status STRING, "
    "destination_age_hours DOUBLE, age_status STRING, status STRING, expires_at TIMESTAMP"
)


def dimension_scan_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every row of every keyed lookup table, with the number of rows that share its key.

    Shows what the feature job can find, and which keys are not unique. Rows
    with a null key cannot be found and are left out; inactive list entries stay.
    """
    apply_session_rules(spark)
    t = Tables(spark, tables_dir)
    tables = [(F.lit(name), table, [LOOKUP_KEYS[name]]) for name, table in
              lookup_tables(t.account_activity, t.user_profiles, as_of).items()]
    tables += [(F.lit(name), getattr(t, name), KEYED_INPUTS[name])
               for name in ("user_profiles", "device_cache", "travel_flags", "sanctions_cache", "age_cache")]
    listed = t.watchlist.where(F.col("list_name").isin(LIST_NAMES))
    grey = F.col("list_name") == "GREYLIST"
    tables += [(F.col("list_name"), listed.where(~grey), ["entity_value"]),
               (F.col("list_name"), listed.where(grey), ["entity_value", "entity_type"])]

    def scan(name, table: DataFrame, key: list[str]) -> DataFrame:
        second = F.col(key[1]) if len(key) > 1 else F.lit(None)
        values = [(F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c)
                  for c, kind in (item.split() for item in SCAN_COLUMNS.split(", "))]
        return table.dropna(subset=key).select(name.alias("table_name"), F.col(key[0]).cast("string").alias("key_1"),
                                               second.cast("string").alias("key_2"), *values)

    rows = written(reduce(DataFrame.unionByName, [scan(*table) for table in tables]), "scanned")
    key = ["table_name", "key_1", "key_2"]
    repeated = written(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("key_rows")).where("key_rows > 1"), "repeated_keys")
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(repeated[k]) for k in key])
    return rows.join(repeated, same, "left").select(*[rows[k] for k in key],
                                                    F.coalesce("key_rows", F.lit(1)).cast("long").alias("key_rows"),
                                                    *rows.columns[len(key):])


def read_lookups(spark: SparkSession, publish_dir: str) -> dict[str, DataFrame]:
    """The latest committed snapshot of every published lookup table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for name in LOOKUP_KEYS:
        folder = jvm.org.apache.hadoop.fs.Path(f"{publish_dir.rstrip('/')}/{name}")
        fs = folder.getFileSystem(conf)
        snaps = sorted(st.getPath().getName() for st in fs.listStatus(folder)
                       if st.getPath().getName().startswith("as_of=")
                       and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
        if not snaps:
            raise FileNotFoundError(f"no committed snapshot of {name} in {publish_dir}")
        out[name] = spark.read.parquet(f"{publish_dir.rstrip('/')}/{name}/{snaps[-1]}")
    return out
