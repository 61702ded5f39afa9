"""Schemas of the input tables and a reader that applies them.

Every table is read with an explicit schema, so a drifting file fails at
read time instead of deep inside a join, and Parquet column pruning and
filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_TYPES = {"STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(), "DOUBLE": DoubleType(),
          "BOOLEAN": BooleanType(), "TIMESTAMP": TimestampType()}


def schema_of(ddl: str) -> StructType:
    """StructType of a flat ``name TYPE, ...`` column list."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

FEATURE_COLUMNS_DDL = (
    "user_code STRING, txn_id STRING, deposit_fan_out INT, withdrawal_fan_in INT, ip_density INT, "
    "device_density INT, cluster_newness_ratio DOUBLE, is_new_device BOOLEAN, is_new_ip BOOLEAN, "
    "is_impossible_travel BOOLEAN, time_since_critical_event DOUBLE, withdrawal_ratio DOUBLE, "
    "session_risk_score INT, is_sanctioned BOOLEAN, kyc_limit_utilization DOUBLE, source_risk_score INT, "
    "destination_age_hours INT, passthrough_turnover DOUBLE, structuring_velocity INT, account_maturity INT, "
    "is_round_number BOOLEAN, abnormal_pnl DOUBLE, days_since_whitelist_add DOUBLE, "
    "hours_since_fiat_deposit DOUBLE, arbitrage_flag DOUBLE, update_time TIMESTAMP, destination_address STRING, "
    "withdrawal_deviation DOUBLE, rapid_cycling BOOLEAN, time_since_user_login INT, withdrawal_amount DOUBLE, "
    "sanctions_status STRING, age_status STRING, user_whitelisted BOOLEAN, address_whitelisted BOOLEAN, "
    "user_blacklisted BOOLEAN, address_blacklisted BOOLEAN, ip_blacklisted BOOLEAN, user_greylisted BOOLEAN, "
    "address_greylisted BOOLEAN, ip_greylisted BOOLEAN, withdraw_currency STRING, chain STRING"
)

SCHEMAS: dict[str, str] = {
    "withdraw_messages": "topic_partition INT, msg_offset BIGINT, broker_ts TIMESTAMP, msg_key STRING, value STRING",
    "handler_invocations": "invocation_id BIGINT, handler STRING, received_at TIMESTAMP, payload STRING",
    "user_profiles": "user_code BIGINT, create_at BIGINT, google_auth_code STRING, total_balance_sum DOUBLE",
    "device_cache": ("user_code BIGINT, last_ip STRING, last_device_id STRING, session_risk_score INT, "
                     "is_root BOOLEAN, is_emulator BOOLEAN, is_new_device BOOLEAN, is_new_ip BOOLEAN"),
    "travel_flags": "user_code BIGINT, is_impossible_travel BOOLEAN, last_withdraw_event BIGINT",
    "account_activity": ("activity_id BIGINT, user_code BIGINT, kind STRING, event_time TIMESTAMP, "
                         "ingested_at TIMESTAMP, amount DOUBLE, symbol STRING, price DOUBLE, chain STRING, "
                         "address STRING, ip STRING, device_id STRING"),
    "watchlist": ("entry_id BIGINT, list_name STRING, entity_type STRING, entity_value STRING, chain STRING, "
                  "note STRING, created_at TIMESTAMP, expires_at TIMESTAMP, status STRING"),
    "sanctions_cache": ("chain STRING, destination_address STRING, is_sanctioned BOOLEAN, "
                        "sanctions_status STRING, last_checked_at TIMESTAMP, last_error STRING"),
    "age_cache": ("chain STRING, destination_address STRING, destination_age_hours DOUBLE, age_status STRING, "
                  "first_seen_at TIMESTAMP, last_checked_at TIMESTAMP, last_error STRING"),
    "service_responses": ("response_id BIGINT, service STRING, chain STRING, address STRING, txn_id STRING, "
                          "attempt INT, requested_at TIMESTAMP, http_status INT, body STRING, error STRING"),
    "feature_store": FEATURE_COLUMNS_DDL,
    "risk_rules": ("rule_id INT, rule_name STRING, logic_expression STRING, action STRING, narrative STRING, "
                   "priority INT, status STRING"),
}

FEATURE_SCHEMA: StructType = schema_of(FEATURE_COLUMNS_DDL)
FEATURE_COLUMNS: list[str] = FEATURE_SCHEMA.fieldNames()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables from ``tables_dir`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream one table's files in arrival order, with its schema.

    A table stored as a folder of files is streamed as it grows; a table
    stored as a single file is picked out of ``tables_dir`` by name. A micro-batch
    takes at most ``max_files_per_trigger`` files, so a long history becomes many batches.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).watchlist``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
