"""The device table, brought up to date from logins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.time import ts
from tollgate.operators import dimensions as D

DEVICE_COLUMNS = ["user_code", "last_ip", "last_device_id", "session_risk_score", "is_root", "is_emulator", "is_new_device", "is_new_ip"]


def latest_sightings(logins: DataFrame, column: str, as_of, new_hours: float) -> DataFrame:
    """Each account's latest value of ``column`` and whether it was first seen within ``new_hours``.

    Logins are first reduced to one row per account and value, so a hot account spreads over its values.
    """
    known = logins.where(F.col(column).isNotNull())
    values = known.groupBy("user_code", column).agg(F.max(F.struct("event_time", "activity_id")).alias("last"), F.min("event_time").alias("first"))
    latest = values.groupBy("user_code").agg(F.max_by(F.struct(column, "first"), "last").alias("l"))
    return latest.select("user_code", F.col(f"l.{column}").alias(f"seen_{column}"),
                         (F.col("l.first") > ts(as_of, timedelta(hours=new_hours))).alias(f"new_{column}"))


def refreshed_devices(devices: DataFrame, activity: DataFrame, as_of=None, new_hours: float = 24) -> DataFrame:
    """The device table with each account's latest login IP and device; one row per account in either input.

    IP and device are taken independently. What no login tells stays as it is in ``devices``.
    """
    logins = D.upto(activity, as_of).where((F.col("kind") == "LOGIN") & F.col("user_code").isNotNull())
    accounts = logins.select("user_code").distinct()
    table = accounts.join(devices, "user_code", "full")
    for column in ("ip", "device_id"):
        table = table.join(latest_sightings(logins, column, as_of, new_hours), "user_code", "left")
    new = {"last_ip": F.coalesce("seen_ip", "last_ip"), "last_device_id": F.coalesce("seen_device_id", "last_device_id"),
           "is_new_ip": F.coalesce("new_ip", "is_new_ip"), "is_new_device": F.coalesce("new_device_id", "is_new_device")}
    return table.select(*[new.get(c, F.col(c)).alias(c) for c in DEVICE_COLUMNS])
