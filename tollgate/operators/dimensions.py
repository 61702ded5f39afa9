"""Lookup tables derived from the account activity ledger.

Each table is keyed and unique on its key and is computed at an ``as_of``
time. The 24 h and 90 d windows are ``(as_of - length, as_of]``; rows after
``as_of`` (clock skew) are ignored, and ``ingested_at`` plays no part.

The ledger can deliver a row twice under one ``activity_id``. Copies are
identical, so maxima and distinct counts are unaffected and skip the
deduplication; counts, sums and means deduplicate first. Deduplication
shuffles on ``activity_id``, which is evenly spread even when one account
owns a large share of the rows, and every aggregate below is algebraic, so
map-side partial aggregation collapses a hot key before its shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.config import NEW_ACCOUNT_DAYS, STRUCTURING_BAND
from tollgate.functions.time import MS_PER_DAY, epoch_ms, millis, ts

DAY = timedelta(hours=24)
QUARTER = timedelta(days=90)


def upto(activity: DataFrame, as_of) -> DataFrame:
    """Ledger rows at or before ``as_of``."""
    return activity.where(F.col("event_time") <= ts(as_of))


def within(activity: DataFrame, as_of, length: timedelta) -> DataFrame:
    """Ledger rows in ``(as_of - length, as_of]``."""
    return activity.where((F.col("event_time") > ts(as_of, length)) & (F.col("event_time") <= ts(as_of)))


def distinct_activity(activity: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``activity_id`` with the given columns.

    Repeated deliveries are identical copies, so a ``distinct`` over the id
    and the needed columns removes them with a hash aggregate, and the scan
    reads only those columns.
    """
    return activity.select("activity_id", *columns).distinct()


def _distinct_users(activity: DataFrame, as_of, kind: str | None, key: str, out_key: str,
                    out_col: str) -> DataFrame:
    rows = within(activity, as_of, DAY).where(F.col(key).isNotNull())
    if kind is not None:
        rows = rows.where(F.col("kind") == kind)
    return (rows.groupBy(F.col(key).alias(out_key))
            .agg(F.count_distinct("user_code").cast("int").alias(out_col)))


def fan_in_24h(activity: DataFrame, as_of=None) -> DataFrame:
    """Distinct users withdrawing to each destination address in 24 h."""
    return _distinct_users(activity, as_of, "WITHDRAWAL", "address", "destination_address", "fan_in_count")


def deposit_fan_out_24h(activity: DataFrame, as_of=None) -> DataFrame:
    """Distinct users funded by each crypto deposit source address in 24 h."""
    return _distinct_users(activity, as_of, "CRYPTO_DEPOSIT", "address", "source_address", "fan_out_count")


def ip_stats_24h(activity: DataFrame, as_of=None) -> DataFrame:
    """Distinct users seen on each IP address in 24 h, any kind of activity."""
    return _distinct_users(activity, as_of, None, "ip", "ip", "distinct_users_24h")


def device_density_24h(activity: DataFrame, as_of=None) -> DataFrame:
    """Distinct users seen on each device in 24 h, any kind of activity."""
    return _distinct_users(activity, as_of, None, "device_id", "device_id", "user_count")


def ip_newness_24h(activity: DataFrame, profiles: DataFrame, as_of=None,
                   new_days: int = NEW_ACCOUNT_DAYS) -> DataFrame:
    """Share of each IP's users in 24 h whose accounts are younger than ``new_days``.

    A user is new when the profile was created after ``as_of - new_days``
    (creation after ``as_of`` counts too). Users without a profile or a
    creation time are not new but count in the denominator. The (ip, user)
    pairs are made distinct before the profile join, so a busy IP sends one
    row per user, not one per event.
    """
    pairs = (within(activity, as_of, DAY).where(F.col("ip").isNotNull())
             .select("ip", "user_code").distinct())
    cutoff = epoch_ms(as_of) - new_days * MS_PER_DAY
    born = profiles.select("user_code", (F.col("create_at") > F.lit(cutoff)).alias("is_new"))
    return (pairs.join(born, "user_code", "left")
            .groupBy("ip")
            .agg((F.sum(F.coalesce(F.col("is_new"), F.lit(False)).cast("int")) / F.count(F.lit(1)))
                 .alias("cluster_newness_ratio")))


def ip_activity_summary(activity: DataFrame, profiles: DataFrame, as_of=None,
                        new_days: int = NEW_ACCOUNT_DAYS) -> DataFrame:
    """IP user counts and newness in one aggregation over the distinct (ip, user) pairs.

    Equal to ``ip_stats_24h`` joined with ``ip_newness_24h`` on ``ip``.
    """
    pairs = (within(activity, as_of, DAY).where(F.col("ip").isNotNull())
             .select("ip", "user_code").distinct())
    cutoff = epoch_ms(as_of) - new_days * MS_PER_DAY
    born = profiles.select("user_code", (F.col("create_at") > F.lit(cutoff)).alias("is_new"))
    return (pairs.join(born, "user_code", "left")
            .groupBy("ip")
            .agg(F.count(F.lit(1)).cast("int").alias("distinct_users_24h"),
                 (F.sum(F.coalesce(F.col("is_new"), F.lit(False)).cast("int")) / F.count(F.lit(1)))
                 .alias("cluster_newness_ratio")))


def structuring_24h(activity: DataFrame, as_of=None, band_low: float = STRUCTURING_BAND[0],
                    band_high: float = STRUCTURING_BAND[1]) -> DataFrame:
    """Withdrawals per user in 24 h with ``band_low <= amount < band_high``."""
    rows = distinct_activity(within(activity, as_of, DAY).where(
        (F.col("kind") == "WITHDRAWAL") & (F.col("amount") >= band_low) & (F.col("amount") < band_high)),
        ["user_code"])
    return rows.groupBy("user_code").agg(F.count(F.lit(1)).cast("int").alias("structuring_count"))


def trade_volume_24h(activity: DataFrame, as_of=None) -> DataFrame:
    """Traded value in USDT per user over 24 h; null amounts skipped."""
    rows = distinct_activity(within(activity, as_of, DAY).where(
        (F.col("kind") == "TRADE") & F.col("amount").isNotNull()), ["user_code", "amount"])
    return rows.groupBy("user_code").agg(F.sum("amount").alias("trade_vol_24h"))


def withdrawal_stats_90d(activity: DataFrame, as_of=None) -> DataFrame:
    """Mean and sample standard deviation of each user's withdrawal amounts over 90 days."""
    rows = distinct_activity(within(activity, as_of, QUARTER).where(
        (F.col("kind") == "WITHDRAWAL") & F.col("amount").isNotNull()), ["user_code", "amount"])
    return rows.groupBy("user_code").agg(F.avg("amount").alias("avg_amount"),
                                         F.stddev_samp("amount").alias("stddev_amount"))


def _latest(activity: DataFrame, as_of, kind: str, out_col: str) -> DataFrame:
    rows = upto(activity, as_of).where(F.col("kind") == kind)
    return rows.groupBy("user_code").agg(millis(F.max("event_time")).alias(out_col))


def last_deposit(activity: DataFrame, as_of=None) -> DataFrame:
    """Latest fiat deposit per user, epoch ms."""
    return _latest(activity, as_of, "FIAT_DEPOSIT", "last_deposit_ts")


def streaming_last_deposit(activity: DataFrame, as_of=None) -> DataFrame:
    """Latest crypto deposit per user, epoch ms."""
    return _latest(activity, as_of, "CRYPTO_DEPOSIT", "last_deposit_ts")


def last_trade(activity: DataFrame, as_of=None) -> DataFrame:
    """Latest trade per user, epoch ms."""
    return _latest(activity, as_of, "TRADE", "last_trade_ts")


def last_login(activity: DataFrame, as_of=None) -> DataFrame:
    """Latest login per user, epoch ms."""
    return _latest(activity, as_of, "LOGIN", "last_login_ts")


def market_prices(activity: DataFrame, as_of=None) -> DataFrame:
    """Mean traded unit price per symbol over 24 h, zero prices included."""
    rows = distinct_activity(within(activity, as_of, DAY).where(
        (F.col("kind") == "TRADE") & F.col("price").isNotNull() & F.col("symbol").isNotNull()),
        ["symbol", "price"])
    return rows.groupBy("symbol").agg(F.avg("price").alias("avg_price"))


def user_activity_summary(activity: DataFrame, as_of=None, band_low: float = STRUCTURING_BAND[0],
                          band_high: float = STRUCTURING_BAND[1]) -> DataFrame:
    """All per-user activity lookups of the feature job in one aggregation.

    Equal to the per-user tables above joined on ``user_code``, but the
    ledger is scanned once and grouped once. Only the rows whose
    multiplicity matters (withdrawals in 90 days, trades in 24 hours) are
    deduplicated; the latest-time maxima read the rest as they are.
    """
    kind = F.col("kind")
    t = F.col("event_time")
    day_start = ts(as_of, DAY)
    cols = ["user_code", "kind", "event_time", "amount"]
    counted = distinct_activity(within(activity, as_of, QUARTER).where(
        (kind == "WITHDRAWAL") | ((kind == "TRADE") & (t > day_start))), cols)
    latest = upto(activity, as_of).where(kind.isin("FIAT_DEPOSIT", "CRYPTO_DEPOSIT", "TRADE", "LOGIN"))
    rows = (counted.select(*cols, F.lit(True).alias("counted"))
            .unionByName(latest.select(*cols, F.lit(False).alias("counted"))))
    c = F.col("counted")
    amt = F.col("amount")
    w_amt = F.when(c & (kind == "WITHDRAWAL"), amt)
    in_day = t > day_start

    def last(k):
        return millis(F.max(F.when(~c & (kind == k), t)))

    return rows.groupBy("user_code").agg(
        F.count_if(c & (kind == "WITHDRAWAL") & in_day & (amt >= band_low) & (amt < band_high))
        .cast("int").alias("structuring_count"),
        F.sum(F.when(c & (kind == "TRADE"), amt)).alias("trade_vol_24h"),
        F.avg(w_amt).alias("avg_amount"),
        F.stddev_samp(w_amt).alias("stddev_amount"),
        last("FIAT_DEPOSIT").alias("last_deposit_ts"),
        last("CRYPTO_DEPOSIT").alias("streaming_last_deposit_ts"),
        last("TRADE").alias("last_trade_ts"),
        last("LOGIN").alias("last_login_ts"),
    )


def address_activity_summary(activity: DataFrame, as_of=None) -> DataFrame:
    """Fan-in and fan-out of every address in one aggregation over 24 h."""
    rows = within(activity, as_of, DAY).where(
        F.col("address").isNotNull() & F.col("kind").isin("WITHDRAWAL", "CRYPTO_DEPOSIT"))
    return rows.groupBy("address").agg(
        F.count_distinct(F.when(F.col("kind") == "WITHDRAWAL", F.col("user_code"))).cast("int")
        .alias("fan_in_count"),
        F.count_distinct(F.when(F.col("kind") == "CRYPTO_DEPOSIT", F.col("user_code"))).cast("int")
        .alias("fan_out_count"),
    )
