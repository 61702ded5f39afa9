"""The feature job: one 43-column feature row per withdrawal image.

Lookups are grouped by key. Everything keyed by the account is folded into
one frame with a union and a single ``groupBy("user_code")`` (profile,
device, travel, activity summary, user lists), so the withdrawals are
shuffled once for all of them; the same is done for addresses and IPs.
Every lookup table is unique on its key, so left joins keep one row per
image. The tables are written before they are joined: AQE splits the
partitions of a hot key only if both sides of a join come straight from a shuffle. No side is forced into a broadcast: AQE
broadcasts a side only when its measured size is below the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.config import NEW_ACCOUNT_DAYS, STRUCTURING_BAND
from tollgate.functions import lists
from tollgate.functions.time import MS_PER_DAY, MS_PER_HOUR, ts
from tollgate.operators import dimensions as D
from tollgate.session import run_all, run_dir, written
from tollgate.sources.cdc import IMAGE_KEY
from tollgate.sources.tables import FEATURE_COLUMNS

NO_DEPOSIT_HOURS = 99999.0
NO_LOGIN_MINUTES = 999999
RAPID_CYCLING_MS = 300_000

# What a feature row can be joined to, see ``attach_all``.
ALL_PARTS = {"device_row", "travel", "user_activity", "user_lists", "address_activity", "address_lists", "cache",
             "ip_activity", "ip_lists", "device_activity", "price"}


@dataclass
class FeatureSources:
    """The tables the feature job reads, and its parameters."""

    profiles: DataFrame
    device: DataFrame
    travel: DataFrame
    activity: DataFrame
    watchlist: DataFrame
    sanctions: DataFrame
    age: DataFrame
    as_of: datetime | str | None = None
    band_low: float = STRUCTURING_BAND[0]
    band_high: float = STRUCTURING_BAND[1]
    new_days: int = NEW_ACCOUNT_DAYS
    normalize_chain: bool = False
    # Published lookup tables by name (see ``plans.tables.lookup_tables``).
    # When given, the feature job reads them instead of deriving the lookups
    # from the activity ledger, which is what a streaming job should do.
    lookups: dict[str, DataFrame] | None = None
    # Results of ``activity_summary`` by name, worked out before; see ``summarise_activity``.
    summaries: dict[str, DataFrame] | None = None
    # Where the wide lookup tables are written; a new run folder by default. A
    # stream names one folder, which each micro-batch writes anew.
    lookup_folder: str | None = None

    def lookup(self, name: str) -> DataFrame | None:
        return None if self.lookups is None else self.lookups.get(name)


def activity_summary(src: FeatureSources, name: str) -> DataFrame:
    """What the ledger says about each ``user``, ``address``, ``ip``, ``device`` or ``price``, read from it unless it was before."""
    if src.summaries is not None:
        return src.summaries[name]
    return {"user": lambda: D.user_activity_summary(src.activity, src.as_of, src.band_low, src.band_high),
            "address": lambda: D.address_activity_summary(src.activity, src.as_of),
            "ip": lambda: D.ip_activity_summary(src.activity, src.profiles, src.as_of, src.new_days),
            "device": lambda: D.device_density_24h(src.activity, src.as_of),
            "price": lambda: D.market_prices(src.activity, src.as_of)}[name]()


def summarise_activity(src: FeatureSources) -> dict[str, DataFrame]:
    """All activity summaries as written tables, so that the micro-batches of a stream need not read the ledger."""
    folder, tables = run_dir(src.profiles.sparkSession, "activity_summaries"), {}

    def write(name: str):
        return lambda: tables.update({name: written(activity_summary(src, name), name, folder)})

    run_all([write(name) for name in ("user", "address", "ip", "device", "price")], max_workers=5)
    return tables


def _fold(frames: list[DataFrame], key: list[str]) -> DataFrame:
    """Merge frames that are each unique on ``key`` into one row per key.

    A union followed by one grouping replaces a chain of outer joins: one
    shuffle, and partial aggregation before it.
    """
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    values = [c for c in merged.columns if c not in key]
    return merged.groupBy(*key).agg(*[F.max(c).alias(c) for c in values])


def user_frame(src: FeatureSources, parts: set[str]) -> DataFrame:
    """Accounts with a profile and what else is keyed by account: device, travel, activity and user lists."""
    frames = [src.profiles.select("user_code", F.col("create_at").alias("profile_create_at"),
                                  "total_balance_sum", F.lit(True).alias("has_profile"))]
    if "device_row" in parts:
        frames.append(src.device.select("user_code", "last_ip", "last_device_id", "session_risk_score",
                                        "is_new_device", "is_new_ip"))
    if "travel" in parts:
        frames.append(src.travel.select("user_code", "is_impossible_travel"))
    if "user_activity" in parts and src.lookups is None:
        frames.append(activity_summary(src, "user"))
    elif "user_activity" in parts:
        published = [src.lookup("dim_structuring_24h"), src.lookup("dim_trade_volume_24h"),
                     src.lookup("dim_withdrawal_stats_90d"), src.lookup("dim_last_deposit"),
                     src.lookup("dim_streaming_last_deposit")
                     .withColumnRenamed("last_deposit_ts", "streaming_last_deposit_ts"),
                     src.lookup("dim_last_login")]
        frames += [p.drop("as_of") for p in published]
    if "user_lists" in parts:
        frames.append(lists.user_flags(src.watchlist, src.as_of))
    return _fold(frames, ["user_code"]).where("has_profile")


def address_frame(src: FeatureSources, parts: set[str]) -> DataFrame:
    """What is keyed by address text: fan-in, fan-out and address lists."""
    frames = []
    if "address_activity" in parts and src.lookups is None:
        frames.append(activity_summary(src, "address"))
    elif "address_activity" in parts:
        frames += [src.lookup("dim_fan_in_24h").select(F.col("destination_address").alias("address"), "fan_in_count"),
                   src.lookup("dim_deposit_fan_out_24h").select(F.col("source_address").alias("address"),
                                                                 "fan_out_count")]
    if "address_lists" in parts:
        frames.append(lists.address_flags(src.watchlist, src.as_of))
    return _fold(frames, ["address"]).withColumnRenamed("address", "_addr")


def ip_frame(src: FeatureSources, parts: set[str]) -> DataFrame:
    """What is keyed by IP text: user count, newness and IP lists."""
    frames = []
    if "ip_activity" in parts and src.lookups is None:
        frames.append(activity_summary(src, "ip"))
    elif "ip_activity" in parts:
        frames += [src.lookup("dim_ip_stats_24h").drop("as_of"), src.lookup("dim_ip_newness_24h").drop("as_of")]
    if "ip_lists" in parts:
        frames.append(lists.ip_flags(src.watchlist, src.as_of))
    return _fold(frames, ["ip"]).withColumnRenamed("ip", "_ip")


def device_frame(src: FeatureSources) -> DataFrame:
    table = src.lookup("dim_device_density_24h")
    table = activity_summary(src, "device") if table is None else table.drop("as_of")
    return table.withColumnRenamed("device_id", "_dev")


def cache_frame(src: FeatureSources) -> DataFrame:
    """Sanctions and wallet-age cache rows keyed by exact (chain, address)."""
    sanc = src.sanctions.select("chain", "destination_address", "is_sanctioned", "sanctions_status")
    age = src.age.select("chain", "destination_address", "destination_age_hours", "age_status")
    return (_fold([sanc, age], ["chain", "destination_address"])
            .withColumnRenamed("chain", "_cchain").withColumnRenamed("destination_address", "_caddr"))


def price_frame(src: FeatureSources) -> DataFrame:
    table = src.lookup("dim_market_prices")
    table = activity_summary(src, "price") if table is None else table.drop("as_of")
    return table.withColumnRenamed("symbol", "_sym")


def lookup_frames(src: FeatureSources, parts: set[str]) -> dict[str, DataFrame]:
    """One wide lookup table per key, written side by side and read back."""
    frames = {"user": user_frame(src, parts)}
    if parts & {"address_activity", "address_lists"}:
        frames["address"] = address_frame(src, parts)
    if "cache" in parts:
        frames["cache"] = cache_frame(src)
    if parts & {"ip_activity", "ip_lists"}:
        frames["ip"] = ip_frame(src, parts)
    if "device_activity" in parts:
        frames["device"] = device_frame(src)
    if "price" in parts:
        frames["price"] = price_frame(src)
    folder = src.lookup_folder or run_dir(src.profiles.sparkSession, "feature_lookups")
    tables = {}

    def write(name: str):
        return lambda: tables.update({name: written(frames[name], name, folder)})

    run_all([write(name) for name in frames], max_workers=len(frames))
    return tables


def lookup_profile_inner(images: DataFrame, profiles: DataFrame) -> DataFrame:
    """Images of users with a profile, with the profile's creation time and balance."""
    p = profiles.select("user_code", F.col("create_at").alias("profile_create_at"), "total_balance_sum")
    return images.join(p, "user_code", "inner")


def attach_all(images: DataFrame, src: FeatureSources, parts: set[str] | None = None) -> DataFrame:
    """Images joined to every lookup they need; users without a profile drop.

    ``parts`` (some of ``ALL_PARTS``) limits the tables read for jobs that
    need only a few features. What is keyed by IP or device also needs ``device_row``.
    """
    tables = lookup_frames(src, ALL_PARTS if parts is None else parts)
    w = images.join(tables["user"], "user_code", "inner")
    if a := tables.get("address"):
        w = w.join(a, w["address"] == a["_addr"], "left").drop("_addr")
    if c := tables.get("cache"):
        chain = F.upper(w["chain"]) if src.normalize_chain else w["chain"]
        w = w.join(c, (chain == c["_cchain"]) & (w["address"] == c["_caddr"]), "left").drop("_cchain", "_caddr")
    if i := tables.get("ip"):
        w = w.join(i, w["last_ip"] == i["_ip"], "left").drop("_ip")
    if d := tables.get("device"):
        w = w.join(d, w["last_device_id"] == d["_dev"], "left").drop("_dev")
    if p := tables.get("price"):
        w = w.join(p, w["withdraw_currency"] == p["_sym"], "left").drop("_sym")
    return w


# Feature projections over the joined frame. Each returns {name: column}.

def named(cols: dict[str, Column]) -> list[Column]:
    return [c.alias(n) for n, c in cols.items()]


# Decimal number text: optional sign, digits with an optional fraction, optional exponent;
# surrounding spaces allowed. Forms a Java parser would also accept (12d, hex, NaN) are not numbers here.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal_number(text: Column) -> Column:
    """A decimal number read from text as DOUBLE; null when the text is not one."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def amount() -> Column:
    """The withdrawal amount as a number; null when the text is not numeric."""
    return decimal_number(F.col("withdraw_amount"))


def feature_keys() -> dict[str, Column]:
    return {"user_code": F.col("user_code").cast("string"),
            "txn_id": F.coalesce(F.col("code"), F.col("id")).cast("string")}


def network_features() -> dict[str, Column]:
    return {"deposit_fan_out": F.coalesce(F.col("fan_out_count"), F.lit(0)),
            "withdrawal_fan_in": F.coalesce(F.col("fan_in_count"), F.lit(0)),
            "ip_density": F.coalesce(F.col("distinct_users_24h"), F.lit(1)),
            "device_density": F.coalesce(F.col("user_count"), F.lit(1)),
            "cluster_newness_ratio": F.coalesce(F.col("cluster_newness_ratio"), F.lit(0.0))}


def device_signals() -> dict[str, Column]:
    return {"is_new_device": F.coalesce(F.col("is_new_device"), F.lit(False)),
            "is_new_ip": F.coalesce(F.col("is_new_ip"), F.lit(False)),
            "session_risk_score": F.coalesce(F.col("session_risk_score"), F.lit(0)),
            "is_impossible_travel": F.coalesce(F.col("is_impossible_travel"), F.lit(False))}


def amount_features() -> dict[str, Column]:
    amt = amount()
    bal = F.col("total_balance_sum")
    sd = F.col("stddev_amount")
    price = F.col("avg_price")
    rate = decimal_number(F.col("exchange_rate"))
    return {
        "withdrawal_amount": amt,
        "withdrawal_ratio": F.when(bal.isNull() | (bal <= 0), F.lit(1.0)).otherwise(F.try_divide(amt, bal)),
        "passthrough_turnover": F.when(amt <= 0, F.lit(0.0))
        .otherwise(F.try_divide(F.coalesce(F.col("trade_vol_24h"), F.lit(0.0)), amt)),
        "is_round_number": F.coalesce(amt % 1 == 0, F.lit(False)),
        "withdrawal_deviation": F.when(sd.isNull() | (sd == 0), F.lit(0.0))
        .otherwise(F.try_divide(amt - F.col("avg_amount"), sd)),
        "arbitrage_flag": F.when(price > 0, F.try_divide(rate - price, price)).otherwise(F.lit(0.0)),
    }


def time_features() -> dict[str, Column]:
    t = F.col("create_at")
    dep = F.col("last_deposit_ts")
    sdep = F.col("streaming_last_deposit_ts")
    login = F.col("last_login_ts")
    gap = F.try_subtract(t, sdep)
    return {
        "account_maturity": F.expr(f"try_subtract(create_at, profile_create_at) div {MS_PER_DAY}").try_cast("int"),
        "hours_since_fiat_deposit": F.when(dep.isNull(), F.lit(NO_DEPOSIT_HOURS))
        .otherwise(F.try_subtract(t, dep).cast("double") / float(MS_PER_HOUR)),
        "rapid_cycling": F.coalesce((gap >= 0) & (gap <= RAPID_CYCLING_MS), F.lit(False)),
        "time_since_user_login": F.when(login.isNull() | (t <= login), F.lit(NO_LOGIN_MINUTES))
        .otherwise(F.expr("try_subtract(create_at, last_login_ts) div 60000").try_cast("int")),
    }


def composite_lookup() -> dict[str, Column]:
    return {n: F.col(n) for n in ("is_sanctioned", "sanctions_status", "destination_age_hours", "age_status")}


def address_risk_features() -> dict[str, Column]:
    return {"is_sanctioned": F.coalesce(F.col("is_sanctioned"), F.lit(False)),
            "sanctions_status": F.coalesce(F.col("sanctions_status"), F.lit("PENDING")),
            "destination_age_hours": F.coalesce(F.col("destination_age_hours").try_cast("int"), F.lit(0)),
            "age_status": F.coalesce(F.col("age_status"), F.lit("PENDING"))}


def _flags(*names: str) -> dict[str, Column]:
    return {n: F.coalesce(F.col(n), F.lit(False)) for n in names}


def whitelist_flags() -> dict[str, Column]:
    return _flags("user_whitelisted", "address_whitelisted")


def blacklist_flags() -> dict[str, Column]:
    return _flags("user_blacklisted", "address_blacklisted", "ip_blacklisted")


def greylist_flags() -> dict[str, Column]:
    return _flags("user_greylisted", "address_greylisted", "ip_greylisted")


def device_chain_lookup() -> dict[str, Column]:
    return {n: F.col(n) for n in ("last_ip", "last_device_id", "distinct_users_24h", "user_count",
                                  "cluster_newness_ratio")}


def feature_row(as_of) -> list[Column]:
    """The 43 feature columns in table order."""
    cols: dict[str, Column] = {}
    for group in (feature_keys(), network_features(), device_signals(), amount_features(),
                  time_features(), address_risk_features(), whitelist_flags(), blacklist_flags(),
                  greylist_flags()):
        cols.update(group)
    cols.update({
        "time_since_critical_event": F.lit(None).cast("double"),
        "kyc_limit_utilization": F.lit(None).cast("double"),
        "abnormal_pnl": F.lit(None).cast("double"),
        "days_since_whitelist_add": F.lit(None).cast("double"),
        "source_risk_score": F.lit(0),
        "structuring_velocity": F.coalesce(F.col("structuring_count"), F.lit(0)),
        "update_time": ts(as_of),
        "destination_address": F.col("address"),
        "withdraw_currency": F.col("withdraw_currency"),
        "chain": F.col("chain"),
    })
    return [cols[name].alias(name) for name in FEATURE_COLUMNS]


def risk_features(images: DataFrame, src: FeatureSources) -> DataFrame:
    """Feature rows for INSERT and UPDATE images, keyed by message position."""
    kept = images.where(F.col("op").isin("INSERT", "UPDATE"))
    return attach_all(kept, src).select(*IMAGE_KEY, *feature_row(src.as_of))
