"""Jobs of the feature path: change feed to feature rows, and the lookups it uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import dimensions as D
from tollgate.operators import features as FT
from tollgate.operators import point_in_time as PT
from tollgate.session import apply_session_rules
from tollgate.sources import cdc
from tollgate.sources.cdc import IMAGE_KEY
from tollgate.sources.tables import Tables


def feature_sources(t: Tables, as_of=None, normalize_chain: bool = False) -> FT.FeatureSources:
    return FT.FeatureSources(profiles=t.user_profiles, device=t.device_cache, travel=t.travel_flags,
                             activity=t.account_activity, watchlist=t.watchlist,
                             sanctions=t.sanctions_cache, age=t.age_cache, as_of=as_of,
                             normalize_chain=normalize_chain)


def _upsert_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_session_rules(spark)
    return cdc.upsert_images(cdc.decoded_images(Tables(spark, tables_dir).withdraw_messages))


def cdc_typed_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed row images of the withdrawal change feed."""
    apply_session_rules(spark)
    return cdc.decoded_images(Tables(spark, tables_dir).withdraw_messages)


def event_time_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row images with their event time; late rows are kept."""
    images = cdc_typed_rows_job(spark, tables_dir)
    return cdc.event_time_watermark(images).select(*IMAGE_KEY, "create_at", "event_time")


def lookup_profile_inner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert images of users with a profile, with creation time and balance."""
    t = Tables(spark, tables_dir)
    kept = FT.lookup_profile_inner(_upsert_images(spark, tables_dir), t.user_profiles)
    return kept.select(*IMAGE_KEY, "user_code", "profile_create_at", "total_balance_sum")


def _feature_part(spark: SparkSession, tables_dir: str, cols: dict, parts: set[str],
                  as_of=None, normalize_chain: bool = False) -> DataFrame:
    t = Tables(spark, tables_dir)
    src = feature_sources(t, as_of, normalize_chain)
    wide = FT.attach_all(_upsert_images(spark, tables_dir), src, parts)
    return wide.select(*IMAGE_KEY, *FT.named(cols))


def feature_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature-row key of each kept image: user code as text, txn id from code, else id."""
    return _feature_part(spark, tables_dir, FT.feature_keys(), set())


def network_features_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Fan-in, fan-out, IP and device density and IP newness with their defaults."""
    return _feature_part(spark, tables_dir, FT.network_features(), {"device_row", "address_activity", "ip_activity", "device_activity"}, as_of)


def device_signals_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """New device, new IP, session score and impossible travel with defaults."""
    return _feature_part(spark, tables_dir, FT.device_signals(), {"device_row", "travel"}, as_of)


def amount_features_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Amount ratio, turnover, roundness, deviation and arbitrage spread."""
    return _feature_part(spark, tables_dir, FT.amount_features(), {"user_activity", "price"}, as_of)


def time_features_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Account age, time since fiat deposit, rapid cycling and time since login."""
    return _feature_part(spark, tables_dir, FT.time_features(), {"user_activity"}, as_of)


def address_risk_features_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sanctions and wallet-age features of the destination, pending by default."""
    return _feature_part(spark, tables_dir, FT.address_risk_features(), {"cache"}, as_of)


def lookup_device_chain_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """IP and device lookups through the user's device row, without defaults."""
    return _feature_part(spark, tables_dir, FT.device_chain_lookup(), {"device_row", "ip_activity", "device_activity"}, as_of)


def lookup_composite_job(spark: SparkSession, tables_dir: str, as_of=None,
                         normalize_chain: bool = False) -> DataFrame:
    """Sanctions and wallet-age cache rows by exact (chain, address), without defaults."""
    return _feature_part(spark, tables_dir, FT.composite_lookup(), {"cache"}, as_of, normalize_chain)


def whitelist_flags_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Active allow-list flags of the user and the destination address."""
    return _feature_part(spark, tables_dir, FT.whitelist_flags(), {"user_lists", "address_lists"}, as_of)


def blacklist_flags_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Active block-list flags of the user, the destination and the last IP."""
    return _feature_part(spark, tables_dir, FT.blacklist_flags(), {"device_row", "user_lists", "address_lists", "ip_lists"}, as_of)


def greylist_flags_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Active grey-list flags of the user, the destination and the last IP."""
    return _feature_part(spark, tables_dir, FT.greylist_flags(), {"device_row", "user_lists", "address_lists", "ip_lists"}, as_of)


def risk_features_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The 43-column feature row of every inserted or updated withdrawal image."""
    t = Tables(spark, tables_dir)
    apply_session_rules(spark)
    images = cdc.decoded_images(t.withdraw_messages)
    return FT.risk_features(images, feature_sources(t, as_of))


def point_in_time_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity and list features of each withdrawal as they stood when it was created, for backtests."""
    t = Tables(spark, tables_dir)
    images = FT.lookup_profile_inner(_upsert_images(spark, tables_dir), t.user_profiles)
    return PT.point_in_time_features(images, t.account_activity, t.watchlist)


# Activity-derived lookup tables.

def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_session_rules(spark)
    return Tables(spark, tables_dir).account_activity


def dim_fan_in_24h_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct users withdrawing to each address in the last 24 hours."""
    return D.fan_in_24h(_activity(spark, tables_dir), as_of)


def dim_deposit_fan_out_24h_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct users funded by each crypto deposit source in the last 24 hours."""
    return D.deposit_fan_out_24h(_activity(spark, tables_dir), as_of)


def dim_ip_stats_24h_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct users per IP in the last 24 hours."""
    return D.ip_stats_24h(_activity(spark, tables_dir), as_of)


def dim_device_density_24h_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct users per device in the last 24 hours."""
    return D.device_density_24h(_activity(spark, tables_dir), as_of)


def dim_ip_newness_24h_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Share of new accounts among each IP's users in the last 24 hours."""
    return D.ip_newness_24h(_activity(spark, tables_dir), Tables(spark, tables_dir).user_profiles, as_of)


def dim_structuring_24h_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Withdrawals just under the reporting limit per user in the last 24 hours."""
    return D.structuring_24h(_activity(spark, tables_dir), as_of)


def dim_trade_volume_24h_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Traded value per user in the last 24 hours."""
    return D.trade_volume_24h(_activity(spark, tables_dir), as_of)


def dim_withdrawal_stats_90d_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Mean and sample deviation of withdrawal amounts per user over 90 days."""
    return D.withdrawal_stats_90d(_activity(spark, tables_dir), as_of)


def dim_last_deposit_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Latest fiat deposit per user."""
    return D.last_deposit(_activity(spark, tables_dir), as_of)


def dim_streaming_last_deposit_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Latest crypto deposit per user."""
    return D.streaming_last_deposit(_activity(spark, tables_dir), as_of)


def dim_last_trade_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Latest trade per user."""
    return D.last_trade(_activity(spark, tables_dir), as_of)


def dim_last_login_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Latest login per user."""
    return D.last_login(_activity(spark, tables_dir), as_of)


def dim_market_prices_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Mean traded unit price per symbol over the last 24 hours."""
    return D.market_prices(_activity(spark, tables_dir), as_of)
