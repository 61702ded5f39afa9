"""Allow, block and grey lists kept in one watchlist table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.time import ts

WHITELIST_USER = "WHITELIST_USER"
WHITELIST_ADDRESS = "WHITELIST_ADDRESS"
BLACKLIST_USER = "BLACKLIST_USER"
BLACKLIST_ADDRESS = "BLACKLIST_ADDRESS"
BLACKLIST_IP = "BLACKLIST_IP"
GREYLIST = "GREYLIST"


def active(as_of) -> Column:
    """A list row is in force: status exactly ACTIVE and no expiry at or before ``as_of``."""
    return (F.col("status") == "ACTIVE") & (F.col("expires_at").isNull() | (F.col("expires_at") > ts(as_of)))



def user_value_as_code(value: Column) -> Column:
    """The BIGINT user code whose decimal text is exactly ``value``; else null.

    Lists store user codes as text, and only canonical decimal text matches
    (``' 123'`` or ``'0123'`` do not), so the join can run on the numeric
    key the rest of the user tables are partitioned by.
    """
    code = F.when(value.rlike(r"^-?[0-9]{1,19}$"), value.try_cast("bigint"))
    return F.when(code.cast("string") == value, code)


def user_flags(watchlist: DataFrame, as_of) -> DataFrame:
    """Per user code: whether it is on an active allow, block or grey list."""
    lt, et = F.col("list_name"), F.col("entity_type")
    rows = (watchlist.where(active(as_of) & (lt.isin(WHITELIST_USER, BLACKLIST_USER)
                                             | ((lt == GREYLIST) & (et == "USER_CODE"))))
            .select(user_value_as_code(F.col("entity_value")).alias("user_code"), lt.alias("list_name"))
            .where(F.col("user_code").isNotNull()))
    return rows.groupBy("user_code").agg(
        F.max(F.col("list_name") == WHITELIST_USER).alias("user_whitelisted"),
        F.max(F.col("list_name") == BLACKLIST_USER).alias("user_blacklisted"),
        F.max(F.col("list_name") == GREYLIST).alias("user_greylisted"),
    )


def address_flags(watchlist: DataFrame, as_of) -> DataFrame:
    """Per address text: allow, block and grey list flags; list chains are ignored."""
    lt, et = F.col("list_name"), F.col("entity_type")
    rows = watchlist.where(active(as_of) & (lt.isin(WHITELIST_ADDRESS, BLACKLIST_ADDRESS)
                                            | ((lt == GREYLIST) & (et == "DESTINATION_ADDRESS"))))
    return rows.groupBy(F.col("entity_value").alias("address")).agg(
        F.max(lt == WHITELIST_ADDRESS).alias("address_whitelisted"),
        F.max(lt == BLACKLIST_ADDRESS).alias("address_blacklisted"),
        F.max(lt == GREYLIST).alias("address_greylisted"),
    )


def ip_flags(watchlist: DataFrame, as_of) -> DataFrame:
    """Per IP text: block and grey list flags."""
    lt, et = F.col("list_name"), F.col("entity_type")
    rows = watchlist.where(active(as_of) & ((lt == BLACKLIST_IP) | ((lt == GREYLIST) & (et == "IP_ADDRESS"))))
    return rows.groupBy(F.col("entity_value").alias("ip")).agg(
        F.max(lt == BLACKLIST_IP).alias("ip_blacklisted"),
        F.max(lt == GREYLIST).alias("ip_greylisted"),
    )
