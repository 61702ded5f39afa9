"""Jobs that follow links between accounts and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import exposure as EX
from tollgate.operators import links as LK
from tollgate.session import apply_session_rules
from tollgate.sources.tables import Tables


def fund_exposure_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every account that funds from a sanctioned or blocked address can have reached, with distance and source."""
    apply_session_rules(spark)
    t = Tables(spark, tables_dir)
    return EX.fund_exposure(t.account_activity, EX.flagged_addresses(t.sanctions_cache, t.watchlist, as_of), as_of)


def linked_accounts_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Groups of accounts that share a device and IP, with their size and blocked members."""
    apply_session_rules(spark)
    t = Tables(spark, tables_dir)
    return LK.linked_accounts(t.account_activity, t.watchlist, as_of)
