"""Tracing funds from flagged addresses through deposits and withdrawals to accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions import lists
from tollgate.operators import dimensions as D
from tollgate.session import run_dir, written


def flagged_addresses(sanctions: DataFrame, watchlist: DataFrame, as_of=None) -> DataFrame:
    """Sanctioned addresses and those on the active block list, as exact text."""
    blocked = watchlist.where(lists.active(as_of) & (F.col("list_name") == lists.BLACKLIST_ADDRESS))
    rows = (sanctions.where("is_sanctioned").select(F.col("destination_address").alias("address"))
            .union(blocked.select("entity_value")))
    return rows.where(F.col("address").isNotNull()).distinct()


def _reached(frontier: DataFrame, transfers: DataFrame, start: str, end: str, folder: str, hops: int) -> DataFrame:
    """Write what one more transfer reaches for the first time, with the first source in code point order.

    Both sides of the join are written tables, so the transfers of a hub are split.
    """
    spark = frontier.sparkSession
    found = frontier.join(transfers, start).groupBy(end).agg(F.min("source_address").alias("source_address"))
    if hops > 2 or end == "address":
        found = found.join(spark.read.parquet(f"{folder}/{end}").select(end), end, "left_anti")
    return written(found, f"{end}/hops={hops}", folder)


def fund_exposure(activity: DataFrame, flagged: DataFrame, as_of=None) -> DataFrame:
    """Accounts that funds from a flagged address can have reached: ``user_code``, ``hops``, ``source_address``.

    A deposit leads from its address to its account, a withdrawal from its account to its
    address; ``hops`` is the fewest transfers from any flagged address, which ``source_address``
    names. The search goes outwards from all of them at once, one transfer at a time, and ends when
    nothing new is reached. Each step reads the newly reached side only and leaves its result as
    a written table, so the work is in proportion to the transfers that carry funds on.
    """
    folder = run_dir(activity.sparkSession, "fund_exposure")
    moves = D.upto(activity, as_of).where(F.col("address").isNotNull() & F.col("user_code").isNotNull())
    deposits, withdrawals = (written(moves.where(F.col("kind") == kind).select("address", "user_code").distinct(), kind.lower(), folder)
                             for kind in ("CRYPTO_DEPOSIT", "WITHDRAWAL"))
    frontier = written(flagged.select("address", F.col("address").alias("source_address")), "address/hops=0", folder)
    hops = 1
    while True:
        users = _reached(frontier, deposits, "address", "user_code", folder, hops)
        frontier = _reached(users, withdrawals, "user_code", "address", folder, hops + 1)
        if frontier.isEmpty():
            break
        hops += 2
    reached = activity.sparkSession.read.parquet(f"{folder}/user_code")
    return reached.select("user_code", F.col("hops").cast("int").alias("hops"), "source_address")
