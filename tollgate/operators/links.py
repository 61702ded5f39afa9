"""Groups of accounts that share devices and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions import lists
from tollgate.operators import dimensions as D
from tollgate.session import run_dir, written


def _hook(links: DataFrame, roots: DataFrame, folder: str, step: int) -> DataFrame:
    """Let every account take the smallest group seen through any place it shares, then that group's own group.

    Places and accounts pass on one value each, so a place shared by many accounts
    costs one row per account, not one per pair.
    """
    placed = links.join(roots, "user_code")
    least = written(placed.groupBy("place").agg(F.min("group_id").alias("seen")), f"step={step}/places", folder)
    near = links.join(least, "place").groupBy("user_code").agg(F.min("seen").alias("seen"))
    # What an account sees also holds for the account that stands for its old group.
    moved = written(roots.join(near, "user_code"), f"step={step}/moved", folder)
    offered = (moved.select("user_code", F.least("seen", "group_id").alias("group_id"))
               .union(moved.select(F.col("group_id").alias("user_code"), F.col("seen").alias("group_id"))))
    better = written(offered.groupBy("user_code").agg(F.min("group_id").alias("group_id")), f"step={step}/better", folder)
    further = better.select(F.col("user_code").alias("group_id"), F.col("group_id").alias("next"))
    return written(better.join(further, "group_id", "left").select(
        "user_code", F.coalesce("next", "group_id").alias("group_id")), f"step={step}/groups", folder)


def linked_accounts(activity: DataFrame, watchlist: DataFrame, as_of=None) -> DataFrame:
    """Accounts seen with the same device at the same IP, grouped over any number of steps.

    Returns ``user_code``, ``group_id`` (the smallest account of the group), ``group_size`` and
    ``blocked_members``; accounts linked to nobody are left out. Groups grow by following their smallest account, which
    takes a number of steps that grows with the logarithm of the longest chain; only two numbers for each
    step reach the driver.
    """
    folder = run_dir(activity.sparkSession, "linked_accounts")
    seen = D.upto(activity, as_of).where((F.col("device_id") != "") & (F.col("ip") != "") & F.col("user_code").isNotNull())
    pairs = written(seen.select(F.struct("device_id", "ip").alias("place"), "user_code").distinct(), "seen", folder)
    shared = written(pairs.groupBy("place").agg(F.count("*").alias("n")).where("n > 1").select("place"), "shared", folder)
    links = written(pairs.join(shared, "place"), "links", folder)
    roots = written(links.select("user_code", F.col("user_code").alias("group_id")).distinct(), "step=0/groups", folder)
    step, before = 1, None
    while True:
        now = roots.agg(F.count("*"), F.bit_xor(F.xxhash64("user_code", "group_id"))).first()
        if now == before:
            break
        roots, before, step = _hook(links, roots, folder, step), now, step + 1
    blocked = lists.user_flags(watchlist, as_of).where("user_blacklisted").select("user_code", F.lit(1).alias("blocked"))
    sizes = roots.join(blocked, "user_code", "left").groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.count("blocked").alias("blocked_members"))
    return roots.join(written(sizes, "sizes", folder), "group_id").select("user_code", "group_id", "group_size", "blocked_members")
