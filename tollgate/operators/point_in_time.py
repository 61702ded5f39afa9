"""Features of each withdrawal as they stood when it was created.

An activity row counts for a withdrawal from the moment it is both over and known, ``max(event_time,
ingested_at)``, until it leaves the window that ends at the withdrawal's ``create_at``. So every row
is two changes of a running total, one up and one down, and a withdrawal reads the total at its own
time. No activity is joined to withdrawals, and what becomes known later changes nothing.

Running totals are summed in two steps, over blocks of an hour and then within each block,
so the history of a hot account or symbol is spread over many tasks. The sums are whole numbers or
decimals, which leave no remainder when a row is taken out again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.config import STRUCTURING_BAND
from tollgate.functions import lists
from tollgate.functions.time import MS_PER_DAY, MS_PER_HOUR
from tollgate.operators import dimensions as D
from tollgate.operators import features as FT
from tollgate.session import run_dir, written
from tollgate.sources.cdc import IMAGE_KEY

# Withdrawal amounts are counted in units of this part of the account's largest power of ten.
AMOUNT_DIGITS = 14

WHOLE = "decimal(38,0)"


def _ms(time: str) -> Column:
    """The first millisecond at or after a timestamp; epoch milliseconds are compared with whole ones."""
    return F.ceil(F.unix_micros(time) / 1000)


def running_totals(changes: DataFrame, questions: DataFrame, key: str, latest: tuple[str, ...] = ()) -> DataFrame:
    """The totals of each question's key at its time ``at``.

    ``changes`` has ``key``, ``at`` and one column for each total, null for no change; totals are sums, or for the columns in
    ``latest`` maxima. ``questions`` has ``key``, ``at`` and ``IMAGE_KEY``. Changes at a question's own time count.
    """
    totals = [c for c in changes.columns if c not in (key, "at")]
    kinds = {c: F.max if c in latest else F.sum for c in totals}
    rows = changes.withColumn("turn", F.lit(1)).unionByName(questions.withColumn("turn", F.lit(2)), allowMissingColumns=True)
    rows = written(rows.withColumn("block", F.floor(F.col("at") / MS_PER_HOUR)), f"changes_by_{key}")
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    types = {f.name: f.dataType for f in rows.schema.fields}
    blocks = rows.groupBy(key, "block").agg(*[f(c).cast(types[c]).alias(c) for c, f in kinds.items()])
    brought = blocks.select(key, "block", (F.col("block") * MS_PER_HOUR).alias("at"), F.lit(0).alias("turn"),
                            *[f(c).over(before).cast(types[c]).alias(c) for c, f in kinds.items()])
    so_far = Window.partitionBy(key, "block").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.unionByName(brought, allowMissingColumns=True).select(
        "turn", *IMAGE_KEY, *[f(c).over(so_far).alias(c) for c, f in kinds.items()])
    return summed.where("turn = 2").drop("turn")


def spans(rows: DataFrame, key: str, start: Column, end: Column, values: dict[str, Column]) -> DataFrame:
    """Two changes for each row: ``values`` are added at ``start`` and taken away at ``end`` (null for never)."""
    rows = rows.select(key, start.alias("start"), end.alias("end"), *[v.alias(c) for c, v in values.items()])
    rows = rows.where(F.col("end").isNull() | (F.col("start") < F.col("end")))
    ends = rows.where(F.col("end").isNotNull()).select(key, F.col("end").alias("at"), *[(-F.col(c)).alias(c) for c in values])
    return rows.select(key, F.col("start").alias("at"), *values).unionByName(ends)


def _together(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _known(activity: DataFrame) -> DataFrame:
    """Each activity once, with the times it is over (``over_at``) and also known (``known_at``)."""
    rows = D.distinct_activity(activity, ["user_code", "kind", "event_time", "ingested_at", "amount", "symbol", "price", "address"])
    return rows.select("*", _ms("event_time").alias("over_at"), F.greatest(_ms("event_time"), _ms("ingested_at")).alias("known_at"))


def user_changes(known: DataFrame, watchlist: DataFrame, band: tuple[float, float] = STRUCTURING_BAND) -> DataFrame:
    """Changes by account: trades and structured withdrawals of a day, amounts of 90 days, latest times, lists."""
    start, day, quarter = F.col("known_at"), F.col("over_at") + MS_PER_DAY, F.col("over_at") + 90 * MS_PER_DAY
    amount = F.col("amount")
    trades = spans(known.where((F.col("kind") == "TRADE") & amount.isNotNull()), "user_code", start, day,
                   {"traded": amount.cast("decimal(38,10)")})
    sent = known.where((F.col("kind") == "WITHDRAWAL") & amount.isNotNull())
    banded = spans(sent.where((amount >= band[0]) & (amount < band[1])), "user_code", start, day, {"structured": F.lit(1).cast("long")})
    largest = written(sent.groupBy("user_code").agg(F.max(F.abs("amount")).alias("largest")), "largest_withdrawals")
    unit = F.pow(F.lit(10.0), F.ceil(F.log10(F.greatest("largest", F.lit(1e-9)))) - AMOUNT_DIGITS)
    counted = sent.join(largest, "user_code").withColumn("unit", unit).withColumn("units", F.round(amount / F.col("unit")).cast("decimal(19,0)"))
    amounts = spans(counted, "user_code", start, quarter, {
        "sent": F.lit(1).cast("long"), "units": F.col("units").cast(WHOLE), "squares": (F.col("units") * F.col("units")).cast(WHOLE)})
    units = counted.select("user_code", start.alias("at"), "unit")
    times = known.where(F.col("kind").isin("FIAT_DEPOSIT", "CRYPTO_DEPOSIT", "LOGIN")).select(
        "user_code", start.alias("at"), *[F.when(F.col("kind") == kind, F.unix_millis("event_time")).alias(name) for kind, name in (
            ("FIAT_DEPOSIT", "last_deposit_ts"), ("CRYPTO_DEPOSIT", "streaming_last_deposit_ts"), ("LOGIN", "last_login_ts"))])
    listed = watchlist.withColumn("user_code", lists.user_value_as_code(F.col("entity_value")))
    return _together([trades, banded, amounts, units, times, list_changes(listed, "user_code", "USER", "USER_CODE")])


def list_changes(watchlist: DataFrame, key: str, subject: str, entity_type: str) -> DataFrame:
    """Changes in the number of allow, block and grey list entries in force for each key."""
    name = F.col("list_name")
    on = {"whitelisted": name == f"WHITELIST_{subject}", "blacklisted": name == f"BLACKLIST_{subject}",
          "greylisted": (name == lists.GREYLIST) & (F.col("entity_type") == entity_type)}
    entries = watchlist.where((F.col("status") == "ACTIVE") & F.col(key).isNotNull() & reduce(lambda a, b: a | b, on.values()))
    return spans(entries, key, _ms("created_at"), _ms("expires_at"),
                 {f"{subject.lower()}_{c}": F.coalesce(hit, F.lit(False)).cast("long") for c, hit in on.items()})


def counterparty_changes(known: DataFrame) -> DataFrame:
    """Changes in the number of accounts that sent to, or were funded by, each address within a day.

    An account counts once however often it used the address, so each of its rows adds only the time that
    its earlier rows do not cover. Times are cut at midnight to split pairs with a long history.
    """
    moved = known.where(F.col("address").isNotNull() & F.col("kind").isin("WITHDRAWAL", "CRYPTO_DEPOSIT"))
    moved = moved.select("address", "kind", "user_code", F.col("known_at").alias("start"), (F.col("over_at") + MS_PER_DAY).alias("end"))
    midnight = (F.floor(F.col("start") / MS_PER_DAY) + 1) * MS_PER_DAY
    parts = F.array(F.struct("start", F.least("end", midnight).alias("end")), F.struct(midnight.alias("start"), F.col("end")))
    cut = moved.where("start < end").select("address", "kind", "user_code", F.inline(parts)).where("start < end")
    earlier = Window.partitionBy("address", "kind", "user_code", F.floor(F.col("start") / MS_PER_DAY)).orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    new = cut.withColumn("start", F.greatest("start", F.max("end").over(earlier)))
    return spans(new, "address", F.col("start"), F.col("end"), {
        "fan_in_count": (F.col("kind") == "WITHDRAWAL").cast("long"), "fan_out_count": (F.col("kind") == "CRYPTO_DEPOSIT").cast("long")})


def price_changes(known: DataFrame) -> DataFrame:
    """Changes in the number and sum of a day's prices of each symbol."""
    priced = known.where((F.col("kind") == "TRADE") & F.col("price").isNotNull() & F.col("symbol").isNotNull())
    return spans(priced, "symbol", F.col("known_at"), F.col("over_at") + MS_PER_DAY,
                 {"prices": F.lit(1).cast("long"), "price_sum": F.col("price").cast("decimal(38,18)")})


def amount_statistics() -> dict[str, Column]:
    """Mean and sample deviation of the amounts from their number, sum and sum of squares.

    The sum is split into a whole mean and a rest, so that the large parts cancel as exact
    numbers. Equal amounts therefore have a deviation of exactly zero.
    """
    n, units, squares, unit = (F.col(c) for c in ("sent", "units", "squares", "unit"))
    mean = F.floor(units / n).cast("decimal(19,0)")
    rest = (units - mean * n).cast("double")
    apart = (squares - mean * units).cast("double") - rest * (units.cast("double") / n)
    return {"avg_amount": F.when(n > 0, units.cast("double") / n * unit),
            "stddev_amount": F.when(n > 1, F.sqrt(F.greatest(apart, F.lit(0.0)) / (n - 1)) * unit)}


def point_in_time_features(withdrawals: DataFrame, activity: DataFrame, watchlist: DataFrame,
                           band: tuple[float, float] = STRUCTURING_BAND) -> DataFrame:
    """Activity and list features of each withdrawal, from what was known at its ``create_at``.

    ``withdrawals`` are images with ``IMAGE_KEY`` and their profile's columns; those without a ``create_at``
    are left out. Each feature means what it means in a feature row. List entries count from
    their creation; their status has no history and is taken as it is now.
    """
    folder = run_dir(withdrawals.sparkSession, "point_in_time")
    asked = written(withdrawals.where(F.col("create_at").isNotNull()), "withdrawals", folder)
    known = written(_known(activity), "known_activity", folder)

    def ask(column: str, key: str) -> DataFrame:
        return asked.where(F.col(column).isNotNull()).select(F.col(column).alias(key), F.col("create_at").alias("at"), *IMAGE_KEY)

    by_user = running_totals(user_changes(known, watchlist, band), ask("user_code", "user_code"), "user_code",
                             ("unit", "last_deposit_ts", "streaming_last_deposit_ts", "last_login_ts"))
    listed = list_changes(watchlist.withColumnRenamed("entity_value", "address"), "address", "ADDRESS", "DESTINATION_ADDRESS")
    by_address = running_totals(_together([counterparty_changes(known), listed]), ask("address", "address"), "address")
    by_symbol = running_totals(price_changes(known), ask("withdraw_currency", "symbol"), "symbol")
    wide = asked
    for name, found in (("user", by_user), ("address", by_address), ("symbol", by_symbol)):
        wide = wide.join(written(found, f"by_{name}", folder), IMAGE_KEY, "left")

    wide = wide.withColumns({**amount_statistics(), "trade_vol_24h": F.col("traded").cast("double"),
                             "avg_price": F.when(F.col("prices") > 0, F.col("price_sum").cast("double") / F.col("prices"))})
    amounts, times = FT.amount_features(), FT.time_features()
    flags = {f"{who}_{listed}": F.coalesce(F.col(f"{who}_{listed}") > 0, F.lit(False))
             for listed in ("whitelisted", "blacklisted", "greylisted") for who in ("user", "address")}

    def count(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("int")

    return wide.select(*IMAGE_KEY, "user_code", "create_at", *FT.named({
        "deposit_fan_out": count("fan_out_count"), "withdrawal_fan_in": count("fan_in_count"), "structuring_velocity": count("structured"),
        **{c: amounts[c] for c in ("passthrough_turnover", "withdrawal_deviation", "arbitrage_flag")},
        **{c: times[c] for c in ("hours_since_fiat_deposit", "rapid_cycling", "time_since_user_login")}, **flags}))
