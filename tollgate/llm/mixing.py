"""Mix sources to target weights found by temperature scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.llm.shared import WHITE_SPACE, saved

#: Blocks into which each source's documents are dealt by a hash of their id.
BLOCKS = 4096

#: Exponents tried at once, and how often the range between two of them is searched again.
CUTS, ROUNDS = 31, 4


def text_tokens(text: Column) -> Column:
    """Words of a text plus one for its end, so that no document is free."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return (F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[\\t-\\r ]+"))) + 1).cast("long")


def _bisect(low: float, high: float, accepted) -> float:
    """The smallest accepted exponent, if all above an accepted one are accepted too."""
    for _ in range(ROUNDS):
        grid = [low + (high - low) * i / (CUTS + 1) for i in range(CUTS + 2)]
        passed = accepted(grid)
        first = next((i for i, ok in enumerate(passed) if ok), len(grid) - 1)
        low, high = grid[max(first - 1, 0)], grid[first]
    return high


def find_exponent(sizes: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None,
                  budget: float | None = None) -> float:
    """The exponent for the sources' token shares, between 0 (all equal) and 1 (as they are).

    ``sizes`` has a row of positive ``tokens`` for each source. With ``max_repeats`` it is the
    smallest exponent at which no source is read more often than that; with
    ``min_entropy`` (in nats) the largest at which the weights are that even. If no
    exponent meets the target, the nearest end of the range is taken. Only sums over
    the sources reach the driver, a row for each exponent tried.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    total = sizes.agg(F.sum("tokens")).first()[0]
    if not total:
        return 1.0

    def sums(exponents: Sequence[float]) -> list:
        share = F.col("tokens") / F.lit(float(total))
        tried = sizes.select(share.alias("share"), F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
        power = F.pow("share", "exponent")
        return sorted(tried.groupBy("exponent").agg(
            F.sum(power).alias("z"), F.sum(power * F.log("share")).alias("logs"),
            F.max(power / F.col("share")).alias("most"), F.min(power / F.col("share")).alias("least")).collect())

    if max_repeats is not None:
        def few_repeats(exponents):
            scale = (lambda r: budget / total / r["z"]) if budget else (lambda r: 1 / r["least"])
            return [r["most"] * scale(r) <= max_repeats * (1 + 1e-9) for r in sums(exponents)]
        return _bisect(0.0, 1.0, few_repeats)

    def too_uneven(exponents):
        return [math.log(r["z"]) - r["exponent"] * r["logs"] / r["z"] < min_entropy for r in sums(exponents)]
    return _bisect(0.0, 1.0, too_uneven)


def mix_sources(docs: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None,
                budget: float | None = None, carry: Sequence[str] | None = None, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Repeat or cut sources until their tokens stand in the target weights.

    Weights are the sources' token shares to the power of ``find_exponent``, made to sum
    to one. ``budget`` is the number of tokens of the mix; without one it is
    the least at which every document is used at least once. Each source is read
    in passes. A pass is a permutation of its blocks and of the documents in them,
    and the last pass ends where the source's part of the budget is used up.

    Returns one row per use of a document: ``row`` (a struct of the columns in ``carry``,
    all by default), ``source``, ``weight``, ``tokens``, ``pass`` (from 0) and ``position``
    from 0 to 1. Sorted by ``position``, the mix has its weights from start to end.
    A null source counts as the source with the empty name, and a null text has no words.
    Rows with equal ids are documents of their own.

    A source's documents are spread over many blocks, so a source with most of
    the rows is handled by many tasks; the order comes from sums over blocks.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in carry or docs.columns]).alias("row"), docs[id_col].alias("id"),
        F.coalesce(docs[source_col].cast("string"), F.lit("")).alias("source"), text_tokens(docs[text_col]).alias("tokens"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(BLOCKS)))
    blocks = saved(rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
    sizes = saved(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")

    exponent = find_exponent(sizes, max_repeats, min_entropy, budget)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    whole = sizes.agg(F.sum(power).alias("z"), F.max(F.col("tokens") / power).alias("scale")).first()
    z = whole["z"] or 1.0
    mix = budget or (whole["scale"] or 0.0) * z
    shares = sizes.select("source", F.col("tokens").alias("size"), (power / z).alias("weight"))
    # Rounding must not add a pass of a few tokens to a source that is used exactly once.
    quota = F.round(F.col("weight") * mix).cast("long")
    shares = shares.withColumn("quota", quota).where(F.col("quota") > 0)

    passes = F.sequence(F.lit(0).cast("long"), F.floor((F.col("quota") - 1) / F.col("size")))
    turns = blocks.join(shares, "source").select("*", F.explode(passes).alias("pass"))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("source", "pass", "block"), "block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turns = (turns.withColumn("block_start", F.col("pass") * F.col("size") + before)
             .where(F.col("block_start") < F.col("quota")).drop("tokens", "size"))

    inside = (Window.partitionBy("source", "block", "pass").orderBy(F.xxhash64("id", "pass"), "id")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("block_start") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return (rows.join(turns, ["source", "block"]).withColumn("start", start).where(F.col("start") < F.col("quota"))
            .select("row", "source", "weight", "tokens", "pass", ((F.col("start") + 0.5) / F.col("quota")).alias("position")))
