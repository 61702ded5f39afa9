"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.shared import saved


def _nearest(links: DataFrame, name: str) -> DataFrame:
    """The smallest neighbour of each ``a``; written, so that a hub's rows can be split in the next join."""
    return saved(links.groupBy("a").agg(F.min("b").alias("least")), name)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around that node."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    moved = both.join(_nearest(both, "large-star-least"), "a").where(F.col("b") > F.col("a"))
    return saved(moved.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(), "large-star")


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = links.join(_nearest(links, "small-star-least"), "a")
    moved = (near.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
             .union(near.select("a", F.col("least").alias("b"))))
    return saved(moved.distinct(), "small-star")


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest id that each linked node can reach.

    ``links`` has two id columns, named ``a`` and ``b``, in any direction and with
    repeats. Returns ``node`` and ``component`` for every node except those that
    are the smallest of their component, which need no row. Links of a node to
    itself and links with a null end say nothing and are left out.

    Stars are folded towards their smallest ids until nothing changes, which
    takes a number of passes that grows with the logarithm of the nodes. The state is a
    table of links throughout; only two numbers for each pass reach the driver.
    """
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = saved(links.distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links, before = _small_star(_large_star(links)), now
