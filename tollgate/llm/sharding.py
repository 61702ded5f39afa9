"""Place documents on shards with a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Blocks into which each shard's rows are dealt for numbering. The number is
#: fixed, so the table of block sizes is bounded by the number of shards.
BLOCKS_PER_SHARD = 4096


@dataclass(frozen=True)
class Node:
    """A region, a rack or a shard. Only shards have a number and a weight of their own."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def balanced_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 5) -> Node:
    """A tree of equal shards in full regions; each shard beyond them gets a region of its own.

    A tree for one more shard therefore differs by one new region only, unless
    the new shard completes a region, which ``with_new_region`` avoids.
    """
    per_region = racks_per_region * shards_per_rack
    full = shards // per_region
    regions = []
    for r in range(full):
        racks = tuple(
            Node(f"region {r} rack {k}", tuple(
                Node(f"shard {s}", shard=s)
                for s in range(r * per_region + k * shards_per_rack, r * per_region + (k + 1) * shards_per_rack)))
            for k in range(racks_per_region))
        regions.append(Node(f"region {r}", racks))
    tree = Node("root", tuple(regions))
    for s in range(full * per_region, shards):
        tree = with_new_region(tree, s)
    return tree


def with_new_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard in a region of its own: rows move only into that shard."""
    leaf = Node(f"shard {shard}", shard=shard, own_weight=weight)
    rack = Node(f"region of shard {shard} rack 0", (leaf,))
    return Node(tree.name, (*tree.children, Node(f"region of shard {shard}", (rack,))))


def _draw(key: Column, node: Node) -> Column:
    """An exponential waiting time with the node's weight as its rate; the shortest wins."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11)
    return -F.log((bits + F.lit(1)) / F.lit(float(1 << 53))) / F.lit(float(node.weight))


def choose_shard(key: Column, node: Node) -> Column:
    """Descend from a node to a shard by weighted hash draws among the children.

    A draw depends on the key, the child's name and its weight. A change of one
    weight therefore moves rows only into or out of the changed subtree.
    """
    if node.shard is not None:
        return F.lit(node.shard)
    children = [c for c in node.children if c.weight > 0]
    if not children:
        raise ValueError(f"{node.name} has no shard with a positive weight")
    if len(children) == 1:
        return choose_shard(key, children[0])
    winner = F.least(*[F.struct(_draw(key, c).alias("wait"), F.lit(i).alias("child"))
                       for i, c in enumerate(children)])["child"]
    if all(c.shard is not None for c in children):
        return F.element_at(F.array(*[F.lit(c.shard) for c in children]), winner + 1)
    branches = F.when(winner == 0, choose_shard(key, children[0]))
    for i, child in enumerate(children[1:], 1):
        branches = branches.when(winner == i, choose_shard(key, child))
    return branches


def number_in_shard(rows: DataFrame, shard_col: str, order: Sequence[str]) -> DataFrame:
    """Add ``slot``, gapless from 0 in each shard.

    Rows are numbered inside small hash blocks of a shard and moved by the sizes
    of the blocks before, so no task ever holds a whole shard. ``order`` names the
    columns that fix the order; rows equal in all of them are interchangeable.
    """
    rows = rows.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), F.col(order[0])), F.lit(BLOCKS_PER_SHARD)))
    sizes = rows.groupBy(F.col(shard_col).alias("s"), F.col("block").alias("b")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("s").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("s", "b", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy(shard_col, "block").orderBy(*order)
    return (rows.join(starts, (rows[shard_col] == starts["s"]) & (rows["block"] == starts["b"]))
            .withColumn("slot", F.col("first") + F.row_number().over(inside) - 1)
            .drop("s", "b", "first", "block"))


def shard_documents(docs: DataFrame, tree: Node, grown: Node | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard that depends only on its id and the tree.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 16 for the record's header),
    ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in the shard) and
    ``grown_shard`` (the shard in the tree ``grown``, null without one). A null
    text has no bytes. Equal ids share a shard; a null id is an id like any other.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    key = docs[id_col]
    rows = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        choose_shard(key, tree).cast("int").alias("shard"),
        (choose_shard(key, grown) if grown else F.lit(None)).cast("int").alias("grown_shard"))
    return number_in_shard(rows, "shard", ["doc_id", "text_crc32", "size"])
