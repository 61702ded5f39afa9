"""Near-duplicate embedding vectors by random hyperplanes and exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.components import component_labels
from tollgate.llm.shared import saved

#: Vectors of a bucket that are compared in one piece; larger buckets are compared block by block.
BLOCK = 1000

#: The share of pairs at exactly the least cosine that the tables are sized to find.
RECALL = 0.999


def table_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """Bits of a signature and number of tables for a corpus size.

    More vectors need longer signatures to keep buckets small, and longer signatures
    need more tables to keep the recall.
    """
    bits = min(max(6, round(math.log2(max(vectors, 2))) - 4), 31)
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - same))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def _sign(bits: int, tables: int):
    """Add each vector's bytes and its signature in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"].to_pylist()
            codes, packed = [b""] * len(lists), [b""] * len(lists)
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = np.array([lists[r] for r in rows], np.float64)
                planes = np.random.default_rng(int(size)).standard_normal((int(size), tables * bits))
                # Scaling by the largest component keeps squares of extreme values finite.
                sides = (x / np.abs(x).max(1, keepdims=True)) @ planes > 0
                found = sides.reshape(len(rows), tables, bits) @ (1 << np.arange(bits))
                for r, c, v in zip(rows, found.astype("<i4"), x.astype("<f8")):
                    codes[r], packed[r] = c.tobytes(), v.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["copies"], pa.array(packed, pa.binary()), pa.array(codes, pa.binary()),
                 pa.array([np.frombuffer(c, "<i4") for c in codes], pa.list_(pa.int32()))],
                names=["id", "copies", "vector", "codes", "buckets"])
    return run


def _links(group: pa.Table, cosine: float) -> pa.RecordBatch | None:
    """Link counts and component roots of one bucket, or of two blocks of it."""
    x = _matrix(group["vector"].combine_chunks())
    x = x / np.abs(x).max(1, keepdims=True)
    norms = np.sqrt((x * x).sum(1))
    near = (x @ x.T) / np.outer(norms, norms) >= cosine
    block = group["own"].to_numpy()
    if group["low"][0].as_py() != group["high"][0].as_py():
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(np.triu(near, 1))
    if not len(a):
        return None
    # A pair that also meets in an earlier table was counted there.
    codes = np.frombuffer(b"".join(group["codes"].to_pylist()), "<i4").reshape(len(x), -1)
    table, keep = group["table"][0].as_py(), np.ones(len(a), bool)
    for earlier in range(table):
        keep &= codes[a, earlier] != codes[b, earlier]
    a, b = a[keep], b[keep]
    if not len(a):
        return None
    copies, ids = group["copies"].to_numpy(), group["id"].to_numpy()
    links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
    order = np.argsort(ids, kind="stable")
    root = np.empty(len(x), np.int64)
    root[order] = np.arange(len(x))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == before).all():
            break
    rows = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[rows]), pa.array(links[rows].astype(np.int64)), pa.array(ids[order][root[rows]])],
        names=["id", "links", "root"])


_GROUP = ["dims", "table", "code", "low", "high"]


def _compare(cosine: float):
    """Walk through sorted rows and compare those of each group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            keys = np.stack([rows[k].to_numpy() for k in _GROUP], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist()]
            yield from _groups(rows, edges, cosine)
            rest = rows.slice(edges[-1])
        if rest is not None and len(rest):
            yield from _groups(rest, [0, len(rest)], cosine)
    return run


def _groups(rows: pa.Table, edges: list[int], cosine: float) -> Iterator[pa.RecordBatch]:
    found = [_links(rows.slice(a, b - a), cosine) for a, b in zip(edges, edges[1:]) if b - a > 1]
    found = [f for f in found if f is not None]
    if found:
        yield from pa.Table.from_batches(found).combine_chunks().to_batches()


def _usable(vector: Column) -> Column:
    """Whether all components are finite numbers and not all are zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what the links join.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable) and ``kept`` (whether that
    is the row's own id). Null, zero or non-finite vectors and rows with a null id link
    with nothing and are kept; vectors of different lengths never link.

    Equal vectors are one node with a number of copies. Each node meets others
    with the same signature in any table, and their cosine is computed in double
    precision. A bucket above ``BLOCK`` vectors is compared by pairs of blocks in
    separate groups, so no task holds a whole bucket and no pair is left out. Tasks
    return counts and roots, never the pairs.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
    usable = _usable(F.col("vector")) & F.col("id").isNotNull()
    rows = saved(rows.withColumn("vector", F.when(usable, F.col("vector"))), "vectors")
    nodes = saved(rows.where(F.col("vector").isNotNull()).groupBy("vector")
                  .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    bits, tables = table_shape(nodes.count(), cosine)
    signed = saved(nodes.select("id", "copies", "vector").mapInArrow(
        _sign(bits, tables), "id long, copies long, vector binary, codes binary, buckets array<int>"), "signatures")

    spread = signed.select("*", F.octet_length("vector").alias("dims"), F.posexplode("buckets").alias("table", "code")).drop("buckets")
    large = saved(spread.groupBy("dims", "table", "code").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
                  .select("dims", "table", "code", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "large-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (spread.join(large, ["dims", "table", "code"], "left")
              .withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("dims", "table", "code", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      "own", "id", "copies", "vector", "codes"))
    found = saved(placed.repartition(*_GROUP).sortWithinPartitions(*_GROUP)
                  .mapInArrow(_compare(cosine), "id long, links long, root long"), "vector-links")

    labels = component_labels(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = saved(nodes.join(counts, "id", "left").join(labels.withColumnRenamed("node", "id"), "id", "left")
                   .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "id").alias("component_id")), "vector-groups")
    joined = rows.join(result, "vector", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
