"""Hard negatives for contrastive training: close vectors of another label, found exactly by inner product."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.shared import saved

#: Vectors of similar length that share one set of sorted coordinate lists.
BUCKET = 2048

#: Coordinates of an anchor whose feasible ranges are intersected, its largest ones.
FOCUS = 3

#: Components a task holds at once, about.
GROUP_COMPONENTS = 1 << 23

#: Lengths from here on would give scores beyond 64-bit integers.
MAX_LENGTH = float(1 << 31)

_GROUP = ["dims", "group"]


@dataclass
class Bucket:
    """Vectors of similar length with the order of their directions along every coordinate."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    longest: float

    def __post_init__(self) -> None:
        lengths = np.sqrt((self.vectors ** 2).sum(1, keepdims=True))
        self.directions = self.vectors / np.where(lengths > 0, lengths, 1)
        self.lists = self.directions.argsort(0, kind="stable").T
        self.sorted = np.take_along_axis(self.directions.T, self.lists, 1)

    def candidates(self, direction: np.ndarray, cosine: float) -> np.ndarray:
        """Rows that may have at least this cosine with a direction.

        Two unit vectors that lie within an angle of each other are also that close in the
        angle each makes with an axis. So every coordinate has a feasible range, and
        only rows in the ranges of all focus coordinates remain.
        """
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        own = direction[focus]
        slack = np.sqrt(max(1 - cosine * cosine, 0) * np.maximum(1 - own * own, 0)) + 1e-9
        low = np.where(own <= -cosine, -1.1, own * cosine - slack)
        high = np.where(own >= cosine, 1.1, own * cosine + slack)
        spans = [np.searchsorted(self.sorted[f], (a, b)) for f, a, b in zip(focus, low, high)]
        least = int(np.argmin([b - a for a, b in spans]))
        rows = self.lists[focus[least]][slice(*spans[least])]
        for place, f in enumerate(focus):
            if place != least:
                values = self.directions[rows, f]
                rows = rows[(values >= low[place]) & (values <= high[place])]
        return rows

    def scores(self, rows: np.ndarray, anchor: np.ndarray, length: float) -> np.ndarray:
        """Exact inner products; doubles are exact as long as no sum can pass 2**53."""
        if self.longest * length < 1 << 53:
            return (self.vectors[rows] @ anchor).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ anchor.astype(np.int64)


def buckets_of(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Buckets in order of falling length."""
    lengths = np.sqrt((vectors ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    cuts = [order[i:i + BUCKET] for i in range(0, len(order), BUCKET)]
    return [Bucket(ids[rows], labels[rows], vectors[rows], float(lengths[rows[0]])) for rows in cuts]


def best_in_bands(buckets: list[Bucket], own_id: int, label: int, anchor: np.ndarray, bands: list[tuple[int | None, int | None]],
                  same_label: bool, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the best ``count`` rows for each band of scores, ties by smaller id.

    The search keeps, for each band, the least score that still matters. A bucket whose longest
    vector cannot reach the lowest of them ends the search.
    """
    length = float(np.sqrt((anchor ** 2).sum()))
    direction = anchor / (length or 1.0)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in bands]
    least = [low for low, _ in bands]
    for bucket in buckets:
        needed = min(least, default=0) if None not in least else None
        rows = np.arange(len(bucket.ids))
        if needed is not None and needed > 0:
            if needed > bucket.longest * length * (1 + 1e-12):
                break
            rows = bucket.candidates(direction, min(needed / (bucket.longest * length), 1.0))
        rows = rows[((bucket.labels[rows] == label) == same_label) & (bucket.ids[rows] != own_id)]
        scores = bucket.scores(rows, anchor, length)
        for band, (_, high) in enumerate(bands):
            fits = np.ones(len(rows), bool) if least[band] is None else scores >= least[band]
            if high is not None:
                fits &= scores <= high
            if fits.any():
                ids = np.concatenate((found[band][0], bucket.ids[rows[fits]]))
                values = np.concatenate((found[band][1], scores[fits]))
                best = np.lexsort((ids, -values))[:count]
                found[band] = ids[best], values[best]
                if len(best) == count:
                    least[band] = int(values[best[-1]])
    return found


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dims).astype(np.float64)


def _scale(scale: float):
    """Turn vectors into whole numbers, packed as bytes; vectors that are too long go."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [np.floor(scale * np.array(v, np.float64)) for v in batch["vector"].to_pylist()]
            keep = [i for i, v in enumerate(whole) if np.sqrt((v * v).sum()) < MAX_LENGTH]
            packed = pa.array([whole[i].astype("<i4").tobytes() for i in keep], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(keep, pa.int64())), batch["label"].take(pa.array(keep, pa.int64())), packed],
                names=["id", "label", "vector"])
    return run


def _search(same_label: bool, count: int, low: int, high: int):
    """Compare the anchors of each group with its vectors; rows come sorted, the vectors of a group first."""
    def bands(targets: list[int] | None) -> list[tuple[int | None, int | None]]:
        return [(None, None)] if targets is None else [(-(-low * t // 100), high * t // 100) for t in targets]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, buckets = None, [], None
        for batch in batches:
            keys = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in (*_GROUP, "is_anchor")], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for start, stop in zip(edges, edges[1:]):
                if start == stop:
                    continue
                rows, key = batch.slice(start, stop - start), tuple(keys[start][:2])
                if key != group:
                    group, parts, buckets = key, [], None
                dims = int(key[0])
                ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], dims)
                if not keys[start][2]:
                    parts.append((ids, labels, vectors))
                    continue
                if buckets is None:
                    buckets, parts = buckets_of(*map(np.concatenate, zip(*parts))) if parts else [], []
                found = []
                for own_id, label, anchor, targets in zip(ids.tolist(), labels.tolist(), vectors, rows["targets"].to_pylist()):
                    for place, (near, scores) in enumerate(
                            best_in_bands(buckets, own_id, label, anchor, bands(targets), same_label, count)):
                        found += [(own_id, place, i, s) for i, s in zip(near.tolist(), scores.tolist())]
                table = np.array(found, np.int64).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table[:, 0]), pa.array(table[:, 1].astype(np.int32)), pa.array(table[:, 2]), pa.array(table[:, 3])],
                    names=["anchor_id", "place", "near_id", "score"])
    return run


def _nearest(rows: DataFrame, anchors: DataFrame, groups: int, same_label: bool, count: int, low: int = 0, high: int = 0) -> DataFrame:
    """The best ``count`` rows for every anchor and each of its targets, with their ``rank``.

    The rows are dealt into groups by a hash of their id, and every group meets all anchors.
    """
    fields = ["id", "label", "vector", "targets"]
    dims = F.octet_length("vector").alias("dims")
    dealt = rows.select(dims, F.pmod(F.xxhash64("id"), groups).cast("int").alias("group"), F.lit(False).alias("is_anchor"),
                        "id", "label", "vector", F.lit(None).cast("array<long>").alias("targets"))
    asked = anchors.select(dims, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("is_anchor"), *fields)
    met = dealt.unionByName(asked).withColumn("dims", (F.col("dims") / 4).cast("int"))
    found = met.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "is_anchor").mapInArrow(
        _search(same_label, count, low, high), "anchor_id long, place int, near_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "near_id")
    return saved(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count), "nearest")


def mine_hard_negatives(vectors: DataFrame, anchors: Column | None = None, scale: float = 256.0, positives: int = 5,
                        negatives: int = 3, low: int = 50, high: int = 95, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels in a band below.

    ``anchors`` is a condition on ``vectors`` (all rows by default). Components are scaled and rounded
    down to whole numbers, so scores are exact integers; equal scores go by smaller id. The first
    ``positives`` other rows of an anchor's label are its positives. For each, the first ``negatives`` rows of other labels
    that score from ``low`` to ``high`` percent of the positive are returned, fewer if there are no more:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Labels are integers. Rows without id, label or vector, with a null or non-finite component, or longer
    than 2**31 after scaling take no part; vectors of different lengths of list are never compared. Of rows that share an id the
    greatest by label and vector counts.

    All anchors meet all rows, group by group, and nothing is left out: rows are skipped only where
    a bound shows that they cannot be among the best.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("long").alias("label"),
                          vectors[vector_col].cast("array<double>").alias("vector"),
                          (F.lit(True) if anchors is None else F.coalesce(anchors, F.lit(False))).alias("asks"))
    asking = rows.where("asks").select("id").distinct()
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    whole = usable.select("id", "label", "vector").mapInArrow(_scale(scale), "id long, label long, vector binary")
    rows = saved(whole.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "whole-vectors")
    n, components = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("vector")) / 4, F.lit(0))).first()
    groups = max(1, round((n / 50) ** 0.5), -(-int(components) // GROUP_COMPONENTS))

    asked = saved(rows.join(asking, "id", "left_semi"), "anchors")
    close = _nearest(rows, asked.withColumn("targets", F.lit(None).cast("array<long>")), groups, True, positives)
    targets = close.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "near_id", "score"))).alias("near"))
    targeted = asked.join(targets, asked["id"] == targets["anchor_id"]).select("id", "label", "vector", F.col("near.score").alias("targets"))
    far = _nearest(rows, targeted, groups, False, negatives, low, high)
    pairs = close.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("near_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return far.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("near_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
