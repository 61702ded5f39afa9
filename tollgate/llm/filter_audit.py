"""What each document filter removes under every order in which the filters can run."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.shared import saved

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"

#: The filters in the order of their bits in a failure mask; the last one is set by ``failure_counts``.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")

AUDIT_COLUMNS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                 "unique_fails long, good_lost long, toxic_lost long, shapley long")


@dataclass(frozen=True)
class FilterLimits:
    """Where the text filters begin to fail a document."""

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capitals_percent: int = 10


def text_failures(text: str | None, limits: FilterLimits) -> int:
    """The mask of the text filters that a text fails: too short, repetitive, shouting, holding marks."""
    data = (text or "").encode()
    words = data.split()
    failed = (len(words) < limits.min_words,
              100 * len(set(words)) < limits.min_distinct_percent * len(words),
              100 * (len(data) - len(data.translate(None, CAPITALS))) > limits.max_capitals_percent * len(text or ""),
              len(data.translate(None, MARKS)) < len(data))
    return sum(bit << place for place, bit in enumerate(failed))


def _check_batches(limits: FilterLimits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            masks = [text_failures(t.as_py(), limits) for t in texts]
            prints = [hashlib.blake2b((t.as_py() or "").encode(), digest_size=16).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["part"], pa.array(masks, pa.int32()), pa.array(prints, pa.binary())],
                names=["id", "part", "mask", "print"])
    return run


def failure_counts(docs: DataFrame, labels: DataFrame, limits: FilterLimits = FilterLimits(), id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents counted by the filters they fail: ``part``, ``mask``, ``n_docs``, ``n_good``, ``n_toxic``.

    A document is repeated when a row with a smaller id has the same text. A null text is
    an empty one, and a null part is the empty string. Rows without an id come after all
    others; rows with equal ids do not repeat each other. ``labels`` has ``id_col``, ``quality`` and ``toxic``;
    a document labelled more than once has the label if any of its rows has it.

    Instead of joining documents to the first one of their text, every document is counted as
    repeated, and the first of each text is then moved over. So each step is a sum or a
    minimum, which a group of copies of any size goes through in small parts.
    """
    source = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"),
                         docs[text_col].alias("text"))
    checked = source.mapInArrow(_check_batches(limits), "id long, part string, mask int, print binary")
    marks = labels.groupBy(labels[id_col].cast("long").alias("id")).agg(
        *[F.max((labels[c] == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    kinds = ["part", "mask", "good", "toxic"]
    rows = saved(checked.join(marks, "id", "left").select(
        "id", "print", "part", "mask", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")),
        "checked-documents")
    same_id = rows.groupBy("print", "id", *kinds).agg(F.count("*").alias("n")).groupBy("print", "id").agg(
        F.collect_list(F.struct(*kinds, "n")).alias("kinds"))
    first = same_id.groupBy("print").agg(F.min_by("kinds", F.struct(F.col("id").isNull(), "id")).alias("kinds"))
    first = first.select(F.inline("kinds")).groupBy(*kinds).agg(F.sum("n").alias("n"))
    everyone = rows.groupBy(*kinds).agg(F.count("*").alias("n"))
    again = F.col("mask").bitwiseOR(F.lit(REPEATED)).alias("mask")
    moved = (everyone.select("part", again, "good", "toxic", "n")
             .union(first.select("part", again, "good", "toxic", -F.col("n")))
             .union(first.select(*kinds, "n")))
    return moved.groupBy("part", "mask").agg(
        F.sum("n").alias("n_docs"), F.sum(F.col("n") * F.col("good")).alias("n_good"),
        F.sum(F.col("n") * F.col("toxic")).alias("n_toxic"))


def removal_spans(mask: int, filters: int) -> Iterator[tuple[int, int, int]]:
    """Where documents with a failure mask are removed: ``step``, and the orders it holds for, from and before.

    Orders are numbered as permutations in lexicographic order, so all orders with
    the same beginning lie side by side. Documents go at the first filter they fail;
    what runs after it makes no difference.
    """
    def walk(left: tuple[int, ...], begin: int) -> Iterator[tuple[int, int, int]]:
        width = factorial(len(left) - 1) if left else 0
        for place, which in enumerate(left):
            start = begin + place * width
            if mask >> which & 1:
                yield filters - len(left), start, start + width
            else:
                yield from walk(left[:place] + left[place + 1:], start)
    return walk(tuple(range(filters)), 0)


def audit_part(masks: np.ndarray, counts: np.ndarray, filters: str = FILTERS) -> dict[str, np.ndarray | list[str]]:
    """The audit of one part, a row for each order and step.

    ``counts`` holds, for each failure mask, all documents, the good and the toxic ones.
    """
    orders = np.array(list(permutations(range(len(filters)))))
    changes = np.zeros((len(filters), len(orders) + 1, 3), np.int64)
    for mask, count in zip(masks.tolist(), counts):
        for step, start, stop in removal_spans(mask, len(filters)):
            changes[step, start] += count
            changes[step, stop] -= count
    removed = changes.cumsum(1)[:, :-1].transpose(1, 0, 2)
    n_docs = counts[:, 0]
    fails = np.array([n_docs[masks >> f & 1 == 1].sum() for f in range(len(filters))])
    alone = np.array([n_docs[masks == 1 << f].sum() for f in range(len(filters))])
    shares = np.array([removed[..., 0][orders == f].sum() for f in range(len(filters))])
    names = ["".join(filters[f] for f in order) for order in orders]
    return {"filter_order": [name for name in names for _ in filters],
            "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)),
            "kept": (n_docs.sum() - removed[..., 0].cumsum(1)).ravel(), "removed": removed[..., 0].ravel(),
            "redundant": (fails[orders] - removed[..., 0]).ravel(), "unique_fails": alone[orders].ravel(),
            "good_lost": removed[..., 1].ravel(), "toxic_lost": removed[..., 2].ravel(), "shapley": shares[orders].ravel()}


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, rows in zip(batch["part"].to_pylist(), batch["rows"].to_pylist()):
            table = np.array([list(row.values()) for row in rows], np.int64)
            found = audit_part(table[:, 0], table[:, 1:])
            yield pa.RecordBatch.from_pydict({"part": [part] * len(found["step"]), **found})


def audit_filters(docs: DataFrame, labels: DataFrame, limits: FilterLimits = FilterLimits(), id_col: str = "doc_id",
                  text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """How the filters act on each part of the corpus, in every order and at every step.

    Per part, ``filter_order`` and ``step``: documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (they fail its filter but were gone before), ``unique_fails`` (they fail no
    other filter), ``good_lost`` and ``toxic_lost`` (removed by it and labelled so), and ``shapley``,
    what its filter removes summed over all orders. Only counts by failure mask, at
    most 32 rows for each part, reach the step that works out the orders. No documents give no rows.
    """
    counts = failure_counts(docs, labels, limits, id_col, text_col, part_col)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n_docs", "n_good", "n_toxic")).alias("rows"))
    return parts.mapInArrow(_audit_batches, AUDIT_COLUMNS)
