"""Keyed tables on plain Parquet: merge-on-read versions and key checks.

A keyed table is a base table plus change sets. Each batch writes only its
changes (rows with an order key, deletions as tombstones) into its own
folder named by batch id, so a replayed batch overwrites its own folder and
never duplicates rows, and no batch rewrites the whole table. Reading the
current table takes, per key, the change with the greatest order key, and
the base row for keys without changes. ``compact`` folds the changes into one
set when they pile up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELETED = "_deleted"


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest order key for each key (an algebraic ``max_by``)."""
    values = [c for c in rows.columns if c not in key]
    return (rows.groupBy(*key)
            .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_v"))
            .select(*key, *[F.col(f"_v.{c}").alias(c) for c in values]))


def merge_on_read(base: DataFrame, changes: DataFrame | None, key: list[str], order: list[str]) -> DataFrame:
    """Current rows: the latest change per key, else the base row; tombstones removed.

    ``changes`` has the base columns, the ``order`` columns and ``_deleted``.
    The result has the base columns only.
    """
    if changes is None:
        return base
    latest = latest_per_key(changes, key, order)
    cond = reduce(lambda a, b: a & b, [base[k].eqNullSafe(latest[k]) for k in key])
    kept = base.join(latest.select(*key), cond, "left_anti")
    return kept.unionByName(latest.where(~F.col(DELETED)).select(*base.columns))


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(s.getPath().getName().startswith("batch=") for s in fs.listStatus(hpath))


class ChangeLog:
    """Change sets of one keyed table, one folder per batch id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write(self, batch_id: int, changes: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write the changes of one batch; rewriting a batch replaces its folder."""
        changes.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}", partitionBy=partition_by)

    def read(self, before: int | None = None, after: int | None = None) -> DataFrame | None:
        """All written change sets (with ``before`` or ``after`` only those of earlier or later batches)."""
        if not _has_data(self.spark, self.folder):
            return None
        rows = self.spark.read.parquet(self.folder)
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        if after is not None:
            rows = rows.where(F.col("batch") > after)
        return rows.drop("batch")


def tombstones(keys: DataFrame, columns: list[str], key: list[str], order: list[str]) -> DataFrame:
    """Deletion markers with the table's columns (values null)."""
    cols = [F.col(c) if c in key or c in order else F.lit(None).alias(c) for c in columns]
    return keys.select(*cols, F.lit(True).alias(DELETED))


def duplicate_keys(table: DataFrame, key: list[str], name: str) -> DataFrame:
    """Key values that occur more than once: ``table_name, key_text, row_count``.

    ``key_text`` joins the key values as text with ``|``, null as empty text.
    """
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    return (table.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(name).alias("table_name"), text.alias("key_text"), "row_count"))


def assert_unique(table: DataFrame, key: list[str], name: str) -> None:
    """Fail when ``key`` is not unique in ``table``."""
    dup = duplicate_keys(table, key, name).limit(1).collect()
    if dup:
        raise ValueError(f"{name}: key {key} is not unique, e.g. {dup[0].key_text}")


class KeyedTable:
    """A keyed table kept as a base, an optional compacted snapshot, and change sets.

    ``current(before)`` merges the newest snapshot taken before that batch
    with the change sets written after it, so reading the table costs the
    snapshot plus the changes since the last compaction, not every change
    since the start. ``compact(batch_id)`` writes such a snapshot; the
    snapshot folder is named by the last batch it contains, and a batch
    replayed after a failure rewrites the same folder.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, folder: str, key: list[str], order: list[str],
                 compact_every: int = 50):
        self.spark = spark
        self.base = base
        self.folder = folder.rstrip("/")
        self.key = key
        self.order = order
        self.compact_every = compact_every
        self.changes = ChangeLog(spark, f"{self.folder}/changes")

    def _snapshots(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/snapshots")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        done = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(int(name[len("upto="):]))
        return sorted(done)

    def all_changes(self, before: int | None = None) -> DataFrame | None:
        """The newest snapshot and the change sets after it, with order columns and deletions."""
        snaps = [b for b in self._snapshots() if before is None or b < before]
        changes = self.changes.read(before, after=snaps[-1] if snaps else None)
        if not snaps:
            return changes
        snapshot = self.spark.read.parquet(f"{self.folder}/snapshots/upto={snaps[-1]}")
        return snapshot if changes is None else snapshot.unionByName(changes)

    def current(self, before: int | None = None) -> DataFrame:
        return merge_on_read(self.base, self.all_changes(before), self.key, self.order)

    def write(self, batch_id: int, changes: DataFrame) -> None:
        self.changes.write(batch_id, changes)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        """Write each changed key's newest change as of the end of ``batch_id`` as a snapshot.

        It keeps the order columns and the deletions: an older change that arrives
        later must neither replace a newer row nor bring a deleted one back.
        """
        changes = self.all_changes(before=batch_id + 1)
        if changes is not None:
            (latest_per_key(changes, self.key, self.order).write.mode("overwrite")
             .parquet(f"{self.folder}/snapshots/upto={batch_id}"))


def append_missing(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows whose key a log does not hold yet, and return the whole log.

    A run that stopped part-way left whole files of rows, and the next run adds what is missing.
    Runs on one log must not overlap.
    """
    spark = rows.sparkSession
    if _exists(spark, path):
        rows = rows.join(spark.read.schema(rows.schema).parquet(path).select(*key), key, "left_anti").select(rows.columns)
    rows.dropDuplicates(key).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
