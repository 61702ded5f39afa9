"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tollgate",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create a session with the settings the jobs are tuned for.

    AQE coalesces small shuffle partitions, splits skewed join partitions
    (one account can own a large share of all rows) and turns joins into
    broadcasts only when the measured size of a side is below the threshold.
    The planning-time broadcast threshold is off: it relies on estimated
    sizes (compressed file sizes), which can understate a side, while AQE
    decides on the bytes a finished shuffle stage actually produced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.variant.allowDuplicateKeys", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.autoBroadcastJoinThreshold", "-1")
               .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32m")
               .config("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "4")
               .config("spark.sql.parquet.filterPushdown", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    return spark


def apply_session_rules(spark: SparkSession) -> None:
    """Settings that results depend on: zone-less times are read as UTC, and of repeated JSON names the last counts."""
    for key, value in (("spark.sql.session.timeZone", "UTC"), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write (versions, logs, checkpoints).

    It is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh temporary folder, so tests run anywhere; a
    cluster session without it is an error, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="tollgate-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` as a table written under ``folder`` (a new run folder by default) and read back.

    Later steps read the table instead of computing ``df`` again. A join with it
    shuffles both sides directly, which lets AQE split the partitions of hot keys.
    """
    spark = df.sparkSession
    path = f"{folder or run_dir(spark, 'intermediate')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_all(actions, max_workers: int = 4) -> None:
    """Run independent Spark actions (callables) as concurrent jobs and wait for all.

    Spark schedules jobs submitted from several threads side by side, so
    writes of independent outputs overlap instead of queueing; the first
    failure is raised.
    """
    actions = list(actions)
    if len(actions) <= 1:
        for act in actions:
            act()
        return
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()
