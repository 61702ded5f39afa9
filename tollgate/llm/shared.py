"""Helpers that several corpus operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.session import run_dir

#: ASCII white space, the only kind that separates words or pads lines here.
WHITE_SPACE = "\t\n\x0b\x0c\r "

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Later steps start from the written files: nothing is computed twice, a lost
    executor costs only its running tasks, and joins see plain scans, which
    adaptive execution can split when a key is hot. Shuffle files of the write are
    deleted when it ends, as nothing reads them again.
    """
    spark = frame.sparkSession
    path = f"{run_dir(spark, 'corpus')}/{name}-{uuid.uuid4().hex[:8]}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def hash128(value: Column) -> list[Column]:
    """Two independent 64-bit hashes; together they tell any two values of a corpus apart."""
    return [F.xxhash64(value), F.xxhash64(F.lit(1), value)]


def same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)
