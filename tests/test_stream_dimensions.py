"""Streamed lookup tables equal the batch ones over late, repeated and split input, and move on with time."""

import os
import shutil
from functools import reduce

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import rows
from tollgate.plans.tables import LOOKUP_KEYS, lookup_tables
from tollgate.sources.tables import Tables
from tollgate.streaming.dimensions import VALUES, stream_dimensions


def as_rows(df):
    pdf = df.toPandas()
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows(pdf, list(pdf.columns))]


def batch_tables(spark, folder, as_of):
    t = Tables(spark, folder)
    names = [item.split()[0] for item in VALUES.split(", ")]
    return reduce(DataFrame.unionByName, [
        table.dropna(subset=[LOOKUP_KEYS[name]]).select(
            F.lit(name).alias("table_name"), F.col(LOOKUP_KEYS[name]).cast("string").alias("key_1"),
            *[F.col(c) if c in table.columns else F.lit(None).alias(c) for c in names])
        for name, table in lookup_tables(t.account_activity, t.user_profiles, as_of).items()])


def test_split_repeated_and_late_rows_and_a_later_time(spark, sf001, tmp_path):
    folder, state = tmp_path / "tables", str(tmp_path / "state")
    ledger = folder / "account_activity.parquet"
    os.makedirs(ledger)
    shutil.copy(os.path.join(sf001, "user_profiles.parquet"), folder)
    whole = pq.read_table(os.path.join(sf001, "account_activity.parquet"))
    third = len(whole) // 3
    shuffled = whole.take(sorted(range(len(whole)), key=lambda i: i * 7919 % 10007))
    pq.write_table(shuffled.slice(0, 2 * third), ledger / "part-0.parquet")
    stream_dimensions(spark, str(folder), "2026-02-27T12:30:00Z", state_dir=state, compact_every=1)
    pq.write_table(shuffled.slice(third), ledger / "part-1.parquet")
    now = stream_dimensions(spark, str(folder), state_dir=state, compact_every=1)
    assert as_rows(now) == as_rows(batch_tables(spark, sf001, None))
    later = "2026-03-01T01:00:00Z"
    assert as_rows(stream_dimensions(spark, str(folder), later, state_dir=state)) == as_rows(batch_tables(spark, sf001, later))
