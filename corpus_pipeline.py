"""Turn raw documents into packed training sequences, one written table after another.

``STAGES`` lists the steps in order. Each takes the session, the documents the step
before it kept, and the folder of the tables; all but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import host_rules, line_dedup, mixing, packing, simhash
from tollgate.llm.jobs import tokenizer_definition
from tollgate.llm.shared import read_documents, saved


def unused_name(docs: DataFrame, name: str = "row_key") -> str:
    """A column name that the documents do not have."""
    while name in docs.columns:
        name += "_"
    return name


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out documents that fail the quality rules or come from a rejected host.

    Each row goes or stays by its own verdict, also if its id is null or repeated. The verdict
    depends on text and host alone, so rows that agree in both and in the id share a key.
    """
    key = unused_name(docs)
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "source")]
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64(*content).alias("content")))
    rejected = host_rules.judge_documents(keyed, id_col=key).where(~F.col("kept")).select(F.col("doc_id").alias(key))
    return keyed.join(rejected, key, "left_anti").select(docs.columns)


def shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take widely shared lines out of the texts; a document may end up with an empty text.

    A null text becomes an empty one. Rows without an id stay whole.
    """
    kept = line_dedup.drop_shared_lines(docs, min_chars=20, min_docs=3)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id; null ids come last.

    Rows are numbered and written first, so that rows with equal or null ids are told apart.
    """
    key = unused_name(docs)
    rows = saved(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows, shingle_words=3, distance=3, id_col=key)
    members = groups.select(F.col("doc_id").alias(key), "component_id").join(rows.select(key, "doc_id"), key)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", key)).alias("first")
    kept = members.groupBy("component_id").agg(first).select(F.col("first")[key].alias(key))
    return rows.join(kept, key, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice in all, so that no source drowns the others.

    Every document is used at least once; a repeated document is a repeated row. Null texts
    and sources are kept as they are.
    """
    return mixing.mix_sources(docs, max_repeats=2.0).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and lay them out in sequences of 4096 tokens; a null text is only an end token."""
    return packing.pack_documents(docs, tokenizer_definition("word_bpe_49k.json"), capacity=4096, end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before it wrote."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
