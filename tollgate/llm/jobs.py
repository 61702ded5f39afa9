"""Corpus jobs: each applies one operator to a whole table and reports its result row by row.

Every job takes a session and the folder that holds the tables. Texts, token
ids and spans are reported as lengths and checksums; the operators return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import filter_audit, hard_negatives, host_rules, language_id, line_dedup, mixing, packing, quality_model, repeats, sharding, simhash, token_files, vectors
from tollgate.llm.pieces import read_definition
from tollgate.llm.shared import read_documents
from tollgate.session import run_dir


def tokenizer_definition(name: str) -> str:
    """The text of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def text_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses to sharing, and a checksum of what stays."""
    kept = line_dedup.drop_shared_lines(read_documents(spark, tables_dir), min_chars=20, min_docs=3)
    return kept.select("row.doc_id", "n_lines", "n_dropped", text_sha256(F.col("kept_text")).alias("kept_sha256"))


def mixing_job(spark: SparkSession, tables_dir: str, max_repeats: float = 2.0) -> DataFrame:
    """The order and repeats in which all documents are read so that small sources gain weight."""
    mixed = mixing.mix_sources(read_documents(spark, tables_dir), max_repeats=max_repeats, carry=["doc_id"])
    return mixed.select("row.doc_id", "source", "weight", "tokens", "pass", "position")


def sharding_job(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Each document's shard and place in it, and its shard after one more is added."""
    tree = sharding.balanced_tree(shards)
    placed = sharding.shard_documents(read_documents(spark, tables_dir), tree, sharding.with_new_region(tree, shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def host_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, rule failures and the host-level verdict of each document."""
    return host_rules.judge_documents(read_documents(spark, tables_dir))


def is_held_out() -> Column:
    """A fifth of all documents, chosen by id, that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of all ids is never learned from."""
    held_out = is_held_out()
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scores = quality_model.score_quality(read_documents(spark, tables_dir), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read_documents(spark, tables_dir), shingle_words=3, distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of each embedding vector at a cosine of 0.95."""
    return vectors.near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), cosine=0.95)


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(
        read_documents(spark, tables_dir), tokenizer_definition("word_bpe_49k.json"), capacity=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of what stays."""
    found = repeats.remove_repeats(read_documents(spark, tables_dir), window=100)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, read them back and report each document's tokens."""
    path = f"{run_dir(spark, 'corpus')}/tokens"
    token_files.write_token_files(
        read_documents(spark, tables_dir), path, tokenizer_definition("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def hard_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh label is shifted by one, as noise in the labels."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", label), anchors=F.col("vec_id") % 50 == 0)


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a fifth of all ids is never learned from."""
    told = language_id.identify_languages(read_documents(spark, tables_dir), learn=~is_held_out())
    return told.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, by language."""
    return filter_audit.audit_filters(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
