"""Quality rules that judge a document together with the host it comes from."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.shared import WHITE_SPACE, saved

#: Characters that prose hardly holds and tables, markup and noise are full of.
SYMBOLS = "#*$%&|<>"

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RuleLimits:
    """Where a rule begins to fail, and how much a host may fail.

    ``min_words`` and ``max_repeat_share`` are the base rules. The other limits
    are style rules: symbols per word, and the share of a host's documents
    that may fail any rule before all of that host is rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.2
    max_host_rate: float = 0.6


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows of a text."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([measure(t.as_py()) for t in batch["text"]], np.int64).reshape(-1, len(_MEASURES))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["host"], *map(pa.array, rows.T)],
                                         names=["id", "host", *_MEASURES])


def host_verdicts(measured: DataFrame, limits: RuleLimits) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and whether the host is rejected.

    Hosts' failure rates are taken as draws from a beta distribution whose
    mean and spread are fitted to all hosts by moments. A host's rate is the mean of
    that distribution after its own documents are seen, so a host with two bad
    pages stays near the average and a large host is judged by what it holds.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("noise")).first()
    mean = min(max(moments["mean"] or 0.0, 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean)
    # The rates also vary by chance in small hosts; only the rest tells hosts apart.
    between = max(moments["spread"] - chance * (moments["noise"] or 0.0), chance * 1e-3)
    strength = max(chance / between - 1, 1.0)
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_rejected", shrunk > limits.max_host_rate)


def judge_documents(docs: DataFrame, limits: RuleLimits = RuleLimits(), id_col: str = "doc_id",
                    text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measure every document, rate its host, and say which documents stay.

    Returns one row per input row: ``doc_id``, the measures, ``base_failed``
    (too short or mostly repetition), ``host_rate`` and ``kept``. A document
    stays if it passes the rules itself and its host is not rejected. A null text
    has no words. Rows with a null host form one host. Rows with equal ids are
    judged one by one.

    Rates need one counter per host, summed before the shuffle. The join back
    reads the measures from a written table, so a hot host is split.
    """
    source = docs.select(docs[id_col].alias("id"), F.coalesce(docs[host_col].cast("string"), F.lit("")).alias("host"),
                         docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    measured = source.mapInArrow(
        _measure_batches, f"id {id_type}, host string, " + ", ".join(f"{m} long" for m in _MEASURES))
    base = ((F.col("n_words") < limits.min_words)
            | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))
    style = F.col("n_symbols") > limits.max_symbols_per_word * F.col("n_words")
    measured = saved(measured.withColumn("base_failed", base).withColumn("failed", base | style), "measures")
    verdicts = saved(host_verdicts(measured, limits).select("host", "host_rate", "host_rejected"), "hosts")
    return measured.join(verdicts, "host").select(
        F.col("id").alias("doc_id"), *_MEASURES, "base_failed", "host_rate",
        (~F.col("failed") & ~F.col("host_rejected")).alias("kept"))
