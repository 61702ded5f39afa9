"""Near-duplicate documents by SimHash fingerprints, with every link within the distance found."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.components import component_labels
from tollgate.llm.shared import saved

#: Seed of the 64-bit hash of a shingle.
SEED = 42

#: Blocks of bits, one of which is left out of a key when the distance is odd.
BLOCKS = 3

#: Shingles whose hashes are held and counted at a time.
STEP = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64 majority bits of the hashes of a text's word shingles, as a signed integer.

    Words are separated by ASCII white space, and A-Z are lower-cased. Every
    occurrence of a shingle counts. A text with fewer words is one shingle, and a text
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[:len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), STEP):
        spans = zip(starts[at:at + STEP].tolist(), ends[at:at + STEP].tolist())
        hashes = np.array([digest(line[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def _fingerprint_batches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints, pa.int64())], names=["id", "print"])
    return run


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def variant_masks(distance: int) -> list[tuple[int, int]]:
    """(bits to flip, bits to keep) of every variant of a fingerprint.

    Two fingerprints at an even distance meet when each moves half the way. At an
    odd distance one differing bit remains in the middle. It lies in one of the
    blocks, so keys without that block still meet.
    """
    everything = (1 << 64) - 1
    if distance % 2:
        edges = [64 * b // BLOCKS for b in range(BLOCKS + 1)]
        keeps = [everything ^ sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    else:
        keeps = [everything]
    return [(_signed(sum(1 << i for i in flips)), _signed(keep)) for keep in keeps
            for n in range(distance // 2 + 1)
            for flips in combinations([i for i in range(64) if keep >> i & 1], n)]


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of different fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one row for each distinct ``print``. Every fingerprint emits
    its variants within half the distance. Equal variants meet in a shuffle
    on the variant, where the distance of the two fingerprints is checked.
    """
    masks = F.array(*[F.struct(F.lit(flip).cast("long").alias("flip"), F.lit(keep).cast("long").alias("keep"))
                      for flip, keep in variant_masks(distance)])
    variants = prints.select("print", F.explode(masks).alias("m")).select(
        F.col("print").bitwiseXOR(F.col("m.flip")).bitwiseAND(F.col("m.keep")).alias("variant"), "print")
    left = variants.select("variant", F.col("print").alias("a"))
    right = variants.select("variant", F.col("print").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    # Spark takes exploded rows to be as few as their source and might broadcast them.
    return left.join(right.hint("merge"), "variant").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``print`` (the fingerprint as a
    signed integer) and ``component_id``, the smallest id of its group. Documents
    with equal fingerprints are one node of the graph, however many they are, so a
    large group of copies costs no more than one document. A null text has no words.
    A row with a null id links with nothing and has a null ``component_id``.
    """
    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    prints = saved(source.mapInArrow(_fingerprint_batches(shingle_words), "id long, print long"), "fingerprints")
    classes = saved(prints.where(F.col("id").isNotNull()).groupBy("print").agg(F.min("id").alias("first")), "classes")
    pairs = linked_fingerprints(classes.select("print"), distance)
    ends = (pairs.join(classes.select(F.col("print").alias("a"), F.col("first").alias("from")), "a")
            .join(classes.select(F.col("print").alias("b"), F.col("first").alias("to")), "b"))
    labels = component_labels(ends.select(F.col("from").alias("a"), F.col("to").alias("b")))
    members = saved(classes.join(labels, classes["first"] == labels["node"], "left")
                    .select("print", F.coalesce("component", "first").alias("component_id")), "members")
    return prints.join(members, "print", "left").select(
        F.col("id").alias("doc_id"), "print", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
