"""Write token ids as grammar-compressed shards, and read them back.

A shard holds consecutive documents in ascending id order. Re-Pair grammar
compression replaces frequent pairs of ids by new symbols, again and again. The
file keeps the rules and how many tokens each symbol stands for, so any document
or token range is decoded without the rest of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.llm.pieces import encoder, gather, smaller_batches

#: Tokens after which a shard is closed; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 20

#: A pair must occur this often in a shard to become a symbol.
LEAST_COUNT = 16

_FIELDS = ("part long, shard long, n_tokens long, doc_ids binary, doc_known binary, doc_tokens binary, "
           "vocabulary long, rules binary, expansions binary, symbols binary")


def compress(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules and expansion lengths of the rules' symbols.

    ``rules[i]`` is the pair that symbol ``vocabulary + i`` stands for. A pass counts the pairs and
    replaces those that occur LEAST_COUNT times; where frequent pairs overlap, the more frequent one is
    replaced, and of equal ones every other. Passes end when no pair is frequent. Old pairs only
    become rarer, so a pass looks only at places whose pair was frequent or is new.
    """
    n = len(ids)
    symbols = np.append(ids.astype(np.int64), -1)
    # Replaced pairs leave gaps, so each symbol knows the places of its neighbours.
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    rules = [np.zeros((0, 2), np.int64)]
    new_symbol, seed = vocabulary, 0
    places, look, weight = np.arange(n - 1), np.zeros(n + 1, bool), np.zeros(n + 1, np.int32)
    while len(places) >= LEAST_COUNT:
        found = symbols[places] << 32 | symbols[after[places]]
        pairs, slots, counts = _count_pairs(found, seed)
        frequent = counts[slots] >= LEAST_COUNT
        frequent &= pairs[slots] == found
        if not frequent.any():
            # Pairs that share a slot hide each other; only an exact count can end the passes.
            if np.unique(found, return_counts=True)[1].max() < LEAST_COUNT:
                break
            seed += 1
            continue
        at, slots = places[frequent], slots[frequent]
        own = counts[slots]
        weight[at] = own
        best = (own >= weight[before[at]]) & (own >= weight[after[at]])
        weight[at] = 0
        hits, slots = at[best], slots[best]
        turn = np.arange(len(hits))
        apart = np.concatenate(([True], hits[1:] != after[hits[:-1]]))
        alternate = (turn - np.maximum.accumulate(np.where(apart, turn, 0))) % 2 == 0
        hits, slots = hits[alternate], slots[alternate]
        # A rule must pay for itself; the most frequent pair always goes, so that passes come to an end.
        uses = np.bincount(slots, minlength=len(counts))
        worth = uses >= min(LEAST_COUNT // 2, uses.max())
        hits, slots = hits[worth[slots]], slots[worth[slots]]
        named = np.flatnonzero(worth & (uses > 0))
        rules.append(np.stack((pairs[named] >> 32, pairs[named] & 0xFFFFFFFF), axis=1))
        pairs[named] = new_symbol + np.arange(len(named))
        new_symbol += len(named)
        gone = after[hits]
        symbols[hits], symbols[gone] = pairs[slots], -1
        look[at] = True
        look[gone] = False
        after[hits] = after[gone]
        before[after[hits]] = hits
        look[hits] = look[before[hits]] = True
        # The last symbol has no partner; the first one's neighbour is the entry after all symbols.
        look[[before[n], n]] = False
        places = np.flatnonzero(look)
        look[places] = False
    table = np.concatenate(rules)
    return symbols[symbols >= 0], table, _expansions(rules, vocabulary)


def _count_pairs(found: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs by hash slot, the slot of each place, and how often each slot's pair occurs.

    Of pairs that share a slot one is counted; the others wait for a pass with another table size or seed.
    """
    bits = len(found).bit_length()
    factor = np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
    slots = (found.view(np.uint64) * factor >> np.uint64(64 - bits)).view(np.int64)
    pairs = np.zeros(1 << bits, np.int64)
    pairs[slots] = found
    return pairs, slots, np.bincount(slots[pairs[slots] == found], minlength=1 << bits)


def _expansions(rules: list[np.ndarray], vocabulary: int) -> np.ndarray:
    """How many tokens the symbol of each rule stands for; rules refer to those of earlier passes."""
    lengths = np.ones(vocabulary + sum(map(len, rules)), np.int64)
    at = vocabulary
    for part in rules:
        lengths[at:at + len(part)] = lengths[part].sum(1)
        at += len(part)
    return lengths[vocabulary:]


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that symbols stand for."""
    symbols = symbols.astype(np.int64)
    while True:
        at = np.flatnonzero(symbols >= vocabulary)
        if not len(at):
            return symbols.astype(np.uint32)
        pairs = rules[symbols[at] - vocabulary]
        symbols[at] = pairs[:, 0]
        symbols = np.insert(symbols, at + 1, pairs[:, 1])


class Shard:
    """One shard as read from its row."""

    def __init__(self, row: dict):
        self.vocabulary = row["vocabulary"]
        self.rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64)
        self.symbols = np.frombuffer(row["symbols"], "<u4")
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.doc_known = np.frombuffer(row["doc_known"], np.bool_)
        self.doc_starts = np.concatenate(([0], np.cumsum(np.frombuffer(row["doc_tokens"], "<i8"))))
        lengths = np.concatenate((np.ones(self.vocabulary, np.int64), np.frombuffer(row["expansions"], "<u4")))
        self._lengths = lengths
        self._ends = np.cumsum(lengths[self.symbols])

    def all_tokens(self) -> np.ndarray:
        """All ids; each symbol is expanded once and then copied to its places."""
        once = expand(np.arange(len(self._lengths)), self.rules, self.vocabulary)
        starts = np.cumsum(self._lengths) - self._lengths
        return once[gather(starts[self.symbols], self._lengths[self.symbols])]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only symbols that cover them are expanded."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first = int(np.searchsorted(self._ends, start, "right"))
        last = int(np.searchsorted(self._ends, stop, "left")) + 1
        before = int(self._ends[first - 1]) if first else 0
        return expand(self.symbols[first:last], self.rules, self.vocabulary)[start - before:stop - before]

    def document(self, number: int) -> np.ndarray:
        return self.tokens(int(self.doc_starts[number]), int(self.doc_starts[number + 1]))


def _shard_row(part: int, shard: int, docs: list, counts: list, ids: np.ndarray, vocabulary: int) -> pa.RecordBatch:
    symbols, rules, expansions = compress(ids, vocabulary)
    row = {
        "part": part, "shard": shard, "n_tokens": len(ids),
        "doc_ids": np.array([d or 0 for d in docs], "<i8").tobytes(),
        "doc_known": np.array([d is not None for d in docs], np.bool_).tobytes(),
        "doc_tokens": np.array(counts, "<i8").tobytes(),
        "vocabulary": vocabulary, "rules": rules.astype("<u4").tobytes(),
        "expansions": expansions.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes()}
    return pa.RecordBatch.from_pylist([row], schema=pa.schema(
        [(k, pa.binary() if isinstance(v, bytes) else pa.int64()) for k, v in row.items()]))


def _write_shards(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        docs, counts, held = [], [], []
        tokens = 0
        codec = encoder(definition)
        for batch in smaller_batches(batches):
            ids, lengths = codec.encode(batch["text"])
            # Each document's end id goes in after its last id.
            ids = np.insert(ids, np.cumsum(lengths), np.uint32(end_id))
            at = 0
            for doc, count in zip(batch["id"].to_pylist(), (lengths + 1).tolist()):
                if tokens and tokens + count > SHARD_TOKENS:
                    yield _shard_row(part, shard, docs, counts, np.concatenate(held), codec.vocabulary)
                    docs, counts, held, tokens, shard = [], [], [], 0, shard + 1
                docs.append(doc)
                counts.append(count)
                held.append(ids[at:at + count])
                at += count
                tokens += count
        if docs:
            yield _shard_row(part, shard, docs, counts, np.concatenate(held), codec.vocabulary)
    return run


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole documents, append ``end_id`` to each, and write them as shards under ``path``.

    ``definition`` is the text of a ``tokenizers`` JSON file. Documents are sorted by id
    across all files: ``part`` and ``shard`` number the shards in that order. A null text
    is just the end id. Null ids come first; rows with equal ids lie side by side.
    """
    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(_write_shards(definition, end_id), _FIELDS).write.parquet(path)


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = Shard(row)
            ids = shard.all_tokens().astype("<u4", copy=False).tobytes()
            edges = (4 * shard.doc_starts).tolist()
            n = len(shard.doc_ids)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, row["part"])), pa.array(np.full(n, row["shard"])),
                pa.array(shard.doc_ids, mask=~shard.doc_known), pa.array(shard.doc_starts[:-1]),
                pa.array(np.diff(shard.doc_starts)), pa.array([ids[a:b] for a, b in zip(edges, edges[1:])], pa.binary())],
                names=["part", "shard", "doc_id", "in_shard", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document of a set of token files.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit). The starts come from the shards' token counts:
    first summed for each writing task, then added up inside each.
    """
    shards = spark.read.schema(_FIELDS).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = (sizes.withColumn("shard_start", before(Window.partitionBy("part").orderBy("shard")))
              .join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("first")))
    decoded = shards.mapInArrow(
        _read_shards, "part long, shard long, doc_id long, in_shard long, n_tokens long, ids binary")
    return decoded.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("first") + F.col("in_shard")).alias("start"), "n_tokens", "ids")
