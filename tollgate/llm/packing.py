"""Pack documents into fixed-length training sequences with harmonic size classes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tollgate.llm.pieces import encoder, smaller_batches

#: A piece stays whole if a bin filled with pieces of its length wastes at most one part in so many.
WASTE_PARTS = 32

#: Bytes of ids after which a batch of rows is handed to Spark.
BATCH_BYTES = 8 << 20

_FIELDS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document, each close to ``capacity`` divided by a whole number.

    Full sequences come first. A rest that would leave its class's bins too
    empty is cut at the next smaller class size, and what remains is handled alike.
    """
    pieces = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left:
        per_bin = capacity // left
        if (capacity - per_bin * left) * WASTE_PARTS <= capacity:
            return [*pieces, left]
        piece = capacity // (per_bin + 1)
        pieces.append(piece)
        left -= piece
    return pieces


class _Bins:
    """Open bins of one task: class k holds pieces of at most ``capacity // k`` tokens, k to a bin."""

    def __init__(self, capacity: int, first_sequence: int):
        self._capacity, self._next = capacity, first_sequence
        self._open: dict[int, list[tuple]] = defaultdict(list)

    def add(self, piece: tuple) -> list[tuple]:
        """Put a piece into its class's bin; returns the rows of the bin if that fills it."""
        per_bin = self._capacity // piece[2]
        bin_ = self._open[per_bin]
        bin_.append(piece)
        return self._close(self._open.pop(per_bin)) if len(bin_) == per_bin else []

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for doc, start, length, total, ids in pieces:
            rows.append((doc, start, length, total, self._next, offset, ids))
            offset += length
        self._next += 1
        return rows

    def finish(self) -> Iterator[tuple]:
        """Join the pieces of all bins that are not full, and cut them where a sequence is full."""
        run, room = [], self._capacity
        for piece in [p for k in sorted(self._open) for p in self._open[k]]:
            while piece[2] > room:
                doc, start, length, total, ids = piece
                run.append((doc, start, room, total, ids[:4 * room]))
                piece = (doc, start + room, length - room, total, ids[4 * room:])
                yield from self._close(run)
                run, room = [], self._capacity
            run.append(piece)
            room -= piece[2]
        if run:
            yield from self._close(run)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in _FIELDS.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _pack(definition: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = _Bins(capacity, TaskContext.get().partitionId() << 40)
        end = end_id.to_bytes(4, "little")
        rows, held = [], 0
        for batch in smaller_batches(batches):
            ids, counts = encoder(definition).encode(batch["text"])
            at = 0
            for doc, count in zip(batch["id"].to_pylist(), counts.tolist()):
                tokens = ids[at:at + count].astype("<u4", copy=False).tobytes() + end
                at += count
                start = 0
                for length in cut_lengths(count + 1, capacity):
                    piece = (doc, start, length, count + 1, tokens[4 * start:4 * (start + length)])
                    rows += bins.add(piece)
                    start += length
                held += len(tokens)
                if held > BATCH_BYTES and rows:
                    yield _batch(rows)
                    rows, held = [], 0
        rows += bins.finish()
        if rows:
            yield _batch(rows)
    return run


def pack_documents(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize all documents and place their tokens in sequences of at most ``capacity``.

    ``definition`` is the text of a ``tokenizers`` JSON file; ``end_id`` follows each
    document. Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (tokens before it in
    the sequence) and ``ids`` (little-endian unsigned 32-bit).

    Lengths fall into classes by how many fit a sequence, and every bin of
    a class takes a fixed number of pieces. Tasks therefore pack on their own, in one
    pass and without a shuffle; a task holds less than one sequence for each class.
    The bins still open at its end are joined without gaps, so only a task's last
    sequence can be much shorter than the others.

    A null or empty text is just the end id. Equal ids and null ids are kept as they
    are, one document for each row.
    """
    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return source.mapInArrow(_pack(definition, capacity, end_id), _FIELDS)
