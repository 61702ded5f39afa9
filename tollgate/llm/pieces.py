"""Token ids of whole texts, with each distinct piece of text encoded once.

Byte-pair tokenizers first split a text into words and never merge across
them. Here a text is cut where such a split is certain for both supported
split patterns, equal pieces are found by Arrow's dictionary encoding, and only
distinct pieces go through the ``tokenizers`` library. The ids are those of
encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces whose ids a worker process keeps between batches.
CACHED_PIECES = 600_000

#: Bytes of text that are cut and encoded in one step.
STEP_BYTES = 12 << 20

_LETTER, _SPACE, _OTHER = 1, 2, 3


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[33:127] = _OTHER
    for first, last in ((65, 90), (97, 122)):
        kinds[first:last + 1] = _LETTER
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    return kinds


_KINDS = _byte_kinds()

_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"


def _byte_symbols() -> dict[int, int]:
    """Byte-level vocabularies write bytes that Latin-1 does not print as characters from 256 on."""
    hidden = [*range(33), *range(127, 161), 173]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


_SYMBOLS = _byte_symbols()


def cut_points(data: np.ndarray) -> np.ndarray:
    """Offsets in UTF-8 bytes at which a word split is certain.

    These are: white space or punctuation after a letter, white space after
    any visible ASCII character, and a visible ASCII character after a line
    feed that stands alone. Bytes outside ASCII count as letters only in the
    block led by 0xC3 (Latin letters with accents); near all others the text
    stays in one piece, which costs time but not correctness.
    """
    kinds = _KINDS[data]
    accented = np.flatnonzero(data == 0xC3) + 1
    kinds[accented[accented < len(kinds)]] = _LETTER
    # The multiplication and division signs share the block but are no letters.
    kinds[np.flatnonzero((data == 0x97) | (data == 0xB7))] = 0
    here, before = kinds[1:], kinds[:-1]
    ascii_here = data[1:] < 128
    cut = ascii_here & (((before == _LETTER) & ((here == _SPACE) | ((here == _OTHER) & ~_digits(data[1:]))))
                        | ((before == _OTHER) & (here == _SPACE)))
    lone = np.zeros(len(cut), bool)
    lone[1:] = ((data[1:-1] == 10) & ascii_here[1:] & (here[1:] != _SPACE) & (here[1:] != 0)
                & ((kinds[:-2] == _LETTER) | (kinds[:-2] == _OTHER)))
    return np.flatnonzero(cut | lone) + 1


def _digits(data: np.ndarray) -> np.ndarray:
    return (data >= 48) & (data <= 57)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs that begin at ``starts``, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def _column(lists: list[list[int]]) -> np.ndarray:
    out = np.empty(len(lists), object)
    out[:] = lists
    return out


class PieceEncoder:
    """Encodes texts with a tokenizer given as the text of its JSON file."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        # Text that looks like a special token is ordinary text.
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self.vocabulary = self._tokenizer.get_vocab_size()
        # Byte-level vocabularies either mark a leading space or drop it with the case.
        self._marks_space = self._ids_of([" a"]) != self._ids_of(["a"])
        self._lowers = self._ids_of(["A"]) == self._ids_of(["a"])
        self._clear()

    def _clear(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_new(self, pieces: pa.Array) -> list[list[int]]:
        """Ids of each piece. Plain Latin words need no splitting and go straight to the model."""
        words = pieces.cast(pa.large_string())
        plain = pc.match_substring_regex(words, _WORD).to_numpy(zero_copy_only=False)
        ready = words.filter(pa.array(plain))
        if not self._marks_space:
            ready = pc.replace_substring(ready, " ", "")
        if self._lowers:
            ready = pc.utf8_lower(ready)
        tokenize = self._model.tokenize
        # Words in ASCII need at most their leading space written as the vocabulary has it.
        accented = pc.invert(pc.string_is_ascii(ready))
        symbols = np.array(pc.replace_substring(ready, " ", chr(_SYMBOLS[32])).to_pylist(), object)
        symbols[accented.to_numpy(zero_copy_only=False)] = [
            w.encode().decode("latin-1").translate(_SYMBOLS) for w in ready.filter(accented).to_pylist()]
        out = np.empty(len(words), object)
        out[plain] = _column([[t.id for t in tokenize(w)] for w in symbols])
        out[~plain] = _column(self._ids_of(words.filter(pa.array(~plain)).to_pylist()))
        return out.tolist()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text; null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        ids, counts, at = [], [], 0
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, "right")) - 1)
            upto = min(upto, len(texts))
            part = self._step(data[offsets[at]:offsets[upto]], offsets[at:upto + 1] - offsets[at])
            ids.append(part[0])
            counts.append(part[1])
            at = upto
        if not ids:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate(ids), np.concatenate(counts)

    def _step(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        edges = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            edges[cut_points(data)] = True
        edges[offsets] = True
        edges = np.flatnonzero(edges)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.dictionary_encode()
        which = self._lookup(coded.dictionary)[coded.indices.to_numpy()]
        lengths = self._lengths[which]
        ids = self._ids[gather(self._starts[which], lengths)]
        before = np.concatenate(([0], np.cumsum(lengths)))
        counts = np.diff(before[np.searchsorted(edges, offsets)])
        return ids, counts

    def _lookup(self, distinct: pa.Array) -> np.ndarray:
        """Positions of distinct pieces among the known ones; encodes new pieces first."""
        if len(self._known) > CACHED_PIECES:
            self._clear()
        found = pc.index_in(distinct, value_set=self._known)
        missing = pc.is_null(found).to_numpy(zero_copy_only=False)
        at = pc.fill_null(found, 0).to_numpy().astype(np.int64)
        if missing.any():
            new = distinct.filter(pa.array(missing))
            encoded = self._encode_new(new)
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
            at[missing] = len(self._known) + np.arange(len(new))
            self._starts = np.concatenate((self._starts, len(self._ids) + np.cumsum(lengths) - lengths))
            self._lengths = np.concatenate((self._lengths, lengths))
            self._ids = np.concatenate((self._ids, flat))
            self._known = pa.concat_arrays([self._known, new])
        return at


def smaller_batches(batches: Iterator[pa.RecordBatch], rows: int = 4000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ids fit a worker's memory beside its pieces."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


_ENCODERS: dict[int, PieceEncoder] = {}


def encoder(definition: str) -> PieceEncoder:
    """The encoder of this worker process for a tokenizer; kept between tasks."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(definition)
    return _ENCODERS[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
