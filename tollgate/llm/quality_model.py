"""A text quality score from word contexts: random-indexing vectors and a small network."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.pieces import cut_points
from tollgate.llm.shared import saved

#: Rows and width of the table of word vectors. Words are hashed to rows, so the
#: table that reaches the driver and all tasks has this size for any corpus.
WORDS, WIDTH = 1 << 14, 32

#: Entries of +1 or -1 in a word's random index vector, and neighbours on each side that count as context.
ENTRIES, REACH = 2, 2

#: Labelled rows used for fitting, at most; chosen by a hash of the id.
TRAINING_ROWS = 20_000

#: Bytes of text whose word vectors are looked up in one step.
STEP_BYTES = 2 << 20

_SIZE = 2 * WIDTH + 2


def word_rows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed words of some texts at a time: index of the first text, words, and words of each text.

    Words and runs of punctuation are separate; letter case matters.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        upto = min(max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, "right")) - 1), len(texts))
        part, inner = np.ascontiguousarray(data[offsets[at]:offsets[upto]]), offsets[at:upto + 1] - offsets[at]
        if not len(part):
            yield at, np.zeros(0, np.int64), np.zeros(upto - at, np.int64)
        else:
            edges = np.zeros(len(part) + 1, bool)
            if len(part) > 2:
                edges[cut_points(part)] = True
            edges[inner] = True
            edges = np.flatnonzero(edges)
            pieces = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(part)])
            coded = pieces.dictionary_encode()
            rows = np.array([zlib.crc32(w.strip()) % WORDS if w.strip() else -1 for w in coded.dictionary.to_pylist()], np.int64)
            words = rows[coded.indices.to_numpy()]
            real = np.concatenate(([0], np.cumsum(words >= 0)))
            yield at, words[words >= 0], np.diff(real[np.searchsorted(edges, inner)])
        at = upto


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each word's random index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, WIDTH, (WORDS, ENTRIES)), random.choice([-1.0, 1.0], (WORDS, ENTRIES))


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the index vectors of the words around each word, over all texts of a task."""
    places, signs = _index_vectors()
    table, seen = np.zeros(WORDS * WIDTH), np.zeros(WORDS)
    for batch in batches:
        for _, words, counts in word_rows(batch["text"]):
            text = np.repeat(np.arange(len(counts)), counts)
            seen += np.bincount(words, minlength=WORDS)
            for reach in range(1, REACH + 1):
                inside = text[reach:] == text[:-reach]
                a, b = words[:-reach][inside], words[reach:][inside]
                for word, near in ((a, b), (b, a)):
                    for entry in range(ENTRIES):
                        table += np.bincount(word * WIDTH + places[near, entry], signs[near, entry], WORDS * WIDTH)
    rows = np.flatnonzero(seen)
    if len(rows):
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(seen[rows]), *map(pa.array, table.reshape(WORDS, WIDTH)[rows].T.copy())],
            names=["word", "seen", *(f"v{i}" for i in range(WIDTH))])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all hashed words, from their contexts in the whole corpus."""
    columns = ["seen", *(f"v{i}" for i in range(WIDTH))]
    sums = (texts.mapInArrow(_count_contexts, "word long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    vectors, seen = np.zeros((WORDS, WIDTH)), np.zeros(WORDS)
    if len(sums):
        seen[sums["word"]] = sums["seen"]
        vectors[sums["word"]] = sums[columns[1:]].to_numpy() / sums[["seen"]].to_numpy()
        # What all words have in common says nothing about any.
        vectors[seen > 0] -= np.average(vectors, axis=0, weights=seen)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of features per text: mean and spread of its word vectors, how alike neighbours are, and its length."""
    out = np.zeros((len(texts), _SIZE), np.float32)
    for at, words, counts in word_rows(texts):
        some = np.flatnonzero(counts)
        if not len(some):
            continue
        n, starts = counts[some, None], (np.cumsum(counts) - counts)[some]
        found = vectors[words]
        mean = np.add.reduceat(found, starts) / n
        square = np.add.reduceat(found * found, starts) / n
        alike = np.zeros(len(words), np.float32)
        alike[1:] = np.einsum("ij,ij->i", found[1:], found[:-1])
        alike[starts] = 0
        out[at + some] = np.concatenate(
            (mean, np.sqrt(np.maximum(square - mean * mean, 0)), np.add.reduceat(alike, starts)[:, None] / n, np.log1p(n)), axis=1)
    return out


def _pool_batches(vectors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pool(batch["text"], vectors)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([r.tobytes() for r in rows], pa.binary())], names=["id", "features"])
    return run


@dataclass
class Network:
    """A hidden layer and an output unit; ``temperature`` softens its logits to honest probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def _layer(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(np.c_[(x - self.mean) / self.scale, np.ones(len(x))] @ self.hidden)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.c_[self._layer(x), np.ones(len(x))] @ self.output

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _probability(self.logits(x) / self.temperature)


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, units: int = 24, passes: int = 60, rate: float = 0.01) -> Network:
    """Train on four fifths of the rows with Adam, then choose the temperature on the rest."""
    random = np.random.default_rng(11)
    if not len(x):
        return Network(np.zeros(_SIZE), np.ones(_SIZE), np.zeros((_SIZE + 1, units)), np.zeros(units + 1))
    order = random.permutation(len(x))
    check, train = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x[train].mean(0), x[train].std(0) + 1e-3,
                  random.standard_normal((x.shape[1] + 1, units)) / np.sqrt(x.shape[1]), np.zeros(units + 1))
    inputs = np.c_[(x - net.mean) / net.scale, np.ones(len(x))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.hidden, net.output)]
    step = 0
    for _ in range(passes):
        shuffled = random.permutation(train)
        for rows in np.array_split(shuffled, max(1, len(shuffled) // 128)):
            step += 1
            layer = np.tanh(inputs[rows] @ net.hidden)
            full = np.c_[layer, np.ones(len(rows))]
            error = (_probability(full @ net.output) - y[rows]) / len(rows)
            slopes = (inputs[rows].T @ (np.outer(error, net.output[:-1]) * (1 - layer ** 2)) + 1e-4 * net.hidden, full.T @ error)
            for weights, slope, (first, second) in zip((net.hidden, net.output), slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    if len(check):
        logits = net.logits(x[check])

        def loss(temperature: float) -> float:
            p = np.clip(_probability(logits / temperature), 1e-9, 1 - 1e-9)
            return -np.mean(np.where(y[check] > 0, np.log(p), np.log(1 - p)))
        net.temperature = float(min(np.geomspace(1, 16, 41), key=loss))
    return net


def _features(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float32).reshape(-1, _SIZE).astype(np.float64)


def _score_batches(net: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(net.scores(_features(batch["features"].to_pylist())))], names=["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", training_rows: int = TRAINING_ROWS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from labelled rows what good text looks like and score every document.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad; null is no label); pass
    only rows that may be learned from. Word vectors come from all of ``docs``; the
    network is fitted to at most ``training_rows`` labelled documents. Returns
    ``doc_id`` and ``score`` from 0 to 1, one row per input row. Only the text
    enters a score; a null text is scored like an empty one. Without labels every score is 0.5.
    """
    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    vectors = word_vectors(source.select("text"))
    features = saved(source.mapInArrow(_pool_batches(vectors), "id long, features binary"), "features")
    known = labels.select(labels[id_col].cast("long").alias("id"), labels[label_col].alias("label")).where("label is not null")
    # Only as many candidates as are needed leave the tasks, however many rows have labels.
    share = 1.5 * training_rows / max(known.count(), 1)
    highest = min(int(share * (1 << 64)) - (1 << 63), (1 << 63) - 1)
    candidates = known.where(F.xxhash64("id") <= F.lit(highest))
    rows = features.join(candidates, "id").orderBy(F.xxhash64("id"), "id").limit(training_rows).select("features", "label").toPandas()
    net = fit(_features(rows["features"]), rows["label"].to_numpy(np.float64))
    return features.mapInArrow(_score_batches(net), "doc_id long, score double")
