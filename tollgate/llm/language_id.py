"""The language of a text, read byte by byte by a two-way recurrent network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What texts without a letter are said to be in.
UNDETERMINED = "und"

#: Units of the network for each reading direction.
UNITS = 16

#: Texts are read in windows of this many bytes, and this many windows at once. Every byte is in one window.
WINDOW, AT_ONCE = 64, 2048

#: Documents learned from, at most, shared out evenly among the languages, and characters taken from each.
TRAINING_DOCS, TRAINING_CHARS = 2000, 400

#: Languages that can be learned, the most frequent first.
MAX_LANGUAGES = 256

#: 1 for bytes of letters: ASCII letters, and all bytes of characters beyond ASCII.
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)], np.float32)


@dataclass
class Reader:
    """Gated recurrent units that read in one direction: update gate, reset gate and candidate.

    ``tables`` holds what each byte adds to the three, ``weights`` what the state adds. Both gates are
    kept at half their scale, so that a sigmoid is a tanh.
    """

    tables: np.ndarray
    weights: np.ndarray

    def read(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte; ``steps`` has a row for each place in the windows."""
        states = np.zeros((len(steps) + 1, steps.shape[1], self.weights.shape[1]), np.float32)
        update, reset, state_part, byte_part = (np.empty_like(states[0]) for _ in range(4))
        for place, column in enumerate(steps):
            before, after = states[place], states[place + 1]
            for gate, out in ((0, update), (1, reset)):
                np.take(self.tables[gate], column, 0, out=byte_part, mode="clip")
                np.matmul(before, self.weights[gate], out=out)
                np.add(out, byte_part, out=out)
                np.tanh(out, out=out)
                np.add(out, 1, out=out)
                np.multiply(out, 0.5, out=out)
            np.matmul(before, self.weights[2], out=state_part)
            np.take(self.tables[2], column, 0, out=byte_part, mode="clip")
            new = reset * state_part + byte_part
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((update.copy(), reset.copy(), state_part.copy(), new))
            np.subtract(before, new, out=after)
            np.multiply(after, update, out=after)
            np.add(after, new, out=after)
        return states

    def slopes(self, steps: np.ndarray, states: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Slopes of the loss for tables and weights, back through time; ``wanted`` is its slope for each state."""
        weights = np.zeros_like(self.weights)
        parts = np.zeros((len(self.tables), *wanted.shape), wanted.dtype)
        carried = np.zeros_like(states[0])
        for place in range(len(steps) - 1, -1, -1):
            update, reset, state_part, new = trace[place]
            before = states[place]
            total = carried + wanted[place]
            to_new = total * (1 - update) * (1 - new * new)
            # A gate is (1 + tanh) / 2, whose slope is twice the gate times its rest.
            parts[0, place] = total * (before - new) * 2 * update * (1 - update)
            parts[1, place] = to_new * state_part * 2 * reset * (1 - reset)
            parts[2, place] = to_new
            carried = total * update
            for gate, slope in enumerate((parts[0, place], parts[1, place], to_new * reset)):
                carried += slope @ self.weights[gate].T
                weights[gate] += before.T @ slope
        order = np.argsort(steps, axis=None, kind="stable")
        used, starts = np.unique(steps.ravel()[order], return_index=True)
        tables = np.zeros_like(self.tables)
        tables[:, used] = np.add.reduceat(parts.reshape(len(parts), -1, parts.shape[-1])[:, order], starts, axis=1)
        return [tables, weights]


@dataclass
class Network:
    """A reader for each direction and the layer that turns their states into language probabilities."""

    languages: list[str]
    readers: list[Reader] = field(default_factory=list)
    output: np.ndarray | None = None

    @classmethod
    def new(cls, languages: list[str], units: int = UNITS) -> Network:
        random = np.random.default_rng(5)

        def draw(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(units)).astype(np.float32)
        return cls(languages, [Reader(draw(3, 256, units), draw(3, units, units)) for _ in range(2)],
                   draw(2 * units + 1, len(languages)))

    def weights(self) -> list[np.ndarray]:
        return [w for r in self.readers for w in (r.tables, r.weights)] + [self.output]

    def label(self, steps: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, list[np.ndarray]]:
        """Probabilities of each language for every byte, and the states of both readers beside each byte."""
        ahead, back = self.readers[0].read(steps, traces[0]), self.readers[1].read(steps[::-1], traces[1])
        units = ahead.shape[2]
        beside = [ahead[1:].reshape(-1, units), back[:0:-1].reshape(-1, units)]
        found = self.output[:units].T @ beside[0].T
        found += self.output[units:-1].T @ beside[1].T
        found += self.output[-1][:, None]
        found -= found.max(0)
        np.exp(found, out=found)
        found /= found.sum(0)
        return found.reshape(-1, *steps.shape), [ahead, back, *beside]

    def slopes(self, steps: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean loss over all letters of some windows, each in one language."""
        traces = ([], [])
        wrong, (ahead, back, *beside) = self.label(steps, traces)
        wrong[truth, :, np.arange(len(truth))] -= 1
        letters = _LETTERS[steps]
        wrong = (wrong * (letters / max(letters.sum(), 1))).reshape(len(wrong), -1)
        units = ahead.shape[2]
        to_ahead, to_back = ((wrong.T @ part.T).reshape(*steps.shape, units) for part in (self.output[:units], self.output[units:-1]))
        found = self.readers[0].slopes(steps, ahead, traces[0], to_ahead)
        found += self.readers[1].slopes(steps[::-1], back, traces[1], to_back[::-1])
        return [*found, np.concatenate([(wrong @ part).T for part in beside] + [wrong.sum(1)[None]])]


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each filled up with zero bytes, and the text of each window."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    filled = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


def fit(texts: list[bytes], truth: np.ndarray, languages: list[str], passes: int = 6, rate: float = 0.01) -> Network:
    """Train a network on texts of known language with Adam."""
    net, random = Network.new(languages), np.random.default_rng(6)
    rows, owner = windows(texts)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    step, steps = 0, passes * -(-len(rows) // 256)
    for _ in range(passes):
        order = random.permutation(len(rows))
        for some in (order[i:i + 256] for i in range(0, len(order), 256)):
            slopes = net.slopes(rows[some].T.astype(np.intp), truth[owner[some]])
            size = np.sqrt(sum(float((s * s).sum()) for s in slopes))
            step += 1
            pace = rate * (1 - step / (steps + 1))
            for weights, slope, (first, second) in zip(net.weights(), slopes, moments):
                slope *= min(1.0, 1.0 / (size + 1e-12))
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                weights -= pace * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
    return net


def pooled(net: Network, texts: list[bytes]) -> np.ndarray:
    """Language probabilities of each text: the mean over all its letters."""
    sums = np.zeros((len(texts), len(net.languages) + 1))
    rows, owner = windows(texts)
    for at in range(0, len(rows), AT_ONCE):
        steps = rows[at:at + AT_ONCE].T.astype(np.intp)
        letters = _LETTERS[steps]
        found = (net.label(steps)[0] * letters).sum(1)
        np.add.at(sums, owner[at:at + AT_ONCE], np.c_[found.T, letters.sum(0)])
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def _predict_batches(net: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            readable = [i for i, t in enumerate(texts) if net.languages and any(map(str.isalpha, t))]
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if readable:
                shares = pooled(net, [texts[i].encode() for i in readable])
                scores[readable] = shares.max(1).clip(0, 1)
                for i, best in zip(readable, shares.argmax(1).tolist()):
                    names[i] = net.languages[best]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])
    return run


def _sample(known: DataFrame, languages: dict[str, int], docs: int, chars: int) -> list:
    """Pieces of at most ``docs`` documents, about as many of each language, chosen by hash."""
    each = docs / max(len(languages), 1)
    draw = F.xxhash64(F.lit(3), "id", "text")
    kept = F.lit(False)
    for name, n in languages.items():
        kept |= (F.col("lang") == name) & (draw.bitwiseAND(F.lit((1 << 40) - 1)) < F.lit(int(min(1.0, each / n) * (1 << 40))))
    start = F.pmod(F.xxhash64(F.lit(4), "id"), F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    return known.where(kept).select("lang", F.substring("text", start, F.lit(chars)).alias("piece"), draw.alias("draw")).orderBy(
        "draw", "piece").limit(docs).collect()


def identify_languages(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Learn the languages of a corpus from its labelled documents and tell every document's language.

    ``learn`` is a condition on ``docs``: the rows whose language may be looked at (all by default).
    At most ``training_docs`` of them are used, a piece of ``TRAINING_CHARS`` characters from each. Only the
    text enters a prediction, and all of it. Returns ``doc_id``, ``lang_pred`` and ``score``, the mean
    probability of that language over all letters, one row per input row. A text that is null
    or holds no letter is ``und`` with score 0, and so is every text if no language is known.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    known = docs.where(F.lit(True) if learn is None else learn).select(
        docs[id_col].alias("id"), docs[text_col].alias("text"), docs[lang_col].cast("string").alias("lang"))
    known = known.where("lang is not null and length(text) > 0")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    sample = _sample(known, {r["lang"]: r["count"] for r in counts}, training_docs, TRAINING_CHARS) if counts else []
    languages = sorted({r["lang"] for r in sample})
    truth = np.array([languages.index(r["lang"]) for r in sample], np.int64)
    net = fit([r["piece"].encode() for r in sample], truth, languages) if sample else Network([])
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_predict_batches(net), f"doc_id {id_type}, lang_pred string, score double")
