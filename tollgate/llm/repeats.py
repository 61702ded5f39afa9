"""Remove passages that repeat anywhere in a corpus, found with sorted suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.pieces import gather
from tollgate.llm.shared import saved

#: Bytes of the short strings whose smallest hash decides where a window is compared.
GRAM = 24

#: Bytes of text that are hashed, and bytes of segments that are sorted, in one step.
HASH_STEP, SORT_STEP = 1 << 18, 1 << 18

#: Longer segments are cut, so that a text of one repeated word does not make one huge row.
LONGEST_RUN = 1 << 16

#: Bytes of different segments that may meet under one anchor; larger groups are parted by longer anchors.
GROUP_BYTES = 1 << 20

_END = 0xFF  # occurs in no UTF-8 text


def _gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A hash of the ``gram`` bytes from each position on, by doubling the hashed length."""
    hashes = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)[data]
    factor, length = 0x9E3779B97F4A7C15, 1
    while 2 * length <= gram:
        hashes = hashes[:-length] * np.uint64(factor) + hashes[length:]
        factor, length = factor * factor % (1 << 64), 2 * length
    if length < gram:
        hashes = hashes[:length - gram] * np.uint64(0x9E3779B97F4A7C15) + hashes[gram - length:]
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or largest of each ``width`` neighbouring values."""
    length = 1
    while 2 * length <= width:
        values, length = pick(values[:-length], values[length:]), 2 * length
    return pick(values[:length - width], values[width - length:]) if length < width else values


def gram_lengths(window: int) -> list[int]:
    """Lengths of the short strings that serve as anchors, from GRAM up to the whole window."""
    widths = [window - GRAM + 1]
    while widths[-1] > 1:
        widths.append(max(1, widths[-1] // 4))
    return [window - width + 1 for width in widths]


def anchor_places(data: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """The anchors of all windows, once for each place where such a short string stands.

    An anchor with a single place belongs to no repeated window, not even to one
    that repeats inside its own run.
    """
    if len(data) < window:
        return np.zeros(0, np.int64)
    grams, width = _gram_hashes(data), window - GRAM + 1
    anchors = _slide(np.minimum, grams, width)
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    across = gather(stops, offsets[1:] - stops)
    anchors[across[across < len(anchors)]] = 0
    edge = np.zeros(width - 1, np.uint64)
    highest = _slide(np.maximum, np.concatenate((edge, anchors, edge)), width)
    return grams[highest == grams].view(np.int64)


def window_runs(data: np.ndarray, offsets: np.ndarray, window: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: text index, start in the text, windows, anchor.

    A window's anchor is the smallest hash of the short strings in it. Equal
    windows have equal anchors wherever they stand.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < window:
        return empty, empty, empty, empty
    anchors = _slide(np.minimum, _gram_hashes(data, gram), window - gram + 1).view(np.int64)
    edge = np.zeros(len(anchors) + 1, bool)
    edge[1:-1] = anchors[1:] != anchors[:-1]
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    for cuts in (offsets, stops, np.arange(0, len(anchors), LONGEST_RUN)):
        edge[cuts[cuts < len(anchors)]] = True
    edge[-1] = True
    edges = np.flatnonzero(edge)
    starts, counts = edges[:-1], np.diff(edges)
    text = np.searchsorted(offsets, starts, "right") - 1
    whole = starts < stops[text]
    starts, counts, text = starts[whole], counts[whole], text[whole]
    return text, starts - offsets[text], counts, anchors[starts]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    return np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8), offsets


def _steps(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about HASH_STEP bytes, at least one text each."""
    at = 0
    while at < len(offsets) - 1:
        upto = min(max(at + 1, int(np.searchsorted(offsets, offsets[at] + HASH_STEP, "right")) - 1), len(offsets) - 1)
        yield at, upto
        at = upto


def _find_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _bytes_of(batch["text"])
            found = [anchor_places(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], window) for a, b in _steps(offsets)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], names=["anchor"])
    return run


def _find_runs(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _bytes_of(batch["text"])
            ids, versions = batch["id"].to_numpy(), batch["version"].to_numpy()
            found = []
            for a, b in _steps(offsets):
                text, *rest = window_runs(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], window)
                found.append((ids[a + text], versions[a + text], *rest))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["id", "version", "start", "windows", "anchor"])
    return run


def _hashed(part: bytes) -> tuple[int, int]:
    digest = xxhash.xxh3_128_digest(part)
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def _cut_segments(window: int):
    """Cut the listed runs out of their texts, with a 128-bit hash of each segment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                rows = []
                columns = (whole.slice(at, 500)[c].to_pylist() for c in ("id", "version", "text", "runs"))
                for doc, version, text, runs in zip(*columns):
                    text = text.encode()
                    for r in runs:
                        part = text[r["start"]:r["start"] + r["windows"] + window - 1]
                        rows.append((doc, version, r["start"], r["anchor"], *_hashed(part), part))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 6 + [pa.binary()])],
                        names=["id", "version", "start", "anchor", "h1", "h2", "segment"])
    return run


def _sort_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` eight-byte words.

    Suffixes that are still tied are compared with the first of their group, so a
    group goes straight to the first word in which it differs.
    """
    at = at[np.argsort(words[at])]
    first = np.concatenate(([True], words[at[1:]] != words[at[:-1]]))
    todo = np.arange(len(at))
    while len(todo):
        # Keep only groups with at least two suffixes.
        starts = np.flatnonzero(first[todo])
        sizes = np.diff(np.append(starts, len(todo)))
        todo = todo[np.repeat(sizes > 1, sizes)]
        if not len(todo):
            break
        starts = np.flatnonzero(first[todo])
        sizes = np.diff(np.append(starts, len(todo)))
        here, leader = at[todo], np.repeat(at[todo[starts]], sizes)
        same, alike = np.full(len(todo), depth), np.arange(len(todo))
        for word in range(1, depth):
            equal = words[here[alike] + 8 * word] == words[leader[alike] + 8 * word]
            same[alike[~equal]] = word
            alike = alike[equal]
        differs = np.repeat(np.minimum.reduceat(same, starts), sizes)
        open_ = differs < depth
        todo, here, differs = todo[open_], here[open_], differs[open_]
        if not len(todo):
            break
        group = np.cumsum(first[todo])
        key = words[here + 8 * differs]
        order = np.lexsort((key, group))
        at[todo] = here[order]
        key = key[order]
        first[todo[1:]] |= key[1:] != key[:-1]
    return at


def suffix_order(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``window`` bytes, and the eight-byte word at each position.

    ``data`` ends with the end byte. Two-stage sorting: only suffixes smaller than
    their successors are sorted directly. All others are placed by scanning the
    buckets of first bytes upwards, where the order of their successors is known.
    """
    n, depth = len(data), -(-window // 8)
    padded = np.concatenate((data, np.full(8 * depth + 8, _END, np.uint8))).astype(np.uint64)
    words = np.zeros(n + 8 * depth, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(words)]
    # For each position the first later one with another byte decides which suffix is smaller.
    changes = np.flatnonzero(data[1:] != data[:-1]) + 1
    ends = np.append(changes, n)
    run = np.repeat(ends, np.diff(np.concatenate(([0], ends)))) - np.arange(n)
    after = np.append(data, _END)[np.arange(n) + run]
    larger = after < data
    counts = np.bincount(data, minlength=256)
    begin = np.cumsum(counts) - counts
    induced = np.bincount(data[larger], minlength=256)

    order, rank = np.empty(n, np.int64), np.empty(n + 1, np.int64)
    rank[n] = n
    direct = _sort_directly(np.flatnonzero(~larger), words, depth)
    place = np.arange(len(direct)) + np.cumsum(induced)[data[direct]]
    order[place] = direct
    rank[direct] = place
    rest = np.flatnonzero(larger)
    rest = rest[np.argsort(data[rest])]
    edges = np.concatenate(([0], np.cumsum(induced)))
    for byte in np.flatnonzero(induced):
        bucket = rest[edges[byte]:edges[byte + 1]]
        # A run of the same byte sorts by its length, then by the suffix behind it.
        length = np.minimum(run[bucket], window + 1)
        behind = np.where(length > window, 0, rank[np.minimum(bucket + length, n)])
        bucket = bucket[np.argsort(length * (n + 1) + behind)]
        place = begin[byte] + np.arange(len(bucket))
        order[place] = bucket
        rank[bucket] = place
    return order, words


def repeated_windows(data: np.ndarray, ids: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """Positions of windows that also start earlier, by id and then place.

    ``data`` holds segments that each end with the end byte; ``ids`` and ``places`` say
    where each position stands in the corpus. Neighbours in suffix order with
    a common prefix of at least ``window`` bytes are equal windows.
    """
    order, words = suffix_order(data, window)
    ends = np.flatnonzero(data == _END)
    room = ends[np.searchsorted(ends, np.arange(len(data)))] - np.arange(len(data))
    order = order[room[order] >= window]
    if len(order) < 2:
        return np.zeros(0, np.int64)
    a, b = order[:-1], order[1:]
    equal = np.flatnonzero(words[a] == words[b])
    for shift in [*range(8, window - 7, 8), window - 8]:
        equal = equal[words[a[equal] + shift] == words[b[equal] + shift]]
    joined = np.zeros(len(order), bool)
    joined[equal + 1] = True
    member = joined.copy()
    member[:-1] |= joined[1:]
    group, found = np.cumsum(~joined)[member], order[member]
    sort = np.lexsort((places[found], ids[found], group))
    group, found = group[sort], found[sort]
    return np.sort(found[1:][group[1:] == group[:-1]])


def _stretches(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive positions."""
    new = np.ones(len(positions), bool)
    new[1:] = np.diff(positions) > 1
    first = np.flatnonzero(new)
    return positions[first], positions[np.append(first[1:], len(positions))[:len(first)] - 1]


def _compare(rows: pa.Table | pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Join segments, each with an end byte, and find the windows that also start earlier in one of them.

    Returns the bytes, the row and the place in its document of each byte, and the positions of those windows.
    """
    segments = rows["segment"].to_pylist()
    sizes = np.fromiter(map(len, segments), np.int64, len(segments)) + 1
    data = np.frombuffer(b"\xff".join(segments) + b"\xff", np.uint8)
    row = np.repeat(np.arange(len(sizes)), sizes)
    ids, versions = rows["id"].to_numpy(), rows["version"].to_numpy()
    places = gather(rows["start"].to_numpy(), sizes)
    documents = np.lexsort((versions, ids))
    rank = np.empty(len(ids), np.int64)
    rank[documents] = np.cumsum(np.concatenate(
        ([0], (np.diff(ids[documents]) != 0) | (np.diff(versions[documents]) != 0))))
    return data, row, places, repeated_windows(data, rank[row], places, window)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with at most SORT_STEP bytes of segments together, or a single row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["segment"]).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(batch):
            upto = max(at + 1, int(np.searchsorted(ends, SORT_STEP + (ends[at - 1] if at else 0), "right")))
            yield batch.slice(at, upto - at)
            at = upto


def _sorted_spans(window: int):
    def spans(rows: pa.Table) -> pa.RecordBatch:
        _, row, places, found = _compare(rows, window)
        first, last = _stretches(found)
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["id"].to_numpy()[row[first]]), pa.array(rows["version"].to_numpy()[row[first]]),
             pa.array(places[first]), pa.array(places[last] + window)],
            names=["id", "version", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _portions(batches):
            held = pa.concat_tables([*([held] if held is not None else []), pa.Table.from_batches([batch])])
            if held.nbytes < SORT_STEP:
                continue
            # Equal windows share an anchor, so rows may be parted where the anchor changes.
            anchors = held["anchor"].to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last:
                yield spans(held.slice(0, last))
                held = held.slice(last)
        if held is not None and len(held):
            yield spans(held)
    return run


def _cut_again(window: int, gram: int):
    """Cut segments into shorter ones by anchors of ``gram`` bytes.

    Windows that start earlier in the same few segments are settled at once: their spans
    have no segment. So a long run of one repeated word leaves only a few windows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _portions(batches):
            data, row, places, found = _compare(rows, window)
            ids, versions = rows["id"].to_numpy(), rows["version"].to_numpy()
            open_ = np.zeros(len(data), bool)
            open_[:len(data) - window] = True
            ends = np.flatnonzero(data == _END)
            open_[ends[row] - np.arange(len(data)) < window] = False
            open_[found] = False
            first, last = _stretches(np.flatnonzero(open_))
            sizes = last - first + window
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            text, start, windows, anchors = window_runs(data[gather(first, sizes)], offsets, window, gram)
            start = first[text] + start
            parts = [data[a:b].tobytes() for a, b in zip(start.tolist(), (start + windows + window - 1).tolist())]
            hashes = np.array([_hashed(part) for part in parts], np.int64).reshape(-1, 2)
            first, last = _stretches(found)
            for at, stop, rest in (
                    (start, places[start] + windows + window - 1, [anchors, *hashes.T, parts]),
                    (first, places[last] + window, [[None] * len(first)] * 4)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip([ids[row[at]], versions[row[at]], places[at], stop, *rest],
                                                    [pa.int64()] * 7 + [pa.binary()])],
                    names=["id", "version", "start", "stop", "anchor", "h1", "h2", "segment"])
    return run


def _merge(runs: list[dict]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted((r["start"], r["stop"]) for r in runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), 1000):
            batch = whole.slice(at, 1000)
            removed, kept = [], []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                text, spans = text.encode(), _merge(runs or [])
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "stop": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                names=["doc_id", "kept", "removed"])


def remove_repeats(docs: DataFrame, window: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte that lies in a ``window``-byte string which also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the same
    document. Strings never cross documents, and all are judged on the input. Returns one
    row per input row: ``doc_id``, ``kept`` (the remaining bytes, in order) and ``removed``
    (the spans taken out, as byte offsets). A null text is empty. A null id comes before
    all others. Rows with equal ids are one document if their texts are equal, too, and
    otherwise come in the order of a hash of the text.

    Windows with the same anchor form short segments, and equal windows always
    meet under one anchor. Anchors seen once are dropped before any text moves. Equal
    segments are reduced to the earliest before the shuffle, so copies are settled by
    their hash; only different segments are sorted as suffixes, a few at a time.

    Around a passage that many documents share, segments differ in the text beside it, so
    very many may have one anchor. Such groups are cut again by longer anchors, at last by
    whole windows. Equal windows still meet, and no group outgrows GROUP_BYTES.
    """
    document = ["id", "version"]
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    texts = texts.select("*", F.coalesce("doc_id", F.lit(-1 << 63)).alias("id"), F.xxhash64("text").alias("version"))
    runs = texts.select(*document, "text").mapInArrow(
        _find_runs(window), "id long, version long, start long, windows long, anchor long")

    places = texts.select("text").mapInArrow(_find_anchors(window), "anchor long")
    again = saved(places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    wanted = saved(runs.join(again, "anchor").groupBy(*document)
                   .agg(F.collect_set(F.struct("start", "windows", "anchor")).alias("runs")), "repeated-runs")
    segments = saved(texts.join(wanted, document).select(*document, "text", "runs").mapInArrow(
        _cut_segments(window), "id long, version long, start long, anchor long, h1 long, h2 long, segment binary"), "segments")

    place = F.struct(*[F.col("first")[c].alias(c) for c in (*document, "start")])
    found, grams = [], gram_lengths(window)
    for longer in [*grams[1:], None]:
        # The earliest of equal segments, with its text; copies meet in the map-side part of the aggregate.
        firsts = saved(segments.groupBy("h1", "h2").agg(F.min(F.struct(*document, "start", "anchor", "segment")).alias("first"))
                       .select("h1", "h2", place.alias("place"), F.col("first.anchor"), F.col("first.segment"),
                               F.octet_length("first.segment").alias("size")), "first-segments")
        found.append(segments.select(*document, "start", F.octet_length("segment").alias("size"), "h1", "h2")
                     .join(firsts.select("h1", "h2", "place"), ["h1", "h2"]).where(F.struct(*document, "start") != F.col("place"))
                     .select(*document, "start", (F.col("start") + F.col("size")).alias("stop")))
        rows = firsts.select("place.*", "anchor", "segment")
        large = None
        if longer:
            large = saved(firsts.groupBy("anchor").agg(F.sum("size").alias("size")).where(F.col("size") > GROUP_BYTES)
                          .select("anchor"), "large-groups")
            large = None if large.isEmpty() else large
        small = rows if large is None else rows.join(large, "anchor", "left_anti").select(rows.columns)
        found.append(small.repartition("anchor").sortWithinPartitions("anchor")
                     .mapInArrow(_sorted_spans(window), "id long, version long, start long, stop long"))
        if large is None:
            break
        cut = saved(rows.join(large, "anchor").select(rows.columns).mapInArrow(
            _cut_again(window, longer), "id long, version long, start long, stop long, anchor long, h1 long, h2 long, segment binary"),
            "shorter-segments")
        found.append(cut.where("segment is null").select(*document, "start", "stop"))
        segments = cut.where("segment is not null").drop("stop")
    spans = saved(reduce(DataFrame.union, found).groupBy(*document)
                  .agg(F.collect_list(F.struct("start", "stop")).alias("runs")), "repeated-spans")
    return texts.join(spans, document, "left").select("doc_id", "text", "runs").mapInArrow(
        _remove, "doc_id long, kept binary, removed array<struct<start: long, stop: long>>")
