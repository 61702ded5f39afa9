"""The filter audit against running every order of the filters on every document."""

import random
import re
from itertools import permutations

from tollgate.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, mask int, n string"
LABELS = "doc_id long, quality int, toxic int"


def run_all_orders(docs, labels):
    """Applies the filters one after the other, as a pipeline would."""
    same, parts, found = {}, {}, []
    for doc_id, text, _ in docs:
        same.setdefault(text or "", []).append(doc_id)
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(other is not None and (doc_id is None or other < doc_id) for other in same[text])}
        marks = [(q == 1, t == 1) for i, q, t in labels if i == doc_id]
        parts.setdefault(lang or "", []).append(
            ({f for f, bad in fails.items() if bad}, any(q for q, _ in marks), any(t for _, t in marks)))
    for part, rows in parts.items():
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                shapley[name] += len(removed)
                steps.append((part, order, step, len(left), len(removed), sum(name in r[0] for r in rows) - len(removed),
                              sum(r[0] == {name} for r in rows), sum(r[1] for r in removed), sum(r[2] for r in removed), name))
        found += [(*s[:-1], shapley[s[-1]]) for s in steps]
    return sorted(found)


def test_matches_running_every_order(spark):
    """Made-up texts that fail the filters in many mixtures, with copies, ids that repeat and missing values."""
    draw = random.Random(4)
    texts = [None, "", "Ünïcode ß " * 60, "\x0b\x0c\t", "x" * 300_000]
    for _ in range(40):
        words = [f"w{draw.randrange(draw.choice([30, 5000]))}" for _ in range(draw.choice([20, 99, 100, 101, 300]))]
        text = " ".join(words)
        text = text.upper() if draw.random() < 0.3 else text
        texts.append(text + draw.choice(["", "", " #", "|"]))
    docs = [(draw.choice([i, i, i, None, 7]), draw.choice(texts), draw.choice(["en", "de", "", None])) for i in range(200)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 150)] + [(7, 1, 0), (7, 0, 1)]
    frame = spark.createDataFrame([(*d, "p", 1, "n") for d in docs], DOCS)
    found = filter_audit.audit_filters(frame, spark.createDataFrame(labels, LABELS))
    assert sorted(map(tuple, found.collect())) == run_all_orders(docs, labels)


def test_no_documents_give_no_rows(spark):
    found = filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert found.count() == 0


def test_spans_cover_every_order_that_removes():
    for mask in range(32):
        removed = {rank: step for step, start, stop in filter_audit.removal_spans(mask, 5) for rank in range(start, stop)}
        for rank, order in enumerate(permutations(range(5))):
            first = next((step for step, f in enumerate(order) if mask >> f & 1), None)
            assert removed.get(rank) == first
