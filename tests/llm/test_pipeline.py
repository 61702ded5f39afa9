"""Pipeline stages on rows whose ids are repeated or missing."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def prose(name):
    return " ".join(f"{name}{i}" for i in range(80))


def test_each_row_stays_or_goes_by_its_own_verdict(spark):
    """Made-up texts: good and too short ones share an id or have none."""
    rows = [(1, prose("a"), "s"), (1, "short", "s"), (None, "short", "s"), (None, prose("b"), None), (2, prose("c"), "s")]
    kept = corpus_pipeline.quality_rules(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[3], rows[4]}


def test_one_row_of_each_group_of_copies_stays(spark):
    """Made-up texts: copies with equal, other and missing ids, and one id with two texts."""
    rows = [(1, prose("a"), "s"), (1, prose("a"), "s"), (3, prose("a"), "s"), (None, prose("a"), "s"),
            (3, prose("b"), "s"), (None, prose("c"), "s"), (None, prose("c"), "s")]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[4], rows[5]], key=str)


def test_all_stages_on_odd_and_no_documents(spark):
    """Made-up documents with missing and repeated values, a very long text and clashing column names."""
    shared = "a line that many of the documents share"
    texts = [prose("a"), prose("b") + "\n" + shared, prose("c") + "\n" + shared, prose("d") + "\n" + shared,
             " ".join(f"long{i}" for i in range(60_000)), None, "", "short"]
    rows = [(i, t, s, None, "x", "y") for i, (t, s) in enumerate(zip(texts, ["s", None, "t", "s", "s", "t", None, "s"]))]
    rows += [rows[0], (None, prose("e"), "s", 5, None, "y"), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", n_chars long, row_key string, component_id string")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    found = kept.collect()
    assert {r.doc_id for r in found} == {0, 1, 2, 3, 4, None}
    assert [r.doc_id for r in found if shared in r.text] and {r.doc_id for r in found if shared in r.text} == {3}
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()
    assert sum(p.length for p in packed if p.start == 0 and p.doc_id == 4) > 0
    nothing = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        nothing = stage(spark, nothing, "")
    assert nothing.count() == 0


def test_lines_of_repeated_rows_are_dropped_once(spark):
    from tollgate.llm import line_dedup
    line = "a line that many of the documents share"
    rows = [(1, f"x\n{line}", "s")] * 2 + [(i, f"{line}\ny{i}", "s") for i in (2, 3)]
    found = line_dedup.drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.row.doc_id, r.n_lines, r.n_dropped) for r in found) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 0)]
