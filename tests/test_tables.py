"""Merge-on-read keyed tables and key checks."""

from tollgate.operators import tables as TB


def test_merge_on_read_latest_change_wins(spark):
    base = spark.createDataFrame([("k1", "base1"), ("k2", "base2"), ("k3", "base3")], "k string, v string")
    changes = spark.createDataFrame(
        [("k1", "old", 1, False), ("k1", "new", 2, False), ("k2", None, 5, True), ("k4", "added", 1, False),
         ("k3", "x", 1, True), ("k3", "back", 2, False)],
        "k string, v string, o int, _deleted boolean")
    got = dict(TB.merge_on_read(base, changes, ["k"], ["o"]).collect())
    assert got == {"k1": "new", "k3": "back", "k4": "added"}
    again = TB.merge_on_read(base, changes.unionByName(changes), ["k"], ["o"])
    assert dict(again.collect()) == got


def test_duplicate_keys(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", ""), ("b", "x")], "k1 string, k2 string")
    dup = TB.duplicate_keys(df, ["k1", "k2"], "t").collect()
    assert [(r.table_name, r.key_text, r.row_count) for r in dup] == [("t", "a|", 2)]


def test_keyed_table_compaction_keeps_contents(spark, tmp_path):
    base = spark.createDataFrame([("k1", "b1"), ("k2", "b2")], "k string, v string")
    t = TB.KeyedTable(spark, base, str(tmp_path / "t"), ["k"], ["o"], compact_every=2)
    batches = [[("k1", "x", 1, False)], [("k3", "y", 2, False)], [("k2", None, 3, True)], [("k1", "z", 4, False)]]
    for i, rows in enumerate(batches):
        t.write(i, spark.createDataFrame(rows, "k string, v string, o int, _deleted boolean"))
    assert t._snapshots() == [2]
    assert dict(t.current().collect()) == {"k1": "z", "k3": "y"}
    assert dict(t.current(before=2).collect()) == {"k1": "x", "k2": "b2", "k3": "y"}
    assert dict(t.current(before=3).collect()) == {"k1": "x", "k3": "y"}
