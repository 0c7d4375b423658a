"""Index merges and latest value per key."""

from termflow.operators import index as ix

INDEX = "doc_key string, document struct<text string>, seq long"
RECORDS = "key string, document struct<text string>, seq long"


def test_upsert_latest_seq_wins(spark):
    index = spark.createDataFrame([("a", ("held",), 5), ("z", ("z",), 1)], INDEX)
    recs = spark.createDataFrame([("a", ("old",), 3), ("b", ("x",), 2), ("a", ("new",), 7)], RECORDS)
    got = {r.doc_key: (r.document.text, r.seq) for r in ix.upsert_by_seq(index, recs).collect()}
    assert got == {"a": ("new", 7), "b": ("x", 2), "z": ("z", 1)}


def test_equal_seq_keeps_entry(spark):
    index = spark.createDataFrame([("a", ("held",), 5)], INDEX)
    recs = spark.createDataFrame([("a", ("record",), 5)], RECORDS)
    assert ix.upsert_by_seq(index, recs).collect()[0].document.text == "held"


def test_replay_changes_nothing(spark):
    index = spark.createDataFrame([("a", ("held",), 5)], INDEX)
    recs = spark.createDataFrame([("a", ("new",), 9), ("b", ("x",), 2)], RECORDS)
    once = ix.upsert_by_seq(index, recs)
    twice = ix.upsert_by_seq(once, recs)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_records_replace_entries_whatever_their_seq(spark):
    index = spark.createDataFrame([("a", ("held",), 50)], INDEX)
    recs = spark.createDataFrame([("a", ("old",), 3), ("a", ("new",), 4)], RECORDS)
    got = ix.upsert_latest_record(index, recs).collect()
    assert [(r.doc_key, r.document.text) for r in got] == [("a", "new")]


def test_latest_text_per_key(spark):
    df = spark.createDataFrame([(1, "a", "old"), (2, "b", "x"), (3, "a", "new"), (4, "A", "case")], "seq long, key string, text string")
    got = {r.key: (r.seq, r.text) for r in ix.latest_per_key(df).collect()}
    assert got == {"a": (3, "new"), "b": (2, "x"), "A": (4, "case")}
