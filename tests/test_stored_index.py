"""The stored search index: merged by every batch, unharmed by stops and repeats. All rows are made up."""

import json

from pyspark.sql import functions as F

from termflow.plans.scratch import new_run_dir
from termflow.sources.objects import ObjectStore
from termflow.sources.schemas import OFFLOADED_VALUE
from termflow.streaming.jobs import IndexBatch, LoadAndIndexBatch, index_table
from termflow.streaming.keyed import KeyedTable

ENTRIES = "doc_key string, document struct<text string>, seq long"


def entries(table):
    return {r.doc_key: r.document and r.document.text for r in table.read().collect()}


def test_batches_rewrite_only_the_parts_that_they_touch(spark):
    run = new_run_dir(spark, "stored-index")
    begun = [(f"k{i}", (f"old {i}",), 100) for i in range(40)] + [("none", (None,), 1)]
    index = index_table(spark, f"{run}/index", spark.createDataFrame(begun, ENTRIES), parts=8)
    sink = IndexBatch(index, f"{run}/quarantine")
    records = lambda rows: spark.createDataFrame(rows, "seq long, key string, topic string, document struct<text string>")
    batches = [
        [(101, "k1", "d", ("one",)), (99, "k2", "d", ("too old",)), (102, None, "d", ("x",)), (103, "k3", "d", None)],
        [(105, "k1", "d", ("two",)), (104, "k1", "d", ("before two",)), (106, "new", "d", ("new",))],
        [(107, "k1", "d", ("three",))],
    ]
    expected = {k: t[0] for k, t, _ in begun}
    for number, (rows, changes) in enumerate(zip(batches, [{"k1": "one"}, {"k1": "two", "new": "new"}, {"k1": "three"}])):
        before = index._versions(number)
        sink(records(rows), number)
        expected |= changes
        assert entries(index) == expected
        after = index._versions(None)
        assert sum(after[p] != before.get(p) for p in after) <= len({r[1] for r in rows})
    # A repeated batch, and one repeated by a new process, change nothing.
    sink(records(batches[2]), 2)
    again = index_table(spark, f"{run}/index", spark.createDataFrame([], ENTRIES), parts=8)
    IndexBatch(again, f"{run}/quarantine")(records(batches[2]), 2)
    assert entries(again) == expected
    reasons = {r.seq: r.reason for r in spark.read.parquet(f"{run}/quarantine").collect()}
    assert reasons == {102: "null key", 103: "null document"}


def test_a_batch_shuffles_the_stored_entries_once(spark, monkeypatch):
    run = new_run_dir(spark, "stored-index")
    index = index_table(spark, f"{run}/index", spark.createDataFrame([("a", ("old",), 1), ("b", ("old",), 1)], ENTRIES), parts=4)
    plans = []
    by_part = KeyedTable.by_part

    def seen(table, rows, version):
        placed = by_part(table, rows, version)
        plans.append(placed._jdf.queryExecution().executedPlan().toString())
        return placed

    monkeypatch.setattr(KeyedTable, "by_part", seen)
    record = spark.createDataFrame([(2, "a", "d", ("new",))], "seq long, key string, topic string, document struct<text string>")
    IndexBatch(index, f"{run}/quarantine")(record, 0)
    assert entries(index) == {"a": "new", "b": "old"}
    # What lies below the scan of cached records is no part of the merge.
    merge = plans[0].split("InMemoryRelation")[0]
    assert merge.count("Exchange ") == 1


def test_documents_are_loaded_stored_and_indexed(spark):
    run = new_run_dir(spark, "load-and-index")
    texts = {"a": "short", "b": "long é " * 2000, "c": ""}
    objects = spark.createDataFrame([("raw", k, bytearray(t.encode())) for k, t in texts.items()], "bucket string, object_key string, content binary")
    objects.withColumn("size_bytes", F.octet_length("content").cast("long")).write.parquet(f"{run}/given")
    store = ObjectStore(spark, [f"{run}/given"], write_path=f"{run}/objects")
    begun = spark.createDataFrame([("x", ("old",), 900), ("kept", ("old",), 900)], ENTRIES)
    index = index_table(spark, f"{run}/index", begun, keep_newer=False, parts=4)
    body = LoadAndIndexBatch(store, index, f"{run}/out", max_bytes=100)
    uris = lambda rows: spark.createDataFrame(rows, "seq long, key string, uri string")
    first = [(1, "x", "s3://raw/b"), (2, "y", "s3://raw/a"), (3, None, "s3://raw/a"), (4, "z", "s3://raw/gone"), (5, "w", None)]
    for _ in range(2):
        body(uris(first), 0)
        assert entries(index) == {"x": texts["b"], "y": "short", "kept": "old"}
    body(uris([(6, "y", "s3://raw/c")]), 1)
    assert entries(index) == {"x": texts["b"], "y": "", "kept": "old"}
    errors = {(r.seq, r.uri, r.reason) for r in spark.read.parquet(f"{run}/out/documents-errors").collect()}
    assert errors == {(4, "s3://raw/gone", "missing object"), (5, None, "null uri")}
    assert [r.seq for r in spark.read.parquet(f"{run}/out/quarantine").collect()] == [3]
    large = spark.read.parquet(f"{run}/out/documents").where("uri is not null").collect()
    assert [r.seq for r in large] == [1] and large[0].size > 100


def test_offloaded_documents_are_restored_for_the_index(spark):
    run = new_run_dir(spark, "offloaded-index")
    spark.createDataFrame([("raw", "a", bytearray(json.dumps({"text": "far"}).encode()))], "bucket string, object_key string, content binary").write.parquet(f"{run}/given")
    index = index_table(spark, f"{run}/index", spark.createDataFrame([], ENTRIES), keep_newer=False, parts=4)
    schema = f"seq long, key string, topic string, value {OFFLOADED_VALUE.simpleString()}"
    near = bytearray(json.dumps({"text": "near"}).encode())
    rows = [(1, "a", "d", (None, "s3://raw/a", 9)), (2, "b", "d", (near, None, 9)), (3, "c", "d", None), (4, "d", "d", (None, "s3://raw/no", 9)), (5, None, "d", (near, None, 9))]
    IndexBatch(index, f"{run}/quarantine", ObjectStore(spark, [f"{run}/given"]))(spark.createDataFrame(rows, schema), 0)
    assert entries(index) == {"a": "far", "b": "near"}
    assert {r.seq for r in spark.read.parquet(f"{run}/quarantine").collect()} == {3, 4, 5}
