"""Object listing, loading, offloading and restoring against a small object table."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from termflow.jobs.loading import list_uris, load_records
from termflow.operators import objects as ob
from termflow.operators import records as rec
from termflow.operators import values as val
from termflow.plans.scratch import new_run_dir
from termflow.sources.objects import ObjectStore, lay_out, part_of_address
from termflow.sources.schemas import STORE_OBJECTS

T0 = dt.datetime(2026, 9, 1)


def make_store(spark, objects, writable=True):
    folder = tempfile.mkdtemp(prefix="termflow-store-")
    rows = [(i, b, k, len(c), T0, "e", None, bytearray(c)) for i, (b, k, c) in enumerate(objects)]
    spark.createDataFrame(rows, STORE_OBJECTS).write.parquet(os.path.join(folder, "base"))
    return ObjectStore(spark, [os.path.join(folder, "base")], write_path=os.path.join(folder, "written") if writable else None)


def uri_records(spark, rows):
    return spark.createDataFrame(rows, "seq long, key string, uri string")


def test_load_keeps_key(spark):
    store = make_store(spark, [("bucket", "key", b"foo")])
    loaded, errors = load_records(uri_records(spark, [(1, "bar", "s3://bucket/key")]), store)
    assert [(r.key, r.text) for r in loaded.collect()] == [("bar", "foo")]
    assert errors.count() == 0


def test_load_as_document(spark):
    store = make_store(spark, [("bucket", "key", b"foo")])
    loaded, _ = load_records(uri_records(spark, [(1, "bar", "s3://bucket/key")]), store, as_document=True)
    assert [(r.key, r.document.text) for r in loaded.collect()] == [("bar", "foo")]


def test_offload_limit_zero_round_trip(spark):
    store = make_store(spark, [("bucket", "key", b"foo")])
    loaded, _ = load_records(uri_records(spark, [(1, "bar", "s3://bucket/key")]), store, offloaded=True, max_bytes=0, dataset="out")
    row = loaded.collect()[0]
    assert row.inline is None and row.uri.startswith("s3://large-values/out/") and row.size == 3
    written = spark.read.parquet(store.write_path)
    assert written.count() == 1
    pointers = loaded.select("seq", "key", F.struct("inline", "uri", "size").alias("value"))
    texts, errors = val.resolve_texts(pointers, store)
    assert [(r.key, r.text) for r in texts.collect()] == [("bar", "foo")]
    assert errors.count() == 0


def test_offload_boundary(spark):
    store = make_store(spark, [])
    records = spark.createDataFrame([(1, "a", "abc"), (2, "b", "abcd"), (3, "c", "éé"), (4, "d", None)], "seq long, key string, text string")
    out = {r.seq: r.value for r in val.offload_texts(records, store, "s3://large-values/", "texts", 3).collect()}
    assert out[1].inline == bytearray(b"abc") and out[1].uri is None
    assert out[2].inline is None and out[2].uri is not None and out[2].size == 4
    assert out[3].inline is None and out[3].size == 4
    assert out[4] is None
    # A second run stores nothing new.
    val.offload_texts(records, store, "s3://large-values/", "texts", 3)
    assert spark.read.parquet(store.write_path).count() == 2


def test_documents_offload_as_json(spark):
    store = make_store(spark, [])
    docs = rec.as_document(spark.createDataFrame([(1, "a", 'say "hi"\n')], "seq long, key string, text string"))
    pointers = val.offload_documents(docs, store, "s3://large-values/", "documents", 0)
    back, errors = val.resolve_documents(pointers, store)
    assert [r.document.text for r in back.collect()] == ['say "hi"\n']
    assert errors.count() == 0


def test_awkward_objects_are_listed_and_loaded(spark):
    objs = [("b", "t/empty.txt", b""), ("b", "t/_u.txt", b"u"), ("b", "t/.h.txt", b"h"), ("b", "t/sub/s p%.txt", b"s"), ("c", "t/x.txt", b"x")]
    store = make_store(spark, objs)
    listed = list_uris(store, "s3://b/t/")
    assert sorted(r.uri for r in listed.collect()) == sorted(f"s3://b/{k}" for _, k, _ in objs[:4])
    assert sorted(r.seq for r in listed.collect()) == [1, 2, 3, 4]
    loaded, errors = load_records(listed, store)
    assert sorted(r.text for r in loaded.collect()) == ["", "h", "s", "u"]


def test_prefix_is_a_string_prefix(spark):
    store = make_store(spark, [("b", "texts/a.txt", b"a"), ("b", "textsx/b.txt", b"b"), ("b", "other/c.txt", b"c")])
    assert store.list("s3://b/te").count() == 2
    assert store.list("s3://b/texts/").count() == 1


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Deliberately corrupted bytes and a byte-order mark, made up for the test.
    store = make_store(spark, [("b", "k", b"a\xffb"), ("b", "bom", b"\xef\xbb\xbfx\r\n")])
    loaded, _ = load_records(uri_records(spark, [(1, "k", "s3://b/k"), (2, "m", "s3://b/bom")]), store)
    got = {r.seq: r.text for r in loaded.collect()}
    assert got == {1: "a�b", 2: "﻿x\r\n"}


def test_key_filter(spark):
    listing = spark.createDataFrame([("a/x.txt",), ("a/x.txt.bak",), ("a/y.csv",), ("a/z.TXT",)], "object_key string")
    kept = ob.filter_objects(listing, r"\.txt")
    assert sorted(r.object_key for r in kept.collect()) == ["a/x.txt", "a/x.txt.bak"]
    assert ob.filter_objects(listing, ".*").count() == 4


def test_unloadable_uris_are_reported(spark):
    store = make_store(spark, [("b", "k", b"x")])
    recs = uri_records(spark, [(1, "a", None), (2, "b", "http://b/k"), (3, "c", "s3://b/missing"), (4, None, "s3://b/k")])
    loaded, errors = load_records(recs, store)
    assert {r.seq: r.reason for r in errors.collect()} == {1: "null uri", 2: "malformed uri", 3: "missing object"}
    assert [(r.seq, r.key) for r in loaded.collect()] == [(4, None)]


def test_offloaded_value_checks(spark):
    # Broken values (no payload, two payloads, dangling pointer, wrong size), made up for the test.
    store = make_store(spark, [("large-values", "texts/x", b"abcd")])
    recs = spark.createDataFrame(
        [
            (1, "a", None),
            (2, "b", (None, None, 1)),
            (3, "c", (bytearray(b"x"), "s3://large-values/texts/x", 1)),
            (4, "d", (None, "s3://large-values/texts/gone", 3)),
            (5, "e", (None, "s3://large-values/texts/x", 5)),
            (6, "f", (bytearray(b"ok"), None, 2)),
        ],
        "seq long, key string, value struct<inline binary, uri string, size long>",
    )
    problems = {r.seq: r.problem for r in val.fetch_payloads(recs, store, strict=True).collect()}
    assert problems == {1: "null value", 2: "no payload", 3: "two payloads", 4: "missing object", 5: "size mismatch", 6: None}


def test_text_length_line(spark):
    df = spark.createDataFrame([(1, "k", "a😀é"), (2, None, "xy"), (3, "z", None)], "seq long, key string, text string")
    got = {r.seq: (r.n_chars, r.line) for r in rec.text_lengths(df).collect()}
    assert got == {1: (3, "k has 3 characters"), 2: (2, "None has 2 characters")}


@pytest.mark.parametrize("doc", [None, (None,)])
def test_document_text_round_trip(spark, doc):
    df = spark.createDataFrame([(1, "k", doc), (2, "j", ("t",))], "seq long, key string, document struct<text string>")
    out = {r.seq: r.text for r in rec.document_text(df).collect()}
    assert out == ({2: "t"} if doc is None else {1: None, 2: "t"})


def test_lookups_read_only_the_partitions_that_they_name(spark):
    run = new_run_dir(spark, "partitioned-store")
    rows = [("b", f"k{i}", bytearray(f"text {i}".encode())) for i in range(60)]
    given = spark.createDataFrame(rows, "bucket string, object_key string, content binary")
    lay_out(given, f"{run}/given", 8)
    store = ObjectStore(spark, [f"{run}/given"], write_path=f"{run}/written", parts=8)
    uris = spark.createDataFrame([(1, "s3://b/k7"), (2, "s3://b/none"), (3, None)], "seq long, uri string")
    fetched = store.fetch(uris, "uri")
    assert {r.seq: r.content and bytes(r.content) for r in fetched.collect()} == {1: b"text 7", 2: None, 3: None}
    named = spark.createDataFrame([("b", "k7")], "bucket string, object_key string")
    read = store.objects(named)
    assert "PartitionFilters: [isnotnull(part" in read._jdf.queryExecution().executedPlan().toString()
    part_of = {r.object_key: r.part for r in given.select("object_key", part_of_address(8).alias("part")).collect()}
    assert {r.object_key for r in read.collect()} == {key for key, part in part_of.items() if part == part_of["k7"]}
    new = spark.createDataFrame([("s3://b/k7", bytearray(b"other")), ("s3://b/new", bytearray(b"new"))], "uri string, content binary")
    for _ in range(2):
        store.put(new)
    assert store.objects().count() == 61
    assert {r.seq: bytes(r.content) for r in store.fetch(spark.createDataFrame([(1, "s3://b/new"), (2, "s3://b/k7")], "seq long, uri string"), "uri").collect()} == {1: b"new", 2: b"text 7"}
