"""Restoring values that contradict themselves or are very long, and ranking many rows. All values are made up."""

from pyspark.sql import functions as F

from termflow.operators.values import fetch_payloads, resolve_documents, resolve_texts
from termflow.plans.running import rank_in_order, running_count
from termflow.sources.objects import ObjectStore


def store_with(spark, folder, content):
    schema = "bucket string, object_key string, size_bytes long, last_modified timestamp, content binary"
    spark.createDataFrame([("b", "k", len(content), None, bytearray(content))], schema).write.parquet(folder)
    return ObjectStore(spark, [folder])


def test_values_that_resolve_are_restored_and_others_reported(spark, tmp_path):
    store = store_with(spark, str(tmp_path / "objects"), b"stored")
    rows = [
        (1, (bytearray(b"ok"), None, 9)), (2, (bytearray(b"inline"), "s3://b/k", 6)), (3, (None, "s3://b/k", 1)),
        (4, (None, "s3://b/gone", 1)), (5, (None, None, 0)), (6, None),
    ]
    records = spark.createDataFrame(rows, "seq long, value struct<inline:binary,uri:string,size:long>")
    ok, errors = resolve_texts(records, store)
    assert {r.seq: r.text for r in ok.collect()} == {1: "ok", 2: "inline", 3: "stored"}
    assert {r.seq: r.reason for r in errors.collect()} == {4: "missing object", 5: "no payload", 6: "null value"}
    strict = fetch_payloads(records, store, strict=True).where("problem is not null").collect()
    assert {r.seq: r.problem for r in strict if r.seq < 4} == {1: "size mismatch", 2: "two payloads", 3: "size mismatch"}


def test_a_document_of_21_million_characters_is_restored(spark, tmp_path):
    store = store_with(spark, str(tmp_path / "objects"), b"x")
    long = F.concat(F.lit('{"text": "'), F.repeat(F.lit("a"), 21_000_000), F.lit('"}'))
    bad = spark.range(2, 4).select(F.col("id").alias("seq"), F.when(F.col("id") == 2, "[1]").otherwise("{broken").cast("binary").alias("inline"))
    payloads = spark.range(1, 2).select(F.col("id").alias("seq"), long.cast("binary").alias("inline")).union(bad)
    value = F.struct("inline", F.lit(None).cast("string").alias("uri"), F.octet_length("inline").cast("long").alias("size"))
    ok, errors = resolve_documents(payloads.select("seq", value.alias("value")), store)
    assert [tuple(r) for r in ok.select("seq", F.char_length("document.text")).collect()] == [(1, 21_000_000)]
    assert {r.seq: r.reason for r in errors.collect()} == {2: "invalid document", 3: "invalid document"}


def test_positions_of_many_rows_are_unique_and_in_order(spark):
    keys = spark.range(0, 400_000, 1, 4).select(F.sha2(F.col("id").cast("string"), 256).alias("uri"))
    ranked = rank_in_order(keys, "uri", "seq", 8).persist()
    assert ranked.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()[0:3] == (400_000, 1, 400_000)
    first = ranked.orderBy("uri").limit(5).collect()
    assert [r.seq for r in first] == [1, 2, 3, 4, 5]


def test_rows_of_the_null_group_are_counted_at_any_bucket_width(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2), (None, 9)], "g string, seq long")
    count = lambda **options: sorted((r.seq, r.n) for r in running_count(rows, ["g"], "seq", "n", **options).collect())
    assert count(width=2) == count() == [(1, 1), (2, 1), (9, 2)]
