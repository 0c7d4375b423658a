"""The object store on a file system: listing, loading and offloading round trips."""

import os
import re
import tempfile

import pyarrow.fs as pafs

from termflow.jobs.loading import list_files, list_uris, load_records, write_files
from termflow.operators import values as val
from termflow.plans.scratch import new_run_dir
from termflow.sources.files import FileObjectStore


def make_root(objects):
    root = tempfile.mkdtemp(prefix="termflow-files-")
    for bucket, key, data in objects:
        path = os.path.join(root, bucket, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return root


OBJECTS = [
    ("b", "t/empty.txt", b""),
    ("b", "t/_u.txt", b"u"),
    ("b", "t/.h.txt", b"h"),
    ("b", "t/sub/s p%.txt", b"s"),
    ("b", "t/sub/deeper/d.txt", b"d d"),
    ("b", "tx/other.txt", b"o"),
    ("c", "t/x.txt", b"x"),
]


def test_lists_every_object_once_at_any_depth(spark):
    store = FileObjectStore(spark, pafs.LocalFileSystem, make_root(OBJECTS))
    got = sorted((r.uri, r.size_bytes) for r in store.list("s3://b/t/").collect())
    assert got == sorted((f"s3://b/{k}", len(d)) for b, k, d in OBJECTS if b == "b" and k.startswith("t/"))
    assert store.list("s3://b/t").count() == 6


def test_loads_texts_and_reports_missing_objects(spark):
    store = FileObjectStore(spark, pafs.LocalFileSystem, make_root(OBJECTS))
    uris = list_uris(store, "s3://b/t/")
    extra = spark.createDataFrame([(100, "gone", "s3://b/t/gone.txt")], "seq long, key string, uri string")
    loaded, errors = load_records(uris.unionByName(extra), store)
    assert sorted(r.text for r in loaded.collect()) == ["", "d d", "h", "s", "u"]
    assert [(r.seq, r.reason) for r in errors.collect()] == [(100, "missing object")]


def test_offload_round_trip(spark):
    root = make_root([])
    store = FileObjectStore(spark, pafs.LocalFileSystem, root)
    records = spark.createDataFrame([(1, "a", "abc"), (2, "b", "abcd"), (3, "c", "abcd")], "seq long, key string, text string")
    pointers = val.offload_texts(records, store, "s3://large-values/", "texts", 3)
    uris = [r.value.uri for r in pointers.orderBy("seq").collect()]
    assert uris[0] is None and uris[1] == uris[2]
    assert len(os.listdir(os.path.join(root, "large-values", "texts"))) == 1
    back, errors = val.resolve_texts(pointers, store)
    assert sorted((r.seq, r.text) for r in back.collect()) == [(1, "abc"), (2, "abcd"), (3, "abcd")]
    assert errors.count() == 0


def test_objects_become_files_and_are_listed_again(spark):
    run = new_run_dir(spark, "files")
    # Made-up addresses, among them all kinds that a file system can't take.
    good = [("b", "t/ä ö%20.txt", b"12"), ("b", "t/_/.x/deep/er/a.txt", b""), ("b", "t/A.TXT", b"1"), ("b", "tx.txt", b"123"), ("c", "t/c.txt", b"1")]
    bad = [("b", "t//a.txt", "empty name"), ("b", "/a.txt", "empty name"), ("b", "t/", "empty name"), ("b", "../a.txt", "relative name"),
           ("b", "t/_/.x", "name of a folder"), ("b", None, "null address"), (None, "a.txt", "null address"), ("b", "é" * 128, "long name"), ("b", "a\0", "NUL in name")]
    rows = [(b, k, bytearray(c)) for b, k, c in [*good, good[0]]] + [(b, k, bytearray(b"x")) for b, k, _ in bad] + [("b", "t/null.txt", None)]
    objects = spark.createDataFrame(rows, "bucket string, object_key string, content binary")
    write_files(objects, f"{run}/root", f"{run}/errors")
    assert {tuple(r) for r in spark.read.parquet(f"{run}/errors").select("bucket", "object_key", "reason").collect()} == set(bad)
    for prefix, pattern in [("s3://b/t/", r"\.txt"), ("s3://b/t", ".*"), ("s3://b", "x"), ("s3://b/t/_/.", ".*"), ("s3://none/", ".*")]:
        bucket, _, start = prefix[5:].partition("/")
        sizes = {k: len(c) for b, k, c in good if b == bucket} | ({"t/null.txt": 0} if bucket == "b" else {})
        wanted = sorted((f"s3://{bucket}/{k}", n) for k, n in sizes.items() if k.startswith(start) and re.search(pattern, k))
        out = spark.read.parquet(list_files(spark, f"{run}/root", prefix, f"{run}/uris", pattern))
        assert sorted((r.uri, r.size_bytes) for r in out.collect()) == wanted
