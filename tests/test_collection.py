"""Rescoring, searching and catching up, against plain Python. All rows are made up."""

import datetime as dt
import math
from collections import Counter

import pytest

from termflow.jobs.collection import CurrentTexts, InvertedIndex
from termflow.jobs.loading import catch_up
from termflow.plans.scratch import new_run_dir
from termflow.sources.objects import ObjectStore


def tf(text):
    counts = Counter(text.split())
    return {t: n / max(counts.values()) for t, n in counts.items()}


def scores(texts):
    df = Counter(t for text in texts.values() for t in tf(text))
    return {(k, t): x * math.log(len(texts) / df[t]) for k, text in texts.items() for t, x in tf(text).items()}


def test_scores_follow_replaced_texts(spark):
    run = new_run_dir(spark, "current-texts")
    batches = [
        [(1, "a", "x x y"), (2, "b", "x z"), (3, "a", "y y q"), (4, "c", "")],
        [(6, "b", "q"), (5, "b", "late x"), (2, "c", "older than what is there"), (7, "d", "x")],
        [(8, "b", "q"), (9, "a", "")],
    ]
    latest = {}
    for number, rows in enumerate(batches):
        for seq, key, text in rows:
            latest[key] = max(latest.get(key, (0, "")), (seq, text))
        frame = spark.createDataFrame(rows, "seq long, key string, text string")
        for _ in range(2):  # a repeated update, by a new process
            current = CurrentTexts(spark, run, parts=4)
            current.update(frame, number)
        got = {(r.key, r.term): r.tf_idf for r in current.scores().collect()}
        assert got == pytest.approx(scores({k: text for k, (_, text) in latest.items()}))


def test_search_finds_documents_by_their_terms(spark):
    run = new_run_dir(spark, "inverted")
    texts = {"a": "x x y", "b": "x z", "c": "", "d": "q x y", "e": "z"}
    rows = [(k, (t,)) for k, t in texts.items()] + [("none", (None,)), ("null", None)]
    inverted = InvertedIndex(spark, run, parts=4)
    inverted.build(spark.createDataFrame(rows, "doc_key string, document struct<text string>"))
    every = scores(texts)
    for text in ("Y, x! x", "z", "unknown", "", "?!"):
        asked = {t.strip(",!?").lower() for t in text.split()} - {""}
        expected = {k: (len(asked & set(tf(t))), sum(every[k, w] for w in asked & set(tf(t)))) for k, t in texts.items() if asked & set(tf(t))}
        got = {r.doc_key: (r.n_matched, r.score) for r in inverted.search(text).collect()}
        assert got.keys() == expected.keys()
        assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_only_new_and_changed_objects_are_loaded(spark):
    run = new_run_dir(spark, "catch-up")
    day = lambda n: dt.datetime(2026, 1, n)
    objects = [("raw", f"t/{name}", n, day(n), bytearray(name.encode())) for name, n in [("new.txt", 1), ("same.txt", 2), ("changed.txt", 9), ("_.txt", 3), ("other.csv", 3)]]
    objects.append(("raw", "elsewhere.txt", 1, day(1), bytearray(b"x")))
    schema = "bucket string, object_key string, size_bytes long, last_modified timestamp, content binary"
    spark.createDataFrame(objects, schema).write.parquet(f"{run}/given")
    store = ObjectStore(spark, [f"{run}/given"])
    topic = [("s3://raw/t/same.txt", day(1)), ("s3://raw/t/same.txt", day(2)), ("s3://raw/t/changed.txt", day(8)), (None, day(9)), ("s3://raw/gone", day(9))]
    published = spark.createDataFrame(topic, "uri string, ts timestamp")
    outs = catch_up(store, published, f"{run}/first", "s3://raw/t/", r"\.txt")
    got = {r.key: r.document.text for r in spark.read.parquet(outs.records).collect()}
    assert got == {f"s3://raw/t/{name}": name for name in ("new.txt", "changed.txt", "_.txt")}
    published = published.unionByName(spark.read.parquet(f"{run}/first/object-uris").select("uri", "ts"))
    assert spark.read.parquet(catch_up(store, published, f"{run}/second", "s3://raw/t/", r"\.txt").records).count() == 0
