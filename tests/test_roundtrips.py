"""Entry points without reference SQL, checked by round trips and by plain Python."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from termflow.jobs import loading

TERM = re.compile(r"[a-z0-9](?:[^ \t\n\x0b\f\r]*[a-z0-9])?")


def store_texts(tables):
    t = pq.read_table(f"{tables}/store_objects.parquet", columns=["bucket", "object_key", "content"]).to_pylist()
    return {f"s3://{r['bucket']}/{r['object_key']}": r["content"].decode("utf-8", "replace") for r in t}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_uri_texts_equals_decoding_each_object(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    objects = store_texts(tables)
    uris = pq.read_table(f"{tables}/uri_records.parquet", columns=["seq", "key", "uri"]).to_pylist()
    want = sorted((r["seq"], r["key"], objects[r["uri"]]) for r in uris if r["uri"] in objects)
    got = sorted(tuple(r) for r in loading.load_uri_texts(spark, tables).collect())
    assert got == want


def brute_force_top_terms(texts):
    """(key -> (term, tf_idf)) by the definition, records in order."""
    df = Counter()
    best = {}
    for n, (key, text) in enumerate(texts, start=1):
        counts = Counter(TERM.findall(text.lower()))
        df.update(counts.keys())
        if counts:
            top = max(counts.values())
            for t, c in counts.items():
                s = c / top * math.log(n / df[t])
                if key not in best or (s, t) > best[key]:
                    best[key] = (s, t)
    return {k: (t, s) for k, (s, t) in best.items()}


def test_corpus_top_terms_match_plain_python(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    objects = store_texts(tables)
    corpus = sorted(
        (u, t) for u, t in objects.items() if u.startswith("s3://corpus-raw/texts/") and ".txt" in u.split("/", 3)[3]
    )
    corpus.sort(key=lambda x: x[0].encode())
    want = brute_force_top_terms(corpus)
    got = {r.key: (r.term, r.tf_idf) for r in loading.corpus_top_terms(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1], abs=1e-9)
