"""Live scoring with a lagging document count, against a scorer written by hand."""

import math
import tempfile
from collections import Counter

import pytest

from termflow.operators import arrivals
from termflow.streaming.live import LiveScorer
from termflow.streaming.scoring import StreamScorer


def brute_force(batches, partitions_of, sightings=None):
    """Per record and term: tf * ln(G / df) with G guarded per log partition."""
    n_seen = 0
    df = Counter()
    guard = {}
    out = {}
    for batch in batches:
        arrived = [seq for b in batches[: batches.index(batch) + 1] for seq, _, _ in b]
        for seq, key, text in sorted(batch):
            stamped = n_seen + 1
            if sightings is not None:
                stamped = sum(s <= sightings.get(seq, -1) for s in arrived) + 1
            counts = Counter(t for t in text.split())
            if counts:
                top = max(counts.values())
                for t in counts:
                    df[t] += 1
                by_part = {}
                for t in counts:
                    by_part.setdefault(partitions_of[t], []).append(t)
                for part, ts in by_part.items():
                    g = max([guard.get(part, 0), stamped] + [df[t] for t in ts])
                    guard[part] = g
                    for t in ts:
                        out[(seq, t)] = (counts[t] / top * math.log(g / df[t]), g)
        n_seen += len(batch)
    return out


# Records 2 and 5 see behind, 4 across the batch, 3 itself, and 6 a later one. Record 1 finds no count.
SIGHTINGS = {2: 1, 3: 3, 4: 1, 5: 3, 6: 8, 7: 0}


@pytest.mark.parametrize("sightings", [None, SIGHTINGS, {}])
@pytest.mark.parametrize("width", [1, 1 << 20])
def test_live_scores_match_brute_force(spark, width, sightings):
    batches = [
        [(1, "a", "foo bar"), (2, "b", "foo baz"), (3, "c", "foo")],
        [(4, "a", "bar bar qux"), (5, "d", "foo qux")],
        [(6, "e", "zed"), (7, "e", "foo")],
    ]
    out = tempfile.mkdtemp(prefix="termflow-live-")
    seen = None if sightings is None else spark.createDataFrame(list(sightings.items()), "seq long, counted_seq long")
    scorer = LiveScorer(f"{out}/out", f"{out}/state", seen, partitions=2, width=width)
    schema = "seq long, key string, text string, topic string"
    for b, rows in enumerate(batches):
        scorer(spark.createDataFrame([r + ("texts",) for r in rows], schema), b)
    terms = spark.read.parquet(f"{out}/out/term-frequencies").select("key", "log_partition").distinct().collect()
    partitions_of = {r.key: r.log_partition for r in terms}
    want = brute_force(batches, partitions_of, sightings)
    got = {(r.seq, r.term): (r.tf_idf, r.document_count) for r in spark.read.parquet(f"{out}/out/scores").collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][1] == want[k][1]
        assert got[k][0] == pytest.approx(want[k][0], abs=1e-12)
        assert got[k][0] >= 0


@pytest.mark.parametrize("scorer", [StreamScorer, LiveScorer])
def test_each_batch_counts_its_terms_once(spark, monkeypatch, scorer):
    counted = spark.sparkContext.accumulator(0)
    count_slice = arrivals._count_slice

    def watched(batches):
        for counts in count_slice(batches):
            counted.add(counts.num_rows)
            yield counts

    monkeypatch.setattr(arrivals, "_count_slice", watched)
    out = tempfile.mkdtemp(prefix="termflow-live-")
    body = scorer(f"{out}/out", f"{out}/state")
    for batch in range(3):
        rows = [(10 * batch + i, f"k{i}", f"foo bar{i}", "texts") for i in range(5)]
        body(spark.createDataFrame(rows, "seq long, key string, text string, topic string"), batch)
        assert counted.value == 5 * (batch + 1)
