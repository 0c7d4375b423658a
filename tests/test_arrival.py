"""Numbering and scoring topics without arrival numbers, against plain Python. All rows are made up."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from termflow.plans.scratch import new_run_dir
from termflow.streaming.arrival import UnnumberedScorer, scores_by_place, start_scoring_unnumbered

SCHEMA = "key string, topic string, log_partition int, log_offset long, ts timestamp, text string"


def made_up_records(seed, n, first_offset=0):
    rng = random.Random(seed)
    at = lambda: dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rng.randrange(n))
    texts = ["x x y", "y z", "", "Z, x", None, "q"]
    offsets = Counter()
    rows = []
    for _ in range(n):
        log = (rng.choice(["a", "b"]), rng.randrange(2))
        rows.append((rng.choice(["k", "l", "m", None]), *log, first_offset + offsets[log], at(), rng.choice(texts)))
        offsets[log] += rng.choice([1, 1, 3])
    return rows


def expected(batches):
    """(arrival, place, key, term) -> score; a batch is numbered after all earlier ones."""
    latest, arrived, df, scores = {}, 0, Counter(), {}
    for rows in batches:
        timed = []
        for key, topic, part, offset, ts, text in sorted(rows, key=lambda r: r[3]):
            latest[topic, part] = max(latest.get((topic, part), ts), ts)
            if key is not None and text is not None:
                timed.append((latest[topic, part], topic, part, offset, key, text))
        for _, topic, part, offset, key, text in sorted(timed):
            arrived += 1
            counts = Counter(t.strip(",").lower() for t in text.split())
            df.update(counts.keys())
            for term, n in counts.items():
                scores[arrived, topic, part, offset, key, term] = n / max(counts.values()) * math.log(arrived / df[term])
    return scores


def scored(spark, out):
    rows = [tuple(r) for r in scores_by_place(spark, out).collect()]
    assert len({r[:-1] for r in rows}) == len(rows)
    return {r[:-1]: r[-1] for r in rows}


@pytest.mark.parametrize("width", [5, 1 << 20])
def test_numbers_follow_time_and_log_order(spark, width):
    run = new_run_dir(spark, "arrival")
    batches = [made_up_records(1, 60), made_up_records(2, 30, 1000), [("k", "a", 0, 5000, dt.datetime(2026, 1, 1), None)]]
    for number, rows in enumerate(batches):
        for _ in range(2):  # a repeated batch, by a new process
            UnnumberedScorer(f"{run}/out", f"{run}/state", width=width)(spark.createDataFrame(rows, SCHEMA), number)
    assert scored(spark, f"{run}/out") == pytest.approx(expected(batches))
    invalid = sum(r[0] is None or r[5] is None for rows in batches for r in rows)
    assert spark.read.parquet(f"{run}/out/unnumbered").count() == invalid


def test_two_topics_are_scored_as_one_stream(spark):
    run = new_run_dir(spark, "arrival-stream")
    batches = [made_up_records(3, 40), made_up_records(4, 40, 1000)]
    for rows in batches:
        records = spark.createDataFrame(rows, SCHEMA)
        for topic in "ab":
            records.where(f"topic = '{topic}'").coalesce(1).write.mode("append").parquet(f"{run}/{topic}")
        streams = [spark.readStream.schema(SCHEMA).parquet(f"{run}/{topic}") for topic in "ab"]
        start_scoring_unnumbered(streams, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    assert scored(spark, f"{run}/out") == pytest.approx(expected(batches))


def test_scores_have_their_place_without_a_shuffle(spark):
    run = new_run_dir(spark, "arrival-places")
    UnnumberedScorer(f"{run}/out", f"{run}/state")(spark.createDataFrame(made_up_records(5, 30), SCHEMA), 0)
    plan = scores_by_place(spark, f"{run}/out")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
