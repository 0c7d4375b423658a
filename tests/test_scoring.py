"""Incremental TF-IDF: the three-arrival case, edge cases and bucketed running counts."""

import math

import pytest
from termflow.jobs.scoring import top_terms_by_source
from termflow.operators.arrivals import frequencies_by_slice
from termflow.operators import scoring as sc
from termflow.operators import top_terms as tt
from termflow.plans.cache import JobCache
from termflow.plans.scratch import new_run_dir

THREE = [(1, "1", "foo bar"), (2, "2", "baz baz qux"), (3, "3", "foo foo foo bar bar quux")]
EXPECTED = {
    (1, "foo"): 0.0,
    (1, "bar"): 0.0,
    (2, "baz"): math.log(2),
    (2, "qux"): 0.5 * math.log(2),
    (3, "foo"): math.log(3 / 2),
    (3, "bar"): 2 / 3 * math.log(3 / 2),
    (3, "quux"): 1 / 3 * math.log(3),
}


def texts(spark, rows):
    return spark.createDataFrame(rows, "seq long, key string, text string")


def scores(spark, rows, width=1 << 20, prior=None):
    with JobCache() as cache:
        scored = sc.score_texts(texts(spark, rows), width, prior=prior, cache=cache)
        got = {(r.seq, r.term): r.tf_idf for r in scored.rows.collect()}
        counts = {r.seq: r.document_count for r in scored.records.collect()}
    return got, counts


@pytest.mark.parametrize("width", [1 << 20, 1, 2])
def test_three_arrivals(spark, width):
    got, counts = scores(spark, THREE, width)
    assert got.keys() == EXPECTED.keys()
    for k, v in EXPECTED.items():
        if v == 0.0:
            assert got[k] == 0.0
        else:
            assert got[k] == pytest.approx(v, abs=1e-12)
    assert counts == {1: 1, 2: 2, 3: 3}


def test_top_term_after_each_arrival(spark):
    for upto, best in [(1, ("1", "foo")), (2, ("2", "baz")), (3, ("3", "foo"))]:
        with JobCache() as cache:
            scored = sc.score_texts(texts(spark, THREE[:upto]), cache=cache)
            top = {r.key: r.term for r in tt.most_important_term(scored.rows).collect()}
        assert top[best[0]] == best[1]


def test_text_without_terms_counts_in_n(spark):
    got, counts = scores(spark, [(1, "a", "foo"), (2, "b", "..."), (3, "c", "bar")])
    assert counts == {1: 1, 2: 2, 3: 3}
    assert not any(seq == 2 for seq, _ in got)
    assert got[(3, "bar")] == pytest.approx(math.log(3))


def test_repeated_key_counts_again(spark):
    rows = [(1, "a", "foo"), (2, "a", "bar"), (3, "a", "foo")]
    got, _ = scores(spark, rows)
    assert got == pytest.approx({(1, "foo"): 0.0, (2, "bar"): math.log(2), (3, "foo"): math.log(3 / 2)})
    with JobCache() as cache:
        top = tt.most_important_term(sc.score_texts(texts(spark, rows), cache=cache).rows).collect()
    assert [(r.key, r.term) for r in top] == [("a", "bar")]


def test_tie_goes_to_greatest_term(spark):
    with JobCache() as cache:
        top = tt.most_important_term(sc.score_texts(texts(spark, [(1, "k", "apple zebra mango")]), cache=cache).rows)
        assert top.collect()[0].term == "zebra"


def test_prior_state_continues_counts(spark):
    first, _ = scores(spark, THREE[:2])
    prior = sc.Prior(2, spark.createDataFrame([("foo", 1), ("bar", 1), ("baz", 1), ("qux", 1)], "term string, df long"))
    rest, counts = scores(spark, THREE[2:], prior=prior)
    assert counts == {3: 3}
    assert rest == pytest.approx({k: v for k, v in EXPECTED.items() if k[0] == 3})


def brute_force(rows):
    """Scores by the definition, one record at a time."""
    from collections import Counter

    seen = Counter()
    out = {}
    for n, (seq, _key, text) in enumerate(sorted(rows), start=1):
        counts = Counter(t for t in text.lower().split() if t.strip(".,"))
        for t in counts:
            seen[t] += 1
        if counts:
            top = max(counts.values())
            for t, c in counts.items():
                out[(seq, t)] = c / top * math.log(n / seen[t])
    return out


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_hot_term_and_hot_key_match_brute_force(spark, width):
    # One term in every record and one record key holding a third of the rows.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i}", "common " + f"rare{i % 5} " * (1 + i % 2) + "x" * (i % 4)) for i in range(40)]
    got, counts = scores(spark, rows, width)
    assert counts == {i: i + 1 for i in range(40)}
    assert got == pytest.approx(brute_force(rows), abs=1e-12)


def test_stale_count_is_guarded(spark):
    recs = spark.createDataFrame(
        [(1, "foo", "d1", 1.0, 1, 0, 0), (2, "foo", "d2", 1.0, 1, 0, 1), (3, "bar", "d3", 1.0, 1, 0, 2)],
        "seq long, key string, document string, tf double, document_count long, log_partition int, log_offset long",
    )
    for width in (1, 1 << 20):
        with JobCache() as cache:
            g = sc.guard_document_count(sc.distinct_records(recs), width, cache=cache)
            out = {r.seq: (r.df, r.guarded) for r in g.collect()}
            s = {r.seq: r.tf_idf for r in sc.score_guarded(g).collect()}
        assert out == {1: (1, 1), 2: (2, 2), 3: (1, 2)}
        assert s == pytest.approx({1: 0.0, 2: 0.0, 3: math.log(2)})


def test_redelivered_term_frequency_records_count_once(spark):
    row = (1, "foo", "d1", 1.0, 1, 0, 0)
    recs = spark.createDataFrame(
        [row, row, (2, "foo", "d2", 1.0, 2, 0, 1)],
        "seq long, key string, document string, tf double, document_count long, log_partition int, log_offset long",
    )
    with JobCache() as cache:
        g = sc.guard_document_count(sc.distinct_records(recs), cache=cache)
        assert sorted((r.seq, r.df) for r in g.collect()) == [(1, 1), (2, 2)]


def test_changelog_never_lowers_best(spark):
    rows = [(1, "a", "x y"), (2, "b", "x"), (3, "a", "x x z"), (4, "a", "x")]
    with JobCache() as cache:
        scored = sc.score_texts(texts(spark, rows), cache=cache)
        log = tt.top_term_changelog(scored.rows, width=1, cache=cache).orderBy("seq").collect()
        best = {r.key: (r.tf_idf, r.term) for r in tt.most_important_term(scored.rows).collect()}
    last = {}
    for r in log:
        if r.key in last:
            assert (r.tf_idf, r.term) >= last[r.key]
        last[r.key] = (r.tf_idf, r.term)
    assert last == best


def test_rows_of_terms_are_not_shuffled(spark):
    rows = [(i, f"k{i % 3}", f"common rare{i}") for i in range(20)]
    with JobCache() as cache:
        scored = sc.score_texts(texts(spark, rows), width=4, cache=cache).rows
        plan = scored._jdf.queryExecution().executedPlan().toString()
        # The plan reads from the last step to the first.
        assert plan.index("Generate inline(") < plan.index("Exchange")
        assert scored.count() == 40


def test_terms_are_counted_before_anything_is_shuffled(spark):
    by_slice = frequencies_by_slice(texts(spark, [(1, "a", "foo foo bar"), (2, "b", "foo"), (3, "a", "foo")]), [2])
    plan = by_slice._jdf.queryExecution().executedPlan().toString()
    # The plan reads from the last step to the first.
    assert plan.rindex("Exchange") < plan.index("Generate explode(")
    got = {(r.slice, r.term): r.n for r in by_slice.collect()}
    assert got == {(0, "foo"): 2, (0, "bar"): 1, (0, None): 2, (1, "foo"): 1, (1, None): 1}


def test_best_terms_are_found_without_a_row_for_each_term(spark):
    rows = [(1, "a", "x y"), (2, "b", "x z"), (3, "a", "x x z"), (4, "c", "..."), (5, "b", "w v")]
    with JobCache() as cache:
        scored = sc.score_texts(texts(spark, rows), cache=cache)
        best = tt.best_by_key(scored.best).select("key", "best.term", "best.tf_idf")
        assert sorted(best.collect()) == sorted(tt.most_important_term(scored.rows).collect())
    plan = tt.best_by_key(sc.score_texts(texts(spark, rows)).best)._jdf.queryExecution().executedPlan().toString()
    assert "Generate inline(" not in plan


def test_long_runs_of_records_continue_between_batches(spark):
    """Counts go on when a slice reaches Python in several batches."""
    rows = [(i, "k", f"common rare{i % 7}" if i % 5 else "") for i in range(60)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        got, counts = scores(spark, rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert counts == {i: i + 1 for i in range(60)}
    assert got == pytest.approx(brute_force(rows), abs=1e-12)


def test_terms_of_a_topic_are_summed_without_joining_scores_and_records(spark):
    run = new_run_dir(spark, "topics")
    rows = [(1, "k", "a", "foo bar"), (2, "k", "b", "baz"), (3, "l", "a", "qux"), (4, "l", "b", ""), (5, None, "b", "baz")]
    spark.createDataFrame(rows, "seq long, key string, topic string, text string").write.parquet(f"{run}/text_records.parquet")
    top = top_terms_by_source(spark, run)
    assert "seq" not in top._jdf.queryExecution().executedPlan().toString()
    got = {(r.topic, r.place): (r.term, r.importance, r.n_records) for r in top.collect()}
    assert got == {
        ("a", 1): ("qux", round(math.log(3) / 2, 9), 1),
        ("a", 2): ("foo", 0.0, 1),
        ("a", 3): ("bar", 0.0, 1),
        ("b", 1): ("baz", round(math.log(2) / 2, 9), 1),
    }
