"""Near copies of documents and vectors, against plain comparisons of all pairs. All rows are made up."""

import random

import numpy as np

from termflow.llm.near_documents import near_copies
from termflow.llm.near_vectors import near_vectors


def components(ids, linked):
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_documents():
    rng = random.Random(4)
    word = lambda: rng.choice("ab cd éf GH ij kl mn op qr st uv wx".split()) + str(rng.randint(0, 40))
    texts = {}
    for group in range(12):
        base = [word() for _ in range(rng.randint(40, 90))]
        for _ in range(rng.choice([2, 3, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts[len(texts) * 3] = rng.choice([" ", "\n", "\t "]).join(copy)
    texts |= {1: None, 4: "", 7: " \n", 10: "one two", 13: "ONE  two", 16: "two", 19: "a " * 3000}
    return texts


def test_near_copies_match_a_comparison_of_all_pairs(spark):
    texts = made_up_documents()
    sets = {i: shingles(t) for i, t in texts.items()}
    close = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    expected = components(sorted(texts), close)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, bucket string")
    rows = near_copies(docs, similarity=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("termflow.llm.near_documents.PART_ROWS", 4)
    monkeypatch.setattr("termflow.llm.near_vectors.PART_ROWS", 4)
    test_near_copies_match_a_comparison_of_all_pairs(spark)
    test_links_of_vectors_match_a_comparison_of_all_pairs(spark)


def test_repeated_and_missing_ids_of_documents(spark):
    text = "a b c d e f g"
    rows = [(5, text), (5, text), (None, text), (None, None), (2, "x y z")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 5), (2, 2), (5, 5), (5, 5)]


def test_no_documents_and_no_vectors(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_links_of_vectors_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(9)
    rows = {}
    for size in (1, 1, 2, 5, 30, 1, 3):
        centre = rng.standard_normal(16)
        for _ in range(size):
            rows[len(rows) * 2] = (centre + rng.standard_normal(16) * 0.07).tolist()
    rows |= {1: rows[0], 3: [x * 1e200 for x in rows[0]], 5: [1.0] * 8, 7: [2.0] * 8}
    odd = {9: None, 11: [], 13: [0.0] * 16, 15: [float("nan")] * 16, 17: [None] + [1.0] * 15, 19: [float("inf")] * 16}
    unit = {i: np.array(v) / max(v) / np.linalg.norm(np.array(v) / max(v)) for i, v in rows.items()}
    close = lambda a, b: a != b and a in unit and b in unit and len(unit[a]) == len(unit[b]) and abs(unit[a] @ unit[b]) >= 0.95 and np.sign(max(rows[a])) == np.sign(max(rows[b])) and float(np.dot(np.array(rows[a]) / np.abs(rows[a]).max(), np.array(rows[b]) / np.abs(rows[b]).max())) > 0
    ids = sorted(rows | odd)
    vectors = spark.createDataFrame([(i, v, 1) for i, v in (rows | odd).items()], "vec_id long, embedding array<double>, part int")
    got = near_vectors(vectors).collect()
    assert {r.vec_id: r.n_links for r in got} == {i: sum(map(bool, (close(i, j) for j in ids))) for i in ids}
    assert {r.vec_id: r.component_id for r in got} == components(ids, close)


def test_pairs_at_the_threshold_are_linked(spark):
    rng = np.random.default_rng(3)
    first, other = rng.standard_normal((2, 1000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.950001 * first + np.sqrt(1 - 0.950001**2) * other
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r.n_links == 1 and r.component_id == r.vec_id % 1000 for r in got) and len(got) == 2000
