"""Removal of repeated passages, against a plain search over all windows. All texts are made up."""

import random

from termflow.llm.repeats import remove_repeats


def without_repeats(texts, window):
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            own = tuple(words[i : i + window])
            if own in seen:
                gone[i : i + window] = [True] * window
            seen.add(own)
        out[doc] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def made_up_texts():
    rng = random.Random(3)
    shared = [[f"w{rng.randint(0, 300)}" for _ in range(rng.randint(15, 120))] for _ in range(8)]
    texts = {i: " ".join(rng.choice("ab") for _ in range(rng.randint(0, 120))) for i in range(60)}
    for i in range(100, 260):
        own = [f"é{rng.randint(0, 5000)}" for _ in range(rng.randint(0, 60))]
        at, passage = rng.randint(0, len(own)), rng.choice(shared)
        texts[i] = rng.choice([" ", "\n"]).join(own[:at] + passage[rng.randint(0, 5) :] + own[at:])
    texts |= {300 + i: "a " * i + " b " + "c d " * i for i in range(45)}
    return texts | {400: None, 401: "", 402: "\t\n", 403: "x y " * 30}


def test_removed_words_match_a_search_over_all_windows(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(docs).collect()}
    assert got == without_repeats(texts, 20)


def test_spacing_of_kept_passages_stays(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, f"one\n\ntwo {passage}"), (2, f"three\n four\n{passage} five\tsix "), (3, " \n as  it is ")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), spacing=True).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "three\n four five\tsix", 3: rows[2][1]}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = " ".join(f"p{i}" for i in range(30))
    rows = [(1, text), (1, text), (None, text), (2, text)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 30), (1, 30), (2, 30)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
