"""Fingerprints of edited texts. All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from termflow.llm import edit_fingerprints
from termflow.llm.edit_fingerprints import Walk, fingerprint, likeness, near_edits, with_fingerprints

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdefghijklmnopqrstuvwxyzéß") for _ in range(RNG.randint(1, 9))) for _ in range(900)]


def text(words):
    return " ".join(RNG.choice(WORDS) for _ in range(words))


def alike(a, b):
    equal = [x == y for x, y in zip(fingerprint(a), fingerprint(b))]
    return max(np.mean(equal[:128]), np.mean(equal[128:]))


def test_notes_match_a_walk_taken_step_by_step(monkeypatch):
    monkeypatch.setattr(edit_fingerprints, "SEGMENT_CHARS", 64)
    walk = Walk(3)
    for n in (1, 2, 3, 63, 64, 65, 128, 129, 2001):
        letters = np.random.default_rng(n).integers(0, 64, n).astype(np.uint8)
        taken = []
        for letter in letters.tolist():
            taken += [letter] * int(walk.spent[len(taken) % 256, letter % 16])
        sampled = [taken[max(step for step in steps if step < len(taken))] for steps in walk.sampled.tolist()]
        assert walk.notes(letters).tolist() == sampled


def test_edited_texts_stay_alike_and_others_do_not():
    edited, others = [], []
    for _ in range(40):
        own = text(400)
        at = RNG.randrange(len(own))
        edited.append(alike(own, own[:at] + RNG.choice(["", "x", "more words"]) + own[at + 3 :]))
        others.append(alike(own, text(400)))
    assert np.median(edited) > 0.9 and max(others) < 0.3


def test_columns_are_replaced_and_rows_kept(spark):
    rows = [(1, "same", "other", 5), (2, "same", None, None), (None, "", "same", 6)]
    made = with_fingerprints(spark.createDataFrame(rows, "id long, text string, edited string, known int"), text="a", edited="b")
    assert made.columns == ["id", "a", "b", "known"]
    got = {r["id"]: r for r in made.withColumn("like", likeness(F.col("a"), F.col("b"))).collect()}
    assert got[1]["a"] == got[2]["a"] == got[None]["b"] == fingerprint("same").decode()
    assert got[2]["b"] == got[None]["a"] == "." * 256 and got[2]["like"] == 0 and got[1]["like"] < 0.5


def test_edited_copies_are_grouped(spark):
    rows, groups = [], {}
    for group in range(15):
        own, first = text(300), len(rows)
        for copy in range(RNG.choice([1, 2, 30])):
            groups[len(rows)] = first
            # A changed beginning shifts all that follows.
            rows.append((len(rows), own if copy % 2 else "n" * copy + own, 0))
    rows += [(900, None, 0), (901, "", 0), (902, "a", 0), (903, "a", 0), (903, "a", 0), (None, "a", 0)]
    groups |= {900: 900, 901: 901, 902: 902, 903: 902, None: 902}
    found = near_edits(spark.createDataFrame(rows, "doc_id long, text string, component_id int"), least=0.7).collect()
    assert len(found) == len(rows)
    together = [r["component_id"] == groups[r["doc_id"]] for r in found]
    assert np.mean(together) > 0.9
    assert all(groups[r["component_id"]] == groups[r["doc_id"]] for r in found)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert near_edits(spark.createDataFrame([], "doc_id long, text string")).collect() == []
