"""All stages from raw documents to packed sequences. All rows are made up."""

import random

import corpus_pipeline
from termflow.llm.storage import saved

# Names that the stages use for columns of their own.
CLASHING = ["n_words", "n_removed", "_values", "document", "m", "row", "base", "suspected", "kept", "kept_id", "component_id", "length", "other_0", "at.last"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)


def made_up_documents():
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(3, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(60)
    texts = {i: text(80) for i in range(40)}
    texts[40] = texts[3]  # a copy
    texts[41] = texts[4] + " more"  # nearly a copy
    texts[42] = f"{text(70)}\n\n{shared} {text(5)}"
    texts[43] = f"{text(70)} {shared}  {text(5)}"  # repeats a passage
    texts[44] = f"{text(30)} token: something else, and something more {text(30)}"
    texts |= {45: None, 46: "", 47: "too short", 48: "again " * 500}
    return texts, shared


def test_stages_keep_clean_texts_whole_and_mend_the_others(spark, tmp_path):
    texts, shared = made_up_documents()
    rows = [(i, t, "en", f"owner{i}/x", len(t or ""), *CLASHING) for i, t in texts.items()]
    rows += [rows[5], (None, texts[6], None, None, None, *[None] * len(CLASHING))]
    docs = spark.createDataFrame(rows, SCHEMA)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == columns, name
    left = {r["doc_id"]: r for r in docs.collect()}
    expected = {i: t for i, t in texts.items() if i not in (40, 41, 45, 46, 47, 48)}
    expected[43] = expected[43].replace(shared, "").replace("   ", "  ")
    expected[44] = expected[44].replace("token: something", "token: [SECRET]")
    assert set(left) - {None} == set(expected)
    assert {i: r["text"].split() for i, r in left.items() if i is not None} == {i: t.split() for i, t in expected.items()}
    assert all(left[i]["text"] == texts[i] for i in range(40) if i not in (5, 6))
    assert all(r["n_chars"] == len(r["text"]) for r in left.values())
    assert all(left[i][c] == c for i in expected for c in CLASHING)
    made = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {d["doc_id"] for s in made for d in s["documents"]} == set(left)
    assert all(len(s["input_ids"]) <= 1024 for s in made)


def test_no_documents_make_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
