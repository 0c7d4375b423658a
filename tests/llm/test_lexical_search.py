"""Ranked search against exact scores of all documents. All rows are made up."""

import math
import random
import re
from collections import Counter

from termflow.llm import lexical_search
from termflow.llm.lexical_search import index_signatures, search
from termflow.llm.storage import saved

DOCS, ITEMS = "doc_id long, text string, item_id string, key long, rank int", "item_id long, text string, doc_id long"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def made_up_rows():
    rng = random.Random(13)
    word = lambda: rng.choice(["the", "THE", "of", "Über", "naïve", "été"]) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.5)) % 3000}"
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "-", "\n", "_"]) for _ in range(n))
    docs = [(i, text(int(rng.paretovariate(0.5)) % 400)) for i in range(700)]
    docs += [(1000, None), (1001, ""), (1002, "!? --"), (1003, "w1 " * 50000), (1004, text(30000)), (7, docs[7][1]), (None, docs[8][1]), (1005, docs[9][1])]
    items = [(i, text(rng.randint(1, 40))) for i in range(25)] + [(90, None), (91, "..."), (92, "unheard-of-word"), (93, "w1"), (93, "été")]
    return docs, items


def best(docs, items, top):
    """All documents scored for every item."""
    counted = [(d, Counter(terms(t))) for d, t in docs]
    counted = [(d, c, sum(c.values())) for d, c in counted if c]
    number, words = len(counted), sum(n for _, _, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1)))
    out = []
    for item, text in items:
        scores = []
        for doc, c, n in counted:
            m = 75 + 25 * n * number // words
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score:
                scores.append((-score, doc is None, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top])]
    return out


def test_search_matches_the_scores_of_all_documents(spark):
    rows, items = made_up_rows()
    docs = spark.createDataFrame([(*r, "", 0, 0) for r in rows], DOCS).repartition(3)
    index = saved(index_signatures(docs), "test")
    order = lambda found: sorted(found, key=str)
    for block_items in (250, 7):
        found = search(index, docs, spark.createDataFrame([(*i, 0) for i in items], ITEMS), top=5, block_items=block_items)
        assert order(map(tuple, found.collect())) == order(best(rows, items, 5))


def test_bounds_leave_most_documents_out(spark, monkeypatch):
    rows, _ = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = saved(index_signatures(docs), "test")
    read = []
    scored = lexical_search._scored

    def counting(docs, wanted, queries):
        read.append(wanted.count())
        return scored(docs, wanted, queries)

    monkeypatch.setattr(lexical_search, "_scored", counting)
    search(index, docs, spark.createDataFrame([(1, "the w17 w300")], "item_id long, text string"), top=5).collect()
    # All documents with "the" score above 0, so it is the bounds that rule most of them out.
    assert max(read) < sum("the" in terms(text) for _, text in rows) / 2


def test_empty_tables_find_nothing(spark):
    none = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(1, "a b", "", 0, 0)], DOCS)
    items = spark.createDataFrame([(1, "a", 0)], ITEMS)
    for docs, asked in ((none, items), (some, items.where("false"))):
        assert search(saved(index_signatures(docs), "test"), docs, asked).collect() == []
