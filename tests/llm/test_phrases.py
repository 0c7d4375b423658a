"""Phrase mining against a plain count of all phrases. All rows are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from termflow.llm.phrases import collocations, phrase_counts
from termflow.llm.storage import saved

SCHEMA = "doc_id long, text string, lang string, n string, phrase string"


def made_up_texts():
    rng = random.Random(12)
    common = "the of Über a\x01b THE x y".split()
    word = lambda: rng.choice(common) if rng.random() < 0.6 else f"w{int(rng.paretovariate(0.6)) % 500}"
    fixed = ["new york city hall", "a b a b a b", "of the", "tie one", "tie two"]
    texts = []
    for _ in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else word() for _ in range(rng.randint(0, 60))]
        texts.append("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for p in parts))
    return [*texts, None, "", " \t ", "...", "word " * 3000, texts[0], texts[0]]


def phrases_of(rows, at_least, top):
    """The same result, counted phrase by phrase."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    times, total, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                times[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in times.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        longer = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        ranked = []
        for p, a in found.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("budget", [1 << 20, 500, 40])  # small budgets deal common beginnings by two words and more
def test_phrases_match_a_plain_count(spark, budget):
    rows = [(i % 100, text, [None, "en", "en", "de"][i % 4], "", "") for i, text in enumerate(made_up_texts())]
    counts = saved(phrase_counts(spark.createDataFrame(rows, SCHEMA), at_least=5, budget=budget), "test")
    expected = phrases_of(rows, 5, 50)
    assert len(expected) > 100
    assert sorted(map(tuple, collocations(counts, top=50).collect())) == expected


def test_no_documents_have_no_phrases(spark):
    counts = saved(phrase_counts(spark.createDataFrame([], SCHEMA)), "test")
    assert collocations(counts).collect() == []
