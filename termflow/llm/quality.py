"""Document quality by weak supervision: simple rules vote, and their accuracies are estimated.

Everything here is DataFrame expressions. A rule votes for a document (1), against it (-1) or
abstains (0). No labels are needed: expectation-maximisation finds how often each rule votes
each way on good and on bad documents, from how the rules agree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termflow.llm.storage import saved

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WORDS = 8
VOTES = (-1, 1)


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _joined(hashes: Column, step: int) -> Column:
    """Hash of each element with the one ``step`` places on; the last ``step`` have no partner."""
    both = F.zip_with(hashes, F.slice(hashes, F.lit(step + 1), F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    return F.slice(both, F.lit(1), F.size(hashes) - step)


def repeated_words(hashes: Column) -> Column:
    """How many words lie in windows of 8 that occur twice or more in the text, from the words' hashes.

    Windows are hashed by doubling. Most texts don't even repeat four words, and end there.
    """

    def covered(h: Column) -> Column:
        # Equal windows lie side by side once sorted by hash.
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        repeated = let(pairs, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])))
        places = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        size = F.lit(REPEAT_WORDS)
        new = let(places, lambda p: F.transform(p, lambda x, i: F.least(size, F.coalesce(F.get(p, i + 1) - x, size))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    repeats = lambda h: F.size(F.array_distinct(h)) < F.size(h)
    eights = lambda fours: let(_joined(fours, 4), lambda h: F.when(repeats(h), covered(h)).otherwise(0))
    found = let(_joined(hashes, 1), lambda twos: let(_joined(twos, 2), lambda fours: F.when(repeats(fours), eights(fours)).otherwise(0)))
    return F.when(F.size(hashes) > REPEAT_WORDS, found).otherwise(0)


def measures(text: Column) -> Column:
    """Counts over a whole text, as a struct. A null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    without = lambda pattern: (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counted(words: Column, hashes: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            without(SYMBOLS).alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(hashes).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(hashes)).cast("long").alias("n_distinct_words"),
            without("[A-ZÀ-ÖØ-ÞА-Я]").alias("n_capitals"),
        )

    return let(words_of(text), lambda words: let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: counted(words, hashes)))


def base_failed(m: Column) -> Column:
    """Too short, or mostly repetition: rejected whatever the rules say."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def votes(m: Column) -> dict[str, Column]:
    """The vote of each rule on a document's measures. Most rules only know what is bad."""
    words = F.greatest(m["n_words"], F.lit(1))
    against = lambda bad: F.when(bad, -1).otherwise(0)
    length = m["word_chars"] / words
    return {
        "symbols": against(m["n_symbols"] >= 0.2 * words),
        "capitals": against(m["n_capitals"] >= 1.5 * words),
        "repetition": against(m["n_repeat_words"] >= 0.25 * words),
        "few_different_words": against(m["n_distinct_words"] <= 0.25 * F.least(words, F.lit(400))),
        "repeated_lines": against(m["n_dup_lines"] >= 0.05 * words),
        "word_length": F.when((length < 2) | (length > 15), -1).when(length.between(3, 10), 1).otherwise(0),
    }


# What is believed before the documents are seen: the share of good ones, and how often a rule
# votes each way on good and on bad ones. It weighs as much as a tenth of the documents.
PRIOR_GOOD = 0.8
PRIOR = {-1: 0.01, 1: 0.6}, {-1: 0.3, 1: 0.3}
PRIOR_WEIGHT = 0.1


@dataclass
class LabelModel:
    """Share of good documents, and each rule's chance of each vote on good and bad ones.

    A rule that abstains says nothing about a document.
    """

    good: float
    rules: dict[str, tuple[dict[int, float], dict[int, float]]]

    def posterior(self, votes: dict[str, Column]) -> Column:
        """Probability that a document is good, given its votes."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for name, (good, bad) in self.rules.items():
            ratio = {v: math.log(good[v] / bad[v]) for v in VOTES}
            odds = odds + F.when(votes[name] == 1, ratio[1]).when(votes[name] == -1, ratio[-1]).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit(voted: DataFrame, rules: list[str], rounds: int = 8) -> LabelModel:
    """Estimate the label model from a table with one column of votes per rule.

    The table is first counted by pattern of votes, so its size is bounded by the number of
    rules, not of documents. The prior fixes the meaning of good, and is all there is to an
    empty table.
    """
    patterns = saved(voted.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")), "quality").coalesce(1)
    model = LabelModel(PRIOR_GOOD, {r: PRIOR for r in rules})
    for _ in range(rounds):
        chance = model.posterior({r: F.col(r) for r in rules})
        weights = patterns.select("*", F.array(F.col("n") * chance, F.col("n") * (1 - chance)).alias("w"))
        sums = [F.sum(F.when(F.col(r) == v, F.col("w")[k])).alias(f"{r}{v}{k}") for r in rules for v in VOTES for k in (0, 1)]
        row = weights.agg(F.sum(F.col("w")[0]).alias("good"), F.sum(F.col("w")[1]).alias("bad"), *sums).first()
        total = [row["good"] or 0, row["bad"] or 0]
        believed = PRIOR_WEIGHT * sum(total) + 1
        share = lambda r, k: {v: ((row[f"{r}{v}{k}"] or 0) + believed * PRIOR[k][v]) / (total[k] + believed) for v in VOTES}
        good = (total[0] + believed * PRIOR_GOOD) / (sum(total) + believed)
        model = LabelModel(good, {r: (share(r, 0), share(r, 1)) for r in rules})
    return model


def quality(docs: DataFrame) -> DataFrame:
    """Measures, probability of good quality and verdict of each document.

    Columns: ``doc_id``, the measures, ``base_failed``, ``quality`` and ``kept``. A document is
    kept if it passes the base rules and is more likely good than bad. Null, empty and very
    short texts fail the base rules. Every row gets a row, repeated ids and null ids included.
    """
    measured = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), measures(F.col("text")).alias("m")), "quality")
    cast = votes(F.col("m"))
    model = fit(measured.where(~base_failed(F.col("m"))).select(*(v.alias(k) for k, v in cast.items())), list(cast))
    judged = measured.select("doc_id", "m.*", base_failed(F.col("m")).alias("base_failed"), model.posterior(cast).alias("quality"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality`` keeps, with all their columns."""
    document = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    measured = saved(docs.select(document, measures(F.col("text")).alias("m")), "quality")
    cast = votes(F.col("m"))
    model = fit(measured.where(~base_failed(F.col("m"))).select(*(v.alias(k) for k, v in cast.items())), list(cast))
    return measured.where(~base_failed(F.col("m")) & (model.posterior(cast) >= 0.5)).select("document.*")
