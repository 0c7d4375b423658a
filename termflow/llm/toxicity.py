"""Toxicity of texts: insults, fixed and learned, in boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.quality import SPACE
from termflow.llm.storage import saved

# Insults by strength, and words that address the reader.
STRONG = """asshole bastard bitch cunt dickhead dumbass faggot fuck fucker fucking motherfucker nigger
retard scum scumbag shit slut subhuman vermin whore wanker degenerate filth filthy parasite""".split()
MILD = """brainless clown coward crap damn disgusting disgrace dumb failure fool garbage hate idiot idiotic
idiots ignorant imbecile incompetent jerk joke lazy liar loser losers lousy moron moronic morons nasty
pathetic pig rat repulsive revolting ridiculous rotten rubbish sick stupid stupidity sucks trash ugly
useless waste worthless wretched""".split()
READER = "you your yours yourself ur du dich dein ihr sie tu toi ton votre vous usted tú".split()

FEATURES = ["strong", "mild", "learned", "kinds", "near_reader", "capitals", "marks", "disguised", "length"]
# Labelled rows that the words and the trees are learned from at most; a larger table is sampled evenly.
TRAINING_ROWS = 200_000

# Terms are words with a space after them, or beginnings of words. Learned terms have up to TERM_LETTERS
# characters. They are LIKELIER times as likely in toxic texts, occur LEAST_SEEN times there, and have a
# log-likelihood ratio that chance reaches about once in two million terms.
TERM_LETTERS = 9
LIKELIER = 5
LEAST_SEEN = 5
LEAST_RATIO = 25
MOST_TERMS = 500


def _any(terms: set[str]) -> str:
    """Pattern of the terms' longest matches at the start of words, as a tree of letters."""
    return r"(?<!\p{L})" + _branches(terms)


def _branches(terms: set[str]) -> str:
    rests: dict[str, set[str]] = {}
    for term in terms - {""}:
        rests.setdefault(term[0], set()).add(term[1:])
    found = [(r"(?!\p{L})" if letter == " " else letter) + _branches(rest) for letter, rest in sorted(rests.items())]
    return "(?:" + "|".join(found + [""] * ("" in terms)) + ")" if len(found) + ("" in terms) > 1 else "".join(found)


def _whole(words: list[str]) -> set[str]:
    return {word + " " for word in words}


def toxic_terms(labelled: DataFrame) -> set[str]:
    """Words and beginnings of words that are far likelier in toxic texts, from ``text`` and ``label`` (0 or 1).

    A word counts once a text. Of terms that begin with one another only the most telling is kept.
    """
    words = F.explode(F.array_distinct(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}]+")))
    counted = labelled.select("label", words.alias("word")).where("word != ''")
    counted = counted.groupBy(F.left(F.concat("word", F.lit(" ")), F.lit(TERM_LETTERS)).alias("word"))
    counted = counted.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    # The empty beginning counts all words.
    starts = [F.when(F.length("word") >= n, F.left("word", F.lit(n))) for n in (0, *range(3, TERM_LETTERS + 1))]
    terms = counted.select("toxic", "clean", F.explode(F.array(*starts)).alias("term")).where("term is not null")
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    terms = saved(terms.where(F.col("toxic") >= LEAST_SEEN), "toxicity")
    every = terms.where("term = ''").first()
    if every is None or not every["clean"]:
        return set()
    share = every["toxic"] / (every["toxic"] + every["clean"])
    part = lambda n, of: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("toxic") + F.col("clean")) * of))).otherwise(0)
    likelier = F.col("toxic") * every["clean"] >= LIKELIER * (F.col("clean") + 0.5) * every["toxic"]
    telling = terms.where(likelier).withColumn("ratio", 2 * (part("toxic", share) + part("clean", 1 - share)))
    best = telling.where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), F.desc(F.length("term")), "term")
    kept: list[str] = []
    for row in best.limit(MOST_TERMS * TERM_LETTERS).collect():
        if not any(row["term"].startswith(k) or k.startswith(row["term"]) for k in kept):
            kept.append(row["term"])
    return set(kept[:MOST_TERMS])


def measure(docs: DataFrame, learned: set[str]) -> DataFrame:
    """``doc_id`` and dense features of each whole text. Null and empty texts have zeros.

    ``learned`` are terms that count as insults besides the fixed ones.
    """
    insult = _any(_whole(STRONG + MILD) | learned)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    read = read.withColumn("insults", F.regexp_extract_all(F.lower("text"), F.lit(insult), F.lit(0)))
    words = F.greatest(F.size(F.split("text", SPACE)), F.lit(1)).cast("double")
    letters = F.greatest(F.char_length("text"), F.lit(1)).cast("double")
    found = lambda text, pattern: F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).cast("double")
    near = _any(_whole(READER)) + r"\P{L}+(?:\p{L}+\P{L}+){0,4}" + insult
    share = lambda pattern: (letters - F.char_length(F.regexp_replace("text", pattern, ""))) / letters
    among = lambda words: F.size(F.filter("insults", lambda word: word.isin(words))).cast("double")
    return read.select(
        "doc_id",
        (100 * among(STRONG) / words).alias("strong"),
        (100 * among(MILD) / words).alias("mild"),
        (100 * (F.size("insults") - among(STRONG + MILD)) / words).alias("learned"),
        F.size(F.array_distinct("insults")).cast("double").alias("kinds"),
        (100 * F.when(F.size("insults") > 0, found(F.lower("text"), near)).otherwise(0) / words).alias("near_reader"),
        share(r"\p{Lu}").alias("capitals"),
        share("[!?]").alias("marks"),
        # Letters replaced or hidden inside a word, as in id1ot or f**k.
        (100 * found("text", r"\b[A-Za-z]+[@$*0134]+[A-Za-z]+\b") / words).alias("disguised"),
        F.log1p(words).alias("length"),
    )


@dataclass
class ToxicityModel:
    """Trees and their calibration. Without trees, every text has the ``share`` of toxic ones."""

    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float = 0.0

    def score(self, measured: DataFrame) -> DataFrame:
        """Add ``score``, the chance that a text is toxic, to a table with the feature columns."""
        if self.trees is None:
            return measured.withColumn("score", F.lit(self.share))
        raw = _raw(self.trees, measured)
        if self.calibration is None:
            return raw.withColumnRenamed("_raw", "score")
        return self.calibration.transform(raw).withColumn("score", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))).drop("_raw")


def _assembled(measured: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(measured)


def _raw(trees: GBTClassificationModel, measured: DataFrame) -> DataFrame:
    scored = trees.transform(_assembled(measured))
    return scored.select(*measured.columns, vector_to_array("probability")[1].alias("_raw"))


def fit_toxicity(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit trees and calibration on rows with the feature columns, ``label`` (0 or 1) and ``part``.

    Rows of ``part`` 0 calibrate and the others grow the trees, so the calibration sees scores
    of texts that the trees have not. More than ``max_rows`` rows are sampled evenly.

    Without rows that calibrate, the trees' own estimate is the score. Without rows that grow
    trees, all texts get the share of toxic ones among the labelled, and 0 if there are none.
    """
    n = labelled.count()
    if n > max_rows:
        labelled = labelled.sample(max_rows / n, seed=1)
    grower = GBTClassifier(
        featuresCol="_features", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.3, seed=1
    )
    growing, calibrating = labelled.where("part != 0"), labelled.where("part = 0")
    if growing.isEmpty():
        return ToxicityModel(None, None, calibrating.agg(F.avg("label")).first()[0] or 0.0)
    trees = grower.fit(_assembled(growing))
    if calibrating.isEmpty():
        return ToxicityModel(trees, None)
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="score")
    return ToxicityModel(trees, calibration.fit(_raw(trees, calibrating)))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Toxicity of each whole text: ``doc_id, held_out, score, predicted``.

    Labels (``doc_id, toxic``) are learned only from rows whose crc32 of the doc_id, written as
    text, is no multiple of ``folds``. The others are held out for measuring. Labels that are
    null are skipped, and a document labelled twice counts twice. Null and empty texts get the
    score of a text without any features. Every row gets a row, also with few labels or none: see
    ``fit_toxicity``.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    known = labels.where("toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double").alias("label"))
    # Rows that calibrate are new to the terms, as they are to the trees.
    taught = saved(known.where(fold > 1), "toxicity")
    n = taught.count()
    if n > TRAINING_ROWS:
        taught = taught.sample(TRAINING_ROWS / n, seed=1)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(taught), "doc_id")
    measured = saved(measure(docs, toxic_terms(texts)), "toxicity")
    learned = measured.join(known, "doc_id").where(fold != 0).withColumn("part", fold - 1)
    model = fit_toxicity(saved(learned, "toxicity"))
    return model.score(measured).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
