"""The most important term of each document key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.plans.cache import JobCache
from termflow.plans.running import DEFAULT_BUCKET_WIDTH, running_max


def best(tf_idf: str = "tf_idf", term: str = "term"):
    """The better of two score rows compares tf_idf, then the term's code points."""
    return F.max(F.struct(F.col(tf_idf).alias("tf_idf"), F.col(term).alias("term")))


def most_important_term(scores: DataFrame) -> DataFrame:
    """(key, term, tf_idf): per key, the highest score over all its records; ties go to
    the greatest term. Partial aggregation folds a hot key per task before the shuffle."""
    return scores.groupBy("key").agg(best().alias("_b")).select("key", "_b.term", "_b.tf_idf")


def best_by_key(records: DataFrame) -> DataFrame:
    """(key, best): per key, the greatest ``best`` of its records."""
    return records.groupBy("key").agg(F.max("best").alias("best"))


def top_term_changelog(
    scores: DataFrame,
    width: int = DEFAULT_BUCKET_WIDTH,
    before: DataFrame | None = None,
    cache: JobCache | None = None,
) -> DataFrame:
    """(seq, key, term, tf_idf) after each scored record: the best row of its key so far.

    ``before`` optionally gives (key, best) carried from earlier input, best being a
    struct<tf_idf, term>.
    """
    per_record = scores.groupBy("seq", "key").agg(best().alias("_rb"))
    initial = before.withColumnRenamed("best", "_best") if before is not None else None
    running = running_max(per_record, ["key"], "seq", "_rb", "_best", width, initial=initial, cache=cache)
    return running.select("seq", "key", "_best.term", "_best.tf_idf")
