"""TF-IDF as of arrival.

For record d and term t, with records in ``seq`` order::

    tf(t, d)     = count(t, d) / largest count of any term in d
    N(d)         = records up to and including d
    df(t, d)     = records up to and including d that contain t
    tf_idf(t, d) = tf(t, d) * ln(N(d) / df(t, d))

A record is scored against the records seen so far and never rescored; the first
record scores 0 everywhere. Texts without terms count in N.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.operators.arrivals import count_arrivals, each_counted_term
from termflow.operators.terms import term_frequencies
from termflow.plans.cache import JobCache, keep
from termflow.plans.running import DEFAULT_BUCKET_WIDTH, running_count, running_max


@dataclass
class Prior:
    """What earlier input contributes: its record count and per-term document counts."""

    document_count: int
    frequencies: DataFrame | None  # (term, df)


def document_ranks(
    records: DataFrame,
    width: int = DEFAULT_BUCKET_WIDTH,
    before: int = 0,
    cache: JobCache | None = None,
) -> DataFrame:
    """Add document_count = records up to and including this one, plus ``before``."""
    ranked = running_count(records, [], "seq", "document_count", width, cache=cache)
    if before:
        ranked = ranked.withColumn("document_count", F.col("document_count") + F.lit(before))
    return ranked


def attach_document_count(rows: DataFrame, ranks: DataFrame) -> DataFrame:
    """Stamp each record with its running document count (an as-of lookup by seq).

    Stamp records before their terms become rows. The list of counts has one small row per
    record, which AQE broadcasts when it is small enough and joins by seq otherwise."""
    return rows.join(ranks.select("seq", "document_count"), "seq")


def running_document_frequency(
    rows: DataFrame,
    width: int = DEFAULT_BUCKET_WIDTH,
    before: DataFrame | None = None,
    cache: JobCache | None = None,
) -> DataFrame:
    """Add df = records up to and including this one that contain the row's term.

    ``before`` optionally gives (term, df) totals of earlier input.
    """
    return running_count(rows, ["term"], "seq", "df", width, initial=before, cache=cache)


def tf_idf(rows: DataFrame, n_col: str = "document_count") -> DataFrame:
    """Add tf_idf = tf * ln(N / df), in double precision."""
    return rows.withColumn("tf_idf", F.col("tf") * F.log(F.col(n_col).cast("double") / F.col("df").cast("double")))


def best_of_each_record(counted: DataFrame) -> DataFrame:
    """(key, best): each record's best struct<tf_idf, term>, found among its ``terms`` without a row for each."""

    def scored(t):
        weight = F.log(F.col("document_count").cast("double") / t["df"].cast("double"))
        return F.struct((t["term_count"] / F.col("largest") * weight).alias("tf_idf"), t["term"].alias("term"))

    return counted.where(F.size("terms") > 0).select("key", F.array_max(F.transform("terms", scored)).alias("best"))


@dataclass
class Scored:
    """The record list with running counts, and one row per record and distinct term."""

    records: DataFrame  # seq, key, document_count
    rows: DataFrame  # seq, key, other columns of the texts, term, term_count, tf, document_count, df, tf_idf
    best: DataFrame  # key, best struct<tf_idf, term>: one row for each record that has terms
    frequencies: DataFrame  # term, df: how many of these records hold the term


def score_texts(
    texts: DataFrame,
    width: int = DEFAULT_BUCKET_WIDTH,
    prior: Prior | None = None,
    cache: JobCache | None = None,
) -> Scored:
    """Score valid (seq, key, text) records by TF-IDF as of arrival.

    ``prior`` carries the state of records scored earlier (all with lower seq). The texts are
    read twice; pass a persisted ``texts`` when it is costly to recompute. With ``cache``,
    what several passes read is persisted, terms as one row per record. Other columns of ``texts`` stay with each score.
    """
    before, frequencies = (prior.document_count, prior.frequencies) if prior else (0, None)
    ranks = keep(cache, document_ranks(texts.select("seq", "key"), width, before, cache))
    kept = ["seq", "key", *(c for c in texts.columns if c not in ("seq", "key", "text"))]
    counted, totals = count_arrivals(texts.select(*kept, "text"), ranks, width, before, frequencies, cache)
    counted = keep(cache, counted)
    rows = tf_idf(term_frequencies(each_counted_term(counted)))
    rows = rows.select(*kept, "term", "term_count", "tf", "document_count", "df", "tf_idf")
    return Scored(counted.select("seq", "key", "document_count"), rows, best_of_each_record(counted), totals)


def distinct_records(term_frequency_records: DataFrame) -> DataFrame:
    """One row per record of the term-frequency topic; redelivered copies share a seq."""
    return term_frequency_records.dropDuplicates(["seq"])


def guard_document_count(
    records: DataFrame,
    width: int = DEFAULT_BUCKET_WIDTH,
    frequencies_before: DataFrame | None = None,
    guard_before: DataFrame | None = None,
    cache: JobCache | None = None,
    peers: bool = False,
) -> DataFrame:
    """Repair stale document counts on distinct term-frequency records.

    df = records of the same term up to this one, unless ``records`` already has it; guarded =
    greatest of the record's document_count, df and the guarded value of the previous record of its
    log_partition in log_offset order. Returns seq, term, document, tf,
    document_count, df, guarded, log_partition, log_offset. With ``peers``, records
    sharing a log_offset are guarded together.
    """
    rows = records.select(
        "seq",
        F.col("key").alias("term"),
        "document",
        "tf",
        "document_count",
        "log_partition",
        "log_offset",
        *(["df"] if "df" in records.columns else []),
    )
    if "df" not in records.columns:
        rows = running_count(rows, ["term"], "seq", "df", width, initial=frequencies_before, cache=cache)
    floor = F.greatest(F.col("document_count"), F.col("df")).alias("_floor")
    place = ["log_partition", "log_offset"]
    if peers:
        # Peers share their guarded value, so one row for each place in the log is enough to find it.
        floors = rows.select(*place, floor).groupBy(*place).agg(F.max("_floor").alias("_floor"))
        upto = running_max(floors, ["log_partition"], "log_offset", "_floor", "guarded", width, initial=guard_before, cache=cache)
        return rows.join(upto.select(*place, "guarded").hint("shuffle_hash"), place)
    guarded = running_max(
        rows.select("*", floor), ["log_partition"], "log_offset", "_floor", "guarded", width, initial=guard_before, cache=cache
    )
    return guarded.drop("_floor")


def score_guarded(guarded: DataFrame) -> DataFrame:
    """(seq, key = document, term, tf_idf, document_count = guarded count)."""
    return guarded.select(
        "seq",
        F.col("document").alias("key"),
        "term",
        (F.col("tf") * F.log(F.col("guarded").cast("double") / F.col("df").cast("double"))).alias("tf_idf"),
        F.col("guarded").alias("document_count"),
    )
