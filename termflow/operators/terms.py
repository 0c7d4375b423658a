"""Tokenizing and per-record term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.functions.text import extract_terms


def terms_of(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per term occurrence: seq, pos (0-based among the text's terms), term.

    Texts without terms give no rows.
    """
    return texts.select("seq", F.posexplode(extract_terms(text_col)).alias("pos", "term")).select(
        "seq", F.col("pos").cast("int").alias("pos"), "term"
    )


# Term counts of one text, computed inside the row: sort the terms, find where each run
# of equal terms starts, and take the distance to the next start. Each array is bound
# to a lambda variable, so it is computed once per row, not once per element.
_RUNS = """transform(array(array_sort(`{terms}`)), t ->
  transform(array(filter(sequence(1, greatest(size(t), 1)),
                         i -> size(t) > 0 AND (i = 1 OR element_at(t, i) != element_at(t, i - 1)))), starts ->
    named_struct(
      'largest', array_max(transform(starts, (s, j) -> coalesce(get(starts, j + 1), size(t) + 1) - s)),
      'pairs', transform(starts, (s, j) -> named_struct(
          'term', element_at(t, s),
          'term_count', cast(coalesce(get(starts, j + 1), size(t) + 1) - s as long)))))[0])[0]"""


def spread(texts: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than there are cores (a small file
    with one row group) over all cores; a large input is left as it is."""
    cores = texts.sparkSession.sparkContext.defaultParallelism
    if texts.rdd.getNumPartitions() < cores:
        return texts.repartition(cores)
    return texts


def listed_terms(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(seq, key, terms) per record: its distinct terms with their counts, and the largest count.

    A record is one row, so its terms are counted inside that row; no shuffle is needed.
    """
    terms = spread(texts).select("seq", "key", extract_terms(text_col).alias("_terms"))
    return terms.select("seq", "key", F.expr(_RUNS.format(terms="_terms")).alias("terms"))


def each_term(listed: DataFrame) -> DataFrame:
    """One row per record and distinct term: ``largest``, ``term`` and ``term_count`` in place of ``terms``.

    Texts without terms give no rows. Terms are never null, and are marked so, which lets joins
    on them keep their partitioning.
    """
    others = [c for c in listed.columns if c != "terms"]
    rows = listed.select(*others, F.col("terms.largest").cast("long").alias("largest"), F.explode("terms.pairs").alias("_p"))
    return rows.select(*others, "largest", F.coalesce("_p.term", F.lit("")).alias("term"), "_p.term_count")


def counted_terms(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(seq, key, largest, term, term_count) per record and distinct term."""
    return each_term(listed_terms(texts, text_col))


def term_counts(counted: DataFrame) -> DataFrame:
    """(seq, key, term, term_count): occurrences of each distinct term of a record."""
    return counted.select("seq", "key", "term", "term_count")


def term_frequencies(counted: DataFrame) -> DataFrame:
    """Replace ``largest`` by tf = term_count / the record's largest count."""
    return counted.withColumn("tf", F.col("term_count") / F.col("largest")).drop("largest")


