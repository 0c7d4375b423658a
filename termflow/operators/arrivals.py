"""Term counts of records in arrival order, with each term's running document frequency.

Records are cut into slices of consecutive ``seq``. First, each slice tells how many of its records
hold each term; a term's sum over earlier slices is where its count starts in a slice. Then each
slice is read in order and counts on from there. The first pass counts where the texts lie and shuffles
its sums only, so texts are shuffled once, and a frequent term is spread over all slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termflow.functions.text import extract_terms
from termflow.plans.cache import JobCache, keep

# Records in a slice. More of them make fewer rows of terms per slice, and longer tasks.
SLICE = 1 << 14

_COUNTS = "document_count long, largest long, terms array<struct<term: string, term_count: long, df: long>>"


def slice_ends(ranks: DataFrame, width: int, before: int) -> list[int]:
    """The last seq of every slice but the last one; ``ranks`` has the running document_count, from ``before`` on."""
    n = ranks.count()
    size = max(1, min(width, SLICE, -(-n // ranks.sparkSession.sparkContext.defaultParallelism)))
    place = F.col("document_count") - F.lit(before)
    ends = ranks.where((place % size == 0) & (place < n)).select("seq").collect()
    return sorted(r["seq"] for r in ends)


def _slice(ends: list[int]) -> Column:
    """The number of slices that end before the record."""
    return F.size(F.filter(F.array(*map(F.lit, ends)).cast("array<long>"), lambda end: end < F.col("seq")))


def frequencies_by_slice(texts: DataFrame, ends: list[int]) -> DataFrame:
    """(slice, term, n): how many of a slice's records hold the term; the null term stands for all records."""
    held = F.array_append(F.array_distinct(extract_terms("text")), F.lit(None).cast("string"))
    return texts.select(_slice(ends).alias("slice"), "text").select("slice", F.explode(held).alias("term")).groupBy("slice", "term").agg(F.count(F.lit(1)).alias("n"))


def _earlier(by_slice: DataFrame, documents: int, frequencies: DataFrame | None) -> DataFrame:
    """(slice, term, before): where each count starts in each slice, unless at 0."""
    upto = Window.partitionBy("term").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.col("term").isNull(), F.lit(documents)).otherwise(F.lit(0))
    summed = by_slice.select("slice", "term", (F.coalesce(F.sum("n").over(upto), F.lit(0)) + start).alias("before"))
    if frequencies is not None:
        carried = frequencies.select("term", F.col("df").alias("_df"))
        summed = summed.join(carried, "term", "left").withColumn("before", F.col("before") + F.coalesce("_df", F.lit(0)))
    return summed.where("before > 0").select("slice", "term", F.col("before").cast("long").alias("before"))


def _count_on(words: pa.ListArray, seen: dict[str | None, int]) -> list[pa.Array]:
    """The columns of ``_COUNTS`` for records in order; ``seen`` has the counts before them, and then after them."""
    n = len(words)
    flat = words.flatten().dictionary_encode()
    names = flat.dictionary.to_pylist()
    of_word = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False))
    pairs, term_count = np.unique(of_word * len(names) + flat.indices.to_numpy(zero_copy_only=False), return_counts=True)
    record, term = np.divmod(pairs, max(1, len(names)))

    before = np.fromiter((seen.get(t, 0) for t in names), np.int64, len(names))
    held = np.bincount(term, minlength=len(names))
    by_term = np.argsort(term, kind="stable")
    df = np.empty(len(term), np.int64)
    df[by_term] = np.arange(1, len(term) + 1) + np.repeat(before - (np.cumsum(held) - held), held)
    seen.update(zip(names, (before + held).tolist()))

    starts = np.searchsorted(record, np.arange(n + 1))
    largest = np.zeros(n, np.int64)
    filled = np.flatnonzero(np.diff(starts))
    if len(filled):
        largest[filled] = np.maximum.reduceat(term_count, starts[filled])
    documents = seen.get(None, 0)
    seen[None] = documents + n
    terms = pa.StructArray.from_arrays(
        [flat.dictionary.take(pa.array(term)), pa.array(term_count, pa.int64()), pa.array(df)], ["term", "term_count", "df"]
    )
    return [
        pa.array(np.arange(documents + 1, documents + n + 1)),
        pa.array(largest),
        pa.ListArray.from_arrays(pa.array(starts, pa.int32()), terms),
    ]


def _count_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count through one slice: first come the counts that it starts from, then its records in order."""
    seen: dict[str | None, int] = {}
    for batch in batches:
        is_start = pc.is_valid(batch["_before"])
        starts = batch.filter(is_start)
        seen.update(zip(starts["_term"].to_pylist(), starts["_before"].to_pylist()))
        records = batch.filter(pc.invert(is_start))
        if records.num_rows:
            kept = [c for c in records.schema.names if c not in ("_before", "_term", "_words")]
            columns = [records[c] for c in kept] + _count_on(records["_words"], seen)
            yield pa.RecordBatch.from_arrays(columns, [*kept, "document_count", "largest", "terms"])


def count_arrivals(
    texts: DataFrame,
    ranks: DataFrame,
    width: int,
    documents: int = 0,
    frequencies: DataFrame | None = None,
    cache: JobCache | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Each record's terms as of its arrival, and the (term, df) totals of ``texts`` alone.

    A record keeps its columns but ``text``, and gets ``document_count``, ``largest`` (its largest term
    count) and ``terms`` (term, term_count, df). ``ranks`` has each record's running ``document_count``, which
    starts from ``documents``; ``frequencies`` has the (term, df) totals of earlier input. No slice has more than
    ``width`` records.
    """
    ends = slice_ends(ranks, width, documents)
    by_slice = keep(cache, frequencies_by_slice(texts, ends))
    starts = _earlier(by_slice, documents, frequencies).withColumnsRenamed({"slice": "_slice", "term": "_term", "before": "_before"})
    both = texts.withColumn("_slice", _slice(ends)).unionByName(starts, allowMissingColumns=True)
    # Each partition is one slice.
    in_order = both.repartitionById(len(ends) + 1, "_slice").sortWithinPartitions(F.col("_before").isNull(), "seq")
    kept = [c for c in texts.columns if c != "text"]
    words = in_order.select(*kept, "_term", "_before", extract_terms("text").alias("_words"))
    schema = StructType([texts.schema[c] for c in kept] + StructType.fromDDL(_COUNTS).fields)
    totals = by_slice.where("term is not null").groupBy("term").agg(F.sum("n").alias("df"))
    return words.mapInArrow(_count_slice, schema), totals


def each_counted_term(counted: DataFrame) -> DataFrame:
    """One row per record and term: ``term``, ``term_count`` and ``df`` in place of ``terms``."""
    others = [c for c in counted.columns if c != "terms"]
    return counted.select(*others, F.inline("terms"))
