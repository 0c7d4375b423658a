"""A keyed document index and latest-value-per-key tables.

Merging groups old entries and new records by key and keeps one winner per key.
Partial aggregation folds a hot key to one row per task before the shuffle, and
the merge is a pure function of its inputs, so applying the same records again, or
in another order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_seq(index: DataFrame, records: DataFrame, part: str | None = None) -> DataFrame:
    """Merge valid (key, document, seq) records into (doc_key, document, seq) entries.

    Per key the candidate with the greatest seq wins; an entry whose seq equals a
    record's is kept. Entries without records stay; no key disappears. ``part`` names a column of both
    that depends on the key alone. The result then has it too, and is partitioned by it.
    """
    parts = [part] if part else []
    old = index.select(*parts, "doc_key", "document", "seq", F.lit(1).alias("_held"))
    new = records.select(*parts, F.col("key").alias("doc_key"), "document", "seq", F.lit(0).alias("_held"))
    both = old.unionByName(new)
    if part:
        both = both.repartition(part)
    win = F.max_by(F.struct("document", "seq"), F.struct("seq", "_held"))
    return both.groupBy(*parts, "doc_key").agg(win.alias("_w")).select(*parts, "doc_key", "_w.document", "_w.seq")


def upsert_latest_record(index: DataFrame, records: DataFrame) -> DataFrame:
    """Merge valid (key, document, seq) records into (doc_key, document) entries.

    Per key the record with the greatest seq replaces the entry, whatever the entry's
    seq; entries without records stay unchanged.
    """
    old = index.select("doc_key", "document", F.lit(None).cast("long").alias("seq"), F.lit(0).alias("_new"))
    new = records.select(F.col("key").alias("doc_key"), "document", "seq", F.lit(1).alias("_new"))
    both = old.unionByName(new)
    win = F.max_by(F.col("document"), F.struct("_new", "seq"))
    return both.groupBy("doc_key").agg(win.alias("document"))


def latest_per_key(records: DataFrame, value: str = "text") -> DataFrame:
    """(key, seq, value) of the record with the greatest seq, per key."""
    best = F.max(F.struct(F.col("seq"), F.col(value)))
    return records.groupBy("key").agg(best.alias("_b")).select("key", "_b.seq", F.col("_b." + value).alias(value))
