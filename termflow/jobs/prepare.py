"""Turning any scorer input (texts, documents, offloaded values) into text records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.operators import records as rec
from termflow.operators import values as val
from termflow.sources.objects import ObjectStore


def texts_for_scoring(
    records: DataFrame,
    as_document: bool = False,
    offloaded: bool = False,
    store: ObjectStore | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """(seq, key, topic, text, reason): every input record with its text and, when
    scoring cannot take it, the reason (null for valid records).

    as_document: values are documents (struct<text>, or JSON objects when offloaded).
    offloaded: values are struct<inline, uri, size> resolved through ``store``.
    carry: other columns of the records to keep.
    """
    topic = F.col("topic") if "topic" in records.columns else F.lit(None).cast("string")
    base = records.withColumn("topic", topic)
    kept = ["seq", "key", "topic", *(c for c in carry if c != "topic")]
    if offloaded:
        if store is None:
            raise ValueError("offloaded input needs an object store")
        if as_document:
            ok, errors = val.resolve_documents(base, store)
            ok = ok.withColumn("text", F.col("document.text")).drop("document")
        else:
            ok, errors = val.resolve_texts(base, store)
        bad = errors.join(base.select(*kept), "seq").select(
            *kept, F.lit(None).cast("string").alias("text"), "reason"
        )
        good = ok.select(*kept, "text").withColumn(
            "reason", rec.text_record_problem()
        )
        return good.unionByName(bad)
    if as_document:
        return base.select(*kept, F.col("document.text").alias("text"), rec.document_record_problem().alias("reason"))
    return base.select(*kept, "text", rec.text_record_problem().alias("reason"))
