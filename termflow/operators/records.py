"""Record-level checks and reshaping: quarantine, document wrapping, length lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.functions.text import length_line


def text_record_problem(key: str = "key", text: str = "text"):
    """Why scoring cannot take a text record: 'null key', else 'null text', else null."""
    return F.when(F.col(key).isNull(), F.lit("null key")).when(F.col(text).isNull(), F.lit("null text"))


def document_record_problem():
    """Why scoring cannot take a document record, or null."""
    return (
        F.when(F.col("key").isNull(), F.lit("null key"))
        .when(F.col("document").isNull(), F.lit("null document"))
        .when(F.col("document.text").isNull(), F.lit("null text"))
    )


def quarantine_texts(records: DataFrame) -> DataFrame:
    """(seq, topic, reason) for text records with a null key or a null text."""
    return records.select("seq", "topic", text_record_problem().alias("reason")).filter(F.col("reason").isNotNull())


def valid_texts(records: DataFrame) -> DataFrame:
    """Text records with key and text present."""
    return records.filter(F.col("key").isNotNull() & F.col("text").isNotNull())


def as_document(records: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by document = struct<text>; a null text gives a struct with a null text."""
    return records.withColumn("document", F.struct(F.col(text).alias("text"))).drop(text)


def document_text(records: DataFrame) -> DataFrame:
    """Replace ``document`` by its text; rows with a null document are dropped."""
    return records.filter(F.col("document").isNotNull()).withColumn("text", F.col("document.text")).drop("document")


def text_lengths(records: DataFrame, text: str = "text") -> DataFrame:
    """(seq, key, n_chars, line) per record with a text; n_chars counts code points."""
    n = F.length(F.col(text)).cast("long")
    return records.filter(F.col(text).isNotNull()).select(
        "seq", "key", n.alias("n_chars"), length_line("key", n).alias("line")
    )
