"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` with the columns of ``documents`` and works on all
that the stage before it kept. Its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.llm.near_documents import near_copies
from termflow.llm.packing import sequences, token_pieces
from termflow.llm.quality import keep_good
from termflow.llm.repeats import remove_repeats
from termflow.llm.secrets import redact_secrets
from termflow.llm.storage import saved
from termflow.llm.tokens import vocabulary


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, mostly repetition, or more likely bad than good."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of least doc_id of each group of near copies. Rows that share a doc_id stay together."""
    kept = near_copies(docs, similarity=80).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words and more that occur earlier. A document that loses all its words goes."""
    # Numbered names, so that no column of the table clashes with the counts.
    others = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
    named = docs.select("doc_id", "text", *(F.col(f"`{c}`").alias(name) for c, name in others.items()))
    cut = remove_repeats(named, window=20, spacing=True, carry=tuple(others.values()))
    made = {c: F.col(name) for c, name in others.items()} | {"n_chars": F.char_length("text").cast("long")}
    return cut.where("n_removed < n_words or n_words = 0").select(*(made.get(c, F.col(c)).alias(c) for c in docs.columns))


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return redact_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of training sequences of 1024 tokens, and the documents in each."""
    # Token ids take up most of this stage's disk, and zstd makes them smaller than Spark's default codec.
    return sequences(saved(token_pieces(docs, vocabulary()), "packing", codec="zstd"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secret scan", secret_scan),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
