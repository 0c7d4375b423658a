"""The corpus operators over the tables of a folder, laid out as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.llm.lexical_search import index_signatures, search
from termflow.llm.near_documents import near_copies
from termflow.llm.near_vectors import near_vectors
from termflow.llm.packing import placed_pieces, sequences, token_pieces
from termflow.llm.phrases import collocations, phrase_counts
from termflow.llm.pieces import encode_pieces, piece_model
from termflow.llm.quality import quality
from termflow.llm.repeats import remove_repeats
from termflow.llm.secrets import KINDS, ORDER, find_secrets, spans_text
from termflow.llm.storage import saved
from termflow.llm.tokens import vocabulary
from termflow.llm.toxicity import score_toxicity
from termflow.llm.urls import judge_urls


URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_vectors_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of cosine 0.95 and more, with their number of links and component."""
    return near_vectors(_table(spark, folder, "embeddings"), cosine=0.95)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = token_pieces(_table(spark, folder, "documents"), vocabulary(), capacity=1024, end=2)
    return placed_pieces(sequences(saved(pieces, "packing"), capacity=1024, others=("start",)))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles."""
    return near_copies(_table(spark, folder, "documents"), similarity=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document's words without the passages of 20 words and more that occur earlier."""
    cut = remove_repeats(_table(spark, folder, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and else by its likeness to labelled URLs."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return encode_pieces(_table(spark, folder, "documents"), piece_model())


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, probability of good quality and verdict of each document."""
    return quality(_table(spark, folder, "documents"))


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each kind in each document, and where they are."""
    found = find_secrets(_table(spark, folder, "documents"))
    number = lambda kind: F.size(F.filter("base", lambda m: m["kind"] == ORDER.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.concat("base", "suspected")).alias("spans"), F.col("examples").alias("n_examples"),
    )


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from the labelled ones."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def collocations_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most firmly."""
    return collocations(saved(phrase_counts(_table(spark, folder, "documents"), at_least=30), "phrases"), top=2000)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best."""
    docs = _table(spark, folder, "documents")
    return search(saved(index_signatures(docs), "search"), docs, _table(spark, folder, "benchmark"), top=20)
