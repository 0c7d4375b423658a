"""The current texts of a collection: scoring them against each other, and searching them.

Other than scores as of arrival, these don't depend on the order in which texts came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from termflow.functions.text import extract_terms
from termflow.operators import index as ix
from termflow.operators import records as rec
from termflow.operators import terms as tm
from termflow.plans.cache import JobCache
from termflow.plans.scratch import new_run_dir
from termflow.sources.tables import read_table
from termflow.streaming.keyed import KeyedTable

TEXTS = StructType([StructField("key", StringType()), StructField("seq", LongType()), StructField("text", StringType())])
FREQUENCIES = StructType([StructField("term", StringType()), StructField("df", LongType())])


class CurrentTexts:
    """The latest text of each key, and in how many of them each term occurs, kept under ``path``.

    When a text is replaced, its terms are taken back from the counts. An update reads and rewrites only
    the parts of the two tables that it touches, and may be repeated.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int = 64):
        self.texts = KeyedTable(spark, f"{path}/texts", TEXTS, ["key"], parts)
        self.frequencies = KeyedTable(spark, f"{path}/frequencies", FREQUENCIES, ["term"], parts)

    def update(self, records: DataFrame, batch_id: int) -> None:
        """Apply valid (seq, key, text) records. ``batch_id`` counts updates from 0."""
        with JobCache() as cache:
            latest = cache.keep(ix.latest_per_key(records, "text"))
            held = self.texts.held(latest, batch_id).join(latest.select("key", F.col("seq").alias("_new")), "key")
            replaced = held.where("seq < _new").select("key", "seq", "text", F.lit(-1).alias("change"))
            newer = latest.join(held.where("seq >= _new").select("key"), "key", "left_anti")
            changed = newer.select("key", "seq", "text", F.lit(1).alias("change")).union(replaced)
            terms = changed.select("change", F.explode(F.array_distinct(extract_terms("text"))).alias("term"))
            moved = cache.keep(terms.groupBy("term").agg(F.sum("change").cast("long").alias("df")).where("df != 0"))
            added = lambda old, new: old.union(new).groupBy("term").agg(F.sum("df").alias("df"))
            self.frequencies.merge(moved, batch_id, added)
            self.texts.merge(latest, batch_id, lambda old, new: ix.latest_per_key(old.unionByName(new), "text"))

    def scores(self) -> DataFrame:
        """(key, term, tf_idf) of every current text: tf * ln(number of texts / texts with the term)."""
        texts = self.texts.read()
        number = texts.agg(F.count(F.lit(1)).alias("n"))
        rows = tm.term_frequencies(tm.counted_terms(texts)).join(self.frequencies.read(), "term").crossJoin(F.broadcast(number))
        return rows.select("key", "term", (F.col("tf") * F.log(F.col("n").cast("double") / F.col("df").cast("double"))).alias("tf_idf"))


def rescore_latest_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of each key's latest text against the latest texts of all keys."""
    run = new_run_dir(spark, "rescore_latest_texts")
    records = read_table(spark, tables_dir, "text_records")
    rec.quarantine_texts(records).write.parquet(f"{run}/quarantine")
    current = CurrentTexts(spark, f"{run}/current", parts=int(spark.conf.get("spark.sql.shuffle.partitions")))
    current.update(rec.valid_texts(records).select("seq", "key", "text"), 0)
    current.scores().write.parquet(f"{run}/scores")
    return spark.read.parquet(f"{run}/scores")


class InvertedIndex:
    """Terms of indexed documents, stored under ``path`` by a hash of the term.

    A search reads only the partitions of its own terms. A common term's documents are spread over
    ``files`` files, so no task writes them all.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int = 64, files: int = 8):
        self.spark = spark
        self.path = path
        self.parts = parts
        self.files = files

    def _part(self):
        return F.pmod(F.xxhash64("term"), F.lit(self.parts)).cast("int")

    def build(self, index: DataFrame) -> None:
        """Index the entries (``doc_key``, ``document``) that have a text."""
        texts = index.where("document.text is not null").select(F.lit(0).alias("seq"), F.col("doc_key").alias("key"), "document.text")
        texts.agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{self.path}/number")
        rows = tm.term_frequencies(tm.counted_terms(texts)).select("term", F.col("key").alias("doc_key"), "tf", self._part().alias("part"))
        spread = F.pmod(F.xxhash64("doc_key"), F.lit(self.files))
        rows.repartition("part", spread).write.partitionBy("part").parquet(f"{self.path}/terms")

    def search(self, text: str) -> DataFrame:
        """(doc_key, n_matched, score) of every document with a term of ``text``, by summed TF-IDF."""
        asked = self.spark.range(1).select(F.explode(F.array_distinct(extract_terms(F.lit(text)))).alias("term"))
        asked = asked.select("term", self._part().alias("part")).collect()
        number = self.spark.read.parquet(f"{self.path}/number").first()["n"]
        stored = self.spark.read.schema("term string, doc_key string, tf double, part int").parquet(f"{self.path}/terms")
        found = stored.where(F.col("part").isin([r["part"] for r in asked]) & F.col("term").isin([r["term"] for r in asked]))
        held = {r["term"]: r["count"] for r in found.groupBy("term").count().collect()}
        weight = F.lit(0.0)
        for term, df in held.items():
            weight = F.when(F.col("term") == term, F.log(F.lit(float(number)) / F.lit(float(df)))).otherwise(weight)
        scored = found.select("doc_key", (F.col("tf") * weight).alias("score"))
        return scored.groupBy("doc_key").agg(F.count(F.lit(1)).cast("int").alias("n_matched"), F.sum("score").alias("score"))


def search_indexed_documents(spark: SparkSession, tables_dir: str, text: str = "It's 3.14 (CO-OP)") -> DataFrame:
    """Documents of the search index that hold a word of ``text``, with their scores."""
    inverted = InvertedIndex(spark, new_run_dir(spark, "search_indexed_documents"))
    inverted.build(read_table(spark, tables_dir, "search_index"))
    return inverted.search(text)
