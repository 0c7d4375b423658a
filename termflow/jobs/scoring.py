"""The scoring job: TF-IDF as of arrival with its four outputs, and its entry points.

Outputs, named after the output ``out``: ``out`` (seq, key, term, tf_idf),
``out-term-frequencies`` (seq, key = term, document, tf, document_count),
``out-document-counts`` (seq, document_count), ``out-most-important-term``
(key, term, tf_idf) and ``out-quarantine`` (seq, topic, reason).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termflow.jobs.prepare import texts_for_scoring
from termflow.operators import scoring as sc
from termflow.operators import terms as tm
from termflow.operators import top_terms as tt
from termflow.operators.records import quarantine_texts, valid_texts
from termflow.plans.cache import JobCache
from termflow.plans.running import DEFAULT_BUCKET_WIDTH
from termflow.plans.scratch import new_run_dir
from termflow.sources.objects import ObjectStore
from termflow.sources.tables import read_table, table_path


@dataclass
class ScoringOutputs:
    scores: str
    term_frequencies: str
    document_counts: str
    most_important_term: str
    quarantine: str

    @classmethod
    def under(cls, out: str) -> "ScoringOutputs":
        return cls(out, f"{out}-term-frequencies", f"{out}-document-counts", f"{out}-most-important-term", f"{out}-quarantine")


def score_records(
    records: DataFrame,
    out: str,
    as_document: bool = False,
    offloaded: bool = False,
    store: ObjectStore | None = None,
    width: int = DEFAULT_BUCKET_WIDTH,
    format: str = "parquet",
    carry: tuple[str, ...] = (),
) -> ScoringOutputs:
    """Score a record topic and write all outputs of the scorer.

    ``carry`` names other columns of the records to write with each score.
    """
    outputs = ScoringOutputs.under(out)
    with JobCache() as cache:
        prepared = texts_for_scoring(records, as_document, offloaded, store, carry)
        if offloaded:
            prepared = cache.keep(prepared)
        prepared.filter(F.col("reason").isNotNull()).select("seq", "topic", "reason").write.format(format).mode(
            "overwrite"
        ).save(outputs.quarantine)
        valid = prepared.filter(F.col("reason").isNull()).select("seq", "key", *carry, "text")
        scored = sc.score_texts(valid, width, cache=cache)
        rows = scored.rows
        rows.select("seq", "key", *carry, "term", "tf_idf").write.format(format).mode("overwrite").save(outputs.scores)
        rows.select(
            "seq", F.col("term").alias("key"), F.col("key").alias("document"), "tf", "document_count"
        ).write.format(format).mode("overwrite").save(outputs.term_frequencies)
        scored.records.select("seq", "document_count").write.format(format).mode("overwrite").save(outputs.document_counts)
        top = tt.best_by_key(scored.best).select("key", "best.term", "best.tf_idf")
        top.write.format(format).mode("overwrite").save(outputs.most_important_term)
    return outputs


# Entry points over a folder of tables.


def _store(spark: SparkSession, tables_dir: str, run: str) -> ObjectStore:
    return ObjectStore(spark, [table_path(tables_dir, "store_objects")], write_path=f"{run}/objects")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_texts(read_table(spark, tables_dir, "text_records")).select("seq", "key", "text")


def _run_scoring(spark, records, name, **kw) -> ScoringOutputs:
    run = new_run_dir(spark, name)
    return score_records(records, f"{run}/scores", **kw)


def score_text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the three text topics read as one."""
    outs = _run_scoring(spark, read_table(spark, tables_dir, "text_records"), "score_text_records")
    return spark.read.parquet(outs.scores)


def score_document_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    outs = _run_scoring(spark, read_table(spark, tables_dir, "document_records"), "score_document_records", as_document=True)
    return spark.read.parquet(outs.scores)


def _offloaded(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return read_table(spark, tables_dir, "offloaded_records").filter(F.col("topic") == topic)


def score_offloaded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "score_offloaded_texts")
    outs = score_records(
        _offloaded(spark, tables_dir, "texts"), f"{run}/scores", offloaded=True, store=_store(spark, tables_dir, run)
    )
    return spark.read.parquet(outs.scores)


def score_offloaded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "score_offloaded_documents")
    outs = score_records(
        _offloaded(spark, tables_dir, "documents"),
        f"{run}/scores",
        as_document=True,
        offloaded=True,
        store=_store(spark, tables_dir, run),
    )
    return spark.read.parquet(outs.scores)


def most_important_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document key, its best-scoring term across all versions."""
    outs = _run_scoring(spark, read_table(spark, tables_dir, "text_records"), "most_important_term")
    return spark.read.parquet(outs.most_important_term)


def extract_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, pos, term) per term occurrence of every text record with a text."""
    texts = read_table(spark, tables_dir, "text_records").filter(F.col("text").isNotNull())
    return tm.terms_of(texts)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.term_counts(tm.counted_terms(_valid(spark, tables_dir)))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.term_frequencies(tm.counted_terms(_valid(spark, tables_dir))).drop("term_count")


def document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of valid records."""
    run = new_run_dir(spark, "document_count")
    counted = _valid(spark, tables_dir).agg(F.count(F.lit(1)).alias("document_count"))
    counted.write.mode("overwrite").parquet(f"{run}/document-count")
    return spark.read.parquet(f"{run}/document-count")


def document_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, document_count) after each valid record."""
    records = _valid(spark, tables_dir).select("seq", "key")
    return sc.document_ranks(records).select("seq", "document_count")


def term_frequency_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first scoring stage's records: (seq, key = term, document, tf, document_count)."""
    run = new_run_dir(spark, "term_frequency_output")
    with JobCache() as cache:
        valid = _valid(spark, tables_dir)
        records = valid.select("seq", "key")
        ranks = sc.document_ranks(records, cache=cache)
        out = tm.term_frequencies(tm.each_term(sc.attach_document_count(tm.listed_terms(valid), ranks))).select(
            "seq", F.col("term").alias("key"), F.col("key").alias("document"), "tf", "document_count"
        )
        out.write.mode("overwrite").parquet(f"{run}/term-frequencies")
    return spark.read.parquet(f"{run}/term-frequencies")


def running_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, term, df) per valid record and distinct term."""
    run = new_run_dir(spark, "running_document_frequency")
    rows = tm.term_counts(tm.counted_terms(_valid(spark, tables_dir)))
    with JobCache() as cache:
        sc.running_document_frequency(rows, cache=cache).select("seq", "term", "df").write.parquet(f"{run}/frequencies")
    return spark.read.parquet(f"{run}/frequencies")


def final_document_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, df) over the whole topic: the per-term state scoring ends with."""
    rows = tm.term_counts(tm.counted_terms(_valid(spark, tables_dir)))
    return rows.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def top_term_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, key, term, tf_idf): the best term of each record's key after that record."""
    outs = _run_scoring(spark, read_table(spark, tables_dir, "text_records"), "top_term_changelog")
    scores = spark.read.parquet(outs.scores)
    run = outs.scores + "-changelog"
    with JobCache() as cache:
        tt.top_term_changelog(scores, cache=cache).write.mode("overwrite").parquet(run)
    return spark.read.parquet(run)


def validate_text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: (seq, topic, reason) of records scoring cannot take."""
    run = new_run_dir(spark, "validate_text_records")
    quarantine_texts(read_table(spark, tables_dir, "text_records")).write.mode("overwrite").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def union_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three text topics read as separate inputs and unioned, every row kept."""
    from termflow.sources.records import union_inputs as union

    records = read_table(spark, tables_dir, "text_records").select("seq", "key", "text", "topic")
    return union(*[records.filter(F.col("topic") == t) for t in ("texts", "texts-archive", "texts-eu")])


def _distinct_tf_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.distinct_records(read_table(spark, tables_dir, "term_frequency_records"))


def guard_document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, term, document, document_count, df, guarded) per distinct term-frequency record."""
    run = new_run_dir(spark, "guard_document_count")
    with JobCache() as cache:
        records = cache.keep(_distinct_tf_records(spark, tables_dir))
        guarded = sc.guard_document_count(records, cache=cache)
        guarded.select("seq", "term", "document", "document_count", "df", "guarded").write.mode("overwrite").parquet(
            f"{run}/guarded"
        )
    return spark.read.parquet(f"{run}/guarded")


def score_term_frequency_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second scoring stage over the term-frequency topic, repairing stale counts."""
    run = new_run_dir(spark, "score_term_frequency_records")
    with JobCache() as cache:
        records = cache.keep(_distinct_tf_records(spark, tables_dir))
        sc.score_guarded(sc.guard_document_count(records, cache=cache)).write.mode("overwrite").parquet(f"{run}/scores")
    return spark.read.parquet(f"{run}/scores")


def _shared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared ``documents`` table as text records: seq = doc_id, key = its decimal string."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return docs.select(
        F.col("doc_id").cast("long").alias("seq"),
        F.col("doc_id").cast("string").alias("key"),
        F.lit("documents").alias("topic"),
        "text",
    )


def documents_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, pos, term) per term occurrence of the shared documents table, seq = doc_id."""
    docs = _shared_documents(spark, tables_dir).filter(F.col("text").isNotNull())
    return tm.terms_of(tm.spread(docs))


def _scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the shared documents table, stored so that its texts are tokenized once."""
    run = new_run_dir(spark, "scored_documents")
    valid = _shared_documents(spark, tables_dir).filter(F.col("text").isNotNull()).select("seq", "key", "text")
    # Nothing is persisted, as the scores are read once.
    sc.score_texts(valid).rows.select("seq", "key", "term", "tf_idf").write.parquet(f"{run}/scores")
    return spark.read.parquet(f"{run}/scores")


def documents_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the shared documents table, each document scored as of its arrival."""
    return _scored_documents(spark, tables_dir)


def documents_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's most important term, as of its arrival, over the shared documents table."""
    return tt.most_important_term(_scored_documents(spark, tables_dir))


def important_terms_by_topic(records: DataFrame, scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most important terms of each topic: ``topic, place, term, importance, n_records``.

    A term's importance is the mean of its tf_idf over the topic's ``records``, where records
    without it count as 0. Ties go to the greatest term. Both tables have a ``topic``, so the
    scores are summed where they lie instead of being joined with their records.
    """
    sizes = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_size"))
    sums = scores.groupBy("topic", "term").agg(F.sum("tf_idf").alias("_sum"), F.count(F.lit(1)).alias("n_records"))
    means = sums.join(sizes, "topic").withColumn("importance", F.round(F.col("_sum") / F.col("_size"), 9))
    # A first cut per slice of a topic's terms keeps any one task small.
    best = F.col("importance").desc(), F.col("term").desc()
    in_slice = Window.partitionBy("topic", F.pmod(F.xxhash64("term"), F.lit(256))).orderBy(*best)
    first = means.withColumn("_place", F.row_number().over(in_slice)).filter(F.col("_place") <= k)
    placed = first.withColumn("place", F.row_number().over(Window.partitionBy("topic").orderBy(*best)))
    return placed.filter(F.col("place") <= k).select("topic", "place", "term", "importance", "n_records")


def top_terms_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most important terms of each text topic, all topics scored as one input."""
    outs = _run_scoring(spark, read_table(spark, tables_dir, "text_records"), "top_terms_by_source", carry=("topic",))
    records = valid_texts(read_table(spark, tables_dir, "text_records")).select("topic")
    return important_terms_by_topic(records, spark.read.parquet(outs.scores))
