"""Scoring a record stream by TF-IDF as of arrival, with all four outputs.

Micro-batches must arrive in seq order (every record of batch b after every record
of earlier batches); within a batch, records are ranked by seq. Nothing expires:
per-term state grows with the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termflow.jobs.prepare import texts_for_scoring
from termflow.operators import scoring as sc
from termflow.operators import terms as tm
from termflow.operators import top_terms as tt
from termflow.plans.cache import JobCache
from termflow.plans.running import DEFAULT_BUCKET_WIDTH
from termflow.sources.objects import ObjectStore
from termflow.streaming.state import BatchTable, CarriedTotals


@dataclass
class ScoringState:
    """Totals carried between micro-batches, under one folder."""

    frequencies: CarriedTotals  # term -> df
    best_terms: CarriedTotals  # key -> best struct<tf_idf, term>; its deltas are the changelog

    @classmethod
    def at(cls, spark: SparkSession, path: str, compact_every: int = 16) -> "ScoringState":
        return cls(
            CarriedTotals(spark, f"{path}/frequencies", ["term"], "df", "sum", compact_every),
            CarriedTotals(spark, f"{path}/best-terms", ["key"], "best", "max", compact_every),
        )


def documents_before(counts: BatchTable, batch_id: int) -> int:
    """The running document count at the end of the batches before ``batch_id``.

    The count only grows, so it is the largest value in the latest earlier batch that
    wrote any (a batch without valid records writes no partition); only that one
    partition is read.
    """
    earlier = [b for b in counts.batches() if b < batch_id]
    if not earlier:
        return 0
    last = counts.read_between(earlier[-1] - 1, earlier[-1] + 1)
    value = last.agg(F.max("document_count").alias("n")).collect()[0]["n"]
    return int(value or 0)


class StreamScorer:
    """The foreachBatch body of the streaming scorer.

    Outputs (one partition per batch): ``<out>/scores``, ``<out>/term-frequencies``,
    ``<out>/document-counts`` and ``<out>/quarantine``. Under ``state_dir``: per-term
    document frequencies, and the best term of every key touched by a batch, which
    is also the most-important-term changelog (``changelog``). ``carry`` names other
    columns of the records to write with each score.
    """

    def __init__(
        self,
        out: str,
        state_dir: str,
        as_document: bool = False,
        offloaded: bool = False,
        store: ObjectStore | None = None,
        width: int = DEFAULT_BUCKET_WIDTH,
        compact_every: int = 16,
        carry: tuple[str, ...] = (),
    ):
        self.out = out
        self.state_dir = state_dir
        self.carry = carry
        self.as_document = as_document
        self.offloaded = offloaded
        self.store = store
        self.width = width
        self.compact_every = compact_every

    def tables(self, spark: SparkSession) -> dict[str, BatchTable]:
        names = ["scores", "term-frequencies", "document-counts", "quarantine"]
        return {n: BatchTable(spark, f"{self.out}/{n}") for n in names}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out = self.tables(spark)
        state = ScoringState.at(spark, self.state_dir, self.compact_every)
        with JobCache() as cache:
            prepared = cache.keep(texts_for_scoring(batch, self.as_document, self.offloaded, self.store, self.carry))
            out["quarantine"].write(prepared.filter(F.col("reason").isNotNull()).select("seq", "topic", "reason"), batch_id)
            valid = prepared.filter(F.col("reason").isNull()).select("seq", "key", *self.carry, "text")
            prior = sc.Prior(documents_before(out["document-counts"], batch_id), state.frequencies.before(batch_id))
            scored = sc.score_texts(valid, self.width, prior=prior, cache=cache)
            rows = scored.rows
            out["scores"].write(rows.select("seq", "key", *self.carry, "term", "tf_idf"), batch_id)
            out["term-frequencies"].write(
                rows.select("seq", F.col("term").alias("key"), F.col("key").alias("document"), "tf", "document_count"),
                batch_id,
            )
            out["document-counts"].write(scored.records.select("seq", "document_count"), batch_id)
            batch_best = tt.best_by_key(scored.best)
            earlier = state.best_terms.before(batch_id)
            if earlier is not None:
                batch_best = batch_best.join(earlier.withColumnRenamed("best", "_prev"), "key", "left").select(
                    "key", F.greatest("best", "_prev").alias("best")
                )
            # The per-batch deltas of the best terms are the most-important-term changelog.
            state.best_terms.record(batch_best, batch_id)
            # Last, because Spark drops cached rows once a table that they were made from is written.
            state.frequencies.record(scored.frequencies, batch_id)


def start_scoring(
    records: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    **scorer_options,
) -> StreamingQuery:
    """Start the streaming scorer over a streaming frame of records."""
    scorer = StreamScorer(out, f"{checkpoint}/scoring-state", **scorer_options)
    writer = records.writeStream.foreachBatch(scorer).option("checkpointLocation", f"{checkpoint}/progress")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def final_scores(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/scores").drop("batch_id")


def changelog(spark: SparkSession, state_dir: str) -> DataFrame:
    """(batch_id, key, term, tf_idf): each touched key's new best term after every batch."""
    log = spark.read.parquet(f"{state_dir}/best-terms/deltas")
    return log.select("batch_id", "key", "best.term", "best.tf_idf")


def final_top_terms(spark: SparkSession, state_dir: str) -> DataFrame:
    """The most-important-term table: each key's best over its changelog entries."""
    return tt.most_important_term(changelog(spark, state_dir))


def final_document_count(spark: SparkSession, out: str) -> DataFrame:
    counts = spark.read.parquet(f"{out}/document-counts")
    return counts.agg(F.coalesce(F.max("document_count"), F.lit(0)).cast("long").alias("document_count"))


class TermFrequencyStream:
    """foreachBatch body emitting term-frequency records stamped with the running count."""

    def __init__(self, out: str, state_dir: str, width: int = DEFAULT_BUCKET_WIDTH, compact_every: int = 16):
        self.out = out
        self.state_dir = state_dir
        self.width = width
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = CarriedTotals(spark, f"{self.state_dir}/documents", [], "document_count", "sum", self.compact_every)
        before = state.before(batch_id)
        n_before = int(before.collect()[0]["document_count"] or 0) if before is not None else 0
        with JobCache() as cache:
            prepared = cache.keep(texts_for_scoring(batch))
            BatchTable(spark, f"{self.out}/quarantine").write(
                prepared.filter(F.col("reason").isNotNull()).select("seq", "topic", "reason"), batch_id
            )
            valid = prepared.filter(F.col("reason").isNull()).select("seq", "key", "text")
            records = valid.select("seq", "key")
            ranks = sc.document_ranks(records, self.width, n_before, cache)
            rows = tm.term_frequencies(tm.each_term(sc.attach_document_count(tm.listed_terms(valid), ranks)))
            BatchTable(spark, f"{self.out}/term-frequencies").write(
                rows.select("seq", F.col("term").alias("key"), F.col("key").alias("document"), "tf", "document_count"),
                batch_id,
            )
            state.record(valid.agg(F.count(F.lit(1)).alias("document_count")), batch_id)
