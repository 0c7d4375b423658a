"""Live scoring with a document count that arrives late, as a deployed two-stage
topology behaves.

The count branch and the term-frequency branch read the same records at the same
time. The term-frequency branch stamps each record with the document count it can
see, plus one for the record itself. That count comes back late. Sightings tell how late: they name
the last record that the count covered when a record's terms were counted. Without sightings,
each record sees the total of the micro-batches before its own. The second stage then scores the term-frequency records
keyed by term, spread over ``partitions`` log partitions by a hash of the term, and
repairs the stale counts: the count used is the greatest of the stamped count, the
term's document frequency and the count used before in the same log partition. So
scores are never negative, and they equal exact as-of-arrival scores whenever
the stamped count was current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.jobs.prepare import texts_for_scoring
from termflow.operators import scoring as sc
from termflow.operators import terms as tm
from termflow.operators.arrivals import count_arrivals, each_counted_term
from termflow.plans.cache import JobCache
from termflow.plans.running import DEFAULT_BUCKET_WIDTH, running_max
from termflow.streaming.scoring import documents_before
from termflow.streaming.state import BatchTable, CarriedTotals


def found_counts(counts: DataFrame, sightings: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """(seq, found): the document count that each record of ``sightings`` found, an as-of lookup.

    ``counts`` has the running ``document_count`` of all counted records from the first sighted one on.
    ``sightings`` has ``seq`` and ``counted_seq``, the last record that the count covered.
    """
    at = counts.select(F.lit(None).cast("long").alias("seq"), F.col("seq").alias("at"), "document_count")
    asked = sightings.select("seq", F.col("counted_seq").alias("at"), F.lit(None).cast("long").alias("document_count"))
    first = counts.agg((F.min("document_count") - 1).alias("found"))
    upto = running_max(at.union(asked), [], "at", "document_count", "found", width, initial=first, peers=True)
    return upto.where("seq is not null").select("seq", "found")


def stamp_lagging_count(tf_rows: DataFrame, partitions: int) -> DataFrame:
    """Term-frequency records as the first stage emits them, from rows that have the count ``found``:
    (seq, key = term, document, tf, document_count, log_partition, log_offset), and each term's exact ``df``."""
    return tf_rows.select(
        "seq",
        F.col("term").alias("key"),
        F.col("key").alias("document"),
        "tf",
        (F.col("found") + 1).cast("long").alias("document_count"),
        F.pmod(F.xxhash64("term"), F.lit(partitions)).cast("int").alias("log_partition"),
        F.col("seq").alias("log_offset"),
        "df",
    )


class LiveScorer:
    """foreachBatch body: ``<out>/document-counts`` (exact running counts),
    ``<out>/term-frequencies`` (stamped with the lagging count), ``<out>/scores``
    (seq, key, term, tf_idf, document_count = the count used) and ``<out>/quarantine``.

    With ``sightings`` (``seq``, ``counted_seq``), a record without one found no count. A count covers no
    more than has arrived by the end of the micro-batch.
    """

    def __init__(self, out: str, state_dir: str, sightings: DataFrame | None = None, partitions: int = 3, width: int = DEFAULT_BUCKET_WIDTH, compact_every: int = 16):
        self.out = out
        self.state_dir = state_dir
        self.sightings = sightings
        self.partitions = partitions
        self.width = width
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = BatchTable(spark, f"{self.out}/document-counts")
        freqs = CarriedTotals(spark, f"{self.state_dir}/frequencies", ["term"], "df", "sum", self.compact_every)
        guards = CarriedTotals(spark, f"{self.state_dir}/guards", ["log_partition"], "guarded", "max", self.compact_every)
        n_before = documents_before(counts, batch_id)
        with JobCache() as cache:
            prepared = cache.keep(texts_for_scoring(batch))
            BatchTable(spark, f"{self.out}/quarantine").write(
                prepared.filter(F.col("reason").isNotNull()).select("seq", "topic", "reason"), batch_id
            )
            valid = prepared.filter(F.col("reason").isNull()).select("seq", "key", "text")
            records = valid.select("seq", "key")
            ranks = cache.keep(sc.document_ranks(records, self.width, n_before, cache))
            counts.write(ranks.select("seq", "document_count"), batch_id)
            if self.sightings is None:
                found = valid.withColumn("found", F.lit(n_before))
            else:
                found = valid.join(self._found(records, counts), "seq", "left").fillna(0, ["found"])
            counted, totals = count_arrivals(found, ranks, self.width, n_before, freqs.before(batch_id), cache)
            rows = tm.term_frequencies(each_counted_term(counted))
            stamped = cache.keep(stamp_lagging_count(rows, self.partitions))
            BatchTable(spark, f"{self.out}/term-frequencies").write(stamped.drop("log_offset", "df"), batch_id)
            guarded = sc.guard_document_count(stamped, self.width, guard_before=guards.before(batch_id), cache=cache, peers=True)
            BatchTable(spark, f"{self.out}/scores").write(sc.score_guarded(guarded), batch_id)
            largest = F.max(F.greatest("document_count", "df")).alias("guarded")
            guards.record(stamped.groupBy("log_partition").agg(largest), batch_id)
            # Last, because Spark drops cached rows once a table that they were made from is written.
            freqs.record(totals, batch_id)

    def _found(self, records: DataFrame, counts: BatchTable) -> DataFrame:
        """The counts that the batch's records found. Of the stored counts, only those from the first sighted one on are read."""
        sighted = self.sightings.join(records.select("seq"), "seq", "left_semi")
        first = sighted.agg(F.min("counted_seq")).first()[0]
        stored = records.sparkSession.read.schema("seq long, document_count long, batch_id long").parquet(counts.path)
        return found_counts(stored.where(F.col("seq") >= F.lit(first)), sighted, self.width)


def start_live_scoring(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **options):
    writer = records.writeStream.foreachBatch(LiveScorer(out, f"{checkpoint}/live-state", **options))
    writer = writer.option("checkpointLocation", f"{checkpoint}/progress")
    return writer.trigger(**(trigger or {"availableNow": True})).start()
