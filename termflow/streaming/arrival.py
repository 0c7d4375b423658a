"""Arrival numbers for topics that carry none, so that several topics are scored as one input.

A record's time is the greatest ``ts`` of its log partition up to its offset, so a record that was
stamped late keeps its place in the log. Within a batch, records are numbered by time, topic,
log partition, offset, key and text; later batches go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termflow.operators.records import text_record_problem, valid_texts
from termflow.plans.cache import JobCache
from termflow.plans.running import DEFAULT_BUCKET_WIDTH, rank_in_order, running_max
from termflow.plans.scratch import new_run_dir
from termflow.sources.records import union_inputs
from termflow.sources.tables import read_table
from termflow.streaming.scoring import StreamScorer, documents_before, final_scores
from termflow.streaming.state import BatchTable, CarriedTotals

LOG = ["topic", "log_partition"]
PLACE = [*LOG, "log_offset"]


class ArrivalLog:
    """The numbers given so far, kept under ``path`` by place in the log: topic, partition and offset.

    A batch that is run again, also after a restart, gives its records the same numbers.
    """

    def __init__(self, spark: SparkSession, path: str, width: int = DEFAULT_BUCKET_WIDTH):
        self.places = BatchTable(spark, f"{path}/places")
        self.times = CarriedTotals(spark, f"{path}/times", LOG, "time", "max")
        self.width = width

    def _number_places(self, records: DataFrame, batch_id: int) -> None:
        """Store how many valid records each place holds (``n``) and the last one's number."""
        valid = F.when(text_record_problem().isNull(), 1).otherwise(0)
        places = records.groupBy(*PLACE).agg(F.max("ts").alias("ts"), F.sum(valid).alias("n"))
        slices = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        with JobCache() as cache:
            timed = running_max(cache.keep(places), LOG, "log_offset", "ts", "time", self.width, self.times.before(batch_id), cache)
            timed = cache.keep(timed)
            held = timed.where("n > 0").select(*PLACE, "n", F.struct("time", *PLACE).alias("order"))
            ranked = rank_in_order(held, "order", "last", slices, weight="n")
            before = documents_before(self.places, batch_id)
            self.places.write(ranked.select(*PLACE, "n", (F.col("last") + before).alias("document_count")), batch_id)
            self.times.record(timed.groupBy(*LOG).agg(F.max("time").alias("time")), batch_id)

    def number(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The valid text records of a batch with their arrival number as ``seq``."""
        self._number_places(records, batch_id)
        valid = valid_texts(records).select(*PLACE, "key", "text", F.struct(*PLACE).alias("_place"))
        places = self.places.read_between(batch_id - 1, batch_id + 1)
        if places is None:
            return valid.select(F.lit(None).cast("long").alias("seq"), *PLACE, "key", "text").limit(0)
        # Null equals null inside a struct, so records without a topic or partition find their place too.
        last = places.select(F.struct(*PLACE).alias("_place"), (F.col("document_count") - F.col("n")).alias("_before"))
        in_place = F.row_number().over(Window.partitionBy("_place").orderBy("key", "text"))
        return valid.join(last, "_place").select((F.col("_before") + in_place).cast("long").alias("seq"), *PLACE, "key", "text")


class UnnumberedScorer:
    """foreachBatch body that numbers text records and scores them as of arrival.

    Outputs, one partition per batch: those of ``StreamScorer``, where each score also has its record's
    place in the log, ``<out>/arrivals`` (each number's place
    in the log) and ``<out>/unnumbered`` (place and reason of records that can't be scored).
    """

    def __init__(self, out: str, state_dir: str, width: int = DEFAULT_BUCKET_WIDTH, **scorer_options):
        self.out = out
        self.state_dir = state_dir
        self.width = width
        self.scorer = StreamScorer(out, f"{state_dir}/scores", width=width, carry=tuple(PLACE), **scorer_options)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        problems = batch.select(*PLACE, text_record_problem().alias("reason")).where("reason is not null")
        BatchTable(spark, f"{self.out}/unnumbered").write(problems, batch_id)
        with JobCache() as cache:
            numbered = cache.keep(ArrivalLog(spark, f"{self.state_dir}/arrivals", self.width).number(batch, batch_id))
            BatchTable(spark, f"{self.out}/arrivals").write(numbered.select("seq", *PLACE), batch_id)
            self.scorer(numbered, batch_id)


def start_scoring_unnumbered(
    topics: list[DataFrame], out: str, checkpoint: str, trigger: dict | None = None, **scorer_options
) -> StreamingQuery:
    """Score several streams of text records without ``seq`` as one input."""
    scorer = UnnumberedScorer(out, f"{checkpoint}/state", **scorer_options)
    writer = union_inputs(*topics).writeStream.foreachBatch(scorer).option("checkpointLocation", f"{checkpoint}/progress")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def scores_by_place(spark: SparkSession, out: str) -> DataFrame:
    """(arrival, topic, log_partition, log_offset, key, term, tf_idf) of all records scored so far."""
    return final_scores(spark, out).select(F.col("seq").alias("arrival"), *PLACE, "key", "term", "tf_idf")


def score_topics_without_seq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the text topics, numbered by log position and time instead of their ``seq``."""
    run = new_run_dir(spark, "score_topics_without_seq")
    records = read_table(spark, tables_dir, "text_records").drop("seq")
    UnnumberedScorer(f"{run}/out", f"{run}/state")(records, 0)
    return scores_by_place(spark, f"{run}/out")
