"""Scoring in increments: stop after some records, resume later from saved state.

Each increment runs the streaming scorer's batch step over its records, so the
document count, per-term document frequencies and best terms saved by one run are
exactly what the next run starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.operators.scoring import document_ranks
from termflow.plans.scratch import new_run_dir
from termflow.sources.tables import read_table
from termflow.streaming.scoring import StreamScorer, final_scores


def score_increment(records: DataFrame, out: str, state_dir: str, increment: int, **scorer_options) -> None:
    """Score ``records`` (all later in seq than earlier increments) from the state in
    ``state_dir``, and save the new state there."""
    StreamScorer(out, state_dir, **scorer_options)(records, increment)


def middle_seq(records: DataFrame) -> int:
    """The seq at position ceil(n / 2) in seq order (the lower median)."""
    seqs = records.select("seq")
    n = seqs.count()
    if n == 0:
        raise ValueError("no records")
    ranked = document_ranks(seqs)
    return int(ranked.filter(F.col("document_count") == (n + 1) // 2).collect()[0]["seq"])


def resume_score_text_records(spark: SparkSession, tables_dir: str, cut: int | None = None) -> DataFrame:
    """Score the records before seq ``cut`` (default: the median), stop, then resume from the
    saved state with the rest; returns the second run's scores."""
    run = new_run_dir(spark, "resume_score_text_records")
    records = read_table(spark, tables_dir, "text_records")
    cut = middle_seq(records) if cut is None else cut
    score_increment(records.filter(F.col("seq") < cut), f"{run}/out", f"{run}/state", 0)
    score_increment(records.filter(F.col("seq") >= cut), f"{run}/out", f"{run}/state", 1)
    return final_scores(spark, f"{run}/out").filter(F.col("seq") >= cut)
