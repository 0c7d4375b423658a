"""Structured Streaming jobs.

Stateless steps (checks, loading, restoring) run per micro-batch; scoring needs a
global document count, per-term document frequencies and a best term per key, which
Spark's streaming aggregates cannot chain with ranking windows. Those jobs run the
batch operators inside ``foreachBatch`` against carried totals kept as Parquet
tables partitioned by batch id: batch ``b`` reads only totals of batches before
``b`` and overwrites only its own partitions, so a replayed batch changes nothing
and a restart resumes from the stream checkpoint.
"""
