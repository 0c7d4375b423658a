"""termflow: text-document flows on Spark.

Lists and loads text objects from an object store, moves oversized values out of
records and restores them, scores terms by TF-IDF as of each document's arrival,
tracks every document's most important term and keeps a keyed index of the latest
documents, in batch and as Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "jobs", "streaming"]
