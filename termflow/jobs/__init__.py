"""End-to-end jobs and the table-folder entry points that run them.

Every entry point takes a Spark session and a folder holding the input tables as
``<folder>/<name>.parquet``; jobs that write outputs put them in a fresh folder
under the shared ``spark.checkpoint.dir``.
"""
