"""The command-line launcher runs the lister, loader and scorer end to end."""

import tempfile

from termflow.jobs.cli import main
from termflow.jobs.sql import read_sql
from tests.compare import duckdb_rows


def test_list_load_score(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="termflow-cli-")
    store = f"{tables}/store_objects.parquet"
    main(["list", "--store", store, "--prefix", "s3://corpus-raw/texts/", "--filter", r"\.txt", "--output", f"{out}/uris"])
    main(["load", "--store", store, "--input", f"{out}/uris", "--output", f"{out}/texts", "--offloaded", "--max-bytes", "100"])
    main(["score", "--store", store, "--objects", f"{out}/texts-objects", "--input", f"{out}/texts", "--offloaded", "--output", f"{out}/scores"])
    uris = spark.read.parquet(f"{out}/uris")
    assert uris.count() == len(duckdb_rows(tables, read_sql("corpus_uri_records")))
    pointers = spark.read.parquet(f"{out}/texts")
    assert pointers.count() == uris.count()
    assert pointers.filter("uri IS NOT NULL").count() > 0
    top = spark.read.parquet(f"{out}/scores-most-important-term")
    assert top.count() > 0
    assert spark.read.parquet(f"{out}/scores-quarantine").count() == 0
