"""Command-line launcher for spark-submit.

    spark-submit -m termflow.jobs.cli list  --store TABLE --prefix s3://b/texts/ --filter '\\.txt' --output OUT
    spark-submit -m termflow.jobs.cli load  --store TABLE --input URIS --output OUT [--as-document] [--offloaded --max-bytes N]
    spark-submit -m termflow.jobs.cli score --input RECORDS --output OUT [--as-document] [--offloaded --store TABLE]
    spark-submit -m termflow.jobs.cli index --index INDEX --input DOCUMENTS --output OUT

``--store`` names Parquet tables of objects (repeatable); offloaded objects are
written under ``--objects`` (default: ``<output>-objects``). ``--format`` is the
record format (parquet by default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from termflow.jobs.indexing import valid_documents
from termflow.jobs.loading import LARGE_VALUES, run_lister, run_loader
from termflow.jobs.scoring import score_records
from termflow.operators import index as ix
from termflow.sources.objects import ObjectStore
from termflow.sources.records import read_records
from termflow.sources.schemas import SEARCH_INDEX


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="termflow")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("list", "load", "score", "index"):
        s = sub.add_parser(name)
        s.add_argument("--output", required=True)
        s.add_argument("--format", default="parquet")
        s.add_argument("--store", action="append", default=[])
        s.add_argument("--objects")
        if name == "list":
            s.add_argument("--prefix", required=True)
            s.add_argument("--filter", default=".*")
        else:
            s.add_argument("--input", required=True)
        if name in ("load", "score"):
            s.add_argument("--as-document", action="store_true")
            s.add_argument("--offloaded", action="store_true")
        if name == "load":
            s.add_argument("--max-bytes", type=int, default=4096)
            s.add_argument("--base-uri", default=LARGE_VALUES)
        if name == "index":
            s.add_argument("--index", required=True)
    return p


def _is_loader_output(spark: SparkSession, path: str, format: str) -> bool:
    """The loader writes offloaded values as flat size, inline and uri columns."""
    columns = set(spark.read.format(format).load(path).columns)
    return {"size", "inline", "uri"} <= columns and "value" not in columns


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"termflow-{args.command}").getOrCreate()
    store = ObjectStore(spark, args.store, write_path=args.objects or f"{args.output}-objects")
    if args.command == "list":
        run_lister(store, args.prefix, args.output, args.filter, args.format)
    elif args.command == "load":
        uris = read_records(spark, args.input, "uri", args.format)
        run_loader(uris, store, args.output, args.as_document, args.offloaded, args.max_bytes, args.base_uri, args.format)
    elif args.command == "score":
        kind = "offloaded" if args.offloaded else ("document" if args.as_document else "text")
        if args.offloaded and _is_loader_output(spark, args.input, args.format):
            flat = spark.read.format(args.format).load(args.input)
            records = flat.select("seq", "key", F.lit(None).cast("string").alias("topic"), F.struct("inline", "uri", "size").alias("value"))
        else:
            records = read_records(spark, args.input, kind, args.format)
        score_records(records, args.output, args.as_document, args.offloaded, store, format=args.format)
    else:
        valid, _ = valid_documents(read_records(spark, args.input, "document", args.format))
        index = spark.read.schema(SEARCH_INDEX).parquet(args.index)
        ix.upsert_by_seq(index, valid).write.format(args.format).mode("overwrite").save(args.output)


if __name__ == "__main__":
    main()
