"""Command line: run a report over landed tables, or a layered job.

    python -m runway report NAME TABLES_DIR [--out PATH]
    python -m runway ingest PAGES_PATH --root ROOT
    python -m runway refine --root ROOT
    python -m runway model --root ROOT [--split random|hash]

``report`` writes the result as Parquet to ``--out`` (or shows it);
the jobs read and write the lakehouse under ``--root``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from runway.plans import ingestion, modelling, refine, reports
from runway.sources.tables import Lakehouse


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen report or job, and return an exit code."""
    parser = argparse.ArgumentParser(prog="runway")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report over a folder of landed Parquet tables")
    rep.add_argument("name")
    rep.add_argument("tables_dir")
    rep.add_argument("--out")
    ing = sub.add_parser("ingest", help="append landed pages to the raw layer")
    ing.add_argument("pages_path")
    ing.add_argument("--root", required=True)
    ref = sub.add_parser("refine", help="rebuild the enriched and curated layers")
    ref.add_argument("--root", required=True)
    mod = sub.add_parser("model", help="train, evaluate and publish the delay model")
    mod.add_argument("--root", required=True)
    mod.add_argument("--split", choices=("random", "hash"), default="random")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"runway-{args.command}").getOrCreate()
    if args.command == "report":
        fn = getattr(reports, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name}")
        result = fn(spark, args.tables_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
        return 0
    lake = Lakehouse(root=args.root)
    if args.command == "ingest":
        ingestion.raw_ingestion(spark, spark.read.parquet(args.pages_path), lake).show(truncate=False)
    elif args.command == "refine":
        refine.raw_to_enriched(spark, lake).show(truncate=False)
        refine.enriched_to_curated(spark, lake).show(truncate=False)
    else:
        modelling.delay_model_training(spark, lake, split=args.split).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
