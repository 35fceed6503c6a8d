"""Command line: run the whole forecasting pipeline over a folder of tables.

    python -m pricecast run DATA_DIR --work WORK_DIR

Stage tables (scored headlines, price windows, examples, training loss, predictions)
are written under WORK_DIR; the one-row fit summary is printed.  With ``--resume``,
stages already committed under WORK_DIR are kept and only the rest are built.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pricecast.operators import examples as ex
from pricecast.plans import model_jobs, stages


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricecast")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="score headlines, build windows and examples, fit and evaluate")
    run.add_argument("data_dir", help="folder with one <table>.parquet per input table")
    run.add_argument("--work", required=True, help="shared folder for the stage tables")
    run.add_argument("--seed", type=int, default=model_jobs.SEED)
    run.add_argument("--resume", action="store_true", help="keep stages already committed under --work")
    raw = sub.add_parser("run-csv", help="the same from CSV exports")
    raw.add_argument("--news", nargs="+", required=True, help="headline feeds, one CSV file or folder each")
    raw.add_argument("--prices", nargs="+", required=True, help="price files, named after their ticker")
    raw.add_argument("--tickers", nargs="+", required=True, help="watched tickers")
    raw.add_argument("--terms", required=True, help="Parquet table of sentiment terms (term, polarity)")
    raw.add_argument("--work", required=True, help="shared folder for the stage tables")
    raw.add_argument("--seed", type=int, default=model_jobs.SEED)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("pricecast").getOrCreate()
    if args.command == "run-csv":
        terms = spark.read.parquet(args.terms)
        summary = stages.run_csv_pipeline(spark, args.news, args.prices, args.tickers, terms, args.work, args.seed)
    elif args.resume:
        stages.run_stages(spark, args.data_dir, args.work)
        summary = model_jobs.fit(ex.feature_vectors(stages.examples_table(spark, args.work)), args.seed).summary
    else:
        summary = stages.run_pipeline(spark, args.data_dir, args.work, args.seed)
    summary.show(truncate=False)


if __name__ == "__main__":
    main()
