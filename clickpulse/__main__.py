"""Run one job over a data folder and write its result.

    python -m clickpulse clickpulse.plans.features:engagement_features_job /data/clickstream /out/features
    spark-submit clickpulse/__main__.py clickpulse.plans.model:at_risk_roster_job /data/clickstream /out/roster

The job is any function of (spark, data_folder) returning a DataFrame. The
result is written as Parquet (or CSV with --format csv) to an output folder
that must not exist yet; the session is the one spark-submit configures.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from clickpulse.sources.tables import write_csv, write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module:function, e.g. clickpulse.plans.features:engagement_features_job")
    parser.add_argument("data_folder", help="folder holding the input Parquet tables")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), function_name)
    spark = SparkSession.builder.appName(f"clickpulse {function_name}").getOrCreate()
    result = job(spark, args.data_folder)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        write_table(result, args.output)


if __name__ == "__main__":
    main()
