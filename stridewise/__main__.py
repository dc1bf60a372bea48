"""Command line: run the award job over a data folder.

    spark-submit --py-files stridewise.zip -m stridewise DATA_DIR OUT_DIR [--mode capped]

or, with the package on the path, ``python -m stridewise DATA_DIR OUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stridewise.plans.app import run_award_job, run_topic_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stridewise", description="Turn step logs into activity awards.")
    parser.add_argument("data_dir", help="folder with step_log, entity_log, policy_log and point_bands")
    parser.add_argument("out_dir", help="folder for awards, quarantine and named tables; a rerun replaces them")
    parser.add_argument("--topics", action="store_true", help="read the raw topic_records instead of the logs")
    parser.add_argument("--strict", action="store_true", help="with --topics: give no awards while records cannot be decoded")
    parser.add_argument("--mode", default="as_written", choices=["as_written", "capped", "on_change"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("stridewise").getOrCreate()
    if args.topics:
        run_topic_job(spark, args.data_dir, args.out_dir, args.strict).show(truncate=False)
    else:
        run_award_job(spark, args.data_dir, args.out_dir, args.mode).show(truncate=False)


if __name__ == "__main__":
    main()
