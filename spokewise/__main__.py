"""Run one job by name and write its result as Parquet.

    python -m spokewise JOB DATA_DIR OUTPUT_DIR
    spark-submit --py-files spokewise.zip spokewise/__main__.py JOB DATA_DIR OUTPUT_DIR

DATA_DIR holds the tables as ``<name>.parquet``. Jobs that publish tables write them below
the session's ``spark.checkpoint.dir``, which must name storage every executor can reach;
``--checkpoint-dir`` sets it when the session names none. The result is written to
OUTPUT_DIR, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from spokewise.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spokewise", description="Run a spokewise job.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="job name")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("output_dir", help="where the result is written as Parquet")
    parser.add_argument("--checkpoint-dir", help="shared folder, used only if the session names none")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"spokewise-{args.job}").getOrCreate()
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None) or args.checkpoint_dir
        if not configured:
            parser.error("no checkpoint folder: set spark.checkpoint.dir or pass --checkpoint-dir")
        spark.sparkContext.setCheckpointDir(configured)
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
