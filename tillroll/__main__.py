"""Run one job from the command line.

    python -m tillroll sales.monthly_sales /data/shop            # print the first rows
    python -m tillroll customers.rfm_scores /data/shop --out /data/out/rfm   # store as Parquet
    python -m tillroll ingest.ingest_csv /landing/lines.csv /warehouse/facts # extract to fact table
    python -m tillroll publish.publish_facts /warehouse/facts /reports       # fact table to reports

JOB names a function of ``tillroll.plans`` as ``module.function``; the paths are its arguments, in
order. Most jobs take one: the folder that holds the input tables as Parquet.
"""

import argparse
import importlib
import logging

from pyspark.sql import SparkSession

from tillroll.session import size_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.split("\n")[1])
    parser.add_argument("job", help="module.function inside tillroll.plans, e.g. sales.monthly_sales")
    parser.add_argument("paths", nargs="+", metavar="path", help="the job's path arguments, input first")
    parser.add_argument("--out", help="store the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument(
        "--size-to-input",
        action="store_true",
        help="size shuffle partitions and file splits to the input folder",
    )
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tillroll").setLevel(logging.INFO)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tillroll.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    # Invoice times are wall-clock times; only a zone without clock changes keeps them all.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.size_to_input:
        size_session(spark, args.paths[0])
    df = job(spark, *args.paths)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
