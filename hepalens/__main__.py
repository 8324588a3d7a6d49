"""Run one job over a dataset folder and write its result.

    python -m hepalens hepalens.plans.records:value_ranges /data/lab /out/ranges --format csv
    spark-submit --py-files hepalens.zip hepalens/__main__.py hepalens.plans.analytics:cohort_kpis /data/lab /out/kpis

The session's settings come from the launcher.  Jobs that save models,
reports or stream state need ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def run(job: str, tables_dir: str, output: str, fmt: str = "parquet") -> str:
    """Run ``module:function`` over ``tables_dir`` and write the result to ``output`` (replacing it)."""
    module_name, _, func_name = job.partition(":")
    fn = getattr(importlib.import_module(module_name), func_name)
    spark = SparkSession.builder.appName(f"hepalens {func_name}").getOrCreate()
    writer = fn(spark, tables_dir).write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(output)
    return output


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hepalens", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module:function of a job, e.g. hepalens.plans.analytics:cohort_kpis")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    run(args.job, args.tables_dir, args.output, args.format)


if __name__ == "__main__":
    main()
