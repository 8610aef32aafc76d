"""Run one job from the command line.

    python -m ledgerline JOB TABLES_DIR [--out PATH] [--format json|parquet|csv] [--show N]

``JOB`` is any job of ``ledgerline.jobs`` (for example ``orders_report`` or
``dropped_rows_audit``); ``TABLES_DIR`` holds ``<table>.parquet`` for the
input tables.  With ``--out`` the result is written to a new folder there,
otherwise the first rows are printed.  Session settings come from
``spark-submit`` / ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerline.jobs import batch, incremental, publishing


def available_jobs() -> dict:
    jobs = {}
    for module in (batch, publishing, incremental):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    for helper in ("tables", "flag_lookup", "publish_root", "four_reports", "yearly_cutoffs"):
        jobs.pop(helper, None)
    return jobs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description="Run one sales reporting job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="json", choices=["json", "parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        if args.format == "json":
            writer = writer.option("ignoreNullFields", "false")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
