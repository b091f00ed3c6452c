"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files contactflow.zip -m contactflow JOB SOURCE_DIR OUTPUT_DIR
    python -m contactflow --list
    spark-submit ... -m contactflow --step normalize|flatten|merge STORAGE_ROOT RUN_ID

SOURCE_DIR holds the raw tables as Parquet (contacts, contact_pages, db_customer,
db_customer_address, db_address, match_labels). ``--step`` redoes one step of a consolidation
run from the files that the run has under STORAGE_ROOT, and prints its row count. The session comes from spark-submit or
the environment; set ``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from contactflow.plans import history, identity, insights, landing, leads, matching, quality, runs, stages
from contactflow.streaming import jobs as stream_jobs

MODULES = [leads, stages, landing, quality, history, insights, identity, matching, runs, stream_jobs]


def available_jobs() -> dict:
    """Public functions of the job modules whose parameters start with (spark, source_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="contactflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--step", nargs=3, metavar=("STEP", "STORAGE_ROOT", "RUN_ID"), help=f"redo one step of a run: {', '.join(runs.STEPS)}")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.step and args.step[0] not in runs.STEPS:
        parser.error(f"unknown step {args.step[0]}")
    if args.list or not (args.job or args.step):
        for name in sorted(jobs):
            print(f"{name}: {(inspect.getdoc(jobs[name]) or '').splitlines()[0]}")
        return 0
    if args.job and not (args.source_dir and args.output_dir):
        parser.error("job, source_dir and output_dir are required")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"contactflow-{args.job or args.step[0]}").getOrCreate()
    if args.step:
        print(runs.STEPS[args.step[0]](spark, *args.step[1:]))
        return 0
    jobs[args.job](spark, args.source_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
