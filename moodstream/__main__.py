"""Command line: run one job over a tables folder and write its result.

    spark-submit --py-files moodstream.zip moodstream/__main__.py train_bow_model /data/tables \
        --out /data/reports/bow
    python -m moodstream label_distribution /data/tables --show

Jobs are the functions of (spark, tables_dir) in ``moodstream.plans`` and
``moodstream.streaming.jobs``; ``--list`` prints their names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from moodstream.plans import corpus, features, ingest, models, progress, quality
from moodstream.streaming import jobs as streams

MODULES = [corpus, features, ingest, models, progress, quality, streams]

# Functions of (spark, tables_dir) that load inputs for other jobs rather than compute a result.
INPUT_LOADERS = {"labeled_posts", "raw_posts", "authors", "envelopes", "complete_corpus",
                 "current_authors", "envelope_stream", "scored_stream", "training_rows", "bow_model",
                 "model_path", "quarantine_labels"}


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and name not in INPUT_LOADERS and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moodstream", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"moodstream {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
