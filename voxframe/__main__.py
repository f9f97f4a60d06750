"""Run one table-level job from the command line:

    python -m voxframe evaluate_transcripts /data/corpus --out /data/reports/wer

or on a cluster, shipping the package and submitting this file:

    spark-submit --py-files voxframe.zip voxframe/__main__.py evaluate_transcripts /data/corpus --out /data/reports/wer

Without ``--out`` the first rows are printed; ``--explain`` prints the
formatted physical plan instead (jobs that save intermediate tables still
write them while the plan is built). Jobs that need a model
(``predict_logits``, ``evaluate_checkpoints``) are called from Python instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from voxframe.plans import jobs


def job_names() -> list:
    """Jobs that take only (spark, tables_folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        if [p.name for p in params[:2]] == ["spark", "folder"] and len(required) == 2:
            names.append(name)
    return sorted(names)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m voxframe", description="Run one voxframe job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as parquet (a new folder)")
    parser.add_argument("--output", help="folder where a saving or streaming job keeps its tables, "
                        "checkpoints and history; a later run with the same folder goes on from them")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan of the result instead of computing it")
    args = parser.parse_args(argv)
    job, settings = getattr(jobs, args.job), {}
    if args.output:
        if "output" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} saves nothing of its own; use --out for its result")
        settings["output"] = args.output

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"voxframe {args.job}").getOrCreate()
    result = job(spark, args.tables, **settings)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
