"""Run one job from the command line (``python -m reelflow`` or ``spark-submit``).

    python -m reelflow daily_report /data/tables --days 2024-04-01,2024-04-02 --output /out/report
    python -m reelflow refresh_daily_metrics /data/tables --show 20
    python -m reelflow list

The job's result is written as Parquet to ``--output`` or printed with
``--show``.  Jobs that write tables put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from .plans import lookups, messages, metrics, periods, publishing, repairs, rollups, streams, tables, viewing
from .session import build_session

JOB_MODULES = [metrics, rollups, messages, tables, streams, publishing, repairs, lookups, periods, viewing]


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, source_dir, ...) and returns a DataFrame."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "source_dir"] and sig.return_annotation == "DataFrame"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--days", help="comma-separated UTC days (yyyy-mm-dd) for jobs that take days")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; try 'list'")
    spark = build_session(args.master)
    kwargs = {}
    if args.days:
        if "days" not in inspect.signature(jobs[args.job]).parameters:
            parser.error(f"{args.job} does not take --days")
        kwargs["days"] = [dt.date.fromisoformat(d.strip()) for d in args.days.split(",")]
    result = jobs[args.job](spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
