"""Command line: run one job over a data folder and print or save its result.

    python -m shoplake daily_retail_run --data /data/shop --as-of "2024-07-01 00:00:00"
    python -m shoplake customer_360 --data /data/shop --out /data/out/customer_360
    python -m shoplake --list
"""

from __future__ import annotations

import argparse
import inspect

from shoplake.plans import (drift_jobs, feature_jobs, mart_jobs, model_jobs, monitoring,
                            pipeline, quality_jobs, stream_jobs, sync_jobs)
from shoplake.session import build_session

_MODULES = [mart_jobs, quality_jobs, feature_jobs, model_jobs, drift_jobs, sync_jobs,
            monitoring, stream_jobs, pipeline]


def available_jobs() -> dict:
    """Job name -> function of (spark, data_dir, ...), from the ``*_job`` entry points."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[:-len("_job")]] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="shoplake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("--data", help="folder holding one Parquet file per source table")
    parser.add_argument("--as-of", help="snapshot time replacing the wall clock")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the launcher")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34} {doc[0] if doc else ''}")
        return
    if not args.data:
        parser.error("--data is required")
    fn = jobs[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = build_session(args.master, app_name=f"shoplake-{args.job}")
    result = fn(spark, args.data, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
