"""Run one named job from the command line and write its result as Parquet.

    python -m shelfledger inventory_by_store /data/inventory /data/out/inventory

The job name is any function of ``shelfledger.plans.jobs`` or
``shelfledger.plans.pipeline_jobs``; ``--list`` prints them. The session is
taken from ``spark-submit`` when there is one, else a local one is started.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shelfledger.plans import jobs, pipeline_jobs


def job_functions() -> dict:
    """Every public (spark, folder) job of the two job modules."""
    found = {}
    for module in (jobs, pipeline_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and len(params) == 2:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shelfledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the delivered Parquet tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = job_functions()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder or not args.output:
        parser.error("give a known job name, a data folder and an output folder")
    spark = SparkSession.getActiveSession()
    if spark is None:
        from shelfledger.session import local_session

        spark = local_session()
    available[args.job](spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
