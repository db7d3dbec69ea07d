"""Command line: run one job over a snapshot folder.

    python -m haulage <job> <snapshot folder> [--out <folder>] [--show N] [--master local[*]]

Report and listing jobs print their first rows (or write them as Parquet with --out);
change jobs with --out write the next tables and the rejects there; streaming jobs take
--out as their state folder. ``python -m haulage --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from haulage.plans import changes, history, listings, nightly, outputs, planning, quality, reports, streams

MODULES = (reports, listings, quality, changes, history, outputs, planning, streams, nightly)


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    found["apply_api_requests"] = nightly.apply_api_requests_job
    found.pop("apply_api_requests_job", None)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m haulage", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", default=None, help="output, next-state or stream state folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--master", default=None, help="Spark master for a local run (default: the cluster's)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    from pyspark.sql import SparkSession

    from haulage.session import CLUSTER_CONF, build_session, ensure_checkpoint_dir
    if args.master:
        spark = build_session(args.master)
    else:
        builder = SparkSession.builder.appName(f"haulage-{args.job}")
        for key, value in CLUSTER_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
        ensure_checkpoint_dir(spark)
    fn = available[args.job]
    params = inspect.signature(fn).parameters
    if args.out and "out_dir" in params:
        result = fn(spark, args.folder, out_dir=args.out)
    elif args.out and "state_dir" in params:
        result = fn(spark, args.folder, state_dir=args.out)
    else:
        result = fn(spark, args.folder)
    if args.out and "out_dir" not in params and "state_dir" not in params:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
