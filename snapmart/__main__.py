"""Run one job from the command line.

    python -m snapmart orders.cancelled_by_country /data/extract --out /data/results/q1
    python -m snapmart --list

A job is named ``<module>.<function>`` within ``snapmart.plans`` (or
``streaming.<function>`` for a job that reads a stream). Without ``--out`` the
first rows are printed; with it the result is written in ``--format``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from snapmart import plans, streaming

def _jobs() -> dict[str, object]:
    found = {}
    modules = [(f"snapmart.plans.{m.name}", m.name) for m in pkgutil.iter_modules(plans.__path__)]
    modules += [(f"snapmart.streaming.{m.name}", "streaming") for m in pkgutil.iter_modules(streaming.__path__)]
    for path, short in modules:
        mod = importlib.import_module(path)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != path or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if (
                [p.name for p in params[:2]] == ["spark", "source_dir"]
                and all(p.default is not inspect.Parameter.empty for p in params[2:])
                and sig.return_annotation in ("DataFrame", "'DataFrame'")
            ):
                found[f"{short}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m snapmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="<module>.<function>, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:55s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; see --list")

    from pyspark.sql import SparkSession

    from snapmart.session import temporary_tables, tune

    spark = tune(SparkSession.builder.appName(f"snapmart {args.job}").getOrCreate())
    with temporary_tables():
        result = jobs[args.job](spark, args.source_dir)
        if args.out:
            result.write.format(args.format).mode("errorifexists").save(args.out)
        else:
            result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
