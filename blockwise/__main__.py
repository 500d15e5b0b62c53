"""Run one query or job by name and write its result as Parquet (or show it).

    python -m blockwise list
    python -m blockwise block_stats /data/intensity --out /data/out/block_stats
    python -m blockwise daily_alerts /data/intensity --show 20

Names are the plan functions in ``blockwise.plans``; each reads the tables in the data folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from blockwise.plans import blocks, jobs, readings, responses, runs, storage

_MODULES = (readings, blocks, responses, runs, storage, jobs)


def available() -> dict:
    """Plan functions taking ``(spark, data_dir)``, by name."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m blockwise")
    parser.add_argument("name", help="query or job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    plans = available()
    if args.name == "list":
        print("\n".join(sorted(plans)))
        return 0
    if args.name not in plans or not args.data_dir:
        parser.error(f"unknown name {args.name!r} or missing data folder; try 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"blockwise-{args.name}").getOrCreate()
    df = plans[args.name](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
