"""Command line: run one job over a data folder and write its result as Parquet.

    python -m tessera list
    python -m tessera recommend_friends --data /data/tables --out /data/out/recs --set targets=[1,2,3]
    python -m tessera ingest_ratings --data /data/raw/ratings --out /data/ingested/ratings

Without ``--out`` the first rows are printed. Ingest jobs read raw text files from ``--data`` and
write ``clean`` and ``quarantine`` tables below ``--out``. ``--set`` takes Python literals. The
session comes from ``spark-submit`` (or a local one when run directly).
"""

from __future__ import annotations

import argparse
import ast
import sys

from tessera.plans import graph, ingest, ml, ratings, streams


def jobs() -> dict:
    """Every job of the plans modules, by name (the function name without ``_job``)."""
    found = {}
    for module in (graph, ratings, ml, streams):
        for name in dir(module):
            if name.endswith("_job"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def ingest_jobs() -> dict:
    """The ingest jobs: read raw files from a folder, write clean and quarantine tables."""
    return {name: getattr(ingest, name) for name in dir(ingest) if name.startswith("ingest_")}


def _params(pairs: list[str]) -> dict:
    out = {}
    for p in pairs:
        key, _, value = p.partition("=")
        try:
            out[key] = ast.literal_eval(value)
        except (ValueError, SyntaxError):
            out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description="Run one tessera job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--data", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="folder to write the result to (Parquet)")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE", help="job parameter")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    registry = jobs()
    loaders = ingest_jobs()
    if args.job == "list":
        for name in sorted({**registry, **loaders}):
            fn = registry.get(name) or loaders[name]
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry and args.job not in loaders:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    if not args.data:
        parser.error("--data is required")
    if args.job in loaders and not args.out:
        parser.error("ingest jobs need --out")

    from pyspark.sql import SparkSession

    from tessera.session import local_session

    spark = SparkSession.getActiveSession() or local_session()
    if args.job in loaders:
        loaders[args.job](spark, args.data, args.out, **_params(args.set))
        return 0
    df = registry[args.job](spark, args.data, **_params(args.set))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
