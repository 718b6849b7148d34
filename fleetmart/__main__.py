"""Command line: list the jobs, or run one over a folder of input tables.

    python -m fleetmart list
    python -m fleetmart run contract_mart_build /data/lease --output /data/out/contracts
    python -m fleetmart run monthly_fleet_refresh /data/lease --show 20

A job is any public function of ``(spark, source_dir)`` in the plan and
streaming modules. Its result is written to ``--output`` (overwritten, in
``--format``) or its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ("fleetmart.plans.mart", "fleetmart.plans.feeds", "fleetmart.plans.enrichment",
               "fleetmart.plans.refresh", "fleetmart.plans.reports", "fleetmart.plans.usage", "fleetmart.plans.identity",
               "fleetmart.plans.lifetime", "fleetmart.plans.consolidated", "fleetmart.plans.sketches",
               "fleetmart.plans.models", "fleetmart.streaming.jobs")


def jobs() -> dict:
    """Job name -> function, for every public ``(spark, source_dir, ...)`` function."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            returns_frame = returns == "DataFrame" or getattr(returns, "__name__", "") == "DataFrame"
            if list(sig.parameters)[:2] == ["spark", "source_dir"] and returns_frame:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--output", help="write the result here (overwritten)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in sorted(catalog.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from fleetmart.session import build_session
    from fleetmart.sources.sinks import export_dataset

    spark = build_session(args.master)
    result = catalog[args.job](spark, args.source_dir)
    if args.output:
        export_dataset(result, args.output, args.format)
        print(f"{args.job}: written to {args.output}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
