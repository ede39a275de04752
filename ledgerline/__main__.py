"""Run one report over a folder of shop tables from the command line.

    python -m ledgerline monthly_revenue_trend /data/shop --show 30
    python -m ledgerline rfm_segments /data/shop --out /data/reports/rfm_segments
    python -m ledgerline kpi_summary /data/shop --start 2025-01-01 --region Pacific --region Central
    python -m ledgerline --list

The session comes from ``build_session``; pass ``--master`` to run locally.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline.model import SalesFilter
from ledgerline.plans import (approx, baskets, conform, dashboard, forecasts, jobs, operations, products,
                              quality, retention, revenue, rfm)
from ledgerline.sources import shop_files
from ledgerline.streaming import ingest, views

MODULES = (revenue, products, baskets, retention, rfm, forecasts, dashboard, operations, quality, approx, conform,
           jobs, shop_files, ingest, views)


def reports() -> dict[str, object]:
    """Public functions that take ``(spark, folder)`` and return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (name.startswith("_") or not inspect.isfunction(fn)
                    or fn.__module__ != module.__name__):
                continue
            target = getattr(fn, "__wrapped__", None)
            params = list(inspect.signature(target or fn).parameters.values())
            leading = 1 if target is not None else 2
            if target is None and [p.name for p in params[:2]] != ["spark", "folder"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[leading:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?", help="report name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--start", help="first order date of a dashboard report, as 2025-01-31")
    parser.add_argument("--end", help="last order date of a dashboard report")
    parser.add_argument("--region", action="append", help="customer region to keep; repeatable")
    parser.add_argument("--category", action="append", help="product category to keep; repeatable")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return 0
    if args.report not in available or not args.folder:
        parser.error(f"unknown report {args.report!r} or missing folder; see --list")
    options = {}
    if args.start or args.end or args.region or args.category:
        if "f" not in inspect.signature(available[args.report]).parameters:
            parser.error(f"{args.report} takes no dates, regions or categories")
        options["f"] = SalesFilter(args.start, args.end, args.region, args.category)
    from ledgerline.session import build_session
    spark = build_session(f"ledgerline-{args.report}", master=args.master)
    result = available[args.report](spark, args.folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
