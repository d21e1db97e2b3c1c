"""Command-line launcher for spark-submit.

    spark-submit trendlake/__main__.py refresh --raw <raw folder> --lake <lake root>
    spark-submit trendlake/__main__.py query <name> --raw <raw folder> --out <folder>

``refresh`` rebuilds the categories, cleansed statistics, analytics table
and trend report under a fixed lake root, registered in the databases
``cleansed`` and ``analytics``; with ``--with-reports`` it also stores the
current rows and publishes the dashboard reports from them. ``query`` runs one query over the raw
folder and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys


def _queries() -> dict:
    from trendlake.plans import approx, categories, maintenance, notices, pipelines, quality, reports

    found = {}
    for module in (pipelines, reports, categories, notices, quality, approx, maintenance):
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from trendlake.plans.pipelines import Lake, refresh_lake
    from trendlake.session import build_session

    parser = argparse.ArgumentParser(prog="trendlake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild the lake under a fixed root")
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--with-reports", action="store_true", help="also store the current rows and publish the dashboard reports")
    query = sub.add_parser("query", help="run one query and write its result")
    query.add_argument("name", choices=sorted(_queries()))
    query.add_argument("--raw", required=True)
    query.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session("trendlake-" + args.command)
    if args.command == "refresh":
        lake = Lake(root=args.lake).create(spark)
        refresh_lake(spark, lake, args.raw)
        if args.with_reports:
            from trendlake.operators.statistics import typed_observations
            from trendlake.plans.dashboard import publish_reports
            from trendlake.plans.maintenance import create_current_table
            from trendlake.sources import tables

            typed = typed_observations(tables.trending_rows(spark, args.raw))
            current = create_current_table(spark, typed, f"{lake.db('cleansed')}.current_statistics", lake.path("cleansed", "current_statistics"))
            publish_reports(spark, lake, current)
    else:
        _queries()[args.name](spark, args.raw).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
