"""Command line: run a query or a publishing job over a folder of tables.

    python -m ordercraft list
    python -m ordercraft run customer_spend_eur --root /data/tables [--out /data/reports/spend] [--show 20]
    python -m ordercraft ingest  --root /data/tables --warehouse /data/wh
    python -m ordercraft clean   --warehouse /data/wh [--strict]
    python -m ordercraft merge   --root /data/tables --warehouse /data/wh
    python -m ordercraft refresh --root /data/tables --warehouse /data/wh

``ingest`` lands ``order_pages``; ``clean`` rebuilds ``orders_clean`` from the
landed raw table; ``refresh`` reloads rates from ``rate_payloads``, rebuilds the
EUR reports over the published clean table (or the raw table when none is
published yet) and logs the run.
"""

from __future__ import annotations

import argparse
import sys

from ordercraft.plans import jobs as J
from ordercraft.plans.catalog import jobs
from ordercraft.session import get_session
from ordercraft.sources.pages import land_pages
from ordercraft.sources.store import is_snapshot_table, read_input, read_table, replace_table


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="ordercraft", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name")
    run.add_argument("--root", required=True)
    run.add_argument("--out", help="publish the result as a table here")
    run.add_argument("--show", type=int, default=20)
    ing = sub.add_parser("ingest", help="land the fetched order pages")
    ing.add_argument("--root", required=True)
    ing.add_argument("--warehouse", required=True)
    mrg = sub.add_parser("merge", help="append the new pages' clean lines to the clean table")
    mrg.add_argument("--root", required=True)
    mrg.add_argument("--warehouse", required=True)
    cln = sub.add_parser("clean", help="rebuild the clean line table")
    cln.add_argument("--warehouse", required=True)
    cln.add_argument("--strict", action="store_true")
    ref = sub.add_parser("refresh", help="daily refresh of rates and reports")
    ref.add_argument("--root", required=True)
    ref.add_argument("--warehouse", required=True)
    for p in (run, ing, mrg, cln, ref):
        p.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {summary[0] if summary else ''}")
        return 0
    spark = get_session(master=args.master)
    if args.command == "run":
        df = jobs()[args.name](spark, args.root)
        if args.out:
            replace_table(df, args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "ingest":
        result = J.ingest_pages(spark, read_input(spark, args.root, "order_pages"), args.warehouse)
        print(f"landed {result.rows} lines; snapshot {result.snapshot}")
    elif args.command == "merge":
        new_raw = land_pages(read_input(spark, args.root, "order_pages"))
        print(f"appended {J.merge_into_clean(spark, new_raw, args.warehouse)} new clean lines")
    elif args.command == "clean":
        J.publish_clean(spark, read_table(spark, J.table(args.warehouse, "orders_raw")), args.warehouse, args.strict)
    elif args.command == "refresh":
        payloads = read_input(spark, args.root, "rate_payloads")
        clean_table = J.table(args.warehouse, "orders_clean")
        if is_snapshot_table(spark, clean_table):
            J.refresh(spark, None, payloads, args.warehouse, clean=read_table(spark, clean_table))
        else:
            J.refresh(spark, read_table(spark, J.table(args.warehouse, "orders_raw")), payloads, args.warehouse)
    return 0


if __name__ == "__main__":
    sys.exit(main())
