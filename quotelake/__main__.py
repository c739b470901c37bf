"""Command line: run a scheduled refresh or any named query.

    python -m quotelake refresh --tables DIR --out DIR [--load-id N] [--basis ingest|quote] [--incremental]
    python -m quotelake query NAME --tables DIR [--out DIR] [--show N]
    python -m quotelake list
"""

from __future__ import annotations

import argparse
import inspect
import sys
import time


def _catalog_queries() -> dict:
    from quotelake import catalog

    return {
        name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quotelake")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="ingest landed files into bronze and rebuild silver and gold")
    ref.add_argument("--tables", required=True, help="folder with quote_files, quote_lines and bronze tables")
    ref.add_argument("--out", required=True, help="folder for the bronze, silver, gold and report tables")
    ref.add_argument("--load-id", type=int, default=int(time.strftime("%Y%m%d%H%M")))
    ref.add_argument("--basis", choices=["ingest", "quote"], default="ingest")
    ref.add_argument("--incremental", action="store_true",
                     help="merge only new loads into silver and recompute only the days they touch")
    q = sub.add_parser("query", help="run one named query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", help="write the result here as Parquet instead of showing it")
    q.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_catalog_queries().items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0

    from quotelake.session import build_session, read_table

    spark = build_session("quotelake")
    if args.command == "refresh":
        from quotelake.plans import layers

        files, lines = read_table(spark, args.tables, "quote_files"), read_table(spark, args.tables, "quote_lines")
        out = args.out.rstrip("/")
        if args.incremental:
            from quotelake.plans.merges import incremental_refresh

            gold = incremental_refresh(spark, files, lines, f"{out}/bronze", f"{out}/silver", f"{out}/gold",
                                       f"{out}/reports", args.load_id)
            print(f"gold rows {gold.count()}")
            return 0
        result = layers.full_refresh(spark, files, lines, f"{out}/bronze", f"{out}/silver", f"{out}/gold",
                                     f"{out}/reports", args.load_id, args.basis)
        print(f"ingested {result.ingest.counts}, silver {result.silver}, gold rows {result.gold_rows}")
        return 0
    queries = _catalog_queries()
    if args.name not in queries:
        print(f"unknown query {args.name!r}; see 'python -m quotelake list'", file=sys.stderr)
        return 2
    df = queries[args.name](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
