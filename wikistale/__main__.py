"""Command line: ``python -m wikistale <command> ...`` (submit with spark-submit on a cluster).

Commands
  refresh  DUMP_DIR ROOT          load landed dumps, rebuild and publish all tables under ROOT
  derive   TABLE_DIR ROOT         rebuild and publish the staleness tables from Parquet base tables
  lookup   ROOT TITLE             print the most outdated rows of one category
  query    ROOT SQL               run a read-only query over the published tables
  export   ROOT OUT_DIR           write the most-outdated table as JSON Lines
"""

from __future__ import annotations

import argparse
import sys

from .plans import service
from .plans.derive import rebuild_outdated_tables
from .plans.refresh import full_refresh
from .plans.store import TableStore
from .schema import MOST_OUTDATED_TABLE
from .session import build_session
from .sources.dumps import read_dump_files
from .sources.tables import WikiTables


def _register_published(store: TableStore) -> None:
    for name, path in store.published().items():
        store.spark.read.parquet(path).createOrReplaceTempView(name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wikistale", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh")
    p.add_argument("dump_dir")
    p.add_argument("root")
    p.add_argument("--k", type=int, default=10)
    p = sub.add_parser("derive")
    p.add_argument("table_dir")
    p.add_argument("root")
    p.add_argument("--k", type=int, default=10)
    p = sub.add_parser("lookup")
    p.add_argument("root")
    p.add_argument("title")
    p = sub.add_parser("query")
    p.add_argument("root")
    p.add_argument("sql")
    p.add_argument("--limit", type=int, default=100)
    p = sub.add_parser("export")
    p.add_argument("root")
    p.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        store = TableStore(spark, args.root)
        full_refresh(read_dump_files(spark, args.dump_dir), store, k=args.k)
    elif args.command == "derive":
        store = TableStore(spark, args.root)
        rebuild_outdated_tables(WikiTables.load(spark, args.table_dir), store, k=args.k)
    elif args.command == "lookup":
        store = TableStore(spark, args.root)
        service.outdated_by_category(store.read(MOST_OUTDATED_TABLE), args.title).show(truncate=False)
    elif args.command == "query":
        store = TableStore(spark, args.root)
        _register_published(store)
        service.select(spark, args.sql).show(args.limit, truncate=False)
    elif args.command == "export":
        store = TableStore(spark, args.root)
        service.export_json_records(store.read(MOST_OUTDATED_TABLE), args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
