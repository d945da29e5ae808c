"""Command line: run the order job, merge or stream the change feed, or show a report.

    python -m basketry refresh --source DIR [--format parquet|csv] [--warehouse DIR] [--database NAME]
    python -m basketry merge   --source DIR [--format parquet|csv] [--warehouse DIR] [--database NAME]
    python -m basketry stream  --changes PATH [--warehouse DIR] [--database NAME] [--continuous 1 minute]
    python -m basketry report NAME --source DIR [--rows 20]
    python -m basketry explain NAME --source DIR

Under spark-submit the cluster's master and settings apply; ``--master``
overrides them for a local run.
"""

from __future__ import annotations

import argparse
import inspect

from basketry.plans import layers
from basketry.plans import queries as Q
from basketry.session import build_session
from basketry.sources import raw
from basketry.sources.warehouse import Warehouse
from basketry.streaming import order_changes


def _reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(Q, inspect.isfunction)
        if fn.__module__ == Q.__name__ and not name.startswith("_") and name != "default_warehouse"
    }


def _warehouse(spark, args) -> Warehouse:
    if args.warehouse:
        return Warehouse(spark, args.warehouse, database=args.database)
    return Q.default_warehouse(spark, args.source)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    for command in ("refresh", "merge"):
        p = sub.add_parser(command)
        p.add_argument("--source", required=True, help="folder of raw exports, one file per table")
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the exports")
        p.add_argument("--warehouse", help="folder of stored tables")
        p.add_argument("--database", default="basketry")

    p = sub.add_parser("stream")
    p.add_argument("--changes", required=True, help="change-feed folder or file")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--database", default="basketry")
    p.add_argument("--checkpoint-name", default="order_changes")
    p.add_argument("--continuous", metavar="INTERVAL", help="keep running with this trigger interval")
    p.add_argument("--state-store", choices=["rocksdb"], help="state store for a new checkpoint")

    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(_reports()))
    p.add_argument("--source", required=True)
    p.add_argument("--rows", type=int, default=20)

    p = sub.add_parser("explain", help="print a job's formatted physical plan")
    p.add_argument("name", choices=sorted(_reports()))
    p.add_argument("--source", required=True)

    args = parser.parse_args(argv)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)

    if args.command == "refresh":
        layers.full_refresh(spark, args.source, _warehouse(spark, args), fmt=args.format).show(truncate=False)
    elif args.command == "merge":
        warehouse = _warehouse(spark, args)
        rows = layers.merge_order_changes(warehouse, raw.read_order_changes(spark, args.source, args.format))
        print(f"silver_orders now holds {rows} rows")
    elif args.command == "stream":
        warehouse = Warehouse(spark, args.warehouse, database=args.database)
        options = {"checkpoint_name": args.checkpoint_name, "state_store": args.state_store}
        if args.continuous:
            order_changes.start_order_changes_merge(
                spark, args.changes, warehouse, available_now=False, processing_time=args.continuous, **options
            ).awaitTermination()
        else:
            order_changes.run_until_drained(spark, args.changes, warehouse, **options)
    elif args.command == "explain":
        _reports()[args.name](spark, args.source).explain(mode="formatted")
    else:
        _reports()[args.name](spark, args.source).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
