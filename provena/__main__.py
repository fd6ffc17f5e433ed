"""Command line: list the queries, or run one over a folder of tables.

    python -m provena list
    python -m provena run score_directory /data/desk --out /data/out/scorecard
    python -m provena run search_page /data/desk --show 20
"""

from __future__ import annotations

import argparse
import uuid

from provena.plans.registry import QUERIES
from provena.session import build_session
from provena.sources.sinks import write_snapshot


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="provena")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list query names")
    run = sub.add_parser("run", help="run one query over a folder of tables")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("folder", help="folder holding <table>.parquet datasets")
    run.add_argument("--out", help="write the result as a new Parquet table here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(QUERIES):
            print(name)
        return
    spark = build_session(args.master)
    df = QUERIES[args.name][0](spark, args.folder)
    if args.out:
        write_snapshot(df, args.out, uuid.uuid4().hex)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
