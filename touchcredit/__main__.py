"""Command line for the batch jobs, for use with spark-submit or python -m.

    python -m touchcredit run-attribution --root ROOT --output DIR [--start-date D --end-date D]
    python -m touchcredit run-external --root ROOT --url URL --conv-type-id ID --output DIR [--start-date D --end-date D]
    python -m touchcredit reattribute-period --root ROOT --output DIR --start-date D --end-date D
    python -m touchcredit export-touchpoints --root ROOT --output DIR [--start-date D --end-date D]
    python -m touchcredit ingest-responses --root ROOT
    python -m touchcredit repair-credit --root ROOT
    python -m touchcredit journey-stats --root ROOT
    python -m touchcredit ensure-tables --root ROOT

run-external takes the scorer's key from the environment variable SCORER_API_KEY.
"""

from __future__ import annotations

import argparse
import logging
import os

from touchcredit.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchcredit")
    sub = parser.add_subparsers(dest="command", required=True)
    ranged = [("run-attribution", "credit new orders with the built-in model and refresh the report", False),
              ("run-external", "credit new orders with a scorer behind HTTP and refresh the report", False),
              ("reattribute-period", "credit all orders of a period afresh and refresh the report", True),
              ("export-touchpoints", "write the requests of uncredited orders as JSON lines", False)]
    for name, text, dates in ranged:
        command = sub.add_parser(name, help=text)
        command.add_argument("--root", required=True)
        command.add_argument("--output", required=name == "export-touchpoints", help="folder for the exported files")
        command.add_argument("--start-date", required=dates)
        command.add_argument("--end-date", required=dates)
        if name == "run-external":
            command.add_argument("--url", required=True)
            command.add_argument("--conv-type-id", required=True)
    for name, text in [("ingest-responses", "load archived scorer responses into stored credit"),
                       ("repair-credit", "load archived responses and mend orders with broken credit"),
                       ("journey-stats", "print journey statistics"),
                       ("ensure-tables", "create missing tables empty")]:
        sub.add_parser(name, help=text).add_argument("--root", required=True)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    from touchcredit.plans import jobs
    from touchcredit.sources.http import HttpScorer
    from touchcredit.sources.tables import ensure_tables

    spark = build_session()
    if args.command == "run-attribution":
        jobs.run_attribution(spark, args.root, args.output, args.start_date, args.end_date).show(20, False)
    elif args.command == "run-external":
        scorer = HttpScorer(args.url, os.environ["SCORER_API_KEY"], args.conv_type_id)
        jobs.run_attribution_external(spark, args.root, scorer, args.output, args.start_date, args.end_date).show(20, False)
    elif args.command == "reattribute-period":
        jobs.reattribute_period(spark, args.root, args.start_date, args.end_date, args.output).show(20, False)
    elif args.command == "export-touchpoints":
        rows = jobs.export_touchpoints(spark, args.root, args.output, args.start_date, args.end_date)
        print(rows.count(), "touchpoints written")
    elif args.command == "ingest-responses":
        print(jobs.ingest_scorer_responses(spark, args.root).count(), "stored credit rows")
    elif args.command == "repair-credit":
        print(jobs.repair_scorer_credit(spark, args.root).count(), "stored credit rows")
    elif args.command == "journey-stats":
        jobs.run_journey_stats(spark, args.root).show(1, False, vertical=True)
    else:
        ensure_tables(spark, args.root).show(20, False)


if __name__ == "__main__":
    main()
