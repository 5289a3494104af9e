"""Command-line conversions: ``python -m strata.cli <command> ...``."""

from __future__ import annotations

import argparse

from strata.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("flights-csv-to-parquet", help="headed flights CSV to typed Parquet")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("listen-log-json", help="JSON Lines event log to Parquet, malformed lines set aside")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("messages-csv", help="';'-separated message CSV to typed Parquet")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--overwrite", action="store_true")

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"strata-{args.command}")
    if args.command == "flights-csv-to-parquet":
        from strata.plans.flights import convert_flights_csv

        out = convert_flights_csv(spark, args.input, args.output, overwrite=args.overwrite)
        print(f"wrote {out.count()} rows to {args.output}")
    elif args.command == "listen-log-json":
        from strata.plans.listen_log import LISTEN_LOG_SCHEMA
        from strata.sources.files import ingest_json_lines

        res = ingest_json_lines(spark, args.input, args.output, args.quarantine, LISTEN_LOG_SCHEMA,
                                overwrite=args.overwrite)
        print(f"wrote {res.rows_written} rows to {args.output}; {res.rows_quarantined} lines quarantined")
    elif args.command == "messages-csv":
        from strata.plans.text import ingest_messages_csv

        out = ingest_messages_csv(spark, args.input, args.output, overwrite=args.overwrite)
        print(f"wrote {out.count()} rows to {args.output}")
    spark.stop()


if __name__ == "__main__":
    main()
