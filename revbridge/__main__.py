"""Command line: land extracts, rebuild the marts, refresh incrementally or run the checks.

    python -m revbridge land    --extracts DIR --raw DIR
    python -m revbridge refresh --raw DIR --marts DIR [--start 2023-01-01 --end 2024-12-01]
    python -m revbridge months  --raw DIR --marts DIR --refresh-month 2024-07-01 [--start ... --end ...]
    python -m revbridge checks  --raw DIR [--start ... --end ...]
    python -m revbridge close   --raw DIR --marts DIR [--run-date 2025-01-31]
    python -m revbridge stored  --marts DIR

``close`` publishes the monthly bridge only if it reconciles, ``stored`` checks the marts as they stand; both end
with an error if anything is wrong.

Spark settings (master, memory, ``spark.checkpoint.dir``) come from the
usual ``spark-submit`` options or ``SPARK_CONF`` files.
"""

from __future__ import annotations

import argparse

from revbridge.plans.checks import checked_datasets, quality_report
from revbridge.plans.close import DEFAULT_RUN_DATE, close_month
from revbridge.plans.incremental import refresh_detail_months
from revbridge.plans.model import RevenueModel
from revbridge.plans.refresh import full_refresh
from revbridge.plans.stored_checks import check_stored_marts, require_sound_marts
from revbridge.session import build_session, pin_table
from revbridge.settings import DEFAULT_END_MONTH, DEFAULT_START_MONTH
from revbridge.sources import read_raw
from revbridge.sources.extracts import land_raw


def main(argv=None) -> None:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="revbridge", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="land CSV extracts as raw Parquet tables")
    land.add_argument("--extracts", required=True)
    land.add_argument("--raw", required=True)
    for name, text in (("refresh", "rebuild the five marts, then run the checks"),
                       ("months", "refresh stored detail months from a month on"),
                       ("checks", "run the 55 declared checks")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--raw", required=True)
        p.add_argument("--start", default=str(DEFAULT_START_MONTH))
        p.add_argument("--end", default=str(DEFAULT_END_MONTH))
        if name != "checks":
            p.add_argument("--marts", required=True)
        if name == "months":
            p.add_argument("--refresh-month", required=True)
    close = sub.add_parser("close", help="check and publish the monthly bridge up to the last full month")
    close.add_argument("--raw", required=True)
    close.add_argument("--marts", required=True)
    close.add_argument("--run-date", default=str(DEFAULT_RUN_DATE))
    stored = sub.add_parser("stored", help="check the stored marts without rebuilding them")
    stored.add_argument("--marts", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "land":
        land_raw(spark, args.extracts, args.raw).show(truncate=False)
        return
    if args.command == "close":
        close_month(read_raw(spark, args.raw), f"{args.marts.rstrip('/')}/close", args.run_date).show(120)
        return
    if args.command == "stored":
        report = pin_table(check_stored_marts(spark, args.marts), "stored-checks")
        report.show(truncate=False)
        require_sound_marts(report)
        return
    model = RevenueModel.load(spark, args.raw, args.start, args.end)
    if args.command == "refresh":
        counts, report = full_refresh(model, args.marts)
        counts.show(truncate=False)
        report.where("status <> 'pass'").show(60, truncate=False)
    elif args.command == "months":
        refresh_detail_months(model, args.marts, args.refresh_month)
    else:
        quality_report(checked_datasets(model, pin=True)).show(60, truncate=False)


if __name__ == "__main__":
    main()
