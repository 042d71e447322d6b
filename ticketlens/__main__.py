"""Command line for the batch report job: ``python -m ticketlens --help``."""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ticketlens", description="Write the parking-violation count reports.")
    parser.add_argument("--violations-folder", required=True, help="folder of violation CSV files")
    parser.add_argument("--lookup-folder", required=True, help="folder with plates.csv, states.csv and violation_codes.json")
    parser.add_argument("--destination-folder", default=".", help="where the reports are written")
    parser.add_argument("--partition-number", type=int, default=1, help="most files per report")
    parser.add_argument("--codes-path", default=None, help="code list JSON array, if not in the data folder")
    parser.add_argument("--overwrite", action="store_true", help="replace existing reports")
    parser.add_argument("--report", action="append", help="write only this report (may be repeated), for example violation_count_by_year")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from ticketlens.plans.suite import run_report_suite

    spark = SparkSession.builder.appName("ticketlens-reports").getOrCreate()
    paths = run_report_suite(
        spark,
        args.violations_folder,
        args.lookup_folder,
        args.destination_folder,
        args.partition_number,
        args.overwrite,
        args.codes_path,
        only=args.report,
    )
    for p in paths:
        print(p)
    return 0


if __name__ == "__main__":
    sys.exit(main())
