"""The batch report job: violation CSV files and lookups in, 23 JSON reports out.

Inputs:

* a folder of violation CSV files (43 positional fields, one header each);
* a lookup folder holding ``plates.csv`` (plate type, description),
  ``states.csv`` (code, state) and the code list, a JSON array saved as
  ``violation_codes.json`` (or given by ``codes_path``).

Run it from the command line with ``python -m ticketlens`` (see ``--help``),
or call :func:`run_report_suite` with a session.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession

from ticketlens.operators.cleaning import clean_violations
from ticketlens.plans.reports import write_report_suite
from ticketlens.sources.csv import read_plate_types_csv, read_states_csv, read_violation_csv
from ticketlens.sources.json import read_violation_codes_json
from ticketlens.sources.tables import normalize_violation_codes


def run_report_suite(
    spark: SparkSession,
    violations_folder: str,
    lookup_folder: str,
    destination: str = ".",
    partitions: int = 1,
    overwrite: bool = False,
    codes_path: str | None = None,
    csv_options: dict | None = None,
    only: Collection[str] | None = None,
) -> list[str]:
    """Load, clean and count once, then write every report, or those named in ``only``; returns the written paths."""
    lookups = lookup_folder.rstrip("/")
    raw = read_violation_csv(spark, violations_folder, **(csv_options or {}))
    plates = read_plate_types_csv(spark, f"{lookups}/plates.csv")
    states = read_states_csv(spark, f"{lookups}/states.csv")
    codes = normalize_violation_codes(read_violation_codes_json(spark, codes_path or f"{lookups}/violation_codes.json"))
    return write_report_suite(clean_violations(raw), plates, states, codes, destination, partitions, overwrite, only=only)
