"""CSV folders: positional binding, one header per file, quotes and commas kept whole."""

import os

import pytest

from fixture_rows import lookups, raw_rows
from ticketlens.operators.cleaning import bind_by_position, clean_violations, raw_violations, type_violations
from ticketlens.operators.joins import with_code_definition, with_plate_description, with_state
from ticketlens.schemas import RAW_NAMES, TYPED_NAMES
from ticketlens.sources.tables import normalize_violation_codes


def _line(values):
    out = []
    for v in values:
        if v is None:
            out.append("")
        elif any(ch in v for ch in ',"') or v != v.strip():
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out)


def _row(**fields):
    values = dict.fromkeys(RAW_NAMES)
    values.update(fields)
    return [values[n] for n in RAW_NAMES]


def test_bind_by_position(spark):
    df = spark.createDataFrame([tuple(str(i) for i in range(44))], ", ".join(f"c{i} string" for i in range(44)))
    assert bind_by_position(df).columns == list(RAW_NAMES)
    assert bind_by_position(df, camel_case=True).columns == list(TYPED_NAMES)
    with pytest.raises(ValueError):
        bind_by_position(df.select("c0"))


def test_row_level_joins(spark):
    clean = clean_violations(raw_violations(raw_rows(spark)))
    plates, states, raw_codes = lookups(spark)
    with_desc = with_plate_description(clean, plates)
    assert with_desc.columns == clean.columns + ["description"]
    assert with_desc.count() == 11
    # PA is listed twice, so its one row pairs twice.
    assert with_state(clean, states).filter("registrationState = 'PA'").count() == 2
    defs = with_code_definition(clean, normalize_violation_codes(raw_codes))
    assert defs.filter("definition IS NULL").count() == 1
    assert defs.count() == 12
