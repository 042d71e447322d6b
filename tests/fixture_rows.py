"""Small hand-built violation rows covering the dirty cases cleaning must handle.

All values are made up for the tests.
"""

from ticketlens.schemas import RAW_NAMES

# summons, state, plate type, issue date, code, street code 1, description, vehicle year
EDGE_ROWS = [
    ("1001", "NY", "PAS", "01/15/2019", "21", "10", "Sweep", "2015"),  # ordinary row
    ("1002", "NY", "COM", "12/31/2018", "21", "10", None, "2015"),  # description becomes NA
    ("1003", "NJ", "PAS", "07/01/2018", "38", "10", "Meter", "2015"),  # repeated row
    ("1003", "NJ", "PAS", "07/01/2018", "38", "10", "Meter", "2015"),  # repeated row
    (None, "NY", "PAS", "03/03/2017", "21", "10", "Sweep", "2015"),  # null summons: rejected
    ("1006", "99", "999", "02/29/2016", "99", "10", "Other", "2015"),  # leap day, matches no lookup
    ("1007", "NY", "SRF", "01/01/2014", "37", "10", "Meter", "2015"),  # first day in range
    ("1008", "PA", "PAS", "12/31/2013", "21", "10", "Sweep", "2015"),  # below range; PA listed twice
    ("1009", "NY", "PAS", "01/01/2020", "14", "10", "Stand", "2015"),  # above range; null label
    ("1010", "NY", "PAS", "02/30/2018", "21", "10", "Sweep", "2015"),  # impossible date: null year
    ("1011", None, None, None, None, None, None, None),  # null keys
    ("1012", "NY", "PAS", "7/4/2015", "21", "10", "Sweep", "2015"),  # one-digit date fields
    ("1013", "NY", "COM", "07/04/2015 12:00:00 AM", "38", "10", "Meter", "2015"),  # trailing text
    ("1014", "NY", "PAS", "05/05/2017", "XX", "10", "Sweep", "2015"),  # bad code: rejected
    ("1015", "NY", "PAS", "05/05/2016", "21", "bad", "Sweep", "2015"),  # bad number elsewhere: kept
    ("1016", "ny", "pas", "06/30/2019", "21", "10", "Sweep", "2015"),  # keys are case-sensitive
    (" 1017 ", "NJ", "PAS", "", "21", "", "", "UNK"),  # bad vehicle year: rejected
    ("10x8", "NJ", "PAS", "01/01/2015", "21", "10", "Sweep", "2015"),  # bad summons: rejected
]

PLATES = [("PAS", "Passenger"), ("SRF", "Passenger"), ("COM", "Commercial"), ("MOT", "Motorcycle")]
STATES = [("NY", "New York"), ("NJ", "New Jersey"), ("PA", "Pennsylvania"), ("PA", "Pennsylvania"), ("CT", "Connecticut")]
# code, definition (the two fine columns are "50")
CODES = [("21", "Cleaning"), ("37", "Meter"), ("38", "Meter"), ("14", None), ("37-38", "Range")]


def raw_rows(spark, rows=EDGE_ROWS, source_file="parking_fy2019_000_00.csv"):
    """Rows as the raw 43 text fields plus source_file; unlisted fields are empty."""
    out = []
    for sn, state, ptype, date, code, street, desc, vyear in rows:
        values = {n: "" for n in RAW_NAMES}
        values.update(
            summons_number=sn,
            registration_state=state,
            plate_type=ptype,
            issue_date=date,
            violation_code=code,
            street_code1=street,
            violation_description=desc,
            vehicle_year=vyear,
            plate_id="P" + (sn or "x").strip(),
        )
        out.append(tuple(values[n] for n in RAW_NAMES) + (source_file,))
    schema = ", ".join(f"{n} string" for n in RAW_NAMES) + ", source_file string"
    return spark.createDataFrame(out, schema)


def lookups(spark):
    plates = spark.createDataFrame(PLATES, "plateType string, description string")
    states = spark.createDataFrame(STATES, "code string, state string")
    raw_codes = spark.createDataFrame(
        [("50", c, d, "50") for c, d in CODES],
        "all_other_areas string, code string, definition string, manhattan_96th_st_below string",
    )
    return plates, states, raw_codes
