"""Schemas of every table the jobs read or write.

One field table describes the 43 positional fields of a violations CSV line.
All other violation schemas (raw text, typed, clean, feed) are derived from it,
so a field is declared exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    source: str  # snake_case name as delivered (CSV position order, feed field name)
    name: str  # camelCase name in the typed and clean tables
    kind: str  # "long", "int" or "string": the type a CSV value is read as
    kept: bool  # kept in the clean table
    in_feed: bool  # also delivered by the JSON feed


_TYPES = {"long": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}

# The 43 fields of a violations CSV line, in file order, with their declared
# reading type, whether cleaning keeps them, and whether the JSON feed carries them.
VIOLATION_FIELDS: tuple[Field, ...] = (
    Field("summons_number", "summonsNumber", "long", True, True),
    Field("plate_id", "plateId", "string", True, True),
    Field("registration_state", "registrationState", "string", True, True),
    Field("plate_type", "plateType", "string", True, True),
    Field("issue_date", "issueDate", "string", True, True),
    Field("violation_code", "violationCode", "int", True, True),
    Field("vehicle_body_type", "vehicleBodyType", "string", True, True),
    Field("vehicle_make", "vehicleMake", "string", True, True),
    Field("issuing_agency", "issuingAgency", "string", True, True),
    Field("street_code1", "streetCode1", "int", False, True),
    Field("street_code2", "streetCode2", "int", False, True),
    Field("street_code3", "streetCode3", "int", False, True),
    Field("vehicle_expiration_date", "vehicleExpirationDate", "long", False, True),
    Field("violation_location", "violationLocation", "string", False, True),
    Field("violation_precinct", "violationPrecinct", "int", False, True),
    Field("issuer_precinct", "issuerPrecinct", "int", False, True),
    Field("issuer_code", "issuerCode", "int", False, True),
    Field("issuer_command", "issuerCommand", "string", False, True),
    Field("issuer_squad", "issuerSquad", "string", False, True),
    Field("violation_time", "violationTime", "string", True, True),
    Field("time_first_observed", "timeFirstObserved", "string", False, False),
    Field("violation_county", "violationCounty", "string", False, True),
    Field("violation_in_front_of_or_opposite", "violationInFrontOfOrOpposite", "string", False, True),
    Field("house_number", "houseNumber", "string", False, True),
    Field("street_name", "streetName", "string", False, True),
    Field("intersecting_street", "intersectingStreet", "string", False, False),
    Field("date_first_observed", "dateFirstObserved", "long", False, True),
    Field("law_section", "lawSection", "int", False, True),
    Field("sub_division", "subDivision", "string", False, True),
    Field("violation_legal_code", "violationLegalCode", "string", False, False),
    Field("days_parking_in_effect", "daysParkingInEffect", "string", False, True),
    Field("from_hours_in_effect", "fromHoursInEffect", "string", False, True),
    Field("to_hours_in_effect", "toHoursInEffect", "string", False, True),
    Field("vehicle_color", "vehicleColor", "string", True, True),
    Field("unregistered_vehicle", "unregisteredVehicle", "string", False, True),
    Field("vehicle_year", "vehicleYear", "int", True, True),
    Field("meter_number", "meterNumber", "string", False, True),
    Field("feet_from_curb", "feetFromCurb", "int", False, True),
    Field("violation_post_code", "violationPostCode", "string", False, False),
    Field("violation_description", "violationDescription", "string", True, False),
    Field("no_standing_or_stopping_violation", "noStandingOrStoppingViolation", "string", False, False),
    Field("hydrant_violation", "hydrantViolation", "string", False, False),
    Field("double_parking_violation", "doubleParkingViolation", "string", False, False),
)

# Numeric fields whose unreadable value rejects the whole row instead of becoming null.
REQUIRED_NUMBERS = ("summons_number", "violation_code", "vehicle_year")

RAW_NAMES: tuple[str, ...] = tuple(f.source for f in VIOLATION_FIELDS)
TYPED_NAMES: tuple[str, ...] = tuple(f.name for f in VIOLATION_FIELDS)

# Every CSV field read as text; numbers are typed afterwards so that a bad value
# can be told apart from a missing one.
RAW_VIOLATION_SCHEMA = T.StructType([T.StructField(f.source, T.StringType(), True) for f in VIOLATION_FIELDS])

TYPED_VIOLATION_SCHEMA = T.StructType([T.StructField(f.name, _TYPES[f.kind], True) for f in VIOLATION_FIELDS])

# The clean table keeps the source order of the kept fields and appends the
# date parts derived from the parsed issue date.
CLEAN_VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField(f.name, _TYPES[f.kind], True)
        for f in VIOLATION_FIELDS
        if f.kept and f.name != "issueDate"
    ]
    + [
        T.StructField("issueDate", T.TimestampType(), True),
        T.StructField("issueDayMonth", T.IntegerType(), True),
        T.StructField("issueMonth", T.IntegerType(), True),
        T.StructField("issueYear", T.IntegerType(), True),
    ]
)

# One ticket object of the JSON feed: the shared fields as optional text, in
# alphabetical order.
FEED_FIELDS: tuple[str, ...] = tuple(sorted(f.source for f in VIOLATION_FIELDS if f.in_feed))
FEED_RECORD_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in FEED_FIELDS])

# A fetched page of the feed, as stored by the fetcher.
FEED_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("fiscal_year", T.IntegerType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

FEED_TICKET_SCHEMA = T.StructType(
    [T.StructField("payload_id", T.LongType(), True), T.StructField("fiscal_year", T.IntegerType(), True)]
    + list(FEED_RECORD_SCHEMA.fields)
)

PLATE_TYPES_SCHEMA = T.StructType(
    [T.StructField("plateType", T.StringType(), True), T.StructField("description", T.StringType(), True)]
)
STATES_SCHEMA = T.StructType(
    [T.StructField("code", T.StringType(), True), T.StructField("state", T.StringType(), True)]
)
# The code list as the code feed delivers it, all text.
RAW_CODES_SCHEMA = T.StructType(
    [
        T.StructField("all_other_areas", T.StringType(), True),
        T.StructField("code", T.StringType(), True),
        T.StructField("definition", T.StringType(), True),
        T.StructField("manhattan_96th_st_below", T.StringType(), True),
    ]
)
CODES_SCHEMA = T.StructType(
    [T.StructField("definition", T.StringType(), True), T.StructField("code", T.IntegerType(), True)]
)

REPORT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
    ]
)

# The stored tables, as a folder of Parquet tables holds them. Their schemas are
# fixed, so reading never has to infer them from file footers.
VIOLATION_ROWS_SCHEMA = T.StructType(
    list(RAW_VIOLATION_SCHEMA.fields) + [T.StructField("source_file", T.StringType(), True)]
)
STORED_TABLE_SCHEMAS = {
    "violation_rows": VIOLATION_ROWS_SCHEMA,
    "feed_payloads": FEED_PAYLOAD_SCHEMA,
    "plate_codes": T.StructType(
        [T.StructField("plate_type", T.StringType(), True), T.StructField("description", T.StringType(), True)]
    ),
    "state_codes": STATES_SCHEMA,
    "violation_code_rows": T.StructType(
        [
            T.StructField("code", T.StringType(), True),
            T.StructField("definition", T.StringType(), True),
            T.StructField("manhattan_96th_st_below", T.StringType(), True),
            T.StructField("all_other_areas", T.StringType(), True),
        ]
    ),
}
