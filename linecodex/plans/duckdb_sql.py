"""Plain SQL statements of what the batch jobs return, for DuckDB over the landed tables.

Each constant is a complete query over the views ``survey_lines``, ``survey_files`` and
``raw_files`` (the Parquet tables registered under their names). They restate the record
layout and codebooks independently of :mod:`linecodex.household_survey`, so the tests that
compare a job with its statement catch a slip on either side.
"""

from __future__ import annotations

# Whitespace stripped from codes: Unicode white space, including tab, CR and U+001C..U+001F.
_WS = "||".join(
    f"chr({cp})"
    for cp in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
)

_READABLE = "'[+-]?[0-9]+'"


def _int_case(code: str, pairs: list[tuple[int, str]]) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in pairs)
    return f"CASE TRY_CAST({code} AS INTEGER) {whens} ELSE 'Unknown' END"


def _text_case(code: str, pairs: list[tuple[str, str]]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pairs)
    return f"CASE {code} {whens} ELSE 'Unknown' END"


_OUTCOME = [
    ("001", "FULLY COMPLETE CATI INTERVIEW"), ("002", "PARTIALLY COMPLETED CATI INTERVIEW"),
    ("003", "COMPLETE BUT PERSONAL VISIT REQUESTED NEXT MONTH"), ("004", "PARTIAL, NOT COMPLETE AT CLOSEOUT"),
    ("005", "LABOR FORCE COMPLETE, SUPPLEMENT INCOMPLETE - CATI"),
    ("006", "LF COMPLETE, SUPPLEMENT DK ITEMS INCOMPLETE AT CLOSEOUT–ASEC ONLY"),
    ("020", "HH OCCUPIED ENTIRELY BY ARMED FORCES MEMBERS OR ALL UNDER 15 YEARS OF AGE"),
    ("201", "CAPI COMPLETE"), ("202", "CALLBACK NEEDED"), ("203", "SUFFICIENT PARTIAL - PRECLOSEOUT"),
    ("204", "SUFFICIENT PARTIAL - AT CLOSEOUT"), ("205", "LABOR FORCE COMPLETE, - SUPPL. INCOMPLETE - CAPI"),
    ("213", "LANGUAGE BARRIER"), ("214", "UNABLE TO LOCATE"), ("216", "NO ONE HOME"), ("217", "TEMPORARILY ABSENT"),
    ("218", "REFUSED"), ("219", "OTHER OCCUPIED - SPECIFY"), ("223", "ENTIRE HOUSEHOLD ARMED FORCES"),
    ("224", "ENTIRE HOUSEHOLD UNDER 15"), ("225", "TEMP. OCCUPIED W/PERSONS WITH URE"), ("226", "VACANT REGULAR"),
    ("227", "VACANT - STORAGE OF HHLD FURNITURE"), ("228", "UNFIT, TO BE DEMOLISHED"),
    ("229", "UNDER CONSTRUCTION, NOT READY"), ("230", "CONVERTED TO TEMP BUSINESS OR STORAGE"),
    ("231", "UNOCCUPIED TENT OR TRAILER SITE"), ("232", "PERMIT GRANTED - CONSTRUCTION NOT STARTED"),
    ("233", "OTHER - SPECIFY"), ("240", "DEMOLISHED"), ("241", "HOUSE OR TRAILER MOVED"), ("242", "OUTSIDE SEGMENT"),
    ("243", "CONVERTED TO PERM. BUSINESS OR STORAGE"), ("244", "MERGED"), ("245", "CONDEMNED"),
    ("246", "BUILT AFTER APRIL 1, 2000"), ("247", "UNUSED SERIAL NO./LISTING SHEET LINE"), ("248", "OTHER - SPECIFY"),
    ("256", "REMOVED DURING SUB-SAMPLING"), ("257", "UNIT ALREADY HAD A CHANCE OF SELECTION"),
]
_HOUSING = [
    (0, "OTHER UNIT"), (1, "HOUSE, APARTMENT, FLAT"), (2, "HU IN NONTRANSIENT HOTEL, MOTEL, ETC."),
    (3, "HU PERMANENT IN TRANSIENT HOTEL, MOTEL"), (4, "HU IN ROOMING HOUSE"),
    (5, "MOBILE HOME OR TRAILER W/NO PERM. ROOM ADDED"), (6, "MOBILE HOME OR TRAILER W/1 OR MORE PERM. ROOMS ADDED"),
    (7, "HU NOT SPECIFIED ABOVE"), (8, "QUARTERS NOT HU IN ROOMING OR BRDING HS"),
    (9, "UNIT NOT PERM. IN TRANSIENT HOTL, MOTL"), (10, "UNOCCUPIED TENT SITE OR TRLR SITE"),
    (11, "STUDENT QUARTERS IN COLLEGE DORM"), (12, "OTHER UNIT NOT SPECIFIED ABOVE"),
]
_HOUSEHOLD = [
    (0, "NON-INTERVIEW HOUSEHOLD"), (1, "HUSBAND/WIFE PRIMARY FAMILY (NEITHER AF)"),
    (2, "HUSB/WIFE PRIM. FAMILY (EITHER/BOTH AF)"), (3, "UNMARRIED CIVILIAN MALE-PRIM. FAM HHLDER"),
    (4, "UNMARRIED CIV. FEMALE-PRIM FAM HHLDER"), (5, "PRIMARY FAMILY HHLDER-RP IN AF, UNMAR."),
    (6, "CIVILIAN MALE PRIMARY INDIVIDUAL"), (7, "CIVILIAN FEMALE PRIMARY INDIVIDUAL"),
    (8, "PRIMARY INDIVIDUAL HHLD-RP IN AF"), (9, "GROUP QUARTERS WITH FAMILY"), (10, "GROUP QUARTERS WITHOUT FAMILY"),
]
_YES_NO = [(1, "YES"), (2, "NO")]
_INTERVIEW = [(0, "NONINTERVIEW/INDETERMINATE"), (1, "PERSONAL"), (2, "TELEPHONE")]
_INCOME = [
    (1, "LESS THAN $5,000"), (2, "5,000 TO 7,499"), (3, "7,500 TO 9,999"), (4, "10,000 TO 12,499"),
    (5, "12,500 TO 14,999"), (6, "15,000 TO 19,999"), (7, "20,000 TO 24,999"), (8, "25,000 TO 29,999"),
    (9, "30,000 TO 34,999"), (10, "35,000 TO 39,999"), (11, "40,000 TO 49,999"), (12, "50,000 TO 59,999"),
    (13, "60,000 TO 74,999"), (14, "75,000 TO 99,999"), (15, "100,000 TO 149,999"), (16, "150,000 OR MORE"),
]
_DIVISION = [
    (1, "NEW ENGLAND"), (2, "MIDDLE ATLANTIC"), (3, "EAST NORTH CENTRAL"), (4, "WEST NORTH CENTRAL"),
    (5, "SOUTH ATLANTIC"), (6, "EAST SOUTH CENTRAL"), (7, "WEST SOUTH CENTRAL"), (8, "MOUNTAIN"), (9, "PACIFIC"),
]
_RACE = [
    ("01", "White Only"), ("02", "Black Only"), ("03", "American Indian, Alaskan Native Only"), ("04", "Asian Only"),
    ("05", "Hawaiian/Pacific Islander Only"), ("06", "White-Black"), ("07", "White-AI"), ("08", "White-Asian"),
    ("09", "White-HP"), ("10", "Black-AI"), ("11", "Black-Asian"), ("12", "Black-HP"), ("13", "AI-Asian"),
    ("14", "AI-HP"), ("15", "Asian-HP"), ("16", "W-B-AI"), ("17", "W-B-A"), ("18", "W-B-HP"), ("19", "W-AI-A"),
    ("20", "W-AI-HP"), ("21", "W-A-HP"), ("22", "B-AI-A"), ("23", "W-B-AI-A"), ("24", "W-AI-A-HP"),
    ("25", "Other 3 Race Combinations"), ("26", "Other 4 and 5 Race Combinations"),
]

# (code column, 1-based position, width) of the fourteen fields.
_SLICES = [
    ("household_id_1", 1, 15), ("interview_month", 16, 2), ("interview_year", 18, 4),
    ("final_survey_outcome_code", 24, 3), ("type_of_housing_unit_code", 31, 2), ("has_telephone_code", 33, 2),
    ("has_telephone_reachable_code", 35, 2), ("is_telephone_acceptable_code", 37, 2),
    ("family_income_range_code", 39, 2), ("household_type_code", 61, 2), ("type_of_interview_code", 65, 2),
    ("household_id_2", 71, 5), ("geo_div_code", 91, 1), ("race_code", 139, 2),
]
# Integer-coded label columns in position order; the first unreadable one is a line's reason.
_INTEGER_LABELS = [
    "type_of_housing_unit", "has_telephone", "has_telephone_reachable", "is_telephone_acceptable",
    "family_income_range", "household_type", "type_of_interview", "geo_div",
]
_INT_BOOKS = {
    "type_of_housing_unit": _HOUSING, "has_telephone": _YES_NO, "has_telephone_reachable": _YES_NO,
    "is_telephone_acceptable": _YES_NO, "family_income_range": _INCOME, "household_type": _HOUSEHOLD,
    "type_of_interview": _INTERVIEW, "geo_div": _DIVISION,
}

DECODED_COLUMNS_SQL = (
    "cleaned_data, full_household_identifier, time_of_interview, "
    "final_survey_outcome_code, final_survey_outcome, type_of_housing_unit_code, type_of_housing_unit, "
    "household_type_code, household_type, has_telephone_code, has_telephone, "
    "has_telephone_reachable_code, has_telephone_reachable, is_telephone_acceptable_code, is_telephone_acceptable, "
    "type_of_interview_code, type_of_interview, family_income_range_code, family_income_range, "
    "geo_div_code, geo_div, race_code, race"
)

_slices = ",\n    ".join(
    f"trim(substring(replace(line, ' ', '0'), {pos}, {width}), {_WS}) AS {name}" for name, pos, width in _SLICES
)
_labels = ",\n    ".join(
    [
        "household_id_1 || household_id_2 AS full_household_identifier",
        "interview_year || '/' || interview_month AS time_of_interview",
        "CASE WHEN length(final_survey_outcome_code) = 3 THEN "
        + _text_case("final_survey_outcome_code", _OUTCOME)
        + " ELSE 'Invalid Format' END AS final_survey_outcome",
        *[
            f"CASE WHEN regexp_full_match({lab}_code, {_READABLE}) THEN {_int_case(lab + '_code', book)} END AS {lab}"
            for lab, book in _INT_BOOKS.items()
        ],
        _text_case("race_code", _RACE) + " AS race",
        "(" + " AND ".join(f"regexp_full_match({lab}_code, {_READABLE})" for lab in _INTEGER_LABELS) + ") AS valid",
        "CASE "
        + " ".join(f"WHEN NOT regexp_full_match({lab}_code, {_READABLE}) THEN '{lab}'" for lab in _INTEGER_LABELS)
        + " END AS reason",
    ]
)

#: Every landed row decoded, replays included: landing columns, 14 slices, labels, valid, reason.
ALL_ROWS_DECODED_SQL = f"""
SELECT l2.*, {_labels}
FROM (
  SELECT line_id, file_id, line_no, line, arrived_at,
    replace(line, ' ', '0') AS cleaned_data,
    {_slices}
  FROM survey_lines
) AS l2
"""

_DEC = f"WITH rows_decoded AS ({ALL_ROWS_DECODED_SQL}),\n"
_RESP = _DEC + "resp AS (SELECT DISTINCT * EXCLUDE (arrived_at) FROM rows_decoded WHERE valid)\n"

DECODE_SURVEY_LINES_SQL = _RESP + f"SELECT line_id, {DECODED_COLUMNS_SQL} FROM resp"

QUARANTINE_INVALID_LINES_SQL = (
    _DEC + "SELECT DISTINCT line_id, file_id, line_no, line, reason FROM rows_decoded WHERE NOT valid"
)



def _count(label: str, name: str = "responder_count") -> str:
    return _RESP + f"SELECT {label}, count(*) AS {name} FROM resp GROUP BY {label}"


COUNT_BY_INCOME_SQL = _count("family_income_range", "responders_count")
COUNT_BY_OUTCOME_SQL = _count("final_survey_outcome")
COUNT_BY_HOUSING_UNIT_SQL = _count("type_of_housing_unit")
COUNT_BY_HOUSEHOLD_TYPE_SQL = _count("household_type")
COUNT_BY_INTERVIEW_TYPE_SQL = _count("type_of_interview")
COUNT_BY_DIVISION_SQL = _count("geo_div")
COUNT_BY_RACE_SQL = _count("race")
COUNT_BY_INTERVIEW_PERIOD_SQL = _count("time_of_interview")

COUNT_DIVISION_RACE_SQL = _RESP + "SELECT geo_div, race, count(*) AS responder_count FROM resp GROUP BY geo_div, race"

TOP_DIVISION_RACE_SQL = (
    _RESP
    + "SELECT geo_div, race, count(*) AS responder_count FROM resp GROUP BY geo_div, race "
    + "ORDER BY responder_count DESC, geo_div, race LIMIT 10"
)

_Q3 = "has_telephone = 'NO' AND has_telephone_reachable = 'YES' AND is_telephone_acceptable = 'YES'"
_Q4 = "(has_telephone = 'YES' AND is_telephone_acceptable = 'NO') OR (has_telephone_reachable = 'YES' AND is_telephone_acceptable = 'NO')"

PHONE_ELSEWHERE_ACCEPTED_SQL = _RESP + f"SELECT count(*) AS responder_count FROM resp WHERE {_Q3}"
PHONE_ACCESS_DECLINED_SQL = _RESP + f"SELECT count(*) AS responder_count FROM resp WHERE {_Q4}"

SURVEY_REPORT_SQL = (
    _RESP
    + f"""
SELECT 'q1' AS question, family_income_range AS label_1, CAST(NULL AS VARCHAR) AS label_2, count(*) AS responder_count
FROM resp GROUP BY family_income_range
UNION ALL
SELECT * FROM (
  SELECT 'q2', geo_div, race, count(*) AS n FROM resp GROUP BY geo_div, race ORDER BY n DESC, geo_div, race LIMIT 10
)
UNION ALL
SELECT 'q3', NULL, NULL, count(*) FROM resp WHERE {_Q3}
UNION ALL
SELECT 'q4', NULL, NULL, count(*) FROM resp WHERE {_Q4}
"""
)

_DISTINCT_ALL = _DEC + "dl AS (SELECT DISTINCT * EXCLUDE (arrived_at) FROM rows_decoded)\n"

ZERO_FILL_SQL = _DISTINCT_ALL + "SELECT line_id, cleaned_data FROM dl"
SLICE_FIELDS_SQL = _DISTINCT_ALL + "SELECT line_id, " + ", ".join(n for n, _, _ in _SLICES) + " FROM dl"
HOUSEHOLD_IDENTIFIER_SQL = _DISTINCT_ALL + "SELECT line_id, full_household_identifier FROM dl"
INTERVIEW_PERIOD_SQL = _DISTINCT_ALL + "SELECT line_id, time_of_interview FROM dl"
RAW_CODES_SQL = (
    _DISTINCT_ALL
    + "SELECT line_id, final_survey_outcome_code, type_of_housing_unit_code, has_telephone_code, "
    + "has_telephone_reachable_code, is_telephone_acceptable_code, family_income_range_code, "
    + "household_type_code, type_of_interview_code, geo_div_code, race_code FROM dl"
)
LABELS_ONLY_SQL = (
    _RESP
    + "SELECT line_id, full_household_identifier, time_of_interview, final_survey_outcome, type_of_housing_unit, "
    + "household_type, has_telephone, has_telephone_reachable, is_telephone_acceptable, type_of_interview, "
    + "family_income_range, geo_div, race FROM resp"
)
FILTER_PHONE_ELSEWHERE_ACCEPTED_SQL = _RESP + f"SELECT line_id, {DECODED_COLUMNS_SQL} FROM resp WHERE {_Q3}"
FILTER_PHONE_ACCESS_DECLINED_SQL = _RESP + f"SELECT line_id, {DECODED_COLUMNS_SQL} FROM resp WHERE {_Q4}"

DECODE_OUTCOME_SQL = _DISTINCT_ALL + "SELECT line_id, final_survey_outcome_code, final_survey_outcome FROM dl"
DECODE_RACE_SQL = _DISTINCT_ALL + "SELECT line_id, race_code, race FROM dl"


def _decode_integer(label: str) -> str:
    return (
        _DISTINCT_ALL
        + f"SELECT line_id, {label}_code, {label} FROM dl WHERE regexp_full_match({label}_code, {_READABLE})"
    )


DECODE_HOUSING_UNIT_SQL = _decode_integer("type_of_housing_unit")
DECODE_HOUSEHOLD_TYPE_SQL = _decode_integer("household_type")
DECODE_PHONE_HOME_SQL = _decode_integer("has_telephone")
DECODE_PHONE_ELSEWHERE_SQL = _decode_integer("has_telephone_reachable")
DECODE_PHONE_ACCEPTED_SQL = _decode_integer("is_telephone_acceptable")
DECODE_INTERVIEW_TYPE_SQL = _decode_integer("type_of_interview")
DECODE_INCOME_SQL = _decode_integer("family_income_range")
DECODE_DIVISION_SQL = _decode_integer("geo_div")

TELEPHONE_CROSSTAB_SQL = (
    _RESP
    + "SELECT has_telephone, has_telephone_reachable, is_telephone_acceptable, count(*) AS responder_count "
    + "FROM resp GROUP BY ALL"
)

INCOME_SHARE_BY_DIVISION_SQL = (
    _RESP
    + """SELECT geo_div, family_income_range, count(*) AS responder_count,
  count(*) / sum(count(*)) OVER (PARTITION BY geo_div) AS share
FROM resp GROUP BY geo_div, family_income_range"""
)

TOP_RACE_PER_DIVISION_SQL = (
    _RESP
    + """SELECT geo_div, race, responder_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT geo_div, race, count(*) AS responder_count,
    row_number() OVER (PARTITION BY geo_div ORDER BY count(*) DESC, race) AS rank
  FROM resp GROUP BY geo_div, race
) WHERE rank <= 3"""
)

OUTCOME_BY_PERIOD_SQL = (
    _RESP
    + "SELECT time_of_interview, final_survey_outcome, count(*) AS responder_count FROM resp GROUP BY ALL"
)

RESPONSE_BY_PERIOD_SQL = (
    _RESP
    + "SELECT time_of_interview, count(*) AS responder_count, "
    + "count(*) FILTER (final_survey_outcome_code IN ('001','003','005','006','201','203','204','205')) AS completed_count, "
    + "completed_count / count(*) AS completed_share FROM resp GROUP BY time_of_interview"
)

_HH = "full_household_identifier <> '00000000000000000000'"

HOUSEHOLDS_PER_PERIOD_SQL = (
    _RESP
    + f"SELECT time_of_interview, count(DISTINCT CASE WHEN {_HH} THEN full_household_identifier END) AS households "
    + "FROM resp GROUP BY time_of_interview"
)

HOUSEHOLD_SIZE_DISTRIBUTION_SQL = (
    _RESP
    + f"""SELECT persons, count(*) AS households FROM (
  SELECT time_of_interview, full_household_identifier, count(*) AS persons
  FROM resp WHERE {_HH} GROUP BY ALL
) GROUP BY persons"""
)

HOUSEHOLD_CONFLICTS_SQL = (
    _RESP
    + f"""SELECT time_of_interview, full_household_identifier,
  count(DISTINCT family_income_range) AS income_labels, count(DISTINCT geo_div) AS division_labels
FROM resp WHERE {_HH}
GROUP BY time_of_interview, full_household_identifier
HAVING count(DISTINCT family_income_range) > 1 OR count(DISTINCT geo_div) > 1"""
)

COUNT_BY_SURVEY_MONTH_SQL = (
    _RESP
    + """SELECT f.survey_year, f.survey_month, count(*) AS responder_count
FROM resp r LEFT JOIN survey_files f ON r.file_id = f.file_id
GROUP BY f.survey_year, f.survey_month"""
)

INCOME_BY_SURVEY_MONTH_SQL = (
    _RESP
    + """SELECT f.survey_year, f.survey_month, r.family_income_range, count(*) AS responder_count
FROM resp r LEFT JOIN survey_files f ON r.file_id = f.file_id
GROUP BY ALL"""
)

PERIOD_MISMATCH_LINES_SQL = (
    _RESP
    + """SELECT r.line_id, r.file_id, r.time_of_interview,
  CAST(f.survey_year AS VARCHAR) || '/' || lpad(CAST(f.survey_month AS VARCHAR), 2, '0') AS survey_period
FROM resp r JOIN survey_files f ON r.file_id = f.file_id
WHERE r.time_of_interview <> CAST(f.survey_year AS VARCHAR) || '/' || lpad(CAST(f.survey_month AS VARCHAR), 2, '0')"""
)

LOAD_MONTHLY_DECODED_SQL = (
    _RESP
    + f"""SELECT r.line_id, r.file_id, f.survey_year, f.survey_month, {", ".join("r." + c.strip() for c in DECODED_COLUMNS_SQL.split(","))}
FROM resp r LEFT JOIN survey_files f ON r.file_id = f.file_id"""
)

UNMAPPED_CODES_REPORT_SQL = (
    _RESP
    + """, cells AS (
  SELECT 'final_survey_outcome' AS field, final_survey_outcome_code AS code, final_survey_outcome AS label FROM resp
  UNION ALL SELECT 'type_of_housing_unit', type_of_housing_unit_code, type_of_housing_unit FROM resp
  UNION ALL SELECT 'household_type', household_type_code, household_type FROM resp
  UNION ALL SELECT 'has_telephone', has_telephone_code, has_telephone FROM resp
  UNION ALL SELECT 'has_telephone_reachable', has_telephone_reachable_code, has_telephone_reachable FROM resp
  UNION ALL SELECT 'is_telephone_acceptable', is_telephone_acceptable_code, is_telephone_acceptable FROM resp
  UNION ALL SELECT 'type_of_interview', type_of_interview_code, type_of_interview FROM resp
  UNION ALL SELECT 'family_income_range', family_income_range_code, family_income_range FROM resp
  UNION ALL SELECT 'geo_div', geo_div_code, geo_div FROM resp
  UNION ALL SELECT 'race', race_code, race FROM resp
)
SELECT field, code, label, count(*) AS lines FROM cells
WHERE label IN ('Unknown', 'Invalid Format') GROUP BY field, code, label"""
)

REPLAYED_ROWS_SQL = "SELECT line_id, count(*) AS copies FROM survey_lines GROUP BY line_id HAVING count(*) > 1"

REPEATED_LINE_TEXTS_SQL = (
    "SELECT line, count(DISTINCT line_id) AS line_ids FROM survey_lines GROUP BY line HAVING count(DISTINCT line_id) >= 2"
)

LINE_LENGTH_PROFILE_SQL = (
    "SELECT CAST(length(line) AS INTEGER) AS length, count(DISTINCT line_id) AS lines FROM survey_lines GROUP BY 1"
)

LINES_PER_FILE_SQL = (
    _DEC
    + """d AS (SELECT DISTINCT line_id, file_id, valid FROM rows_decoded)
SELECT f.file_id, f.file_name, count(d.line_id) AS lines,
  count(CASE WHEN NOT d.valid THEN d.line_id END) AS invalid_lines
FROM survey_files f LEFT JOIN d ON d.file_id = f.file_id
GROUP BY f.file_id, f.file_name"""
)

LATE_ARRIVALS_BY_FILE_SQL = """SELECT f.file_id, count(DISTINCT l.line_id) AS late_lines, max(l.arrived_at) AS last_arrival
FROM survey_lines l JOIN survey_files f ON l.file_id = f.file_id
WHERE l.arrived_at IS NOT NULL AND l.arrived_at > f.delivered_at + INTERVAL 24 HOURS
GROUP BY f.file_id"""

STREAM_LANDING_RATE_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start, count(DISTINCT line_id) AS lines
FROM survey_lines WHERE arrived_at IS NOT NULL GROUP BY 1"""

STREAM_PHONE_COUNTS_SQL = (
    _RESP
    + f"""SELECT count(CASE WHEN {_Q3} THEN 1 END) AS elsewhere_accepted,
  count(CASE WHEN {_Q4} THEN 1 END) AS declined FROM resp"""
)

HOUSEHOLD_ANSWERS_SQL = (
    _RESP
    + f""", hh AS (SELECT * FROM resp WHERE {_HH}),
counts AS (
  SELECT time_of_interview, full_household_identifier, 'family_income_range' AS answer, family_income_range AS label, count(*) AS n FROM hh GROUP BY ALL
  UNION ALL SELECT time_of_interview, full_household_identifier, 'geo_div', geo_div, count(*) FROM hh GROUP BY ALL
  UNION ALL SELECT time_of_interview, full_household_identifier, 'household_type', household_type, count(*) FROM hh GROUP BY ALL
  UNION ALL SELECT time_of_interview, full_household_identifier, 'type_of_housing_unit', type_of_housing_unit, count(*) FROM hh GROUP BY ALL
),
best AS (
  SELECT time_of_interview, full_household_identifier, answer, label FROM (
    SELECT *, row_number() OVER (PARTITION BY time_of_interview, full_household_identifier, answer ORDER BY n DESC, label) AS r
    FROM counts
  ) WHERE r = 1
)
SELECT s.time_of_interview, s.full_household_identifier, s.persons,
  max(CASE WHEN answer = 'family_income_range' THEN label END) AS family_income_range,
  max(CASE WHEN answer = 'geo_div' THEN label END) AS geo_div,
  max(CASE WHEN answer = 'household_type' THEN label END) AS household_type,
  max(CASE WHEN answer = 'type_of_housing_unit' THEN label END) AS type_of_housing_unit
FROM (SELECT time_of_interview, full_household_identifier, count(*) AS persons FROM hh GROUP BY ALL) s
JOIN best b USING (time_of_interview, full_household_identifier)
GROUP BY s.time_of_interview, s.full_household_identifier, s.persons"""
)

ANONYMOUS_EXTRACT_SQL = (
    _RESP
    + """, s4 AS (SELECT *, count(*) OVER (PARTITION BY time_of_interview, geo_div, family_income_range, race) AS n4 FROM resp),
s3 AS (SELECT *, count(*) OVER (PARTITION BY time_of_interview, geo_div, family_income_range) AS n FROM s4 WHERE n4 < 5),
s2 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY time_of_interview, geo_div) AS n FROM s3 WHERE n < 5),
s1 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY time_of_interview) AS n FROM s2 WHERE n < 5),
released AS (
  SELECT line_id, geo_div, family_income_range, race FROM s4 WHERE n4 >= 5
  UNION ALL SELECT line_id, geo_div, family_income_range, NULL FROM s3 WHERE n >= 5
  UNION ALL SELECT line_id, geo_div, NULL, NULL FROM s2 WHERE n >= 5
  UNION ALL SELECT line_id, NULL, NULL, NULL FROM s1 WHERE n >= 5
)
SELECT line_id, resp.time_of_interview, released.geo_div, released.family_income_range, released.race,
  has_telephone, has_telephone_reachable, is_telephone_acceptable
FROM released JOIN resp USING (line_id)"""
)

_INCOME_ORDER = " ".join(f"WHEN '{label}' THEN {n}" for n, label in _INCOME)

INCOME_BAND_MOVES_SQL = (
    _RESP
    + f""", counts AS (
  SELECT full_household_identifier AS hh, time_of_interview AS period, family_income_range AS band, count(*) AS n
  FROM resp
  WHERE {_HH} AND family_income_range <> 'Unknown' AND regexp_full_match(time_of_interview, '[0-9]{{4}}/(0[1-9]|1[0-2])')
  GROUP BY ALL
),
bands AS (
  SELECT * FROM counts
  QUALIFY row_number() OVER (PARTITION BY hh, period ORDER BY n DESC, CASE band {_INCOME_ORDER} END) = 1
),
moves AS (
  SELECT band AS from_income_range, lead(band) OVER (PARTITION BY hh ORDER BY period) AS to_income_range FROM bands
)
SELECT from_income_range, to_income_range, count(*) AS moves,
  count(*) / sum(count(*)) OVER (PARTITION BY from_income_range) AS share
FROM moves WHERE to_income_range IS NOT NULL GROUP BY from_income_range, to_income_range"""
)

_FIELD_CODES = " UNION ALL ".join(
    f"SELECT y, m, '{label}' AS field, {label}_code AS code FROM dated"
    for label in ("final_survey_outcome", *_INTEGER_LABELS, "race")
)

CODE_DRIFT_BY_MONTH_SQL = (
    _DISTINCT_ALL
    + f""", dated AS (SELECT survey_year AS y, survey_month AS m, dl.* FROM dl JOIN survey_files USING (file_id)),
months AS (
  SELECT y, m, count(*) AS lines, lag(y) OVER w AS py, lag(m) OVER w AS pm
  FROM dated GROUP BY y, m WINDOW w AS (ORDER BY y, m)
),
codes AS (SELECT y, m, field, code, count(*) AS n FROM ({_FIELD_CODES}) GROUP BY ALL),
shares AS (SELECT codes.*, n / lines AS share FROM codes JOIN months USING (y, m)),
books AS (SELECT DISTINCT field, code FROM codes)
SELECT months.y AS survey_year, months.m AS survey_month, books.field, py AS previous_year, pm AS previous_month, lines,
  sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS distance,
  count(*) FILTER (a.n > 0 AND b.n IS NULL) AS new_codes
FROM months CROSS JOIN books
LEFT JOIN shares a ON a.y = months.y AND a.m = months.m AND a.field = books.field AND a.code = books.code
LEFT JOIN shares b ON b.y = py AND b.m = pm AND b.field = books.field AND b.code = books.code
WHERE py IS NOT NULL GROUP BY ALL"""
)

RESTORE_FILE_IDS_SQL = (
    _DISTINCT_ALL
    + """, lost AS (
  SELECT DISTINCT d.line_id, d.line_no, d.time_of_interview, l.arrived_at
  FROM dl d JOIN survey_lines l USING (line_id) WHERE d.file_id IS NULL
),
fits AS (
  SELECT o.line_id, o.line_no, f.file_id
  FROM lost o JOIN survey_files f ON o.time_of_interview = f.survey_year || '/' || lpad(f.survey_month::VARCHAR, 2, '0')
  WHERE (o.arrived_at IS NULL OR o.arrived_at BETWEEN f.delivered_at AND f.delivered_at + INTERVAL 24 HOURS)
    AND NOT EXISTS (SELECT 1 FROM survey_lines l WHERE l.file_id = f.file_id AND l.line_no = o.line_no)
    AND EXISTS (SELECT 1 FROM survey_lines l WHERE l.file_id = f.file_id AND l.line_no > o.line_no)
),
claimed AS (SELECT *, count(*) OVER (PARTITION BY file_id, line_no) AS claims FROM fits)
SELECT lost.line_id, lost.line_no, count(file_id) AS candidates,
  CASE WHEN count(file_id) = 1 AND max(claims) = 1 THEN max(file_id) END AS file_id
FROM lost LEFT JOIN claimed USING (line_id) GROUP BY lost.line_id, lost.line_no"""
)

STREAM_ANNOUNCE_HOUSEHOLDS_SQL = (
    _DEC
    + f"""members AS (
  SELECT DISTINCT line_id, time_of_interview, full_household_identifier, arrived_at
  FROM rows_decoded WHERE valid AND arrived_at IS NOT NULL AND {_HH}
), landed AS (
  SELECT *, lead(arrived_at) OVER listed AS next_at, row_number() OVER listed AS responders FROM members
  WINDOW listed AS (PARTITION BY time_of_interview, full_household_identifier ORDER BY arrived_at, line_id)
)
SELECT time_of_interview, full_household_identifier,
  row_number() OVER (PARTITION BY time_of_interview, full_household_identifier ORDER BY arrived_at) AS announcement,
  arrived_at + INTERVAL 24 HOUR AS announced_at, responders
FROM landed WHERE next_at IS NULL OR next_at > arrived_at + INTERVAL 24 HOUR"""
)
