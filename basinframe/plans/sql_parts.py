"""SQL fragments shared by the DuckDB statements that restate the jobs."""

STRIP = "trim({0}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

STATE_SQL = (
    "CASE replace(lower(" + STRIP + "), '_', ' ') "
    "WHEN 'kerala' THEN 'Kerala' WHEN 'assam' THEN 'Assam' WHEN 'odisha' THEN 'Odisha' "
    "WHEN 'uttar pradesh' THEN 'Uttar Pradesh' WHEN 'uttarpradesh' THEN 'Uttar Pradesh' END"
)

DISTRICT_SQL = "upper(" + STRIP + ")"

DECIMAL_SQL = (
    "CASE WHEN regexp_full_match(" + STRIP + r", '[+-]?[0-9]+(\.[0-9]+)?') "
    "THEN CAST(" + STRIP + " AS DOUBLE) END"
)

ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({0}, '%Y-%m-%d') AS DATE) END"
)

GAUGE_TIME_SQL = (
    "CASE WHEN regexp_full_match(" + STRIP + ", '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
    "THEN try_strptime(" + STRIP + ", '%d-%m-%Y %H:%M') END"
)

NAMES_SQL = "list_transform(string_split(header, ','), lambda n: " + STRIP.format("n") + ")"


def state(c: str) -> str:
    return STATE_SQL.format(c)


def district(c: str) -> str:
    return DISTRICT_SQL.format(c)


def decimal(c: str) -> str:
    return DECIMAL_SQL.format(c)


def iso_date(c: str) -> str:
    return ISO_DATE_SQL.format(c)


def gauge_time(c: str) -> str:
    return GAUGE_TIME_SQL.format(c)
