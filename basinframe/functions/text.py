"""Cleaning of the free-text fields found in rain and river reports.

All helpers return ``Column`` expressions, so they run inside whole-stage
code generation on the executors and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical state names, keyed by the lower-cased, underscore-free spelling
# that appears in the reports.
STATE_ALIASES = {
    "kerala": "Kerala",
    "assam": "Assam",
    "odisha": "Odisha",
    "uttar pradesh": "Uttar Pradesh",
    "uttarpradesh": "Uttar Pradesh",
}

# A reading is accepted only when it is a plain decimal: optional sign,
# digits, optional fraction.  ``NaN``, ``inf`` and ``1d`` are rejected even
# though a cast would accept them.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# River acquisition times: day-month-year hour:minute with one or two digit
# day, month and hour.
GAUGE_TIME_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
GAUGE_TIME_FORMAT = "d-M-yyyy H:mm"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends of report fields: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included (plain ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def state_key(c: Column | str) -> Column:
    """Lookup key for a state: stripped, lower-cased, ``_`` read as a space."""
    return F.translate(F.lower(strip_ws(c)), "_", " ")


def normalize_state(c: Column | str, aliases: dict[str, str] | None = None,
                    keep_unknown: bool = False) -> Column:
    """Canonical state name, or null (or the stripped text) for unknown states."""
    aliases = STATE_ALIASES if aliases is None else aliases
    key = state_key(c)
    canonical = None
    for alias, name in aliases.items():
        canonical = (F.when(key == alias, F.lit(name)) if canonical is None
                     else canonical.when(key == alias, F.lit(name)))
    if canonical is None:
        canonical = F.lit(None).cast("string")
    if keep_unknown:
        return F.coalesce(canonical, strip_ws(c))
    return canonical


def clean_district(c: Column | str) -> Column:
    """District names compare stripped and upper-cased; inner spaces are kept."""
    return F.upper(strip_ws(c))


def plain_decimal(c: Column | str) -> Column:
    """Parse a stripped plain decimal number to double; anything else is null."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; impossible dates such as 30 February are null."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def gauge_time(c: Column | str) -> Column:
    """River acquisition time ``d-M-yyyy H:mm`` to a timestamp; junk is null."""
    t = strip_ws(c)
    return F.when(t.rlike(GAUGE_TIME_PATTERN),
                  F.try_to_timestamp(t, F.lit(GAUGE_TIME_FORMAT)))


def header_names(c: Column | str) -> Column:
    """A CSV header line as an array of trimmed column names."""
    return F.transform(F.split(_col(c), ","), lambda n: strip_ws(n))
