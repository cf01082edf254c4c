"""Parsing of delivered text: numbers with separators, dates in several styles, month keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
_PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)\z"
# Dates are put in the order year-month-day by one replacement, which leaves no digits of any
# other text: so each text is scanned once, however many styles are accepted.
_TRIM = r"[ \t\n\x0B\f\r]*+"
_OTHER = r"|(?s:^.*\z)"
_MDY = rf"^{_TRIM}([0-9]{{1,2}}-[0-9]{{1,2}})-([0-9]{{4}}){_TRIM}\z{_OTHER}"
# Year-month-day with or without a time of day (first group), or day-month-year (the others).
_OBSERVED = (
    rf"^{_TRIM}(?:([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9])"
    rf"|([0-9]{{1,2}})(-)([0-9]{{1,2}})(-)([0-9]{{4}})){_TRIM}\z{_OTHER}"
)
_PART = r"^[0-9]+([.]0*)?$"
_MONTH_KEY = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed from both ends: space, tab, line feed, vertical tab, form feed, carriage return.
_WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space of any kind (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def clean_number(c: Column | str) -> Column:
    """Read delivered numeric text such as ``"4,386.30"`` as a double.

    Outer white space is trimmed, every comma and double quote is deleted, and the
    rest must be a plain decimal; anything else (``n/a``, ``-``, ``1.234.5``, ``NaN``,
    empty) gives null.
    """
    text = strip_ws(F.translate(_col(c), ',"', ""))
    return F.regexp_extract(text, _PLAIN_DECIMAL, 0).try_cast("double")


def parse_month_day_year(c: Column | str) -> Column:
    """Month-day-year text joined by '-' (one- or two-digit month and day) as a DATE.

    Text that is not a real calendar date gives null.
    """
    return F.regexp_replace(_col(c), _MDY, "$2-$1").try_cast("date")


def date_from_parts(c: Column | str) -> Column:
    """Build a DATE from the first three '-'-separated parts: month, day and year numbers.

    Parts may have outer white space and a fraction of zeros, like ``5.0``; further
    parts are ignored. A missing or other part, a year outside 1000..9999, or parts that
    form no real date give null.
    """
    parts = F.split(_col(c), "-")

    def number(place: int) -> Column:
        text = strip_ws(F.try_element_at(parts, F.lit(place)))
        return F.when(text.rlike(_PART), F.substring_index(text, ".", 1).try_cast("int"))

    month, day, year = number(1), number(2), number(3)
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(year.between(1000, 9999), ts.cast("date"))


def parse_observation_time(c: Column | str) -> Column:
    """Observation text as TIMESTAMP_NTZ.

    Tried in order: year-month-day, day-month-year (one- or two-digit day and month,
    four-digit year), then ``yyyy-MM-dd HH:mm:ss``. Date-only values are at midnight;
    impossible dates and any other text give null.
    """
    return F.regexp_replace(_col(c), _OBSERVED, "$1$6$3$4$5$2").try_cast("timestamp_ntz")


def month_key(c: Column | str) -> Column:
    """The 'yyyy-MM' key of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def parse_month_request(c: Column | str) -> Column:
    """A requested month: trimmed text of four ASCII digits, '-', and a month 01..12.

    Returns the 'yyyy-MM' text when valid, else null (empty, other separators,
    unpadded months and full-width digits are all rejected).
    """
    text = strip_ws(c)
    return F.when(text.rlike(_MONTH_KEY), text)
