"""Column expressions used by the staging and labelling transforms.

Each helper returns a ``Column`` built only from Spark's built-in functions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Origin label used when a record carries no origin at all ("unknown").
UNKNOWN_ORIGIN = "미상"

# A plain decimal number, optionally signed, with an optional exponent and
# surrounding white space.  Text such as 'n/a', '' or '1d' does not match.
NUMBER_PATTERN = (
    r"^[ \t\n\x{0B}\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x{0B}\f\r]*$"
)

# Unicode white space (the White_Space property), written out so that Spark
# (Java regex) and other engines agree on it.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A warning title may end in the marker '(*)', preceded by ASCII white space.
TRAILING_MARKER_PATTERN = r"[ \t\n\x{0B}\f\r]*\(\*\)\z"

# The issue time written inside a warning title, e.g. '2024.12.21.13:40'
# (year, month, day, hour and minute as groups).
TITLE_TIME_PATTERN = r"([0-9]{4})\.([0-9]{2})\.([0-9]{2})\.([0-9]{2}):([0-9]{2})"


def parse_number(c: Column | str) -> Column:
    """Text to double; NULL for empty, non-numeric or letter-suffixed text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def round_half_away(c: Column | str) -> Column:
    """Round a double to a long, halves away from zero; NULL on NaN or overflow."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 0).try_cast("long")


def first_word_origin(c: Column | str) -> Column:
    """Text before the first space ('' kept); NULL becomes the unknown label."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.substring_index(c, " ", 1), F.lit(UNKNOWN_ORIGIN))


def join_date_time(date_col: Column | str, time_col: Column | str) -> Column:
    """'yyyyMMdd' and 'HHmm' texts to 'yyyy-MM-dd HH:mm:ss'; NULL if either is NULL."""
    return format_minute_stamp(F.concat(F.col(date_col) if isinstance(date_col, str) else date_col,
                                        F.col(time_col) if isinstance(time_col, str) else time_col))


def format_minute_stamp(c: Column | str) -> Column:
    """'yyyyMMddHHmm' text to 'yyyy-MM-dd HH:mm:ss' text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(F.to_timestamp_ntz(c, F.lit("yyyyMMddHHmm")), "yyyy-MM-dd HH:mm:ss")


def trim_unicode(c: Column | str) -> Column:
    """Remove Unicode white space (tab, newline, no-break space, ...) at both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(
        c, F.lit(f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+\\z"), F.lit("")
    )


def clean_warning_title(c: Column | str) -> Column:
    """Drop one trailing '(*)' with the ASCII white space before it, then trim.

    The marker must end the text: a marker followed by a space or newline is
    kept, as is the full-width form.
    """
    c = F.col(c) if isinstance(c, str) else c
    return trim_unicode(F.regexp_replace(c, F.lit(TRAILING_MARKER_PATTERN), F.lit("")))


def title_time(c: Column | str) -> Column:
    """First 'yyyy.MM.dd.HH:mm' inside a title, as a timestamp without zone.

    NULL when the title holds none, or when the digits found are not a real
    time (month 13, minute 61, ...).
    """
    c = F.col(c) if isinstance(c, str) else c
    part = [F.regexp_extract(c, TITLE_TIME_PATTERN, i).try_cast("int") for i in range(1, 6)]
    return F.try_make_timestamp_ntz(*part, F.lit(0))
