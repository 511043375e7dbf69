"""Column expressions shared by the transforms (all built-in Spark functions)."""

from agrilens.functions.exprs import (
    UNKNOWN_ORIGIN,
    clean_warning_title,
    first_word_origin,
    format_minute_stamp,
    join_date_time,
    parse_number,
    round_half_away,
    title_time,
    trim_unicode,
)

__all__ = [
    "UNKNOWN_ORIGIN",
    "clean_warning_title",
    "first_word_origin",
    "format_minute_stamp",
    "join_date_time",
    "parse_number",
    "round_half_away",
    "title_time",
    "trim_unicode",
]
