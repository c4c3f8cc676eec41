"""Column expressions built only from Spark's built-in functions."""

from sensorscope.functions.parsing import (
    MISSING_TOKENS,
    is_decimal_number,
    is_missing_token,
    parse_reading,
    clean_double,
)
from sensorscope.functions.timestamps import (
    serial_to_timestamp,
    parse_day_first,
    repair_timestamp,
    time_kind,
    parse_iso_timestamp,
    week_start,
    week_label,
    minutes_after,
)

__all__ = [
    "MISSING_TOKENS",
    "is_decimal_number",
    "is_missing_token",
    "parse_reading",
    "clean_double",
    "serial_to_timestamp",
    "parse_day_first",
    "repair_timestamp",
    "time_kind",
    "parse_iso_timestamp",
    "week_start",
    "week_label",
    "minutes_after",
]
