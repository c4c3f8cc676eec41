"""Timestamp rules: day serials, day-first text, ISO text, weeks and minute axes.

All results are TIMESTAMP_NTZ (wall-clock time without a zone), so the session time
zone never shifts a reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorscope.functions.parsing import is_decimal_number

# Spreadsheet day serials count days from this instant (serial 25569 is 1970-01-01).
SERIAL_EPOCH = "1899-12-30 00:00:00"
# Serials outside this range lie beyond the dates pandas can represent; they are missing.
SERIAL_MIN = -81182
SERIAL_MAX = 132320
MS_PER_DAY = 86_400_000
SECOND, MINUTE = 1_000_000, 60_000_000  # in microseconds

# Day-first text such as "5-3-2024 7:09": one- or two-digit day, month, hour, minute.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})$"
# ISO text "yyyy-MM-dd HH:mm:ss" as written by the CSV exports.
ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{SERIAL_EPOCH}'")


def serial_in_range(serial: Column) -> Column:
    return serial.between(F.lit(SERIAL_MIN), F.lit(SERIAL_MAX))


def serial_to_timestamp(serial) -> Column:
    """Fractional days since 1899-12-30, rounded to the millisecond; NULL out of range."""
    s = _col(serial).cast("double")
    ms = F.round(s * F.lit(float(MS_PER_DAY))).cast("bigint")
    return F.when(serial_in_range(s), F.timestamp_add("MILLISECOND", ms, _epoch()))


def parse_day_first(text) -> Column:
    """Parse day-first ``d-M-yyyy H:m`` text; NULL unless it names a real date and time."""
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, DAY_FIRST_PATTERN, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0))
    return F.when(t.rlike(DAY_FIRST_PATTERN), ts)


def parse_iso_timestamp(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``; NULL unless it is exactly that and a real instant."""
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, ISO_PATTERN, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(t.rlike(ISO_PATTERN), ts)


def repair_timestamp(text) -> Column:
    """Repair a mixed time cell: a decimal number is a day serial, other text is day-first."""
    t = F.trim(_col(text))
    return F.when(is_decimal_number(t), serial_to_timestamp(t)).otherwise(parse_day_first(t))


def time_kind(text) -> Column:
    """Classify a time cell: serial, serial_out_of_range, text, missing or unparsed."""
    t = F.trim(_col(text))
    number = is_decimal_number(t)
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(number & serial_in_range(t.cast("double")), F.lit("serial"))
        .when(number, F.lit("serial_out_of_range"))
        .when(parse_day_first(t).isNotNull(), F.lit("text"))
        .otherwise(F.lit("unparsed"))
    )


def week_start(ts) -> Column:
    """Monday of the Monday-to-Sunday week holding the timestamp's date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def week_label(ts) -> Column:
    """Week label ``yyyy-MM-dd/yyyy-MM-dd`` from Monday to Sunday."""
    monday = week_start(ts)
    return F.concat(
        F.date_format(monday, "yyyy-MM-dd"), F.lit("/"),
        F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"),
    )


def minutes_after(start: str, minutes) -> Column:
    """``start`` (text ``yyyy-MM-dd HH:mm:ss``) plus a whole number of minutes, as NTZ."""
    return F.timestamp_add("MINUTE", _col(minutes).cast("bigint"), F.expr(f"TIMESTAMP_NTZ '{start}'"))


def microseconds(ts) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    time = _col(ts)
    minutes = (F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60 * SECOND + (F.extract(F.lit("SECOND"), time) * SECOND).cast("long")


def from_microseconds(count) -> Column:
    """The time so many microseconds after 1970, as NTZ."""
    return F.timestamp_add("MICROSECOND", _col(count), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
