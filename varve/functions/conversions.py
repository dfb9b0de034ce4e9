"""Strict string conversions. Malformed or out-of-range values become null, without coercion."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, try_make_timestamp_ntz, when

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_integer(text: Column) -> Column:
    """Check whether a string consists of ASCII digits with an optional leading minus sign."""
    return text.rlike(r"^-?[0-9]+\z")


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return when(is_integer(text), text.try_cast("int"))


def to_decimal(text: Column, precision: int, scale: int = 0) -> Column:
    """Parse a plain decimal whose integer and fractional digits fit the precision and scale."""
    fraction_pattern = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
    is_valid = text.rlike(rf"^-?[0-9]{{1,{precision - scale}}}{fraction_pattern}\z")
    return when(is_valid, text.try_cast(f"decimal({precision},{scale})"))


def to_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date in year 1 or later."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def to_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits as ``timestamp_ntz``."""
    is_valid = text.rlike(
        rf"^{_DATE_PATTERN} (?:[01][0-9]|2[0-3])(?::[0-5][0-9]){{2}}(?:\.[0-9]{{1,6}})?\z"
    )
    return when(is_valid, text.try_cast("timestamp_ntz"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day strings, or return null if the date is invalid."""
    year, month, day = (part.try_cast("int") for part in (year, month, day))
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(year.between(1, 9999), midnight.cast("date"))


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` for ``timestamp_ntz`` columns, floored to whole milliseconds."""
    return floor((end - start).cast("decimal(20,6)") * 1000).cast("long")
