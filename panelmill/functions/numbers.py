"""Parse numbers and years from strings. Invalid input yields null and never fails a job."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed ASCII decimal or infinity, optionally padded with ASCII whitespace. Spark's cast is more
# permissive ('NaN', '1.5d', hexadecimal), so input is validated against this pattern first.
NUMBER_PATTERN = (
    r"(?i)\A(?>\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?)\s*)\z"
)


def coerce_value(field: Column) -> Column:
    """Parse a double. Zero, negatives and infinities are preserved; NaN becomes null."""
    text = field.cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def coerce_period(field: Column) -> Column:
    """Parse like :func:`coerce_value`, with a fast path for four-digit years."""
    text = field.cast("string")
    int_value = text.try_cast("int")
    is_four_digits = (F.octet_length(text) == 4) & (int_value >= 1000)
    return F.when(is_four_digits, int_value).otherwise(coerce_value(text))


def to_exact_long(number: Column) -> Column:
    """Cast a double to bigint, returning null if it is fractional or out of range."""
    return F.when(
        (number == F.rint(number)) & (number < 2.0**63), number.try_cast("bigint")
    )


def coerce_year(field: Column) -> Column:
    """Parse an integer year: '2020.0' becomes 2020; '2020.5' and '2020-Q1' become null."""
    return to_exact_long(coerce_period(field))


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def years_between(start: Column, end: Column) -> Column:
    """Return ``end - start``, or null if outlier years cause a 64-bit overflow."""
    return F.try_subtract(end, start)
