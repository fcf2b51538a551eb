"""Strict readers of value text.

A cast trims its input and accepts forms such as ``+1``, ``1d`` or ``yes``. These readers accept
one spelling each and give null for everything else, so that dirty values can be reported.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import timestamp_millis, when

Parser = Callable[[Column], Column]

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

# The first millisecond of the year 1900 and the last of the year 9999.
_VALID_MILLIS_RANGE = (-2_208_988_800_000, 253_402_300_799_999)


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_string(text: Column) -> Column:
    """Any text, as it is."""
    return text


def parse_int(text: Column) -> Column:
    """An optional minus and ASCII digits that fit 32 bits."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def parse_long(text: Column) -> Column:
    """An optional minus and ASCII digits that fit 64 bits."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_decimal(text: Column) -> Column:
    """A double written as digits with an optional fraction and no exponent."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "double")


def parse_number(text: Column) -> Column:
    """A double written as a JSON number."""
    return _cast_if_matches(text, JSON_NUMBER, "double")


def parse_boolean(text: Column) -> Column:
    """Exactly ``true`` or ``false``."""
    return when(text == "true", True).when(text == "false", False)


def parse_instant(text: Column) -> Column:
    """Epoch milliseconds within the years 1900 to 9999."""
    millis = parse_long(text)
    return timestamp_millis(when(millis.between(*_VALID_MILLIS_RANGE), millis))
