"""Cleaning and parsing of the text fields that feeds carry.

Feeds deliver numbers as text with dirt: empty strings, ``null`` in any case or
with padding, bare integers, impossible dates. These helpers turn such text into
typed values with ``try_cast``/``try_to_date`` so that a bad value becomes NULL
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing_text(c: Column) -> Column:
    """True for NULL, empty text or the word ``null`` in any case or padding."""
    return c.isNull() | F.lower(F.trim(c)).isin("", "null")


def parse_decimal(c: Column, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``; NULL when not a number or too large.

    Extra fraction digits are rounded half up, as a decimal cast does.
    """
    return F.trim(c).try_cast(T.DecimalType(precision, scale))


def parse_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; impossible dates such as 02-31 give NULL."""
    return F.try_to_date(c, "yyyy-MM-dd")


def capitalize_first(c: Column) -> Column:
    """Upper-case the first character and lower-case the rest (not every word)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
