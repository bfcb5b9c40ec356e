"""Parsing of numbers that arrive as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.functions._util import as_col

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, optional surrounding whitespace.  Thousands
# separators, 'inf', 'nan' and trailing letters do not match.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def decimal_text(raw) -> Column:
    """The numeric part of ``raw`` when it is a decimal number, else NULL."""
    raw = as_col(raw)
    return F.when(raw.rlike(DECIMAL_TEXT), F.regexp_extract(raw, DECIMAL_TEXT, 1))


def is_decimal_text(raw) -> Column:
    """True when ``raw`` reads as a decimal number; NULL input gives False."""
    return F.coalesce(as_col(raw).rlike(DECIMAL_TEXT), F.lit(False))


def coerce_count(raw) -> Column:
    """Read a count sent as text: truncate toward zero; bad, huge or missing gives 0.

    The pattern is matched once; the matched text is read exactly as a decimal
    (scale 18, so a fraction just under 1 cannot round up) and truncated.
    """
    number = F.regexp_extract(as_col(raw), DECIMAL_TEXT, 1)  # '' when it does not match
    whole = number.try_cast("decimal(38,18)").try_cast("bigint")
    return F.coalesce(whole, F.lit(0).cast("bigint"))
