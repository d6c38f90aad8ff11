"""Cleaning of attribute text: zone ids stored as text and free-text purposes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number written as digits, optionally followed by '.' and zeros only.
WHOLE_NUMBER_PATTERN = r"^\s*([0-9]+)(?:\.0*)?\s*$"


def coerce_zone_id(text: Column) -> Column:
    """Integer value of a zone id stored as text; NULL when it is not a whole number.

    '17', '17.0', '00017' and ' 17 ' all give 17; NULL, '', 'n/a' and '58.5'
    give NULL (fractions are rejected rather than truncated).
    """
    digits = F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("bigint"))


def normalize_purpose(text: Column) -> Column:
    """Trip purpose label with case and white space removed as differences.

    Trims, collapses runs of white space, lower-cases; NULL or empty gives
    'unknown' and anything starting 'other:' gives 'other'.
    """
    clean = F.lower(F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s+", " "))
    return (F.when(clean.isNull() | (clean == ""), F.lit("unknown"))
            .when(clean.startswith("other:"), F.lit("other"))
            .otherwise(clean))
