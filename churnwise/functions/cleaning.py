"""Repair expressions for raw customer columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits, optional point and
# fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Whole numbers written as text: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_decimal(text: Column) -> Column:
    """Text holding a finite decimal number → double; anything else → null."""
    stripped = strip_space(text)
    value = F.when(stripped.rlike(DECIMAL_TEXT), stripped.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def coerce_numeric(text: Column, fill: float = 0.0) -> Column:
    """Parse text as a number; blank, invalid or missing text gives ``fill``."""
    return F.coalesce(parse_decimal(text), F.lit(float(fill)))


def binarize_label(text: Column, positive: str = "Yes") -> Column:
    """1 exactly when the text equals ``positive`` (case and spaces matter), else 0."""
    return text.eqNullSafe(F.lit(positive)).cast("int")


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from column names, keeping their case."""
    return df.toDF(*[name.strip() for name in df.columns])
