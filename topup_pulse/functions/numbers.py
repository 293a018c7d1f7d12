"""Exact decimal reading of numbers written as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign, digits, optional fraction, optional exponent; no surrounding spaces.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_decimal_text(text: Column) -> Column:
    """True when the text is a plain decimal number (Spark's cast alone would also accept padding)."""
    return text.rlike(DECIMAL_TEXT_PATTERN)


def decimal_from_text(text: Column, precision: int = 18, scale: int = 4) -> Column:
    """The number the text denotes, rounded half up to ``scale`` places; NULL if it is not a number or overflows."""
    return F.when(is_decimal_text(text), text.try_cast(T.DecimalType(precision, scale)))
