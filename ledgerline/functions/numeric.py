"""Column expressions for numeric text: CSV fields, validation and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_WHITESPACE = "^[ \\t\\r\\n\\f\\x0B]+|[ \\t\\r\\n\\f\\x0B]+$"


def strip_ascii_whitespace(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace, carriage returns included."""
    return F.regexp_replace(text, _EDGE_WHITESPACE, "")


def csv_fields(line: Column) -> Column:
    """Comma-separated fields of a line, each trimmed of spaces."""
    return F.transform(F.split(line, ",", -1), lambda f: F.trim(f))


# Characters a line of decimal numbers can hold.
_NUMBER_CHARS = r"^[0-9eE+\-. ,]*$"


def numeric_line(line: Column, width: int) -> Column:
    """Parse a comma-separated line of exactly ``width`` finite decimal numbers.

    Returns a struct of ``fields`` (the field count) and ``values`` (the numbers
    as doubles, null unless every field is a finite decimal number, optionally
    surrounded by spaces).  A line made only of digits, signs, points,
    exponent letters, spaces and commas is cast field by field with the native
    array cast, which turns any field that is not a number into null; so
    words such as ``NaN`` or ``Infinity``, tabs and suffixes are rejected by
    the character check and malformed numbers by the cast.  Every step is a
    built-in expression.
    """
    pieces = F.split(line, ",", -1)
    values = F.when((F.size(pieces) == width) & line.rlike(_NUMBER_CHARS),
                    pieces.try_cast("array<double>"))
    complete = F.size(F.array_compact(values)) == width
    finite = (F.array_max(values) < F.lit(float("inf"))) & (F.array_min(values) > F.lit(float("-inf")))
    return F.struct(F.size(pieces).alias("fields"), F.when(complete & finite, values).alias("values"))


def all_decimal(fields: Column) -> Column:
    """True when every field is a finite decimal number."""
    return F.forall(fields, lambda f: f.rlike(DECIMAL_PATTERN)
                    & (F.abs(f.try_cast("double")) < F.lit(float("inf"))))


def as_doubles(fields: Column) -> Column:
    """Fields as doubles (call after :func:`all_decimal`)."""
    return F.transform(fields, lambda f: f.try_cast("double"))
