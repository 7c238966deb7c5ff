"""Expressions that split a message text into record fields and type them.

The record format is comma-separated with no quoting rules: a comma inside
double quotes still separates fields, so later positions shift. Trailing
commas are removed before counting tokens, and every double quote is deleted
from a field while spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropstream import schema as S


def full_match(value: Column, regex: str) -> Column:
    """True when the whole value matches ``regex``. ``\\A``/``\\z`` anchor the
    match at the true ends, so a trailing newline never passes."""
    return value.rlike(r"\A(?:" + regex + r")\z")


def trim_trailing_commas(text: Column) -> Column:
    return F.rtrim(text, F.lit(","))


def heed_quotes(trimmed: Column) -> Column:
    """The text with ``"`` between its fields instead of a comma, and no other double
    quote. A comma with an odd number of quotes before it belongs to its field."""
    runs = F.transform(
        F.split(trimmed, '"', -1), lambda run, i: F.when(i % 2 == 0, F.replace(run, F.lit(","), F.lit('"'))).otherwise(run)
    )
    return F.array_join(runs, "")


def token_count(trimmed: Column, separator: str = ",") -> Column:
    """Tokens of the trimmed text: one more than its number of separators."""
    separators = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(separator), F.lit("")))
    return (separators + F.lit(1)).cast("int")


def head_tokens(trimmed: Column, separator: str = ",", last: int = S.MIN_TOKENS - 1) -> Column:
    """Tokens up to the last position read.

    Splitting with a limit keeps records with hundreds of positions cheap: the
    tail beyond the last read position stays one element.
    """
    return F.split(trimmed, separator, last + 2)


def field(tokens: Column, position: int) -> Column:
    """Token at ``position`` with every double quote deleted; null if absent."""
    return F.translate(F.get(tokens, position), '"', "")


def sched_date(date_text: Column) -> Column:
    """The calendar date of an exactly-eight-digit yyyyMMdd field, else null.

    Year 0000 is refused: the Gregorian calendar counts years from 1, and a
    year-0 date cannot be handed to clients such as Python's ``datetime``.
    """
    return F.when(
        full_match(date_text, "(?!0000)[0-9]{8}"),
        F.try_to_date(date_text, S.SCHED_DATE_PATTERN),
    )


def quantity_value(quantity_text: Column) -> Column:
    """The integer before any dot (``+00000117.`` is 117, ``-3.00`` is -3).

    Null when empty or beyond 64 bits. Callers check the full pattern first, so
    fractions are rejected, never rounded.
    """
    integer_part = F.regexp_extract(quantity_text, r"\A[+-]?[0-9]+", 0)
    return F.when(integer_part != "", integer_part.try_cast("bigint"))


def coordinate_value(coordinate_text: Column) -> Column:
    """Double value of a coordinate field; null when empty or not a number."""
    return F.when(coordinate_text != "", coordinate_text.try_cast("double"))


def is_finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
