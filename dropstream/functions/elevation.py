"""The positive-only elevation rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_elevation(value: Column) -> Column:
    """Keep a looked-up elevation only when it is above zero and not NaN.

    The kept value is narrowed to a 32-bit float and widened again through its
    shortest decimal text, so 12.3 stays 12.3 rather than 12.300000190734863.
    Zero, negative, NaN, null and missing lookups give 0.0; never null.
    """
    narrowed = value.cast("float").cast("string").cast("double")
    return F.when((value > 0) & ~F.isnan(value), narrowed).otherwise(F.lit(0.0))
