"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: ASCII blanks and tabs plus every Unicode
# space separator (the ideographic space included).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

TWO_PI_OVER_60 = 2.0 * math.pi / 60.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included; NULL stays NULL."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that comparisons and aggregates treat it as missing."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero (``round`` in Spark is HALF_UP on the decimal value)."""
    return F.round(col(c), digits)


def safe_div(num: Column, den: Column) -> Column:
    """num/den, NULL when den is 0 or NULL (no error under ANSI mode)."""
    return F.try_divide(num, den)


def div_or_zero(num: Column, den: Column) -> Column:
    """num/den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def is_number(c: str | Column) -> Column:
    """True when a string cell parses as a finite or infinite double."""
    return F.expr(f"try_cast({c} AS DOUBLE)").isNotNull() if isinstance(c, str) else c.try_cast("double").isNotNull()


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))
