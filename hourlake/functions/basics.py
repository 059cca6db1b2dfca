"""Helpers for operations that have no shorthand in the Column API."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(value: Column, divisor: int) -> Column:
    """Divide and truncate toward zero. Unlike ``/``, this is exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions inside ``when`` branches. The body runs
    without codegen, so use this only in branches that few rows reach.
    """
    return F.transform(F.array(value), func)[0]
