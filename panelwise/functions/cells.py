"""Element-wise column expressions. Missing values are always SQL null, never NaN."""

import operator
import sys
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwise.functions.names import named

MAX_DOUBLE = sys.float_info.max
RATIO_EPSILON = 1e-6


def within(value: Column, low: float = -MAX_DOUBLE, high: float = MAX_DOUBLE) -> Column:
    """Return the value if it is in `[low, high]`, else null. NaN and infinities become null."""
    return F.when(value.between(low, high), value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    return value.between(-MAX_DOUBLE, MAX_DOUBLE)


def encode(value: Column, codes: Mapping) -> Column:
    """Map values to their codes by exact match. Unmatched values become null."""
    (first_raw, first_code), *remaining = codes.items()
    encoded = F.when(value == first_raw, first_code)
    for raw, code in remaining:
        encoded = encoded.when(value == raw, code)
    return encoded


def replace_text(value: Column, codes: Mapping) -> Column:
    """Replace exact matches with their codes as strings. Unmatched values are unchanged."""
    return encode(value, {raw: str(code) for raw, code in codes.items()}).otherwise(
        value
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(operator.add, columns)


def count_missing(names: Iterable[str]) -> Column:
    """Count the nulls in each row across the named columns."""
    return sum_columns(named(name).isNull().cast("int") for name in names)


def safe_ratio(
    numerator: Column, denominator: Column, epsilon: float = RATIO_EPSILON
) -> Column:
    """Compute `numerator / (denominator + epsilon)`, replacing a zero denominator with `epsilon`.

    The result is null if either input is null or the adjusted divisor is 0.
    """
    return F.try_divide(
        numerator, F.when(denominator == 0, epsilon).otherwise(denominator) + epsilon
    )


def round_to(value: Column, decimals: int) -> Column:
    """Round doubles arithmetically, avoiding the decimal string conversion in `F.round`."""
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    rounded = F.signum(value) * F.floor(scaled + 0.5) / scale
    return F.when(scaled < 2.0**52, rounded).otherwise(value)
