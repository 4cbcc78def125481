"""Quoting for column names with dots, spaces or other special characters, such as `A/G Ratio`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in SQL expressions and Spark functions."""
    return f"`{name.replace('`', '``')}`"


def named(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.col(quoted(name))
