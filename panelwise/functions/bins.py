"""Column expressions for binning values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwise.functions.names import quoted

HISTOGRAM_BINS = 30

# Half a unit in the ninth decimal place, so a value on a bin edge falls in the upper bin even if
# floating-point error puts it slightly below the edge.
EDGE_TOLERANCE = 5e-10


def equal_width_bin(
    name: str, low: float, high: float, bins: int = HISTOGRAM_BINS
) -> Column:
    """Return the bin index over `[low, high]` (last bin closed); -1 if below, `bins` if above."""
    name = quoted(name)
    low = f"double('{low!r}')"
    high = f"double('{high!r}')"
    bin_expr = f"floor(try_divide({bins} * ({name} - {low}), {high} - {low}) + {EDGE_TOLERANCE})"
    return F.expr(f"""CASE WHEN {name} < {low} THEN -1 WHEN {name} > {high} THEN {bins}
        WHEN {name} IS NOT NULL THEN int(least({bin_expr}, {bins - 1})) END""")


def bin_edge(
    bin_index: Column, low: Column, high: Column, bins: int = HISTOGRAM_BINS
) -> Column:
    """Return the lower edge of an equal-width bin."""
    return low + bin_index * (high - low) / bins
