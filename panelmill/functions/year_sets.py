"""Year sets encoded as bitmasks, for exact distinct counts without grouping by year.

Years are bucketed into 64-year *eras*. Grouping by era with one bit per year makes the aggregate
and the subsequent shuffle roughly 30 times smaller than grouping by year.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def era() -> Column:
    """Return the era (64-year bucket) of ``year``, for use as a grouping key."""
    return F.expr("shiftright(year, 6) AS era")


def year_bit() -> Column:
    """Return the bitmask for ``year`` within its era. Aggregate with ``bit_or`` to build a set."""
    return F.expr("shiftleft(1L, int(year & 63))")


def decode_year_mask(mask_col: str) -> Column:
    """Decode the bitmask in ``mask_col`` into an array of years, using the row's ``era``."""
    set_bits = f"filter(sequence(0, 63), place -> bit_get({mask_col}, place) = 1)"
    return F.expr(f"transform({set_bits}, place -> era * 64 + place)")
