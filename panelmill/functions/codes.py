"""Normalization and ranking of area and measure codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def normalize_code(code: Column) -> Column:
    """Trim Unicode whitespace, preserving case. Blank codes become empty strings."""
    text = code.cast("string")
    # Fast path: most codes start and end with visible ASCII; checking is far cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def normalize_country(area: Column) -> Column:
    """Trim and uppercase an area code to match the panel's format."""
    return F.upper(normalize_code(area))


def priority_by_position(measure: Column, allow_list: Column) -> Column:
    """Return the measure's zero-based list index, null if unlisted, or 0 if the list is null."""
    position = F.array_position(allow_list, measure)
    return F.when(allow_list.isNull(), 0).when(position > 0, position - 1)


def priority_by_map(measure: Column, ranks: Mapping[str, int], default: int) -> Column:
    """Look up the measure's rank in ``ranks``, falling back to ``default``."""
    rank = F.lit(default)
    if ranks:
        lookup = F.create_map(
            *[F.lit(item) for entry in ranks.items() for item in entry]
        )
        rank = F.coalesce(F.try_element_at(lookup, measure), rank)
    return rank.cast("bigint")
