"""Small helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    return _tree_reduce(list(conditions) or [F.lit(True)], operator.and_)


def any_of(conditions: Iterable[Column]) -> Column:
    return _tree_reduce(list(conditions) or [F.lit(False)], operator.or_)


def _tree_reduce(
    terms: list[Column], combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce as a balanced tree, as chaining thousands of terms overflows the analyzer's stack."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return combine(
        _tree_reduce(terms[:mid], combine), _tree_reduce(terms[mid:], combine)
    )


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters do not recompute them.

    Spark pushes a filter below a regular projection by inlining the projected expression, which
    parses every field twice. Wrapping the columns in a single-row generator blocks that pushdown.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return F.inline(F.array(row))
