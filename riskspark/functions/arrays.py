"""Element-wise array expressions on ``ArrayType`` columns.

All are higher-order built-ins (``transform``, ``filter``, ``aggregate``),
so they run inside whole-stage code generation with no Python per row.
NULL elements stay NULL, an empty array stays empty and a NULL array gives
NULL unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskspark.functions.columns import col


def fahrenheit_to_celsius(arr: str | Column, digits: int = 2) -> Column:
    """5 x (F - 32) / 9 per element, in that order, rounded half to even on
    the scaled value (as NumPy rounds)."""
    scale = float(10**digits)
    return F.transform(
        col(arr), lambda x: F.rint(F.lit(5.0) * (x - F.lit(32.0)) / F.lit(9.0) * F.lit(scale)) / F.lit(scale)
    )


def array_add(arr: str | Column, scalar: float) -> Column:
    """Adds ``scalar`` to every element."""
    return F.transform(col(arr), lambda x: x + F.lit(scalar))


def _clamp_index(i: int, size: Column) -> Column:
    """A Python slice bound clamped to [0, size]."""
    if i < 0:
        return F.greatest(size + F.lit(i), F.lit(0))
    return F.least(F.lit(i), size)


def array_at(arr: str | Column, index: int) -> Column:
    """Zero-based element; a negative index counts from the end.  NULL when
    the index is out of range, never an error."""
    return F.try_element_at(col(arr), F.lit(index + 1 if index >= 0 else index))


def array_slice(arr: str | Column, start: int, stop: int) -> Column:
    """Half-open zero-based slice [start, stop), bounds clamped to the array
    as Python slices are; negative bounds count from the end."""
    a = col(arr)
    size = F.size(a)
    lo = _clamp_index(start, size)
    hi = _clamp_index(stop, size)
    return F.when(a.isNotNull(), F.slice(a, lo + F.lit(1), F.greatest(hi - lo, F.lit(0))))


def array_reverse(arr: str | Column) -> Column:
    return F.reverse(col(arr))


def sorted_union(a: str | Column, b: str | Column, element_type: str = "bigint") -> Column:
    """Ascending distinct non-null values of both arrays; a NULL array counts
    as empty."""
    a, b = col(a), col(b)
    empty = F.array().cast(f"array<{element_type}>")
    both = F.array_union(F.coalesce(a, empty), F.coalesce(b, empty))
    return F.array_sort(F.filter(both, lambda x: x.isNotNull()))


def non_null_count(arr: str | Column) -> Column:
    return F.coalesce(F.size(F.filter(col(arr), lambda x: x.isNotNull())), F.lit(0)).cast("int")


def array_sum(arr: str | Column) -> Column:
    """Sum of the non-null elements; NULL when there are none."""
    a = F.filter(col(arr), lambda x: x.isNotNull())
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(a) > 0, total)


def array_mean(arr: str | Column) -> Column:
    n = non_null_count(arr)
    return F.when(n > 0, array_sum(arr) / n)


def array_max(arr: str | Column) -> Column:
    """Largest non-null element (``array_max`` skips NULLs)."""
    return F.array_max(col(arr))
