"""Aggregates computed inside one record's array, without exploding it.

Each record's scorer list is reduced where it lies, so a job over many
records needs no shuffle and the hot teams cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_or_zero(c: Column) -> Column:
    """An int field with null read as 0."""
    return F.coalesce(c, F.lit(0))


def array_sum(arr: Column | str, field: str) -> Column:
    """BIGINT sum of ``field`` over the elements; null fields and elements count 0."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(_col(arr), zero,
                       lambda acc, x: acc + F.coalesce(x[field].cast("bigint"), zero))


def first_max_position(arr: Column | str, field: str) -> Column:
    """1-based position of the first element holding the greatest ``field``.

    Null fields compare as 0. Ties go to the earliest element, which is what a
    stream ``max`` over the list returns. Null for a null or empty array.
    """
    values = F.transform(_col(arr), lambda x: int_or_zero(x[field]))
    return F.array_position(values, F.array_max(values)).cast("int")


def first_max_by(arr: Column | str, field: str) -> Column:
    """The first element with the greatest ``field`` (see ``first_max_position``)."""
    return F.get(_col(arr), first_max_position(arr, field) - 1)


def has_null_element(arr: Column | str) -> Column:
    """True when the array holds a null element; null for a null array."""
    return F.exists(_col(arr), lambda x: x.isNull())
