"""Column expressions over whole texts, shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The text's words, split at ASCII white space; none for null and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once per row.

    A lambda of a higher-order function computes whatever it refers to again for
    each element, unless that is a variable of an enclosing lambda. This makes
    `value` such a variable.
    """
    return F.transform(F.array(value), body)[0]


def runs(items: Column, length: int, make: Callable[[Column], Column]) -> Column:
    """`make(run)` for each run of `length` neighbouring items; none if there are fewer."""
    return bound(items, lambda a: F.when(
        F.size(a) >= length,
        F.transform(F.sequence(F.lit(1), F.size(a) - length + 1),
                    lambda i: make(F.slice(a, i, length)))))
