"""Helpers built on array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions inside array functions or across branches.
    """
    return F.transform(F.array(value), body)[0]


def deduplicate_by_field(structs: Column, field: str) -> Column:
    """Keep the first struct in an array for each non-null value of ``field``."""

    def keep_first_occurrences(keys: Column) -> Column:
        return F.filter(
            structs, lambda item, i: F.array_position(keys, item[field]) == i + 1
        )

    return bind_once(structs[field], keep_first_occurrences)
