"""Small helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a column function to also accept a column name, in which case its expression is cached per application.

    Building a large expression takes hundreds of JVM calls, which jobs that rebuild their plan for every
    month or batch would otherwise repeat.
    """

    @lru_cache(maxsize=32)
    def build_cached(
        sc: SparkContext, col_name: str, *args: Hashable, **kwargs: Hashable
    ) -> Column:
        return build(F.col(col_name), *args, **kwargs)

    @wraps(build)
    def wrapper(column: Column | str, *args: Hashable, **kwargs: Hashable) -> Column:
        if isinstance(column, str):
            return build_cached(SparkContext.getOrCreate(), column, *args, **kwargs)
        return build(column, *args, **kwargs)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across branches or inside array functions, so without
    this a page would be rescanned for every use of the result.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, treating two nulls as equal."""
    return ~left.eqNullSafe(right)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_matching_case(**cases: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(*(F.when(condition, name) for name, condition in cases.items()))
