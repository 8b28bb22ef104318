"""Shared calling convention and helpers for column functions."""

import functools
import operator
from collections.abc import Callable, Iterable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate ``build(column, ...)`` to also accept a column name, like Spark's built-in functions.

    Each expression node costs several JVM calls, so expressions built from a column name are cached per Spark
    context. Additional arguments must be hashable.
    """

    @functools.lru_cache(maxsize=64)
    def build_cached(_context: SparkContext, name: str, *args, **kwargs) -> Column:
        return build(F.col(name), *args, **kwargs)

    @functools.wraps(build)
    def wrapper(column: Column | str, *args, **kwargs) -> Column:
        if isinstance(column, str):
            return build_cached(SparkContext.getOrCreate(), column, *args, **kwargs)
        return build(column, *args, **kwargs)

    return wrapper


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return functools.reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return functools.reduce(operator.and_, conditions)


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    (condition, value), *remaining_cases = cases
    expr = F.when(condition, value)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr.otherwise(otherwise)


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two string arrays, starting with ``left``."""
    return F.array_join(F.zip_with(left, right, lambda x, y: F.concat_ws("", x, y)), "")


def rewrite_matches(
    text: Column, pattern: str, replace_func: Callable[[Column], Column]
) -> Column:
    """Replace each match of ``pattern`` in ``text`` with ``replace_func(match)``."""
    replacements = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0), replace_func
    )
    return F.when(
        text.rlike(pattern), interleave(F.split(text, pattern), replacements)
    ).otherwise(text)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Spark does no subexpression elimination in lambdas."""
    return F.get(F.transform(F.array(value), func), 0)
