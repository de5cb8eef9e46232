"""Helpers for the small array columns (one element per class) used by the operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark inlines a column expression into the lambda of a higher-order function, where it would
    otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters reference it instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, but never pushes
    a filter on a generator's output below the generator.
    """
    return F.explode(F.array(value))


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Sum a numeric array with elements of ``data_type``, treating null elements as 0."""
    zero = F.lit(0).cast(data_type)
    return F.aggregate(values, zero, lambda acc, x: acc + F.coalesce(x, zero))


def make_struct(**fields: Column | str | int | None) -> Column:
    """Build a struct with the given field names, converting non-column values to literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])
