"""Numeric column expressions for ratings, effects and errors."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9


def is_finite(col_name: str) -> Column:
    """Return false or null for null, NaN and infinity. Uses a range predicate to allow pushdown."""
    return (F.col(col_name) > -math.inf) & (F.col(col_name) < math.inf)


def double(value: float | None) -> Column:
    """Return a literal of type double, even when ``value`` is None."""
    return F.lit(value).cast("double")


def round_for_comparison(value: Column | str) -> Column:
    """Round a value so that floating-point summation order cannot break ties."""
    scale = 10.0**COMPARISON_DECIMALS
    return F.rint((F.col(value) if isinstance(value, str) else value) * scale) / scale


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is absent."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)


def sum_columns(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, cols)


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two array columns, unrolled to stay in whole-stage codegen."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(size)))


def power_of_two_floor(count: Column | str) -> Column:
    """Round a positive count down to a power of two, without floating-point error."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(count)) - 1
    )


def shrunk_mean(residual: Column | str, reg_param: float) -> Column:
    """Aggregate: return the regularized mean, as if the group had ``reg_param`` extra zeros."""
    return F.sum(residual) / (F.count("*") + float(reg_param))


def root_mean_square(error: Column) -> Column:
    """Aggregate: return the RMSE, or null if any row is unscored, rather than skipping that row."""
    return F.when(F.count(error) == F.count("*"), F.sqrt(F.avg(error * error)))
