"""Multiplicative rate model with one factor per dimension, estimated by iterative proportional fitting.

This is Poisson regression on categorical features. Unlike MLlib's solver, it supports any number of categories
and assigns a rate of exactly zero to a category with no observed outcomes.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import LimitError
from footfall.operators.skew import is_broadcastable, look_up
from footfall.scratch import materialize

# A category has converged once its expected and observed outcomes differ by at most the larger of these tolerances.
RELATIVE_TOLERANCE = 0.0005
ABSOLUTE_TOLERANCE = 0.025

_MAX_ITERATIONS = 100_000


def fit_rates(
    cells: DataFrame, dimensions: Sequence[str], trials: str, outcomes: str
) -> DataFrame:
    """Add a `rate` column such that `trials * rate` sums to `outcomes` for every value of every dimension.

    `cells` has one row per combination of the dimensions, with positive `trials`, and is materialized once. Each
    iteration aggregates it by one dimension and updates only that dimension's factor table.
    """
    cells = materialize(cells)
    tolerance = F.greatest(
        F.col("observed") * RELATIVE_TOLERANCE, F.lit(ABSOLUTE_TOLERANCE)
    )
    exceeds_tolerance = F.abs(F.col("expected") - F.col("observed")) > tolerance
    factors, broadcastable, num_converged = {}, {}, 0

    for dimension in islice(cycle(dimensions), _MAX_ITERATIONS):
        factor_col = _factor_column_name(dimension)
        marginals = materialize(
            _with_rates(cells, dimensions, factors, broadcastable)
            .groupBy(dimension)
            .agg(
                F.sum(outcomes).alias("observed"),
                F.sum(F.col(trials) * F.col("rate")).alias("expected"),
                F.max(factor_col).alias(factor_col),
            )
        )
        if dimension not in factors:
            broadcastable[dimension] = is_broadcastable(marginals)
        if dimension in factors and marginals.filter(exceeds_tolerance).isEmpty():
            num_converged += 1
        else:
            rescaled = F.col(factor_col) * F.coalesce(
                F.try_divide("observed", "expected"), F.lit(0.0)
            )
            factors[dimension], num_converged = (
                marginals.select(dimension, rescaled.alias(factor_col)),
                1,
            )
        if num_converged == len(dimensions):
            return _with_rates(cells, dimensions, factors, broadcastable).select(
                *cells.columns, "rate"
            )
    raise LimitError("The factors did not settle.")


def _with_rates(
    cells: DataFrame,
    dimensions: Sequence[str],
    factors: Mapping[str, DataFrame],
    broadcastable: Mapping[str, bool],
) -> DataFrame:
    for dimension in dimensions:
        if dimension in factors:
            cells = look_up(
                cells,
                factors[dimension],
                dimension,
                dimensions,
                broadcastable[dimension],
            )
        else:
            cells = cells.withColumn(_factor_column_name(dimension), F.lit(1.0))
    return cells.withColumn(
        "rate",
        math.prod(F.col(_factor_column_name(dimension)) for dimension in dimensions),
    )


def _factor_column_name(dimension: str) -> str:
    return f"_{dimension}_factor"
