"""Mergeable distinct-count sketches with the library's accuracy settings.

Values are hashed to 64 bits first, because Spark's sketches skip empty strings, which must be counted here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sketch sizes, as base-2 logarithms.
THETA_LG_NOM_ENTRIES = 16
PRECISE_HLL_LG_K = 16
SMALL_HLL_LG_K = 12


def theta_sketch(column: str) -> Column:
    """Aggregate: a Theta sketch. Exact up to 65,536 values, 0.4% standard error above; supports intersections."""
    return F.theta_sketch_agg(_hash_non_null(column), THETA_LG_NOM_ENTRIES)


def merged_theta_sketch(column: Column | str) -> Column:
    """Aggregate: the union of `theta_sketch` results, preserving their nominal size."""
    return F.theta_union_agg(column, THETA_LG_NOM_ENTRIES)


def hll_sketch(column: str, lg_k: int = PRECISE_HLL_LG_K) -> Column:
    """Aggregate: a HyperLogLog sketch of at most 2^lg_k bytes. Standard error is 0.4% at lg_k=16 and 1.6% at 12."""
    return F.hll_sketch_agg(_hash_non_null(column), lg_k)


def _hash_non_null(column: str) -> Column:
    return F.when(F.isnotnull(column), F.xxhash64(column))
