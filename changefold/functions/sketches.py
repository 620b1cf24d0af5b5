"""Mergeable, fixed-size sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 retained hashes: exact up to that many distinct values, with a standard error of 0.8% above that.
_SKETCH_LG_NOM_ENTRIES = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate distinct values into a theta sketch. Input order and duplicates do not affect the result.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.theta_sketch_agg(F.xxhash64(value), _SKETCH_LG_NOM_ENTRIES)


def merge_sketches(sketch: Column) -> Column:
    """Aggregate theta sketches into their union."""
    return F.theta_union_agg(sketch, _SKETCH_LG_NOM_ENTRIES)
