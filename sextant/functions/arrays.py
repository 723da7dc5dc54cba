"""Array helpers built from Spark's higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_mode(arr: Column) -> Column:
    """The most frequent element of an array; the earliest one wins ties; NULL for an empty array."""
    scored = F.transform(arr, lambda x, i: F.struct(
        F.size(F.filter(arr, lambda y: y == x)).alias("n"), (-i).alias("first"), x.alias("v")))
    return F.when(F.size(arr) > 0, F.array_max(scored).getField("v"))


def spread_array(arr: Column, names: list[str]) -> list[Column]:
    """Elements 1..len(names) of an array as columns, NULL where missing."""
    return [F.get(arr, i).alias(n) for i, n in enumerate(names)]
