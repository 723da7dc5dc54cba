"""Generic relational operators shared by the analyses.

All are thin compositions of DataFrame operations, so Catalyst keeps filters
at the scan, prunes columns, and plans partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column count once.

    Planned as a hash aggregate on all columns with a partial aggregate before
    the shuffle, so repeats collapse map-side. Callers filter first: a
    predicate on the row commutes with de-duplication and shrinks the shuffle.
    """
    return df.dropDuplicates()


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows in ``order``; planned as a per-partition top-k then a merge.

    ``order`` must be total (end with the key) so ties are settled.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column],
                    k: int, rank_col: str = "_rank") -> DataFrame:
    """Rows ranked 1..k within each group (planned with a window group limit)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def keep_top_keys(df: DataFrame, key: str | Sequence[str], k: int,
                  weight: Column | None = None) -> DataFrame:
    """Keep the rows whose key is among the k most frequent (ties to the smaller key).

    The top-k list holds at most k rows, a proven bound, so it is broadcast into
    a left-semi join and the big side is never shuffled for it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.groupBy(*keys).agg((F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("_n"))
    top = top_k(counts, k, [F.col("_n").desc()] + [F.col(c).asc_nulls_first() for c in keys])
    top = top.select(*[F.col(c).alias(f"_top_{c}") for c in keys])
    cond = None
    for c in keys:
        eq = df[c].eqNullSafe(top[f"_top_{c}"])
        cond = eq if cond is None else cond & eq
    return df.join(F.broadcast(top), on=cond, how="left_semi")


def rate(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """numerator / denominator × scale as a double; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double") * F.lit(scale), denominator.cast("double"))


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique, non-consecutive 64-bit id (materialise before joining on it)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def sorted_preview(df: DataFrame, order: Sequence[Column], by: Sequence[Column], n: int = 5) -> DataFrame:
    """Take the first n rows in ``order``, then sort those by ``by``; not a top-n by ``by``."""
    return df.orderBy(*order).limit(n).orderBy(*by)


def merge_snapshots(frames: Sequence[DataFrame], key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Append snapshots (earlier frames have priority) and keep one row per key.

    The winner per key is the row with the highest (priority, *order); it is a
    ``max_by`` per key, so repeated versions collapse map-side before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    tagged = None
    for rank, frame in enumerate(frames):
        part = frame.withColumn("_priority", F.lit(len(frames) - rank))
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    cols = [c for c in tagged.columns if c != "_priority"]
    best = tagged.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]),
                                              F.struct(F.col("_priority"), *order)).alias("_best"))
    return best.select(*[F.col("_best").getField(c).alias(c) for c in cols])


def by_key_for_heavy_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into at least four partitions per core before CPU-heavy per-group work.

    Adaptive execution merges small shuffle partitions by size; for groups that
    are small in bytes but long in compute (one model per series, a sequential
    scan per chunk) that would run many groups in one task. An explicit
    repartition is kept as asked, and the grouped step reuses its partitioning.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)
