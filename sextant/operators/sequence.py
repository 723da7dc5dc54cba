"""Row-count windows over keyed sequences that stay parallel inside a hot key.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a key holding a third of the data serialises the job. These
helpers split each key into bounded chunks:

1. ``with_positions`` numbers the rows of each key 0, 1, 2, ... in ``order``.
   Rows are first grouped into coarse buckets of the order value; bucket
   sizes (a small table) give each bucket its starting offset, and rows are
   numbered within (key, bucket). No step sees a whole key.
2. ``chunked`` cuts positions into chunks of ``chunk`` rows and copies the
   ``before`` rows preceding each chunk (and the ``after`` rows following it)
   into that chunk as context, so a frame of that reach computed within
   (key, chunk) equals the frame over the whole key. Context rows are marked
   and dropped after the window step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SPAN = 1 << 20
DEFAULT_CHUNK = 1 << 17


def with_positions(df: DataFrame, key: str, order: str, pos_col: str = "pos",
                   bucket_span: int = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Add the 0-based rank of each row within its key by a numeric ``order`` column.

    ``order`` must be unique within a key.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_span)).cast("long")
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, "_bucket").orderBy(order)
    # Well compressed rows look small enough to broadcast, which would leave the whole table to one task.
    return (keyed.join(offsets.hint("merge"), on=[key, "_bucket"])
            .withColumn(pos_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
            .drop("_bucket", "_offset"))


def chunked(df: DataFrame, pos_col: str = "pos", before: int = 0, after: int = 0,
            chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Assign rows to chunks of ``chunk`` positions, adding context copies at the edges.

    Adds ``_chunk`` and ``_home`` (False for a context copy). Window over
    ``partitionBy(key, "_chunk").orderBy(pos)`` and keep ``_home`` rows.
    """
    if before > chunk or after > chunk:
        raise ValueError("context must not exceed the chunk size")
    pos = F.col(pos_col)
    home = F.floor(pos / F.lit(chunk)).cast("long")
    offset = pos - home * F.lit(chunk)
    targets = [F.struct(home.alias("c"), F.lit(True).alias("h"))]
    if before > 0:
        targets.append(F.when(offset >= F.lit(chunk - before), F.struct((home + 1).alias("c"), F.lit(False).alias("h"))))
    if after > 0:
        targets.append(F.when((offset < F.lit(after)) & (home > 0),
                              F.struct((home - 1).alias("c"), F.lit(False).alias("h"))))
    copies = F.explode(F.filter(F.array(*targets), lambda t: t.isNotNull()))
    return (df.withColumn("_t", copies)
            .withColumn("_chunk", F.col("_t.c")).withColumn("_home", F.col("_t.h")).drop("_t"))
