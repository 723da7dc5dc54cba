"""Shuffled shards by a two-pass external shuffle.

The first pass scatters records by seeded hashes of their key: to a shard, and
inside the shard to one of as many buckets as keep a bucket small enough for
memory. The second pass orders each bucket by a Fisher-Yates shuffle and writes
it into the folder of its shard. The shard is the one whose hash with the key is the highest, so the key and
the number of shards decide alone, and one shard more takes rows from every
other shard and moves none between them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.llm.corpus import partitions, read_documents, text_of
from sextant.session import run_folder


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard, out of ``shards``, with the highest hash for ``key``."""
    return F.array_max(F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.struct(F.xxhash64(key, shard, F.lit(seed)).alias("draw"), shard.alias("shard")),
    )).getField("shard")


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                 seed: int = 17, bucket_bytes: int = 8 << 20) -> DataFrame:
    """All rows of ``docs``, shuffled and written to ``path``, read back with their place in the shards.

    Shard 3 is the folder ``shard=3``, whose files are in the order of ``slot``. The
    columns of ``docs`` come in one struct ``record``, so that no name can clash;
    beside it stand ``size`` (UTF-8 bytes of the text plus 1; null has no bytes),
    ``shard``, ``grown_shard`` (with one shard more) and ``slot``, gapless from 0 in
    each shard. Repeated rows are kept, each with a slot of its own. Rows without an
    identifier share a shard, where their texts spread them over the buckets. An empty
    table gives no shard. ``bucket_bytes`` is the average size of the buckets that are
    shuffled in memory.
    """
    spark = docs.sparkSession
    size = (F.octet_length(text_of(text_col)) + 1).cast("long")
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    key = F.col(id_col)
    spread = F.xxhash64(key, F.when(key.isNull(), F.col(text_col)), F.lit(seed + 1))

    def scattered(*columns: Column) -> DataFrame:
        return docs.select(shard_of(key, shards, seed).alias("shard"),
                           F.pmod(spread, F.lit(buckets)).alias("bucket"), *columns)

    starts = (scattered().groupBy("shard", "bucket").agg(F.count("*").alias("n_rows"))
              .withColumn("start", F.sum("n_rows").over(
                  Window.partitionBy("shard").orderBy("bucket")) - F.col("n_rows"))
              .drop("n_rows"))
    record = F.struct(key.alias("key"), size.alias("size"), shard_of(key, shards + 1, seed).alias("grown_shard"),
                      F.struct(*docs.columns).alias("record"))
    # Sorting makes the order before the shuffle, and so the shuffle, repeatable.
    shuffled = (scattered(record.alias("entry"))
                .repartition(max(partitions(spark), min(shards * buckets, 4 * partitions(spark))), "shard", "bucket")
                .sortWithinPartitions("shard", "bucket")
                .groupBy("shard", "bucket").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
                .select("shard", "bucket", F.posexplode(F.shuffle("entries", seed)).alias("place", "entry")))
    placed = (shuffled.join(starts, ["shard", "bucket"])
              .select("shard", (F.col("start") + F.col("place")).alias("slot"),
                      "entry.size", "entry.grown_shard", "entry.record")
              .sortWithinPartitions("shard", "slot"))
    placed.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document's place in 16 shuffled shards, read from the written shards."""
    return write_shards(read_documents(spark, data_dir), run_folder(spark, "shards")).select(
        "record.doc_id", "size", F.crc32(text_of("record.text")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")
