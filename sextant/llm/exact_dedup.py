"""Exact duplicates by a tree of merged digest runs.

Every document is a SHA-256 digest in one of ``fan_in ** levels`` runs. In each
round ``fan_in`` neighbouring runs are sent to one place and merged in the order of
their digests, so that equal digests become neighbours. The first of them, the one
with the best identifier, stays and takes over the number of rows behind the others.
After the last round there is one run, spread over the cluster by digest, and the
winners travel back down the same tree. A text repeated by a third of all rows
therefore never meets in one task before its runs have been reduced to one row
each, and on the way back it is spread over all runs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.llm.corpus import read_documents, settled, text_of

TEXT = ["text_sha256", "n_bytes"]


def merged(runs: DataFrame, fan_in: int, best_first: Column) -> DataFrame:
    """Each ``fan_in`` neighbouring runs as one: run, digest, length, keep_id, group_size.

    A run has a digest once, so at most ``fan_in`` rows are equal.
    """
    equal = Window.partitionBy("run", *TEXT).orderBy(best_first)
    return (runs.withColumn("run", F.expr(f"run div {fan_in}"))
            .withColumn("place", F.row_number().over(equal))
            .withColumn("group_size", F.sum("group_size").over(
                equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .where("place = 1").drop("place"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest", fan_in: int = 16, levels: int = 2) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their digest and length are; null counts as empty.
    ``keep`` says whether the ``largest`` or ``smallest`` identifier of equal
    texts stays. Rows that repeat both identifier and text are one document:
    they give one row and are counted in ``group_size``. A null identifier stays
    only where a text has no other. An empty table gives an empty result.
    """
    best, order = {"largest": (F.max, F.desc_nulls_last), "smallest": (F.min, F.asc_nulls_last)}[keep]
    text = text_of(text_col)
    documents = settled(
        docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                    F.octet_length(text).alias("n_bytes"))
        .groupBy("doc_id", *TEXT).agg(F.count("*").alias("group_size"))
        .withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(fan_in ** levels))),
        "exact_dedup/digests")

    runs = [documents.groupBy("run", *TEXT)
            .agg(best("doc_id").alias("keep_id"), F.sum("group_size").alias("group_size"))]
    for _ in range(levels):
        runs.append(merged(runs[-1], fan_in, order("keep_id")))
    winners = runs.pop()
    while runs:
        below = runs.pop().select("run", *TEXT, F.expr(f"run div {fan_in}").alias("above"))
        winners = (below.join(winners.withColumnRenamed("run", "above"), ["above", *TEXT])
                   .select("run", *TEXT, "keep_id", "group_size"))
    return (documents.drop("group_size").join(winners, ["run", *TEXT])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with the copy of its text that stays."""
    return exact_duplicates(read_documents(spark, data_dir))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
