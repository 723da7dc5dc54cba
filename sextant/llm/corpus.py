"""What the corpus operators share: reading documents, word sizes, written intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sextant.session import run_folder

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Send Python workers at most ``rows`` rows at a time in the jobs that run inside.

    Spark's usual batch of 10,000 rows is made for numbers. With whole texts it is
    held several times over, by the executor and by each of its workers.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def settled(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of the cluster's shared storage and read back.

    Cuts the lineage, so that a lost executor costs at most one rereading and a
    table with several readers is computed once.
    """
    path = run_folder(df.sparkSession, job)
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of stages whose results have been written.

    It does so when the driver collects the garbage of their plans, which a driver
    with little to do may put off for half an hour.
    """
    spark.sparkContext._jvm.System.gc()


def text_of(column: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a DDL string; to be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))
