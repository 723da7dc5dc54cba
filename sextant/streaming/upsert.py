"""Fold arriving batches of changed CRM activities into the current table.

Raw API pages arrive as a file stream. Each micro-batch is prepared like the
consolidated table (record occurrences that name a company, company columns,
timestamps, cleaned names) and merged with the current version by engagement
id: the greater lastUpdated wins, and on equal lastUpdated the later arrival
(fetched_at, extract_id, page_no, position) wins. Ids in the batch are
decided by a ``max_by`` over their current row and the batch; other rows are
carried over unchanged.

A batch only appends the changed rows, as a finished folder of their own, so what
it writes depends on its own size, not on the table's. The table at any moment is
the winner per id among all finished folders; after ``compact_after`` batches the
winners are written as one whole table, from which later reads start
(``sources.versions``). The winner is a maximum, so a batch that is replayed, by a
restart or under a new checkpoint, changes nothing. One stream writes a table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.plans.records import CLEAN_SOURCE_NAMES, clean_engagements, clean_names, page_records
from sextant.sources.versions import latest_version, list_versions, write_version

ARRIVAL = ["_updated", "_fetched_us", "_extract_id", "_page_no", "_position"]


def prepare_batch(pages: DataFrame) -> DataFrame:
    """Record occurrences with a company, under cleaned names, with their arrival keys."""
    rec = page_records(pages).select(
        "*", F.col("record.engagement.lastUpdated").alias("_updated"),
        F.unix_micros("fetched_at").alias("_fetched_us"), F.col("extract_id").alias("_extract_id"),
        F.col("page_no").alias("_page_no"), F.col("position").alias("_position"))
    clean = clean_engagements(rec, keep=ARRIVAL)
    names = clean_names(CLEAN_SOURCE_NAMES)
    return clean.select(*ARRIVAL, *[F.col(f"`{s}`").alias(d) for s, d in zip(CLEAN_SOURCE_NAMES, names)])


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per engagement_id: the greatest (lastUpdated, arrival) wins."""
    value_cols = [c for c in rows.columns]
    best = rows.groupBy("engagement_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in ARRIVAL])).alias("_b"))
    return best.select(*[F.col("_b").getField(c).alias(c) for c in value_cols])


def _folders(spark: SparkSession, table_root: str) -> tuple[list[str], list[str], int]:
    """The whole table last written (if any), the changes since, and the number of the last change."""
    whole = latest_version(spark, f"{table_root}/whole")
    changes = list_versions(spark, f"{table_root}/changes")
    upto = -1 if whole is None else whole[0]
    return ([] if whole is None else [whole[1]], [path for number, path in changes if number > upto],
            max([upto, *(number for number, _ in changes)]))


def merge_batch(spark: SparkSession, pages: DataFrame, table_root: str, compact_after: int = 20) -> None:
    """Merge one batch of pages into the table."""
    write_version(newest_versions(prepare_batch(pages)), f"{table_root}/changes", _folders(spark, table_root)[2] + 1)
    whole, changes, last = _folders(spark, table_root)
    if len(changes) >= compact_after:
        write_version(newest_versions(spark.read.parquet(*whole, *changes)), f"{table_root}/whole", last)


def current_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The table after the last finished batch, without the arrival bookkeeping columns."""
    whole, changes, _ = _folders(spark, table_root)
    if not whole and not changes:
        return None
    return newest_versions(spark.read.parquet(*whole, *changes)).drop(*ARRIVAL)


def run_upsert_stream(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str, schema,
                      files_per_batch: int = 1):
    """Merge every page file now in ``source_dir`` into the table under ``table_root``.

    Files are taken oldest first, ``files_per_batch`` at a time; progress is in
    ``checkpoint_dir``, so a later call resumes with the files that arrived since.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source_dir))

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, table_root)

    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
