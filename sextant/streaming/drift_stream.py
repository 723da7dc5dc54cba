"""Continuous drift alarms over a stream of readings, per source.

Readings arrive out of order. A reading whose arrival is more than
``lateness`` after its event time is dropped as late; copies of a
(source, seq) count once; NULL values are left out. Drift is flagged exactly
as in ``plans.drift`` over the kept readings, in seq order.

Each source keeps, in checkpointed state, the last ``width - 1`` finalised
values (the context of the next window), the last finalised seq, and the
readings still waiting. It only puts readings in order: final ones leave it in
pieces that bring their context along, and the pieces of a busy source are tested
by many tasks. The event-time watermark trails the largest event
time seen by ``lateness``; since kept readings arrive at most ``lateness``
after their event, every kept reading at or below the watermark has already
arrived, so waiting readings up to the watermark are final and follow in
seq order. This relies on event time rising with seq within a source (a
reading's position is the order in which it was taken). Alarms are appended to the sink as they are found, and a
source's waiting readings are flushed by an event-time timeout once the
watermark passes them. The result is the same for any batch sizes and across
a restart from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from sextant.plans.drift import DEFAULT_DELTA, DEFAULT_WIDTH, window_flags
from sextant.session import ship_code

STATE_SCHEMA = T.StructType([
    T.StructField("context", T.ArrayType(T.DoubleType())),
    T.StructField("last_seq", T.LongType()),
    T.StructField("wait_seq", T.ArrayType(T.LongType())),
    T.StructField("wait_us", T.ArrayType(T.LongType())),
    T.StructField("wait_val", T.ArrayType(T.DoubleType())),
])

# Readings in order; the first ``n_context`` values were final before.
PIECE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("n_context", T.LongType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
    T.StructField("seq", T.ArrayType(T.LongType())),
    T.StructField("event_us", T.ArrayType(T.LongType())),
])
PIECE_READINGS = 4096


def _in_order(width: int, piece: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        source = key[0]
        if state.exists:
            context, last_seq, wait_seq, wait_us, wait_val = state.get
            context, wait_seq = list(context or []), list(wait_seq or [])
            wait_us, wait_val = list(wait_us or []), list(wait_val or [])
        else:
            context, last_seq, wait_seq, wait_us, wait_val = [], -1, [], [], []
        if not state.hasTimedOut:
            for pdf in batches:
                wait_seq += pdf["seq"].astype("int64").tolist()
                wait_us += pdf["event_us"].astype("int64").tolist()
                wait_val += pdf["value"].astype(float).tolist()
        waiting = pd.DataFrame({"seq": wait_seq, "us": wait_us, "val": wait_val}, dtype=object)
        if len(waiting):
            waiting = waiting.astype({"seq": "int64", "us": "int64", "val": float})
            waiting = waiting[waiting["seq"] > last_seq].drop_duplicates("seq").sort_values("seq")
        watermark_us = state.getCurrentWatermarkMs() * 1000
        ready = 0
        while ready < len(waiting) and waiting["us"].iloc[ready] <= watermark_us:
            ready += 1
        final, waiting = waiting.iloc[:ready], waiting.iloc[ready:]
        pieces = []
        if len(final):
            values = np.concatenate([np.asarray(context, dtype=float), final["val"].to_numpy(dtype=float)])
            seq, us = final["seq"].to_numpy(dtype="int64"), final["us"].to_numpy(dtype="int64")
            for start in range(0, len(final), piece):
                at = len(context) + start
                before = max(0, at - width + 1)
                pieces.append((source, seq[start], at - before, values[before:at + piece], seq[start:start + piece],
                               us[start:start + piece]))
            context = values[-(width - 1):].tolist() if width > 1 else []
            last_seq = int(seq[-1])
        state.update((context, last_seq, waiting["seq"].tolist(), waiting["us"].tolist(), waiting["val"].tolist()))
        if len(waiting):
            state.setTimeoutTimestamp(max(int(waiting["us"].iloc[0]) // 1000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(pieces, columns=PIECE_SCHEMA.fieldNames())

    return step


def _alarms(width: int, delta: float):
    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                hits = window_flags(row.values, int(row.n_context), width, delta)
                yield pd.DataFrame({"source": row.source, "seq": row.seq[hits], "event_us": row.event_us[hits]})

    return test


def drift_alarm_stream(readings: DataFrame, width: int = DEFAULT_WIDTH, delta: float = DEFAULT_DELTA,
                       lateness_s: int = 3600, piece: int = PIECE_READINGS) -> DataFrame:
    """Streaming alarms (source, seq, event_time) from a streaming readings frame."""
    ship_code(readings.sparkSession)
    late_us = F.lit(lateness_s * 1_000_000)
    kept = readings.filter(F.unix_micros("arrival_time") - F.unix_micros("event_time") <= late_us)
    watermarked = kept.withWatermark("event_time", f"{lateness_s} seconds")
    usable = watermarked.filter(F.col("value").isNotNull()).select(
        "source", "seq", "event_time", F.unix_micros("event_time").alias("event_us"), "value")
    ordered = usable.groupBy("source").applyInPandasWithState(
        _in_order(width, piece), PIECE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    # The computed key also turns the state's columnar rows into ones that Spark can shuffle.
    alarms = (ordered.withColumn("dealt", F.xxhash64("source", "first_seq")).repartition("dealt")
              .mapInPandas(_alarms(width, delta), "source string, seq long, event_us long"))
    return alarms.select("source", "seq", F.timestamp_micros("event_us").alias("event_time"))


def run_drift_alarm_stream(spark, source_dir: str, output_dir: str, checkpoint_dir: str, schema: T.StructType,
                           width: int = DEFAULT_WIDTH, delta: float = DEFAULT_DELTA, lateness_s: int = 3600,
                           files_per_batch: int = 1):
    """Process every reading file now in ``source_dir`` and append alarms to ``output_dir``.

    Progress and per-source state live in ``checkpoint_dir``; calling again
    after more files arrive resumes where the last run stopped. Batches must
    follow one another in arrival order: where one write gave several files,
    ``files_per_batch`` has to be at least their number, and each write needs
    its own run, or readings in its later files count as late.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source_dir))
    query = (drift_alarm_stream(stream, width, delta, lateness_s).writeStream.format("parquet")
             .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return query
