"""Streams equal their batch counterparts across batches, a restart and a replay."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from sextant.plans import drift
from sextant.sources.tables import ENGAGEMENT_PAGES_SCHEMA, SIGNAL_SCHEMA
from sextant.streaming.drift_stream import run_drift_alarm_stream
from sextant.streaming.upsert import current_table, merge_batch, newest_versions, prepare_batch, run_upsert_stream

T0 = dt.datetime(2024, 1, 1)


def _readings():
    """Made-up readings: two sources, a level shift, late and replayed rows, NULL values."""
    rnd = random.Random(11)
    rows = []
    for src, shift in [("s1", 120), ("s2", None)]:
        for seq in range(260):
            level = 0.8 if shift is not None and seq >= shift else 0.2
            value = None if seq % 97 == 5 else min(1.0, max(0.0, rnd.gauss(level, 0.05)))
            event = T0 + dt.timedelta(minutes=seq)
            delay = dt.timedelta(minutes=rnd.choice([0, 1, 3, 30]))
            if seq % 53 == 7:
                delay = dt.timedelta(hours=2)  # arrives too late
            rows.append((src, seq, event, event + delay, value))
            if seq % 41 == 3:
                rows.append((src, seq, event, event + delay + dt.timedelta(minutes=5), value))  # replay
    return sorted(rows, key=lambda r: r[3])


def _write_parts(spark, rows, folder, n_parts, schema):
    size = -(-len(rows) // n_parts)
    for i in range(n_parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def test_drift_stream_equals_batch_over_kept_readings(spark, scratch):
    rows = _readings()
    base = os.path.join(scratch, "drift-stream")
    src, out, ckpt = (os.path.join(base, x) for x in ("src", "out", "ckpt"))
    half = len(rows) // 2
    _write_parts(spark, rows[:half], os.path.join(src, "a"), 3, SIGNAL_SCHEMA)
    run_drift_alarm_stream(spark, src, out, ckpt, SIGNAL_SCHEMA, width=32)
    _write_parts(spark, rows[half:], os.path.join(src, "b"), 4, SIGNAL_SCHEMA)
    end = T0 + dt.timedelta(days=3650)
    spark.createDataFrame([("~end", 0, end, end, None)], SIGNAL_SCHEMA).write.parquet(os.path.join(src, "c"))
    run_drift_alarm_stream(spark, src, out, ckpt, SIGNAL_SCHEMA, width=32)
    got = {(r.source, r.seq) for r in spark.read.parquet(out).collect()}
    raw = spark.createDataFrame(rows, SIGNAL_SCHEMA)
    kept = raw.filter(F.col("arrival_time") <= F.col("event_time") + F.expr("INTERVAL 1 HOUR"))
    expect = {(r.source, r.seq) for r in drift.drift_detection(kept, width=32).collect()}
    assert got == expect and expect


def test_upsert_stream_equals_newest_versions(spark, scratch, sf_dir):
    pages = spark.read.parquet(f"{sf_dir}/engagement_pages.parquet")
    rows = sorted(pages.collect(), key=lambda r: (r.fetched_at, r.extract_id, r.page_no))
    base = os.path.join(scratch, "upsert-stream")
    src, table, ckpt = (os.path.join(base, x) for x in ("src", "table", "ckpt"))
    for i, r in enumerate(rows):
        spark.createDataFrame([r], ENGAGEMENT_PAGES_SCHEMA).write.parquet(os.path.join(src, f"p{i:03d}"))
        if i == 1:
            run_upsert_stream(spark, src, table, ckpt, ENGAGEMENT_PAGES_SCHEMA)
    run_upsert_stream(spark, src, table, ckpt, ENGAGEMENT_PAGES_SCHEMA)
    before = sorted(map(tuple, current_table(spark, table).select("engagement_id", "lastupdated").collect()))
    merge_batch(spark, pages, table)
    after = sorted(map(tuple, current_table(spark, table).select("engagement_id", "lastupdated").collect()))
    expect = newest_versions(prepare_batch(pages)).select("engagement_id", "lastupdated")
    assert before == after == sorted(map(tuple, expect.collect()))


def test_upsert_under_a_new_checkpoint_and_after_compaction(spark, scratch):
    # Made-up records: ids 0 to 3, then 2 to 5 updated later, then a late old version of id 5.
    def page(extract, ids, updated):
        results = [{"engagement": {"id": i, "lastUpdated": updated, "createdAt": 1}, "associations": {"companyIds": [7]},
                    "metadata": {"subject": f"extract {extract}"}} for i in ids]
        return spark.createDataFrame([(extract, "recent", 0, T0 + dt.timedelta(days=extract), json.dumps({"results": results}))],
                                     "extract_id long, feed string, page_no int, fetched_at timestamp, payload string")

    batches = [page(1, range(4), 10), page(2, range(2, 6), 20), page(3, [5], 15)]
    for compact_after in (20, 2):
        table = os.path.join(scratch, f"upsert-compact-{compact_after}")
        for batch in [*batches, batches[0]]:
            merge_batch(spark, batch, table, compact_after)
        got = {r.engagement_id: r.metadata_subject for r in current_table(spark, table).collect()}
        assert got == {i: f"extract {1 if i < 2 else 2}" for i in range(6)}
        assert os.path.isdir(os.path.join(table, "whole")) == (compact_after == 2)

    base = os.path.join(scratch, "upsert-new-checkpoint")
    schema = batches[0].schema
    for i, batch in enumerate(batches[:2]):
        batch.write.parquet(f"{base}/src-{i}/p")
        run_upsert_stream(spark, f"{base}/src-{i}", f"{base}/table", f"{base}/checkpoint-{i}", schema)
    assert current_table(spark, f"{base}/table").count() == 6


def test_upsert_result_does_not_depend_on_batch_size(spark, scratch, sf_dir):
    pages = spark.read.parquet(f"{sf_dir}/engagement_pages.parquet")
    rows = sorted(pages.collect(), key=lambda r: (r.fetched_at, r.extract_id, r.page_no))
    results = []
    for per_batch in (1, 3):
        base = os.path.join(scratch, f"upsert-batches-{per_batch}")
        src, table, ckpt = (os.path.join(base, x) for x in ("src", "table", "ckpt"))
        for i, r in enumerate(rows):
            spark.createDataFrame([r], ENGAGEMENT_PAGES_SCHEMA).write.parquet(os.path.join(src, f"p{i:03d}"))
        run_upsert_stream(spark, src, table, ckpt, ENGAGEMENT_PAGES_SCHEMA, files_per_batch=per_batch)
        results.append(sorted(map(tuple, current_table(spark, table).select("engagement_id", "lastupdated",
                                                                             "metadata_subject").collect())))
    assert results[0] == results[1] and results[0]


def test_drift_stream_with_larger_batches(spark, scratch):
    rows = _readings()
    base = os.path.join(scratch, "drift-stream-large")
    src, out, ckpt = (os.path.join(base, x) for x in ("src", "out", "ckpt"))
    _write_parts(spark, rows, os.path.join(src, "a"), 6, SIGNAL_SCHEMA)
    end = T0 + dt.timedelta(days=3650)
    spark.createDataFrame([("~end", 0, end, end, None)], SIGNAL_SCHEMA).write.parquet(os.path.join(src, "b"))
    run_drift_alarm_stream(spark, src, out, ckpt, SIGNAL_SCHEMA, width=32, files_per_batch=3)
    got = {(r.source, r.seq) for r in spark.read.parquet(out).collect()}
    raw = spark.createDataFrame(rows, SIGNAL_SCHEMA)
    kept = raw.filter(F.col("arrival_time") <= F.col("event_time") + F.expr("INTERVAL 1 HOUR"))
    assert got == {(r.source, r.seq) for r in drift.drift_detection(kept, width=32).collect()}


def test_pieces_of_a_busy_source_bring_their_context():
    from types import SimpleNamespace

    import numpy as np
    import pandas as pd

    from sextant.streaming import drift_stream

    values = np.concatenate([np.full(30, 0.1), np.full(50, 0.9), np.full(20, 0.2)])
    readings = pd.DataFrame({"seq": range(100), "event_us": range(100), "value": values})
    kept = {}
    state = SimpleNamespace(exists=False, hasTimedOut=False, getCurrentWatermarkMs=lambda: 1,
                            update=lambda new: kept.update(state=new), setTimeoutTimestamp=lambda at: None)
    alarms = []
    for start in (0, 37):  # two batches, cut into pieces of 9 readings
        state.exists, state.get = start > 0, kept.get("state")
        batch = readings[start:37 if start == 0 else 100]
        pieces = pd.concat(drift_stream._in_order(16, 9)(("s",), iter([batch]), state))
        assert len(pieces) == -(-len(batch) // 9)
        alarms += [seq for found in drift_stream._alarms(16, 0.05)(iter([pieces])) for seq in found["seq"]]
    assert alarms == np.flatnonzero(drift_stream.window_flags(values, 0, 16, 0.05)).tolist() and alarms
