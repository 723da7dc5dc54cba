"""Generic operators: positions and chunked windows equal plain windows; top keys; de-duplication."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sextant.operators.relational import distinct_rows, keep_top_keys, sorted_preview, top_k_per_group, with_row_id
from sextant.operators.sequence import chunked, with_positions


def _series(spark):
    rnd = random.Random(5)
    rows = []
    for key, n in [("hot", 3000), ("a", 40), ("b", 1), ("c", 7)]:
        seqs = sorted(rnd.sample(range(n * 5), n))  # gaps in the order column
        rows += [(key, s, rnd.random()) for s in seqs]
    return spark.createDataFrame(rows, "k string, s long, v double")


def test_positions_are_dense_ranks(spark):
    df = _series(spark)
    got = with_positions(df, "k", "s", bucket_span=37)
    plain = df.withColumn("expect", F.row_number().over(Window.partitionBy("k").orderBy("s")) - 1)
    joined = got.join(plain, on=["k", "s"])
    assert joined.filter(F.col("pos") != F.col("expect")).count() == 0 and joined.count() == df.count()


def test_chunked_frames_equal_whole_key_frames(spark):
    df = with_positions(_series(spark), "k", "s")
    parts = chunked(df, before=5, after=3, chunk=16)
    w = Window.partitionBy("k", "_chunk").orderBy("pos")
    got = (parts.withColumn("t", F.sum("v").over(w.rowsBetween(-5, 0)))
           .withColumn("f", F.sum("v").over(w.rowsBetween(0, 3))).filter("_home").select("k", "s", "t", "f"))
    whole = Window.partitionBy("k").orderBy("pos")
    expect = df.select("k", "s", F.sum("v").over(whole.rowsBetween(-5, 0)).alias("t"),
                       F.sum("v").over(whole.rowsBetween(0, 3)).alias("f"))
    a = {(r.k, r.s): (round(r.t, 9), round(r.f, 9)) for r in got.collect()}
    b = {(r.k, r.s): (round(r.t, 9), round(r.f, 9)) for r in expect.collect()}
    assert a == b


def test_keep_top_keys_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,), (None,)], "k string")
    kept = {r.k for r in keep_top_keys(df, "k", 2).collect()}
    assert kept == {None, "a"}


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("x", 3), ("x", 1), ("x", 2), ("y", 5)], "g string, v int")
    got = sorted((r.g, r.v) for r in top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == [("x", 2), ("x", 3), ("y", 5)]


def test_distinct_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "a")], "a int, b string")
    assert distinct_rows(df).count() == 3


def test_row_ids_are_unique(spark):
    df = with_row_id(spark.range(0, 1000, 1, 7).select(F.lit(1).alias("x"))).persist()
    assert df.select("id").distinct().count() == 1000


def test_sorted_preview_limits_before_sorting(spark):
    df = spark.createDataFrame([(1, "d"), (2, "a"), (3, None), (4, "b"), (5, "c"), (6, "0")], "o int, t string")
    got = [r.o for r in sorted_preview(df, [F.col("o")], [F.col("t").asc_nulls_last()], n=4).collect()]
    assert got == [2, 4, 1, 3]


def test_array_mode_prefers_the_earliest_on_ties(spark):
    from sextant.functions.arrays import array_mode
    df = spark.createDataFrame([([2.0, 1.0, 1.0],), ([3.0, 1.0, 2.0],), ([],), ([5.0, 2.0, 2.0, 5.0],)],
                               "a array<double>")
    assert [r[0] for r in df.select(array_mode(F.col("a"))).collect()] == [1.0, 3.0, None, 5.0]


def test_merge_snapshots_priority_then_order(spark):
    from sextant.operators.relational import merge_snapshots
    recent = spark.createDataFrame([(1, 5, "r1"), (2, 1, "r2")], "id int, updated int, v string")
    full = spark.createDataFrame([(1, 9, "f1"), (3, 2, "f3"), (3, 4, "f3b")], "id int, updated int, v string")
    got = {r.id: r.v for r in merge_snapshots([recent, full], "id", [F.col("updated")]).collect()}
    assert got == {1: "r1", 2: "r2", 3: "f3b"}


def test_with_positions_never_broadcasts_the_rows(spark):
    """A small estimate must not send all rows to one task."""
    rows = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2)], "key string, at long")
    plan = with_positions(rows, "key", "at")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
