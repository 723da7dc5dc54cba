"""Results do not depend on partitioning; merging a table with itself changes nothing."""

import pytest
from pyspark.sql import functions as F

from sextant.operators.relational import merge_snapshots
from sextant.plans import cases, drift, market, text
from tests.oracle import spark_rows

CASES = [
    ("quotes", lambda df: market.top_tickers_yearly_mean(df)),
    ("quotes", lambda df: market.currency_leaders_yearly_mean(df)),
    ("notifications", lambda df: cases.city_case_summary(df)),
    ("notifications", lambda df: cases.top_symptoms_non_positive(df)),
    ("documents", lambda df: text.tfidf_top_terms(df.select("doc_id", "text"), k=3)),
    ("signal_readings", lambda df: drift.drift_alarm_summary(df)),
]


def _rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("table,query", CASES)
def test_partitioning_does_not_change_results(spark, sf_dir, table, query):
    df = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    base = _rounded(spark_rows(query(df)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = df.repartition(11, F.rand(seed=3))
        again = _rounded(spark_rows(query(shuffled)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base and base


def test_merge_is_idempotent(spark, sf_dir):
    q = spark.read.parquet(f"{sf_dir}/quotes.parquet").dropDuplicates(["negotiation_code", "trading_date",
                                                                     "market_type"])
    key = ["negotiation_code", "trading_date", "market_type"]
    once = merge_snapshots([q], key, [F.col("max_price")])
    twice = merge_snapshots([once, once], key, [F.col("max_price")])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == sorted(map(tuple, q.collect()))
