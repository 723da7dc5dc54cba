"""Sensor classifiers: metrics against Spark's evaluator, quality bounds, votes and sweeps."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from sextant.plans import classify


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return (spark.read.parquet(f"{sf_dir}/sensor_train.parquet"), spark.read.parquet(f"{sf_dir}/sensor_test.parquet"))


def test_indexer_matches_label_index(spark, tables):
    train, test = tables
    _, _, model = classify.prepare(train, test)
    by_index = {r["label_index"]: r["classe"] for r in classify.label_index(train).collect()}
    assert [by_index[float(i)] for i in range(len(by_index))] == list(model.stages[0].labels)


def test_metrics_match_spark_evaluator(spark):
    rows = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 0.0), (2.0, 2.0), (2.0, 2.0), (0.0, 0.0), (3.0, 1.0)]
    pred = spark.createDataFrame(rows, "label double, prediction double")
    got = classify.classification_metrics(pred).first()
    for metric, value in [("accuracy", got["accuracy"]), ("f1", got["weighted_f1"])]:
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(pred)
        assert value == pytest.approx(expected, abs=1e-12)


def test_comparison_beats_majority_class(spark, tables):
    train, test = tables
    out = {r["model"]: r for r in classify.compare_classifiers(train, test).collect()}
    assert set(out) == {"decision_tree", "random_forest_5", "random_forest_100"}
    usable = classify.usable(test)
    n = usable.count()
    majority = usable.groupBy("classe").count().agg(F.max("count")).first()[0] / n
    for r in out.values():
        assert r["n_test"] == n
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["weighted_f1"] <= 1
        assert r["accuracy"] > majority


def test_majority_vote_rules(spark):
    rows = [(1.0, 1.0, 2.0), (1.0, 2.0, 1.0), (2.0, 1.0, 1.0), (0.0, 1.0, 2.0), (3.0, 3.0, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = [r[0] for r in df.select(classify.majority_vote(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [1.0, 1.0, 1.0, 0.0, 3.0]


def test_vote_and_error_counts(spark, tables):
    train, test = tables
    vote = classify.classifier_vote(train, test).first()
    assert 0 <= vote["vote_accuracy"] <= 1 and vote["n_correct"] <= vote["n_test"]
    errors = classify.alert_error_counts(train, test).collect()
    alerts = classify.usable(test).filter(F.col("classe") == "Alerta").count()
    for r in errors:
        assert r["alerts"] == alerts and r["false_negatives"] <= r["alerts"]
        assert r["non_alerts"] + r["alerts"] == vote["n_test"]


def test_vote_and_error_counts_load_the_fitted_models(spark, tables, scratch, monkeypatch):
    train, test = tables
    folder = f"{scratch}/kept-models"
    accuracy = {r.model: r.accuracy for r in classify.compare_classifiers(train, test, models_dir=folder).collect()}

    def fit_again(*args, **kwargs):
        raise AssertionError("a model was fitted again")

    monkeypatch.setattr(classify, "estimator", fit_again)
    monkeypatch.setattr(classify, "prepare", fit_again)
    assert classify.classifier_vote(train.repartition(3), test, models_dir=folder).first()["n_test"] > 0
    assert len(classify.alert_error_counts(train, test, models_dir=folder).collect()) == 3
    again = classify.compare_classifiers(train, test, models_dir=folder).collect()
    assert {r.model: r.accuracy for r in again} == accuracy
    with pytest.raises(AssertionError):
        classify.classifier_vote(train.limit(50), test, models_dir=folder)


def test_binary_comparison_and_sweeps(spark, tables):
    train, test = tables
    binary = classify.alert_classifier_comparison(train, test).collect()
    assert {r["model"] for r in binary} == {"decision_tree", "random_forest_20", "random_forest_100"}
    assert all(r["false_negatives"] <= r["alerts"] for r in binary)
    depth = classify.tree_depth_sweep(train, test, depths=range(1, 4)).collect()
    assert [r["max_depth"] for r in depth] == [1, 2, 3]
    assert all(0 <= r["weighted_f1"] <= 1 and 0 <= r["accuracy"] <= 1 for r in depth)
    sizes = classify.forest_size_sweep(train, test, sizes=[1, 2]).collect()
    assert [r["num_trees"] for r in sizes] == [1, 2]


def test_one_deep_tree_scores_like_separate_fits(spark, tables):
    train, test = tables
    swept = {r["max_depth"]: r for r in classify.tree_depth_sweep(train, test, depths=[1, 3, 6, 11, 20]).collect()}
    train_f, test_f, _ = classify.prepare(train, test, binary=True)
    for depth, row in swept.items():
        own = classify.estimator("decision_tree", max_depth=depth).fit(train_f).transform(test_f)
        for metric, name in [("accuracy", "accuracy"), ("f1", "weighted_f1")]:
            assert row[name] == pytest.approx(MulticlassClassificationEvaluator(metricName=metric).evaluate(own), abs=1e-12)
    assert len(swept) == 5


def test_forest_depends_on_rows_and_seed_alone(spark, sf_dir):
    train, test = (spark.read.parquet(f"{sf_dir}/sensor_{part}.parquet") for part in ("train", "test"))
    results = []
    for parts in (1, 5):
        train_f, test_f, _ = classify.prepare(train.repartition(parts), test)
        scored = classify.score_models(train_f, test_f, [("forest", "random_forest", 5)])
        results.append(sorted(map(tuple, scored.groupBy("label", "forest").count().collect())))
    assert results[0] == results[1]
