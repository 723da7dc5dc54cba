"""Tree classifiers on sensor readings: training, scoring, votes, error counts and sweeps.

Classes are indexed once, on the training table, most frequent first (ties to
the smaller name), and the test table uses that same mapping. The training
features are persisted while models are fitted. Every model writes its own
prediction column into one frame of test rows, so comparing, voting and counting
errors need no join. The three multiclass models are fitted once for the same
training rows and kept in the shared folder: the vote and the error counts load them.

Quality metrics are aggregates over the (label, prediction) counts: accuracy
and per-class F1 weighted by the actual class counts, which is what Spark's
``MulticlassClassificationEvaluator`` reports as ``accuracy`` and ``f1``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.operators.relational import rate
from sextant.session import run_folder, shared_dir
from sextant.sources.tables import load_table
from sextant.sources.versions import read_latest, write_version

FEATURES = ["hora", "minuto", "temp_minima", "temp_maxima", "latitude_media", "longitude_media"]
LABEL = "classe"
ALERT = "Alerta"
SEED = 13


def usable(df: DataFrame) -> DataFrame:
    """Rows with every feature and the label present; repeats are kept."""
    cond = F.col(LABEL).isNotNull()
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def label_index(train: DataFrame) -> DataFrame:
    """Each class with its index (0 = most frequent in training) and training count."""
    counts = train.filter(F.col(LABEL).isNotNull()).groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_train"))
    order = Window.orderBy(F.col("n_train").desc(), F.col(LABEL).asc())
    return counts.select(LABEL, (F.row_number().over(order) - 1).cast("double").alias("label_index"), "n_train")


LABEL_INDEX_SQL = """
SELECT classe, CAST(row_number() OVER (ORDER BY count(*) DESC, classe) - 1 AS DOUBLE) AS label_index,
       count(*) AS n_train
FROM sensor_train WHERE classe IS NOT NULL GROUP BY classe
"""


def label_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_index(load_table(spark, data_dir, "sensor_train"))


def prepare(train: DataFrame, test: DataFrame, binary: bool = False,
            positive: str = ALERT) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """Assemble features and index labels (fitted on training data).

    With ``binary`` the label is 1.0 for the ``positive`` class and 0.0 otherwise.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    if binary:
        stages = [assembler]
    else:
        stages = [StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc",
                                handleInvalid="keep"), assembler]
    train, test = usable(train), usable(test)
    if binary:
        label = F.when(F.col(LABEL) == positive, 1.0).otherwise(0.0)
        train, test = train.withColumn("label", label), test.withColumn("label", label)
    model = Pipeline(stages=stages).fit(train)
    keep = [LABEL, "label", "features"]
    return dealt(model.transform(train).select(*keep)), model.transform(test).select(*keep), model


def dealt(features: DataFrame, rows_each: int = 100_000) -> DataFrame:
    """Rows in sorted partitions whose number follows from that of the rows.

    Forests draw their samples partition by partition, so this makes a model
    depend on its rows and seed alone, not on the number of cores or files.
    """
    partitions = max(8, features.count() // rows_each)
    row = F.xxhash64(F.to_json(F.struct(*features.columns)))
    return features.withColumn("_row", row).repartition(partitions, "_row").sortWithinPartitions("_row").drop("_row")


def positive_index(model: PipelineModel, positive: str = ALERT) -> float:
    """Index of the ``positive`` class in a fitted multiclass preparation (-1 if unseen)."""
    labels = list(model.stages[0].labels)
    return float(labels.index(positive)) if positive in labels else -1.0


def estimator(kind: str, size: int | None = None, max_depth: int = 5, seed: int = SEED, prediction: str = "prediction"):
    """A decision tree or random forest with Gini impurity and 32 bins."""
    common = dict(featuresCol="features", labelCol="label", predictionCol=prediction, maxDepth=max_depth,
                  maxBins=32, impurity="gini", seed=seed,
                  rawPredictionCol=f"{prediction}_raw", probabilityCol=f"{prediction}_prob")
    if kind == "decision_tree":
        return DecisionTreeClassifier(**common)
    if kind == "random_forest":
        return RandomForestClassifier(numTrees=size, **common)
    raise ValueError(kind)


def fit_models(train_f: DataFrame, specs: Sequence[tuple[str, str, int | None]], max_depth: int = 5) -> list:
    """A fitted model for each (name, kind, size); it predicts into the column ``name``."""
    train_f.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return [estimator(kind, size, max_depth, prediction=name).fit(train_f) for name, kind, size in specs]
    finally:
        train_f.unpersist()


def score_models(train_f: DataFrame, test_f: DataFrame, specs: Sequence[tuple[str, str, int | None]]) -> DataFrame:
    """Fit each (name, kind, size) on training data and add its prediction column ``name`` to the test frame."""
    return PipelineModel(fit_models(train_f, specs)).transform(test_f).select(*test_f.columns, *[s[0] for s in specs])


def kept_models(train: DataFrame, specs: Sequence[tuple[str, str, int | None]], models_dir: str | None = None) -> PipelineModel:
    """Label index, features and the multiclass models of ``specs``, fitted on the first call for the same rows.

    They are known by the specs and an order-free hash of the training rows.
    """
    spark = train.sparkSession
    models_dir = models_dir or f"{shared_dir(spark)}/sextant/sensor_models"
    row = F.xxhash64(LABEL, *FEATURES).cast("decimal(38,0)")
    rows = usable(train).agg(F.count("*"), F.sum(row)).first()
    known = f"{models_dir}/{hashlib.sha256(repr((list(specs), SEED, tuple(rows))).encode()).hexdigest()}"
    entry = read_latest(spark, known)
    if entry is not None:
        return PipelineModel.load(entry.first()["folder"])
    train_f, _, preparation = prepare(train, train)
    model = PipelineModel([*preparation.stages, *fit_models(train_f, specs)])
    folder = run_folder(spark, "fitted", models_dir)
    model.save(folder)
    # Only a finished model gets an entry.
    write_version(spark.createDataFrame([(folder,)], "folder string"), known, 0)
    return model


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                           group: Sequence[str] = (), n: Column | None = None) -> DataFrame:
    """Per group: n, accuracy and weighted F1 from the (label, prediction) counts.

    ``n`` counts the readings of a set of rows; by default each row is one.
    """
    g = list(group)
    conf = pred.groupBy(*g, F.col(label).alias("_y"), F.col(prediction).alias("_p")).agg((F.count(F.lit(1)) if n is None else n).alias("_c"))
    actual = conf.groupBy(*g, "_y").agg(F.sum("_c").alias("_n"),
                                        F.sum(F.when(F.col("_y") == F.col("_p"), F.col("_c")).otherwise(0)).alias("_tp"))
    predicted = conf.groupBy(*g, F.col("_p").alias("_y")).agg(F.sum("_c").alias("_np"))
    per_class = actual.join(predicted, on=g + ["_y"], how="left").fillna(0, subset=["_np"])
    f1 = F.when(F.col("_n") + F.col("_np") > 0, 2.0 * F.col("_tp") / (F.col("_n") + F.col("_np"))).otherwise(0.0)
    return per_class.groupBy(*g).agg(
        F.sum("_n").alias("n"),
        rate(F.sum("_tp"), F.sum("_n")).alias("accuracy"),
        rate(F.sum(F.col("_n") * f1), F.sum("_n")).alias("weighted_f1"),
    )


MULTICLASS_MODELS = [("decision_tree", "decision_tree", None), ("random_forest_5", "random_forest", 5),
                     ("random_forest_100", "random_forest", 100)]
BINARY_MODELS = [("decision_tree", "decision_tree", None), ("random_forest_20", "random_forest", 20),
                 ("random_forest_100", "random_forest", 100)]


def _long(scored: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per (test row, model): stack the prediction columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("model"), F.col(n).alias("prediction")) for n in names]))
    return scored.select(LABEL, "label", pairs.alias("_m")).select(LABEL, "label", "_m.model", "_m.prediction")


def compare_classifiers(train: DataFrame, test: DataFrame, specs=MULTICLASS_MODELS,
                        models_dir: str | None = None) -> DataFrame:
    """Each model's test size, accuracy and weighted F1."""
    scored = kept_models(train, specs, models_dir).transform(usable(test))
    metrics = classification_metrics(_long(scored, [s[0] for s in specs]), group=["model"])
    return metrics.select("model", F.col("n").alias("n_test"), "accuracy", "weighted_f1")


def alert_error_counts(train: DataFrame, test: DataFrame, specs=MULTICLASS_MODELS, positive: str = ALERT,
                       models_dir: str | None = None) -> DataFrame:
    """Per model: missed alerts and false alerts on the test rows, with their rates."""
    model = kept_models(train, specs, models_dir)
    alert = positive_index(model, positive)
    scored = _long(model.transform(usable(test)), [s[0] for s in specs])
    is_alert = F.col(LABEL) == positive
    said_alert = F.col("prediction") == alert
    out = scored.groupBy("model").agg(
        F.count_if(is_alert).alias("alerts"),
        F.count_if(is_alert & ~said_alert).alias("false_negatives"),
        F.count_if(~is_alert).alias("non_alerts"),
        F.count_if(~is_alert & said_alert).alias("false_positives"),
    )
    return out.select("model", "alerts", "false_negatives", rate(F.col("false_negatives"), F.col("alerts")).alias("fn_rate"),
                      "non_alerts", "false_positives", rate(F.col("false_positives"), F.col("non_alerts")).alias("fp_rate"))


def majority_vote(first: Column, second: Column, third: Column) -> Column:
    """The class given by at least two of three predictions; the first wins when all differ."""
    return F.when(second == third, second).otherwise(first)


def classifier_vote(train: DataFrame, test: DataFrame, specs=MULTICLASS_MODELS,
                    models_dir: str | None = None) -> DataFrame:
    """Majority class of the three models per test row, and how many votes are right."""
    scored = kept_models(train, specs, models_dir).transform(usable(test))
    names = [s[0] for s in specs]
    vote = majority_vote(*[F.col(n) for n in names])
    return scored.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(vote == F.col("label")).alias("n_correct")) \
        .select("n_test", "n_correct", rate(F.col("n_correct"), F.col("n_test")).alias("vote_accuracy"))


def alert_classifier_comparison(train: DataFrame, test: DataFrame, specs=BINARY_MODELS, positive: str = ALERT) -> DataFrame:
    """Alert versus the rest: per model, alerts, missed alerts, miss rate and accuracy."""
    train_f, test_f, _ = prepare(train, test, binary=True, positive=positive)
    scored = _long(score_models(train_f, test_f, specs), [s[0] for s in specs])
    out = scored.groupBy("model").agg(
        F.count_if(F.col("label") == 1.0).alias("alerts"),
        F.count_if((F.col("label") == 1.0) & (F.col("prediction") != 1.0)).alias("false_negatives"),
        rate(F.count_if(F.col("label") == F.col("prediction")), F.count(F.lit(1))).alias("accuracy"),
    )
    return out.select("model", "alerts", "false_negatives",
                      rate(F.col("false_negatives"), F.col("alerts")).alias("miss_rate"), "accuracy")


def leaf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per leaf of a saved decision tree: ``by_depth``, the predictions on the way to it, from the root's on.

    A tree grown to a smaller depth has the same splits as far as it goes, so it
    predicts what the node at that depth does. The table is bounded by the size of the tree.
    """
    nodes = {row["id"]: row for row in spark.read.parquet(f"{folder}/data")
             .select("id", "prediction", "leftChild", "rightChild").toLocalIterator()}
    leaves, ahead = [], [(0, ())]
    while ahead:  # leaves are numbered from left to right
        node, way = ahead.pop()
        way = (*way, nodes[node]["prediction"])
        if nodes[node]["leftChild"] < 0:
            leaves.append((float(len(leaves)), list(way)))
        else:
            ahead += [(nodes[node]["rightChild"], way), (nodes[node]["leftChild"], way)]
    return spark.createDataFrame(leaves, "leaf double, by_depth array<double>")


def tree_depth_sweep(train: DataFrame, validation: DataFrame, depths: Sequence[int] = range(1, 21),
                     positive: str = ALERT) -> DataFrame:
    """Weighted F1 and accuracy of a decision tree for each maximum depth (alert versus rest).

    One tree of the largest depth is fitted and scored at every depth.
    """
    train_f, test_f, _ = prepare(train, validation, binary=True, positive=positive)
    model = fit_models(train_f, [("deepest", "decision_tree", None)], max_depth=max(depths))[0].setLeafCol("leaf")
    folder = run_folder(train.sparkSession, "deepest_tree")
    model.save(folder)
    # Rows are counted by leaf before the depths multiply them.
    cells = model.transform(test_f).groupBy("label", "leaf").agg(F.count(F.lit(1)).alias("_n"))
    depth = F.explode(F.array(*[F.lit(d) for d in depths]))
    scored = (cells.join(leaf_predictions(train.sparkSession, folder), on="leaf").select("label", "_n", "by_depth", depth.alias("max_depth"))
              .withColumn("prediction", F.get("by_depth", F.least("max_depth", F.size("by_depth") - 1))))
    return (classification_metrics(scored, group=["max_depth"], n=F.sum("_n"))
            .select("max_depth", "weighted_f1", "accuracy").orderBy("max_depth"))


def _sweep(train: DataFrame, test: DataFrame, sizes: Sequence[int], positive: str = ALERT, parallelism: int = 4) -> DataFrame:
    """Fit one forest per size (several fits in flight at once) and score them all in one pass."""
    train_f, test_f, _ = prepare(train, test, binary=True, positive=positive)
    est = estimator("random_forest", size=1)
    maps = ParamGridBuilder().addGrid(est.numTrees, list(sizes)).build()
    train_f.persist(StorageLevel.MEMORY_AND_DISK)
    fits = est.fitMultiple(train_f, maps)
    with ThreadPool(processes=max(1, min(parallelism, len(maps)))) as pool:
        models = dict(pool.imap_unordered(lambda _: next(fits), range(len(maps))))
    train_f.unpersist()
    scored, names = test_f, [str(v) for v in sizes]
    for i, name in enumerate(names):
        model = models[i].setPredictionCol(name).setRawPredictionCol(f"{name}_raw").setProbabilityCol(f"{name}_prob")
        scored = model.transform(scored).drop(f"{name}_raw", f"{name}_prob")
    scored = _long(scored, names).withColumn("num_trees", F.col("model").cast("int"))
    return (classification_metrics(scored, group=["num_trees"]).select("num_trees", "weighted_f1", "accuracy")
            .orderBy("num_trees"))


def forest_size_sweep(train: DataFrame, validation: DataFrame, sizes: Sequence[int] = range(1, 21)) -> DataFrame:
    """Weighted F1 and accuracy of a random forest for each number of trees (alert versus rest)."""
    return _sweep(train, validation, list(sizes))


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "sensor_train"), load_table(spark, data_dir, "sensor_test")


def sensor_classifier_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and weighted F1 of a decision tree and forests of 5 and 100 trees."""
    return compare_classifiers(*_tables(spark, data_dir))


def alert_error_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_error_counts(*_tables(spark, data_dir))


def classifier_vote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_vote(*_tables(spark, data_dir))


def alert_classifier_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_classifier_comparison(*_tables(spark, data_dir))


def tree_depth_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_depth_sweep(*_tables(spark, data_dir))


def forest_size_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_size_sweep(*_tables(spark, data_dir))
