"""Forecasting across many price series: parsing, splits, windows, baselines and small RNNs.

A raw spreadsheet export (one row per sheet line) becomes a long table
``(series_name, ts, value)``; order always comes from the date, never from the
line number. Positions, splits, standardisation and history windows are
Spark plans: positions are numbered per series in coarse date buckets and
windows are computed in bounded position chunks (``operators.sequence``), so a
very long series is not one task.

The recurrent forecaster is trained with NumPy inside ``applyInPandas``, many
series at once (``functions.recurrent``), seeded per series. Each series' points
travel to its task once; windows are cut there. Fitted weights form a table that
is kept in the shared folder, and windows are scored on the JVM with a
higher-order ``aggregate`` over the history, so scoring needs no Python.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sextant.functions.dates import date_from_ddmmyyyy
from sextant.functions.recurrent import Lesson, RnnSpec, fit_many
from sextant.functions.text import decimal_comma
from sextant.operators.sequence import DEFAULT_CHUNK, chunked, with_positions
from sextant.session import run_folder, shared_dir, ship_code
from sextant.sources.tables import load_table
from sextant.sources.versions import read_latest, write_version

N_TRAIN = 500
HISTORY = 100
OFFSET = 1
SEED = 13


def price_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "price_sheet")


# ---------------------------------------------------------------- series

def load_series(sheet: DataFrame) -> DataFrame:
    """One clean dated series per sheet: header line dropped, unparsable lines dropped.

    When a date repeats within a series the line with the largest row_no wins.
    """
    parsed = (sheet.filter(F.col("row_no") != 1)
              .select("series_name", "row_no", date_from_ddmmyyyy(F.col("date_text")).alias("ts"),
                      decimal_comma(F.col("price_text")).alias("value"))
              .filter(F.col("ts").isNotNull() & F.col("value").isNotNull()))
    return (parsed.groupBy("series_name", "ts")
            .agg(F.max_by("value", "row_no").alias("value")))


def write_series(sheet: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the clean series of a price sheet and return the written table."""
    folder = run_folder(sheet.sparkSession, "price_series", out_dir)
    load_series(sheet).write.mode("errorifexists").parquet(folder)
    return sheet.sparkSession.read.parquet(folder)


def series_summary(series: DataFrame) -> DataFrame:
    """Point count, mean, sample deviation, minimum and maximum of every series."""
    return series.groupBy("series_name").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def chronological_split(series: DataFrame, n_train: int = N_TRAIN) -> DataFrame:
    """0-based date rank per series; the first ``n_train`` points train, the rest validate."""
    # Daily points: buckets of 1024 days hold at most 1024 rows each, so a long series spreads over tasks.
    pos = with_positions(series.withColumn("_day", F.unix_date("ts")), "series_name", "_day", pos_col="position",
                         bucket_span=1024)
    return pos.select("series_name", "ts", F.col("position").cast("int").alias("position"), "value",
                      F.when(F.col("position") < n_train, "train").otherwise("validation").alias("split"))


def standardize(split: DataFrame) -> DataFrame:
    """z-scores with each series' training mean and population deviation (NULL when constant).

    The per-series statistics are a small aggregate joined back on the key.
    """
    train = F.col("split") == "train"
    stats = split.groupBy("series_name").agg(
        F.avg(F.when(train, F.col("value"))).alias("_mean"),
        F.stddev_pop(F.when(train, F.col("value"))).alias("_std"))
    z = F.when(F.col("_std") != 0, (F.col("value") - F.col("_mean")) / F.col("_std"))
    # A merge join, as the points must not be broadcast however small their files are.
    return split.join(stats.hint("merge"), on="series_name").select(
        "series_name", "ts", "position", "split", "value", z.alias("z"),
        F.col("_mean").alias("mean_train"), F.col("_std").alias("std_train"))


def _window_frame(points: DataFrame, value: str, history: int, offset: int, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per point: its trailing history list, the history's count and mean, and the label ahead."""
    parts = chunked(points.withColumnRenamed("position", "pos"), before=history, after=offset, chunk=chunk)
    w = Window.partitionBy("series_name", "_chunk").orderBy("pos")
    frame = w.rowsBetween(-history, -1)
    return (parts
            .withColumn("history", F.collect_list(value).over(frame))
            .withColumn("_h_mean", F.avg(value).over(frame))
            .withColumn("_first_split", F.first("split").over(frame))
            .withColumn("label", F.lead(value, offset).over(w))
            .withColumn("_label_split", F.lead("split", offset).over(w))
            .filter("_home").withColumnRenamed("pos", "anchor"))


def supervised_windows(points: DataFrame, value: str = "z", history: int = HISTORY, offset: int = OFFSET,
                       chunk: int = DEFAULT_CHUNK, with_mean: bool = False) -> DataFrame:
    """History windows labelled ``offset + 1`` steps after their last input, kept within one split.

    The window at anchor i holds positions i - history .. i - 1 and its label
    is position i + offset. It exists when history and label are complete,
    non-null and in the same split.
    """
    f = _window_frame(points, value, history, offset, chunk)
    ok = ((F.size("history") == history) & F.col("label").isNotNull()
          & (F.col("_first_split") == F.col("split")) & (F.col("_label_split") == F.col("split")))
    cols = ["series_name", "split", F.col("anchor").cast("int").alias("anchor"), "history", "label"]
    if with_mean:
        cols.append(F.col("_h_mean").alias("history_mean"))
    return f.filter(ok).select(*cols)


def sample_windows(windows: DataFrame, stride: int = 1, limit: int | None = None) -> DataFrame:
    """Every ``stride``-th window of each series in anchor order, at most ``limit`` of them.

    ``stride=64, limit=10`` takes the first window of each of ten batches of 64.
    """
    if stride == 1 and limit is None:
        return windows
    ranked = with_positions(windows, "series_name", "anchor", pos_col="_rank")
    keep = F.col("_rank") % stride == 0
    if limit is not None:
        keep = keep & (F.col("_rank") < stride * limit)
    return ranked.filter(keep).drop("_rank")


def baseline_error(windows: DataFrame, stride: int = 1, limit: int | None = None) -> DataFrame:
    """Per series: validation windows, MAE of predicting the history mean, and 1 - MAE."""
    val = sample_windows(windows.filter(F.col("split") == "validation"), stride, limit)
    return val.groupBy("series_name").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.avg(F.abs(F.col("label") - F.col("history_mean"))).alias("mae")
    ).withColumn("score", 1.0 - F.col("mae"))


def standardized_points(sheet: DataFrame, n_train: int = N_TRAIN) -> DataFrame:
    return standardize(chronological_split(load_series(sheet), n_train))


# ---------------------------------------------------------------- recurrent forecaster

def _windows(z: np.ndarray, split: np.ndarray, history: int, offset: int, which: str):
    """Windows of one series in NumPy, by the same rule as ``supervised_windows``."""
    xs, ys = [], []
    for i in range(history, len(z) - offset):
        lo, lab = i - history, i + offset
        if split[lo] == which and split[lab] == which and split[i] == which:
            seg = z[lo:i]
            if not np.isnan(seg).any() and not np.isnan(z[lab]):
                xs.append(seg)
                ys.append(z[lab])
    if not xs:
        return np.empty((0, history)), np.empty(0)
    return np.asarray(xs), np.asarray(ys)


FIT_SCHEMA = T.StructType([
    T.StructField("series_name", T.StringType()),
    T.StructField("n_train_windows", T.LongType()),
    T.StructField("n_val_windows", T.LongType()),
    T.StructField("wx", T.ArrayType(T.DoubleType())),
    T.StructField("wh", T.ArrayType(T.DoubleType())),
    T.StructField("b", T.ArrayType(T.DoubleType())),
    T.StructField("wy", T.ArrayType(T.DoubleType())),
    T.StructField("by", T.DoubleType()),
    T.StructField("train_loss", T.ArrayType(T.DoubleType())),
    T.StructField("val_loss", T.ArrayType(T.DoubleType())),
])


def series_seed(name: str, seed: int = SEED) -> int:
    return (zlib.crc32(name.encode("utf-8")) ^ seed) & 0x7FFFFFFF


def fit_series(points: DataFrame, value: str = "z", history: int = HISTORY, offset: int = OFFSET,
               spec: RnnSpec = RnnSpec(), together: int = 32) -> DataFrame:
    """Train one recurrent model per series with both training and validation windows.

    Up to about ``together`` series are trained in one stack of arrays; with few
    series every core gets its own stack. Returns the weights table (flattened,
    row-major ``wh``) with the loss history.
    """
    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        names, lessons = [], []
        for name, own in pdf.sort_values("position").groupby("series_name"):
            z, split = own[value].to_numpy(dtype=float), own["split"].to_numpy()
            parts = [*_windows(z, split, history, offset, "train"), *_windows(z, split, history, offset, "validation")]
            if len(parts[1]) and len(parts[3]):
                names.append(str(name))
                lessons.append(Lesson(*parts, series_seed(str(name), spec.seed), len(z)))
        rows = [{"series_name": name, "n_train_windows": len(lesson.y_train), "n_val_windows": len(lesson.y_val),
                 **{key: own.weights[key].ravel().astype(float).tolist() for key in ("wx", "wh", "b", "wy")},
                 "by": float(own.weights["by"][0]), "train_loss": own.train_loss, "val_loss": own.val_loss}
                for name, lesson, own in zip(names, lessons, fit_many(lessons, spec))]
        return pd.DataFrame(rows, columns=FIT_SCHEMA.fieldNames())

    ship_code(points.sparkSession)
    cols = points.select("series_name", "position", "split", F.col(value).cast("double").alias(value))
    n_series = points.select("series_name").distinct().count()
    stacks = max(n_series // together, min(n_series, 2 * points.sparkSession.sparkContext.defaultParallelism), 1)
    stack = F.pmod(F.xxhash64("series_name"), F.lit(stacks)).alias("stack")
    return cols.select("*", stack).repartitionById(stacks, F.col("stack").cast("int")).groupBy("stack") \
        .applyInPandas(per_group, FIT_SCHEMA)


def kept_weights(points: DataFrame, raw_scale: bool = False, models_dir: str | None = None) -> DataFrame:
    """The weights table of the standard or raw-scale forecaster, trained on the first call for the same points.

    It is known by the model's settings and an order-free hash of the points.
    """
    spark = points.sparkSession
    spec, history, value = _variant(raw_scale)
    point = F.xxhash64("series_name", "position", "value").cast("decimal(38,0)")
    seen = tuple(points.agg(F.count("*"), F.sum(point)).first())
    known = hashlib.sha256(repr((spec, history, value, seen)).encode()).hexdigest()
    folder = f"{models_dir or f'{shared_dir(spark)}/sextant/forecasters'}/{known}"
    kept = read_latest(spark, folder)
    if kept is None:
        write_version(fit_series(points, value, history, OFFSET, spec), folder, 0)
        kept = read_latest(spark, folder)
    return kept


def rnn_predict(history: Column, wx: Column, wh: Column, b: Column, wy: Column, by: Column,
                units: int, activation: str = "tanh") -> Column:
    """Score a history array with fitted weights on the JVM: the recurrence as an ``aggregate``."""
    def act(a: Column) -> Column:
        return F.tanh(a) if activation == "tanh" else F.greatest(a, F.lit(0.0))

    def step(h: Column, x: Column) -> Column:
        cells = []
        for j in range(units):
            a = x * F.get(wx, j) + F.get(b, j)
            for k in range(units):
                a = a + F.get(h, k) * F.get(wh, k * units + j)
            cells.append(act(a))
        return F.array(*cells)

    start = F.array(*[F.lit(0.0) for _ in range(units)])
    final = F.aggregate(history, start, step)
    out = by
    for j in range(units):
        out = out + F.get(final, j) * F.get(wy, j)
    return out


def _variant(raw_scale: bool) -> tuple[RnnSpec, int, str]:
    """Model spec, history length and value column of the standard or raw-scale forecaster."""
    if raw_scale:
        return RnnSpec(units=8, activation="relu"), 20, "value"
    return RnnSpec(), HISTORY, "z"


def score_windows(windows: DataFrame, weights: DataFrame, spec: RnnSpec) -> DataFrame:
    """Prediction of every window from its series' weights (a join on the series key)."""
    pred = rnn_predict(F.col("history"), F.col("wx"), F.col("wh"), F.col("b"), F.col("wy"), F.col("by"),
                       spec.units, spec.activation)
    return windows.join(weights.select("series_name", "wx", "wh", "b", "wy", "by"), on="series_name") \
        .select("series_name", "anchor", "label", pred.alias("prediction"), "history_mean")


def summarize(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Per series: window counts, validation MAE beside the baseline MAE, and 1 - MAE."""
    return (predictions.groupBy("series_name")
            .agg(F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("val_mae"),
                 F.avg(F.abs(F.col("label") - F.col("history_mean"))).alias("baseline_mae"))
            .join(weights.select("series_name", "n_train_windows", "n_val_windows"), on="series_name")
            .select("series_name", "n_train_windows", "n_val_windows", "val_mae", "baseline_mae",
                    (1.0 - F.col("val_mae")).alias("score")))


def forecast_report(sheet: DataFrame, raw_scale: bool = False,
                    spec: RnnSpec | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(summary, weights, predictions) of the recurrent forecaster and the mean-of-history baseline."""
    default_spec, history, value = _variant(raw_scale)
    spec = spec or default_spec
    points = standardized_points(sheet)
    weights = fit_series(points, value, history, OFFSET, spec)
    val = supervised_windows(points, value, history, OFFSET, with_mean=True).filter(F.col("split") == "validation")
    predictions = score_windows(val, weights, spec)
    return summarize(predictions, weights), weights, predictions


def training_history(weights: DataFrame) -> DataFrame:
    """One row per series and epoch run: training and validation loss."""
    return weights.select("series_name", F.posexplode(F.arrays_zip("train_loss", "val_loss")).alias("i", "l")) \
        .select("series_name", (F.col("i") + 1).cast("int").alias("epoch"),
                F.col("l.train_loss").alias("train_loss"), F.col("l.val_loss").alias("val_loss"))


def price_outlook(points: DataFrame, weights: DataFrame, history: int = HISTORY, offset: int = OFFSET) -> DataFrame:
    """Per series with a model: its latest point and the price ``offset + 1`` points after it.

    ``points`` are standardised; the model reads the z-scores of the last ``history`` points.
    """
    last = points.groupBy("series_name").agg(F.max("position").alias("_last"))
    ends = (points.join(last, on="series_name").filter(F.col("position") > F.col("_last") - history)
            .groupBy("series_name").agg(
                F.sort_array(F.collect_list(F.struct("position", "z"))).alias("_ends"),
                F.max_by("ts", "position").alias("last_date"), F.max_by("value", "position").alias("last_price"),
                F.first("mean_train").alias("_mean"), F.first("std_train").alias("_std")))
    ahead = rnn_predict(F.col("_ends.z"), *[F.col(name) for name in ("wx", "wh", "b", "wy", "by")], RnnSpec().units)
    return ends.join(weights, on="series_name").select(
        "series_name", "last_date", "last_price", (ahead * F.col("_std") + F.col("_mean")).alias("predicted_price"))


# ---------------------------------------------------------------- jobs

def price_series_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean dated series per sheet from the raw spreadsheet export."""
    return load_series(price_sheet(spark, data_dir))


def series_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point count and summary statistics of every price series."""
    return series_summary(load_series(price_sheet(spark, data_dir)))


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' points with their date rank and train/validation split."""
    return chronological_split(load_series(price_sheet(spark, data_dir)))


def standardize_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point z-scored with its series' training mean and population deviation."""
    return standardized_points(price_sheet(spark, data_dir)).select("series_name", "ts", "position", "split", "z")


def supervised_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised history windows of every series with their labels, kept within one split."""
    return supervised_windows(standardized_points(price_sheet(spark, data_dir)))


def baseline_forecast_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: MAE of predicting each validation window's label by its history mean."""
    return baseline_error(supervised_windows(standardized_points(price_sheet(spark, data_dir)), with_mean=True))


def _forecast_job(spark: SparkSession, data_dir: str, raw_scale: bool, out_dir: str | None,
                  name: str) -> DataFrame:
    """Load or fit the weights, write a prediction per validation window and summarise what was written."""
    spec, history, value = _variant(raw_scale)
    points = standardized_points(price_sheet(spark, data_dir))
    weights = kept_weights(points, raw_scale)
    folder = run_folder(spark, name, out_dir)
    val = supervised_windows(points, value, history, OFFSET, with_mean=True).filter(F.col("split") == "validation")
    score_windows(val, weights, spec).write.mode("errorifexists").parquet(f"{folder}/predictions")
    return summarize(spark.read.parquet(f"{folder}/predictions"), weights)


def price_forecast_rnn_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per series: validation MAE of a 4-unit tanh RNN beside the mean-of-history baseline."""
    return _forecast_job(spark, data_dir, False, out_dir, "price_forecast_rnn")


def raw_scale_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As price_forecast_rnn on unscaled prices: 20-point histories, 8 ReLU units."""
    return _forecast_job(spark, data_dir, True, out_dir, "raw_scale_forecast")


def forecast_training_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation loss per epoch of each series' recurrent forecaster."""
    return training_history(kept_weights(standardized_points(price_sheet(spark, data_dir))))


def price_outlook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' price two points after its last known day, by its kept forecaster."""
    points = standardized_points(price_sheet(spark, data_dir))
    return price_outlook(points, kept_weights(points))


_SERIES = """WITH s0 AS (
  SELECT series_name, row_no, TRY_CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) AS ts,
         TRY_CAST(replace(trim(price_text), ',', '.') AS DOUBLE) AS value
  FROM price_sheet WHERE row_no <> 1),
s AS (SELECT series_name, ts, arg_max(value, row_no) AS value FROM s0
      WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY series_name, ts),
p AS (SELECT series_name, ts, CAST(row_number() OVER (PARTITION BY series_name ORDER BY ts) - 1 AS INTEGER) AS position,
             value FROM s),
sp AS (SELECT *, CASE WHEN position < 500 THEN 'train' ELSE 'validation' END AS split FROM p),
st AS (SELECT series_name, avg(value) FILTER (WHERE split = 'train') AS m,
              stddev_pop(value) FILTER (WHERE split = 'train') AS sd FROM sp GROUP BY series_name),
z AS (SELECT sp.*, CASE WHEN st.sd <> 0 THEN (value - st.m) / st.sd END AS z FROM sp JOIN st USING (series_name)),
w AS (SELECT series_name, split, position AS anchor,
             list(z) OVER (PARTITION BY series_name ORDER BY position ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS history,
             first(split) OVER (PARTITION BY series_name ORDER BY position ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS fs,
             lead(z, 1) OVER (PARTITION BY series_name ORDER BY position) AS label,
             lead(split, 1) OVER (PARTITION BY series_name ORDER BY position) AS ls
      FROM z),
win AS (SELECT series_name, split, anchor, history, label FROM w
        WHERE len(list_filter(history, lambda v: v IS NOT NULL)) = 100 AND label IS NOT NULL AND fs = split AND ls = split)"""

PRICE_SERIES_LOAD_SQL = f"{_SERIES} SELECT series_name, ts, value FROM s"
SERIES_SUMMARY_SQL = f"""{_SERIES}
SELECT series_name, count(*) AS n_points, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       min(value) AS min_value, max(value) AS max_value FROM s GROUP BY series_name
"""
CHRONOLOGICAL_SPLIT_SQL = f"{_SERIES} SELECT series_name, ts, position, value, split FROM sp"
STANDARDIZE_SERIES_SQL = f"{_SERIES} SELECT series_name, ts, position, split, z FROM z"
SUPERVISED_WINDOWS_SQL = f"{_SERIES} SELECT series_name, split, anchor, history, label FROM win"
BASELINE_FORECAST_ERROR_SQL = f"""{_SERIES}
SELECT series_name, count(*) AS n_windows, avg(abs(label - list_avg(history))) AS mae,
       1 - avg(abs(label - list_avg(history))) AS score
FROM win WHERE split = 'validation' GROUP BY series_name
"""
