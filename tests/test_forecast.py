"""Forecasting: window counts, gradients, JVM scoring, and the per-series RNN report."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sextant.functions import recurrent
from sextant.plans import forecast


def _sheet(spark, series: dict[str, list[float]]):
    rows = []
    for name, values in series.items():
        rows.append((name, 1, "Data", "Último"))
        day = dt.date(2015, 1, 1)
        for i, v in enumerate(values):
            rows.append((name, i + 2, day.strftime("%d/%m/%Y"), f"{v:.6f}".replace(".", ",")))
            day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "series_name string, row_no int, date_text string, price_text string")


def test_window_counts_for_700_points(spark):
    sheet = _sheet(spark, {"a": list(np.sin(np.arange(700) / 7.0) + 2.0)})
    w = forecast.supervised_windows(forecast.standardized_points(sheet)).collect()
    train = sorted(r["anchor"] for r in w if r["split"] == "train")
    val = sorted(r["anchor"] for r in w if r["split"] == "validation")
    assert (len(train), train[0], train[-1]) == (399, 100, 498)
    assert (len(val), val[0], val[-1]) == (99, 600, 698)


def test_chunked_windows_equal(spark):
    sheet = _sheet(spark, {"a": list(np.cos(np.arange(650) / 5.0) + 3.0), "b": list(np.arange(620) % 17 + 1.0)})
    pts = forecast.standardized_points(sheet)
    whole = sorted((r["series_name"], r["anchor"], tuple(r["history"]), r["label"])
                   for r in forecast.supervised_windows(pts, history=30).collect())
    parts = sorted((r["series_name"], r["anchor"], tuple(r["history"]), r["label"])
                   for r in forecast.supervised_windows(pts, history=30, chunk=41).collect())
    assert whole == parts and whole


def test_constant_series_has_no_windows(spark):
    sheet = _sheet(spark, {"flat": [5.0] * 650})
    assert forecast.supervised_windows(forecast.standardized_points(sheet)).count() == 0


def _stack(seeds, units, scale=0.1):
    """Made-up weights of several series in double precision."""
    found = []
    for seed in seeds:
        rng = np.random.RandomState(seed)
        w = recurrent.init_weights(units, rng)
        w["b"], w["by"] = rng.normal(size=units) * scale, np.array([0.3])
        found.append(w)
    return {key: np.stack([w[key] for w in found]) for key in found[0]}


def _plain_rnn(w, history, kind):
    """One history through one model, as the formulas say."""
    h = np.zeros(len(w["b"]))
    for x in history:
        a = x * w["wx"] + h @ w["wh"] + w["b"]
        h = np.tanh(a) if kind == "tanh" else np.maximum(a, 0.0)
    return h @ w["wy"] + w["by"][0]


@pytest.mark.parametrize("kind", ["tanh", "relu"])
def test_gradients_match_finite_differences(kind):
    w = _stack([0, 1], 3)
    rng = np.random.RandomState(0)
    x, y = rng.normal(size=(6, 2, 5)), rng.normal(size=(2, 5))
    share = np.array([[0.2] * 5, [1 / 3] * 3 + [0.0] * 2])  # the second batch is shorter
    room = recurrent.Room(6, 2, 3, 5, np.float64)
    loss, g = recurrent.rnn_mae_grads(w, x, y, share, kind, room)
    for i in range(2):
        own = {key: value[i] for key, value in w.items()}
        errors = [abs(_plain_rnn(own, x[:, i, j], kind) - y[i, j]) * share[i, j] for j in range(5)]
        assert loss[i] == pytest.approx(sum(errors))
    for key in w:
        flat = w[key].reshape(-1)
        for i in range(flat.size):
            old = flat[i]
            flat[i] = old + 1e-6
            up = recurrent.rnn_mae_grads(w, x, y, share, kind, room)[0].sum()
            flat[i] = old - 1e-6
            down = recurrent.rnn_mae_grads(w, x, y, share, kind, room)[0].sum()
            flat[i] = old
            assert g[key].reshape(-1)[i] == pytest.approx((up - down) / 2e-6, abs=1e-5)


def test_series_trained_together_equal_series_trained_alone():
    rng = np.random.RandomState(2)
    lessons = []
    for n in (40, 90, 130):
        x, y = rng.normal(size=(n, 12)), rng.normal(size=n)
        lessons.append(recurrent.Lesson(x, y, x[:30] * 0.5, y[:30], seed=n, n_points=n // 2))
    spec = recurrent.RnnSpec(epochs=5)
    for together, lesson in zip(recurrent.fit_many(lessons, spec), lessons):
        alone = recurrent.fit_many([lesson], spec)[0]
        assert together.train_loss == pytest.approx(alone.train_loss, abs=1e-5)
        assert together.val_loss == pytest.approx(alone.val_loss, abs=1e-5)


@pytest.mark.parametrize("kind,units", [("tanh", 4), ("relu", 8)])
def test_jvm_scoring_matches_numpy(spark, kind, units):
    w = {key: value[0] for key, value in _stack([3], units).items()}
    hist = np.random.RandomState(3).normal(size=(4, 12))
    expected = [_plain_rnn(w, own, kind) for own in hist]
    rows = [(i, hist[i].tolist(), w["wx"].tolist(), w["wh"].ravel().tolist(), w["b"].tolist(), w["wy"].tolist(),
             float(w["by"][0])) for i in range(4)]
    df = spark.createDataFrame(rows, "i int, history array<double>, wx array<double>, wh array<double>, "
                                     "b array<double>, wy array<double>, by double")
    pred = forecast.rnn_predict(*[F.col(c) for c in ["history", "wx", "wh", "b", "wy", "by"]], units, kind)
    got = [r[1] for r in df.select("i", pred).orderBy("i").collect()]
    assert got == pytest.approx(expected, abs=1e-12)


def test_rnn_beats_history_mean_on_a_sine_wave(spark):
    sheet = _sheet(spark, {"wave": list(np.sin(np.arange(900) * 2 * np.pi / 25.0) + 5.0)})
    summary, weights, _ = forecast.forecast_report(sheet, spec=forecast.RnnSpec(steps_per_epoch=120))
    row = summary.first()
    assert row["val_mae"] >= 0 and row["val_mae"] < row["baseline_mae"]
    hist = forecast.training_history(weights).orderBy("epoch").collect()
    epochs = [r["epoch"] for r in hist]
    assert epochs == list(range(1, len(epochs) + 1)) and len(epochs) <= 10
    vals = [r["val_loss"] for r in hist]
    assert all(b < a for a, b in zip(vals[:-2], vals[1:-1]))
    assert len(vals) == 10 or vals[-1] >= vals[-2]


def test_later_jobs_load_the_trained_forecasters(spark, sf_dir, monkeypatch):
    out = {r["series_name"]: r for r in forecast.price_forecast_rnn_job(spark, sf_dir).collect()}
    assert out and all(r["val_mae"] >= 0 and r["n_train_windows"] > 0 for r in out.values())

    def train_again(*args, **kwargs):
        raise AssertionError("a forecaster was trained again")

    monkeypatch.setattr(forecast, "fit_series", train_again)
    epochs = forecast.forecast_training_history_job(spark, sf_dir).collect()
    assert {r["series_name"] for r in epochs} == set(out)
    for name, row in out.items():  # the written loss is that of the scored windows
        last = max((r for r in epochs if r["series_name"] == name), key=lambda r: r["epoch"])
        assert last["val_loss"] == pytest.approx(row["val_mae"], abs=1e-4)

    points = forecast.standardized_points(forecast.price_sheet(spark, sf_dir))
    weights = {r["series_name"]: r for r in forecast.kept_weights(points).collect()}
    outlook = forecast.price_outlook_job(spark, sf_dir).collect()
    assert {r["series_name"] for r in outlook} == set(out)
    for row in outlook:
        own = points.filter(F.col("series_name") == row["series_name"]).orderBy("ts").toPandas()
        train = own["value"][:500]
        w = {key: np.array(weights[row["series_name"]][key]) for key in ("wx", "b", "wy", "by")}
        w["wh"], w["by"] = np.array(weights[row["series_name"]]["wh"]).reshape(4, 4), w["by"].reshape(1)
        z = (own["value"][-100:] - train.mean()) / train.std(ddof=0)
        assert row["predicted_price"] == pytest.approx(_plain_rnn(w, z, "tanh") * train.std(ddof=0) + train.mean())
        assert (row["last_date"], row["last_price"]) == (own["ts"].iloc[-1], own["value"].iloc[-1])
    with pytest.raises(AssertionError):
        forecast.kept_weights(points.filter("position < 640"))


def test_raw_scale_forecast_of_stored_sheet(spark, sf_dir):
    out = forecast.raw_scale_forecast_job(spark, sf_dir).collect()
    raw = forecast.supervised_windows(forecast.standardized_points(forecast.price_sheet(spark, sf_dir)), "value", 20,
                                      with_mean=True)
    base = {r["series_name"]: r for r in forecast.baseline_error(raw).collect()}
    assert out and {r["series_name"] for r in out} <= set(base)
    for r in out:
        assert (r["n_val_windows"], r["baseline_mae"]) == (base[r["series_name"]]["n_windows"],
                                                           pytest.approx(base[r["series_name"]]["mae"]))
        assert r["score"] == pytest.approx(1 - r["val_mae"])


def test_sampled_windows_take_every_stride(spark):
    sheet = _sheet(spark, {"a": list(np.sin(np.arange(700) / 7.0) + 2.0)})
    w = forecast.supervised_windows(forecast.standardized_points(sheet), with_mean=True)
    val = w.filter(F.col("split") == "validation")
    anchors = sorted(r.anchor for r in forecast.sample_windows(val, stride=16, limit=3).collect())
    assert anchors == [600, 616, 632]
    assert forecast.baseline_error(w, stride=16, limit=3).first()["n_windows"] == 3


def test_standardizing_never_broadcasts_the_points(spark):
    """A small estimate must not send all points to one task."""
    split = spark.createDataFrame([("a", "2020-01-01", 0, 1.5, "train")],
                                  "series_name string, ts string, position int, value double, split string")
    plan = forecast.standardize(split)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_faded_gradients_do_not_become_subnormal():
    draw = np.random.RandomState(3)
    w = {name: value[None].astype(np.float32) for name, value in recurrent.init_weights(4, draw).items()}
    w["wh"] *= np.float32(0.1)
    room = recurrent.Room(100, 1, 4, 8)
    x, y, share = draw.normal(size=(100, 1, 8)).astype(np.float32), np.ones((1, 8), np.float32), np.full((1, 8), 0.125, np.float32)
    recurrent.rnn_mae_grads(w, x, y, share, "tanh", room)
    sizes = np.abs(room.delta[room.delta != 0])
    assert sizes.min() >= np.finfo(np.float32).tiny
