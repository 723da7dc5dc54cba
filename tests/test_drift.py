"""Drift detection: worked sequences, chunked windows, and the adaptive window by brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sextant.plans import drift

# Made up for the tests: a short burst in a quiet series, and a level that shifts up and back.
BURST = [0.25] * 5 + [0.95] * 2 + [0.25] * 5
SHIFT = [0.2, 0.3] * 25 + [0.85, 0.95] * 25 + [0.25, 0.15] * 30


def alarms(values: list[float], width: int, delta: float = 0.05) -> list[int]:
    """Positions whose last ``width`` values have a cut with means further apart than the bound."""
    found = []
    for i in range(len(values)):
        window = values[max(0, i + 1 - width):i + 1]
        n = len(window)
        if any(abs(sum(window[:k]) / k - sum(window[k:]) / (n - k))
               > math.sqrt((1 / k + 1 / (n - k)) / 4 * math.log(4 * n / delta)) for k in range(1, n)):
            found.append(i)
    return found


def _frame(spark, series: dict[str, list[float]]):
    rows = [(k, i, None, None, float(v)) for k, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "source string, seq long, event_time timestamp, arrival_time timestamp, value double")


@pytest.mark.parametrize("width", [2, 32, 64])
def test_alarms_by_definition(spark, width):
    series = {"burst": BURST, "shift": SHIFT}
    got = {r["source"]: r for r in drift.drift_alarm_summary(_frame(spark, series), width=width).collect()}
    for name, values in series.items():
        due = alarms(values, width)
        assert (got[name]["n_alarms"], got[name]["first_alarm_seq"], got[name]["last_alarm_seq"]) == (
            len(due), due[0] if due else None, due[-1] if due else None)
    assert not alarms(BURST, width) and bool(alarms(SHIFT, width)) == (width > 2)


def test_width_two_thresholds(spark):
    one = spark.range(1).select(F.lit(1).alias("n0"), F.lit(1).alias("n1"), F.lit(2).alias("n"))
    row = one.select(drift.threshold(F.col("n0"), F.col("n1"), F.col("n"), 0.05).alias("h"),
                     drift.threshold(F.col("n0"), F.col("n1"), F.col("n"), 0.05, "literal").alias("l")).first()
    assert row["h"] == pytest.approx(1.592981, abs=1e-6)
    assert row["l"] == pytest.approx(2.759123, abs=1e-6)


def test_forward_mean_worked(spark):
    rows = drift.forward_window_mean(_frame(spark, {"burst": BURST}), width=2).orderBy("seq").collect()
    got = [r["forward_mean"] for r in rows]
    assert got[3:6] == pytest.approx([0.25, 0.6, 0.95]) and got[-1] == pytest.approx(0.25)


def test_chunked_windows_match_whole_series(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/signal_readings.parquet")
    r = drift.readings(raw)
    whole = {(x["source"], x["seq"]) for x in drift.flag_drift(r).filter("drift").collect()}
    small = {(x["source"], x["seq"]) for x in drift.flag_drift(r, chunk=97).filter("drift").collect()}
    assert whole == small and whole
    fw = drift.forward_window_mean(raw, width=5).collect()
    fs = drift.forward_window_mean(raw, width=5, chunk=7).collect()
    assert sorted(map(tuple, fw)) == sorted(map(tuple, fs))


def _brute_adaptive(values, max_width, delta):
    """Straightforward list version of the adaptive window, for comparison."""
    window, out = [], []
    for v in values:
        window.append(v)
        if len(window) > max_width:
            window.pop(0)
        while len(window) >= 2:
            fired = False
            n = len(window)
            for n0 in range(1, n):
                a, b = window[:n0], window[n0:]
                m = 2 / (1 / len(a) + 1 / len(b))
                eps = math.sqrt(math.log(4 * n / delta) / (2 * m))
                if abs(sum(a) / len(a) - sum(b) / len(b)) > eps:
                    fired = True
                    break
            if not fired:
                break
            window.pop(0)
        out.append((len(window), sum(window) / len(window)))
    return out


@pytest.mark.parametrize("chunk", [1 << 17, 40, 33])
def test_adaptive_window_brute_force(spark, chunk):
    rnd = random.Random(7)
    noisy = [min(1.0, max(0.0, rnd.gauss(0.2 if i < 90 else 0.8, 0.1))) for i in range(200)]
    series = {"shift": SHIFT, "noisy": noisy}
    got = drift.adaptive_window_mean(_frame(spark, series), max_width=32, chunk=chunk).collect()
    by = {(r["source"], r["seq"]): (r["window_size"], r["window_mean"]) for r in got}
    for name, vals in series.items():
        expected = _brute_adaptive(vals, 32, 0.05)
        for i, (size, mean) in enumerate(expected):
            assert by[(name, i)][0] == size
            assert by[(name, i)][1] == pytest.approx(mean)
    assert all(1 <= s <= 32 for s, _ in by.values())


def test_episodes_cover_every_alarm(spark):
    raw = _frame(spark, {"shift": SHIFT, "burst": BURST})
    episodes = drift.drift_episodes(raw, width=32).collect()
    summary = {r.source: r for r in drift.drift_alarm_summary(raw, width=32).collect()}
    assert sum(e.n_readings for e in episodes if e.source == "shift") == summary["shift"].n_alarms == len(alarms(SHIFT, 32))
    assert min(e.first_seq for e in episodes) == alarms(SHIFT, 32)[0] and max(e.last_seq for e in episodes) == alarms(SHIFT, 32)[-1]
    assert all(e.last_seq - e.first_seq + 1 == e.n_readings for e in episodes)
