"""Drift detection on keyed reading sequences with a Hoeffding-style bound.

Each source's readings are ordered by ``seq`` (never by arrival); copies of a
(source, seq) count once and readings with a NULL value are left out. The
window of a reading is the reading and up to ``width - 1`` readings before it.
A cut splits a window of n values into the older n0 and newer n1 values;
with ``m = 2 / (1/n0 + 1/n1)`` and ``eps = sqrt(ln(4n / delta) / (2m))`` a cut
flags drift when the two means differ by more than eps (the ADWIN test of
Bifet and Gavaldà, SDM 2007). ``bound='literal'`` uses the bracket-less
variant ``m = 2·n0 + 1/n1``, ``eps = sqrt(m/2 · ln(4n / delta))``.

Windows are computed in bounded position chunks (``operators.sequence``), so a
source holding a large share of the rows is still spread over many tasks.
Both means of every cut come from one running sum per chunk: the window's
running sums form an array, and each mean is a difference of two entries.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sextant.operators.relational import by_key_for_heavy_groups
from sextant.operators.sequence import DEFAULT_CHUNK, chunked, with_positions
from sextant.session import ship_code
from sextant.sources.tables import load_table

DEFAULT_WIDTH = 64
DEFAULT_DELTA = 0.05


def readings(raw: DataFrame) -> DataFrame:
    """Usable readings: NULL values dropped, one row per (source, seq)."""
    return (raw.filter(F.col("value").isNotNull())
            .dropDuplicates(["source", "seq"])
            .select("source", "seq", "event_time", "value"))


def signal_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(load_table(spark, data_dir, "signal_readings"))


def threshold(n0: Column, n1: Column, n: Column, delta: float, bound: str = "hoeffding") -> Column:
    """The drift threshold eps of a cut into n0 older and n1 newer values."""
    n0, n1, n = n0.cast("double"), n1.cast("double"), n.cast("double")
    if bound == "hoeffding":
        m = F.lit(2.0) / (F.lit(1.0) / n0 + F.lit(1.0) / n1)
        return F.sqrt(F.log(F.lit(4.0) * n / F.lit(delta)) / (F.lit(2.0) * m))
    if bound == "literal":
        m = F.lit(2.0) * n0 + F.lit(1.0) / n1
        return F.sqrt(m / F.lit(2.0) * F.log(F.lit(4.0) * n / F.lit(delta)))
    raise ValueError(f"bound must be 'hoeffding' or 'literal', not {bound!r}")


def window_sums(r: DataFrame, width: int, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each reading with ``_q``: running sums bounding its window, and ``_n``, the window size.

    ``_q`` has ``_n + 1`` entries; entry j minus entry 0 is the sum of the
    window's oldest j values.
    """
    pos = with_positions(r, "source", "seq")
    parts = chunked(pos, before=width, chunk=chunk)
    w = Window.partitionBy("source", "_chunk").orderBy("pos")
    running = F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, 0))
    parts = parts.withColumn("_run", running)
    trail = F.collect_list("_run").over(w.rowsBetween(-width, 0))
    q = F.when(F.size(trail) == width + 1, trail).otherwise(F.concat(F.array(F.lit(0.0)), trail))
    return (parts.withColumn("_q", q).filter("_home")
            .select("source", "seq", "event_time", "value", "pos", "_q", (F.size("_q") - 1).alias("_n")))


def _cut_columns(q: Column, n: Column, n0: Column, delta: float, bound: str):
    n1 = n - n0
    mean_old = (F.get(q, n0) - F.get(q, F.lit(0))) / n0
    mean_new = (F.get(q, n) - F.get(q, n0)) / n1
    return n1, mean_old, mean_new, threshold(n0, n1, n, delta, bound)


def cut_flags(sums: np.ndarray, n: np.ndarray, width: int, delta: float, bound: str = "hoeffding") -> np.ndarray:
    """Drift flags of many windows at once.

    ``sums`` is a (rows, width + 1) matrix of each window's running sums (row
    r uses its first ``n[r] + 1`` entries); every cut of every row is tested
    in one vectorised pass.
    """
    j = np.arange(1, width, dtype=float)[None, :]
    nn = n[:, None].astype(float)
    valid = j < nn
    n1 = np.where(valid, nn - j, 1.0)
    last = np.take_along_axis(sums, n[:, None], axis=1)
    old = (sums[:, 1:width] - sums[:, :1]) / j
    new = (last - sums[:, 1:width]) / n1
    log_term = np.log(4.0 * np.maximum(nn, 1.0) / delta)
    if bound == "hoeffding":
        eps = np.sqrt(log_term / (2.0 * (2.0 / (1.0 / j + 1.0 / n1))))
    else:
        eps = np.sqrt((2.0 * j + 1.0 / n1) / 2.0 * log_term)
    with np.errstate(invalid="ignore"):
        return np.any(valid & (np.abs(old - new) > eps), axis=1)


def window_flags(values: np.ndarray, n_context: int, width: int, delta: float, bound: str = "hoeffding",
                 at_once: int = 8192) -> np.ndarray:
    """Drift flags of ``values[n_context:]``, each over the trailing window of ``width`` values."""
    prefix = np.concatenate([[0.0], np.cumsum(values)])
    cols = np.arange(width + 1)
    flags = [np.zeros(0, bool)]
    for first in range(n_context, len(values), at_once):
        i = np.arange(first, min(first + at_once, len(values)))
        start = np.maximum(0, i - width + 1)
        n = i - start + 1
        sums = np.where(cols <= n[:, None], prefix[np.minimum(start[:, None] + cols, len(values))], np.nan)
        flags.append(cut_flags(sums, n, width, delta, bound))
    return np.concatenate(flags)


def flag_drift(r: DataFrame, width: int = DEFAULT_WIDTH, delta: float = DEFAULT_DELTA,
               bound: str = "hoeffding", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every usable reading with ``drift``: whether some cut of its window flags.

    The values of a chunk go to Python once; running sums and the test of all
    cuts are NumPy operations on whole blocks of readings.
    """
    if bound not in ("hoeffding", "literal"):
        raise ValueError(f"bound must be 'hoeffding' or 'literal', not {bound!r}")
    ship_code(r.sparkSession)

    def flagged(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        context = int((~pdf["_home"]).sum())  # only the rows before the chunk
        flags = window_flags(pdf["value"].to_numpy(dtype=float), context, width, delta, bound)
        return pdf.iloc[context:][["source", "seq", "event_time", "pos"]].assign(drift=flags)

    parts = chunked(with_positions(r, "source", "seq"), before=width - 1, chunk=chunk)
    return (by_key_for_heavy_groups(parts, "source", "_chunk").groupBy("source", "_chunk")
            .applyInPandas(flagged, "source string, seq long, event_time timestamp, pos long, drift boolean"))


def drift_detection(raw: DataFrame, width: int = DEFAULT_WIDTH, delta: float = DEFAULT_DELTA,
                    bound: str = "hoeffding") -> DataFrame:
    """The readings at which drift is flagged: source, seq, event_time."""
    return flag_drift(readings(raw), width, delta, bound).filter("drift").select("source", "seq", "event_time")


def cut_statistics(raw: DataFrame, width: int = DEFAULT_WIDTH, delta: float = DEFAULT_DELTA,
                   bound: str = "hoeffding") -> DataFrame:
    """One row per reading and cut: part sizes, both means and the threshold."""
    sums = window_sums(readings(raw), width).filter(F.col("_n") >= 2)
    cuts = sums.select("source", "seq", "_q", "_n", F.explode(F.sequence(F.lit(1), F.col("_n") - 1)).alias("n0"))
    n1, old, new, eps = _cut_columns(F.col("_q"), F.col("_n"), F.col("n0"), delta, bound)
    return cuts.select("source", "seq", F.col("n0").cast("int").alias("n0"), n1.cast("int").alias("n1"),
                       old.alias("mean_old"), new.alias("mean_new"), eps.alias("eps"))


def forward_window_mean(raw: DataFrame, width: int = 2, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Mean of each reading and the next ``width - 1`` readings of its source."""
    pos = with_positions(readings(raw), "source", "seq")
    parts = chunked(pos, after=width - 1, chunk=chunk)
    w = Window.partitionBy("source", "_chunk").orderBy("pos").rowsBetween(0, width - 1)
    return (parts.withColumn("forward_mean", F.avg("value").over(w)).filter("_home")
            .select("source", "seq", "forward_mean"))


def drift_alarm_summary(raw: DataFrame, width: int = DEFAULT_WIDTH, delta: float = DEFAULT_DELTA) -> DataFrame:
    """Per source: readings, flagged readings, and the first and last flagged seq."""
    flags = flag_drift(readings(raw), width, delta)
    return flags.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if("drift").alias("n_alarms"),
        F.min(F.when(F.col("drift"), F.col("seq"))).alias("first_alarm_seq"),
        F.max(F.when(F.col("drift"), F.col("seq"))).alias("last_alarm_seq"),
    )


def drift_episodes(raw: DataFrame, width: int = DEFAULT_WIDTH, delta: float = DEFAULT_DELTA) -> DataFrame:
    """Runs of consecutive flagged readings per source: first and last seq and time, and length.

    Flagged readings are numbered again among themselves (with the same
    bucketed numbering, so no source is one task); within a run, position
    minus that number is constant and names the run.
    """
    alarms = flag_drift(readings(raw), width, delta).filter("drift").select("source", "seq", "event_time",
                                                                             F.col("pos").alias("_p"))
    ranked = with_positions(alarms, "source", "_p", pos_col="_r")
    return (ranked.groupBy("source", (F.col("_p") - F.col("_r")).alias("_run"))
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
            .drop("_run"))


def drift_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift_episodes(load_table(spark, data_dir, "signal_readings"))


# ---------------------------------------------------------------- adaptive window

ADAPTIVE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("window_size", T.IntegerType()),
    T.StructField("window_mean", T.DoubleType()),
])


@lru_cache(maxsize=4096)
def _cut_table(n: int, delta: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part sizes n0, n1 and thresholds eps of every cut of an n-value window."""
    n0 = np.arange(1, n, dtype=float)
    n1 = n - n0
    eps = np.sqrt(np.log(4.0 * n / delta) / (2.0 * (2.0 / (1.0 / n0 + 1.0 / n1))))
    return n0, n1, eps


def window_fires(values: np.ndarray, delta: float) -> bool:
    """True when some cut of ``values`` (oldest first) flags drift."""
    n = len(values)
    if n < 2:
        return False
    n0, n1, eps = _cut_table(n, delta)
    prefix = np.cumsum(values)
    head = prefix[:-1]
    return bool(np.any(np.abs(head / n0 - (prefix[-1] - head) / n1) > eps))


def _advance(values: np.ndarray, base: int, start: int, i: int, max_width: int, delta: float) -> int:
    """Window start after the reading at position ``i``, given the start before it.

    ``values[j - base]`` is the value at position j.
    """
    start = max(start, i + 1 - max_width)
    while i - start + 1 >= 2 and window_fires(values[start - base:i - base + 1], delta):
        start += 1
    return start


def adaptive_steps(values: np.ndarray, max_width: int, delta: float) -> tuple[np.ndarray, np.ndarray]:
    """Window size and mean after each value of one whole sequence, in order."""
    sizes = np.empty(len(values), dtype=np.int32)
    means = np.empty(len(values), dtype=float)
    start = 0
    for i in range(len(values)):
        start = _advance(values, 0, start, i, max_width, delta)
        sizes[i] = i - start + 1
        means[i] = float(np.mean(values[start:i + 1]))
    return sizes, means


TRANSITION_SCHEMA = "source string, _chunk long, entry long, exit long"
ENTRY_SCHEMA = "source string, _chunk long, entry long"


def _chunk_arrays(pdf: pd.DataFrame):
    pdf = pdf.sort_values("pos")
    pos = pdf["pos"].to_numpy(dtype=np.int64)
    home = pdf["_home"].to_numpy(dtype=bool)
    return pdf, pos, home, pdf["value"].to_numpy(dtype=float)


def adaptive_window_mean(raw: DataFrame, max_width: int = DEFAULT_WIDTH, delta: float = DEFAULT_DELTA,
                         chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per reading, the size and mean of a window that sheds its oldest values while they drift.

    The only state carried from one reading to the next is the window's start,
    which always lies within the last ``max_width`` positions. So each chunk
    of a source (with ``max_width - 1`` context rows before it) is run from
    every possible start state, tracking the distinct states (they merge within
    a few windows); the small tables of entry and exit states are chained per
    source in chunk order; and each chunk is replayed from its true entry
    state. Exact, and a long source is spread over many tasks.
    """
    ship_code(raw.sparkSession)
    pos = with_positions(readings(raw), "source", "seq")
    parts = chunked(pos.select("source", "seq", "pos", "value"), before=max_width - 1, chunk=chunk)

    def transitions(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, p, home, vals = _chunk_arrays(pdf)
        if not home.any():
            return pd.DataFrame(columns=["source", "_chunk", "entry", "exit"])
        first = int(p[home][0])
        last = int(p[home][-1])
        base = int(p[0])
        entries = [0] if first == 0 else list(range(first - max_width + 1, first))
        states = {e: e for e in entries}
        if home.sum() < chunk:
            # A short chunk is its source's last: its exit state is never needed.
            return pd.DataFrame({"source": pdf["source"].iloc[0], "_chunk": int(pdf["_chunk"].iloc[0]),
                                 "entry": entries, "exit": [-1] * len(entries)})
        for i in range(first, last + 1):
            moved = {}
            for s in set(states.values()):
                moved[s] = _advance(vals, base, s, i, max_width, delta)
            states = {e: moved[s] for e, s in states.items()}
        return pd.DataFrame({"source": pdf["source"].iloc[0], "_chunk": int(pdf["_chunk"].iloc[0]),
                             "entry": list(states), "exit": list(states.values())})

    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        table = {(int(c), int(e)): int(x) for c, e, x in zip(pdf["_chunk"], pdf["entry"], pdf["exit"])}
        chunks = sorted({c for c, _ in table})
        out, state = [], 0
        for c in chunks:
            entry = state if c == 0 else max(state, c * chunk - max_width + 1)
            out.append((c, entry))
            state = table[(c, entry)]
        return pd.DataFrame({"source": pdf["source"].iloc[0], "_chunk": [c for c, _ in out],
                             "entry": [e for _, e in out]})

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, p, home, vals = _chunk_arrays(pdf)
        base, state = int(p[0]), int(pdf["entry"].iloc[0])
        keep = np.flatnonzero(home)
        sizes = np.empty(len(keep), dtype=np.int32)
        means = np.empty(len(keep), dtype=float)
        for out, k in enumerate(keep):
            i = int(p[k])
            state = _advance(vals, base, state, i, max_width, delta)
            sizes[out] = i - state + 1
            means[out] = float(np.mean(vals[state - base:i - base + 1]))
        return pd.DataFrame({"source": pdf["source"].iloc[0], "seq": pdf["seq"].to_numpy()[keep],
                             "window_size": sizes, "window_mean": means})

    trans = by_key_for_heavy_groups(parts, "source", "_chunk").groupBy("source", "_chunk") \
        .applyInPandas(transitions, TRANSITION_SCHEMA)
    entries = trans.groupBy("source").applyInPandas(stitch, ENTRY_SCHEMA)
    placed = by_key_for_heavy_groups(parts.join(entries, on=["source", "_chunk"]), "source", "_chunk")
    return placed.groupBy("source", "_chunk").applyInPandas(emit, ADAPTIVE_SCHEMA)


# ---------------------------------------------------------------- jobs

def drift_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift_detection(load_table(spark, data_dir, "signal_readings"))


def cut_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_statistics(load_table(spark, data_dir, "signal_readings"))


def forward_window_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forward_window_mean(load_table(spark, data_dir, "signal_readings"))


def drift_alarm_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift_alarm_summary(load_table(spark, data_dir, "signal_readings"))


def adaptive_window_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return adaptive_window_mean(load_table(spark, data_dir, "signal_readings"))


_CUTS = """WITH r AS (SELECT DISTINCT source, seq, event_time, value FROM signal_readings WHERE value IS NOT NULL),
w AS (SELECT source, seq, event_time,
             list(value) OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN 63 PRECEDING AND CURRENT ROW) AS vals
      FROM r),
c AS (SELECT source, seq, event_time, vals, len(vals) AS n, unnest(range(1, len(vals))) AS n0 FROM w),
s AS (SELECT source, seq, event_time, n, n0, n - n0 AS n1,
             list_sum(vals[1:n0]) / n0 AS mean_old, list_sum(vals[n0 + 1:n]) / (n - n0) AS mean_new,
             sqrt(ln(4.0 * n / 0.05) / (2.0 * (2.0 / (1.0 / n0 + 1.0 / (n - n0))))) AS eps
      FROM c)"""

CUT_STATISTICS_SQL = f"""{_CUTS}
SELECT source, seq, CAST(n0 AS INTEGER) AS n0, CAST(n1 AS INTEGER) AS n1, mean_old, mean_new, eps FROM s
"""
DRIFT_DETECTION_SQL = f"""{_CUTS}
SELECT DISTINCT source, seq, event_time FROM s WHERE abs(mean_old - mean_new) > eps
"""
DRIFT_EPISODES_SQL = f"""{_CUTS},
a AS (SELECT DISTINCT source, seq, event_time FROM s WHERE abs(mean_old - mean_new) > eps),
p AS (SELECT source, seq, row_number() OVER (PARTITION BY source ORDER BY seq) AS pos FROM r),
g AS (SELECT a.*, p.pos - row_number() OVER (PARTITION BY a.source ORDER BY a.seq) AS run
      FROM a JOIN p USING (source, seq))
SELECT source, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_readings,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM g GROUP BY source, run
"""
DRIFT_ALARM_SUMMARY_SQL = f"""{_CUTS},
a AS (SELECT DISTINCT source, seq FROM s WHERE abs(mean_old - mean_new) > eps)
SELECT r.source, count(*) AS n_readings, count(a.seq) AS n_alarms, min(a.seq) AS first_alarm_seq,
       max(a.seq) AS last_alarm_seq
FROM r LEFT JOIN a USING (source, seq) GROUP BY r.source
"""
FORWARD_WINDOW_MEAN_SQL = """
WITH r AS (SELECT DISTINCT source, seq, value FROM signal_readings WHERE value IS NOT NULL)
SELECT source, seq, avg(value) OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)
       AS forward_mean
FROM r
"""
