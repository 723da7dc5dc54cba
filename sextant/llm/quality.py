"""Choosing documents of good quality by importance resampling.

Two generative models of hashed n-grams, one of target texts and one of the raw
corpus, give every document a log importance weight: how much more likely the
target model makes it. The number of documents worth keeping is estimated from
labelled ones, and that many are drawn without replacement in proportion to their
weights, by taking the largest sums of log weight and Gumbel noise.

The n-grams are four neighbouring bytes, and for every word how many words ago it
last stood, up to eight; the latter tells looping text from prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.corpus import arrow_schema, read_documents, settled, small_batches, text_of
from sextant.llm.ngrams import in_groups, word_hashes
from sextant.session import ship_code

BYTE_GRAMS = 1 << 16
RECENT = 8
GROUP_BYTES = 1 << 18


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of the byte n-grams and of the words of all texts, each with where texts end."""
    data = np.frombuffer(b"\0\0\0".join(texts) + b"\0\0\0", np.uint8).astype(np.uint32)
    code = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    grams = code * np.uint32(0x9E3779B1) >> np.uint32(16)
    words, n_words = word_hashes(texts)
    ends = np.cumsum(n_words)
    place = np.arange(len(words)) - np.repeat(ends - n_words, n_words)
    last_seen = np.zeros(len(words), np.int64)
    for ago in range(RECENT, 0, -1):
        last_seen[ago:][(words[ago:] == words[:-ago]) & (place[ago:] >= ago)] = ago
    return grams, np.cumsum([len(text) + 3 for text in texts]) - 3, last_seen + BYTE_GRAMS, ends


def texts_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    rows = ((key, text.as_py().encode()) for batch in batches for key, text in zip(batch[0].to_pylist(), batch[1]))
    return in_groups(rows, lambda row: len(row[1]), GROUP_BYTES)


def log_ratios(texts: DataFrame, prior: float = 50.0) -> np.ndarray:
    """Per feature the log of its share in target texts over its share in all; from (is_target, text).

    ``prior`` occurrences are added to both, so that a feature seen seldom says little.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BYTE_GRAMS + RECENT + 1), np.int64)
        for group in texts_in_groups(batches):
            for target in (0, 1):
                if own := [text for is_target, text in group if is_target == target]:
                    grams, _, words, _ = features(own)
                    totals[target] += np.bincount(grams, minlength=totals.shape[1])
                    totals[target] += np.bincount(words, minlength=totals.shape[1])
        found = np.flatnonzero(totals.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[1][found]), pa.array(totals.sum(0)[found])],
                                         ["feature", "target", "raw"])

    counts = (texts.mapInArrow(count, "feature long, target long, raw long")
              .groupBy("feature").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")))
    with small_batches(texts.sparkSession):
        found = counts.toArrow()
    target, raw = np.zeros((2, BYTE_GRAMS + RECENT + 1))
    target[found["feature"].to_numpy()], raw[found["feature"].to_numpy()] = found["target"], found["raw"]
    for kind in (slice(0, BYTE_GRAMS), slice(BYTE_GRAMS, None)):
        # From here on raw counts are what a target of the same size would have if it were like the corpus.
        raw[kind] *= target[kind].sum() / max(1, raw[kind].sum())
    return np.log((target + prior) / (raw + prior))


def log_weights(texts: DataFrame, ratios: np.ndarray, as_long: int = 1000) -> DataFrame:
    """(doc_id, text) to (doc_id, log_weight).

    Every text counts as if it had ``as_long`` bytes of its own mix of features:
    n-grams of one text are far from independent, and their plain sum would rank
    texts by length. Very short texts are drawn toward 0.
    """
    out = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, log_weight double"
    schema = arrow_schema(out)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in texts_in_groups(batches):
            own = [text for _, text in group]
            grams, ends, words, word_ends = features(own)
            # A text's last n-grams run into the gap behind it, so they depend on it alone.
            by_gram, by_word = (np.append(0, np.cumsum(ratios[found])) for found in (grams, words))
            ends = np.minimum(ends, len(grams))
            starts = np.append(0, np.cumsum([len(text) + 3 for text in own])[:-1])
            weight = by_gram[ends] - by_gram[starts] + np.diff(by_word[word_ends], prepend=0)
            weight *= as_long / (np.array([len(text) for text in own]) + 200)
            yield pa.RecordBatch.from_arrays([pa.array([key for key, _ in group], schema.types[0]),
                                              pa.array(weight.round(6))], schema=schema)

    return texts.mapInArrow(weigh, out)


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that parts good from bad documents with the fewest errors, in the middle of its gap."""
    if not len(good) or not len(bad):
        return -np.inf
    values = np.unique(np.concatenate([good, bad]))
    errors = np.searchsorted(np.sort(good), values) + len(bad) - np.searchsorted(np.sort(bad), values)
    best = int(np.argmin(errors))
    return float(values[best] if best == 0 else (values[best - 1] + values[best]) / 2)


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th largest value, by counting in ever narrower bins; only bin counts reach the driver."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        place = F.least(F.floor((F.col(column) - low) / ((high - low) / bins)), F.lit(bins - 1))
        found = (values.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
                 .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for some in sorted(found, reverse=True):
            if some["n"] >= k:
                break
            k -= some["n"]
        low, high = some["low"], some["low"] if some["n"] == k else some["high"]
    return low


def resample_by_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        labelled: int = 20_000, seed: int = 11) -> DataFrame:
    """One row per row of ``docs``: doc_id, log_weight, kept.

    ``labels`` has doc_id and quality, 1 for target texts. The target model and
    the number to keep are fitted on up to ``labelled`` labelled documents chosen
    by hash; the raw model counts every text of the corpus. Both count equal texts
    once, so that a text does not become unlikely by being copied. Null texts count as empty.
    Rows that repeat identifier and text are kept or dropped together. Without
    labels of both kinds everything stays. An empty table gives an empty result.
    """
    ship_code(docs.sparkSession)
    chosen = settled(labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
                     .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled),
                     "quality/labelled")
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    # Broadcast: at most ``labelled`` rows.
    marked = (texts.join(F.broadcast(chosen), "doc_id", "left")
              .groupBy(F.sha2("text", 256).alias("digest"))
              .agg(F.max(F.coalesce(F.col("quality"), F.lit(0)).cast("int")).alias("is_target"), F.first("text").alias("text"))
              .select("is_target", "text"))
    weights = settled(
        log_weights(texts, log_ratios(marked))
        .withColumn("luck", (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52))
        .select("doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log("luck"))).alias("draw")),
        "quality/weights")
    known = weights.join(F.broadcast(chosen), "doc_id").select("quality", "log_weight").distinct().toPandas()
    cut = best_cut(*(known.loc[known["quality"] == kind, "log_weight"].to_numpy() for kind in (1, 0)))
    wanted = weights.where(F.col("log_weight") >= cut).count()
    least = kth_largest(weights, "draw", wanted) if wanted else float("inf")
    return weights.select("doc_id", "log_weight", (F.col("draw") >= least).alias("kept"))


def resample_by_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with its importance weight and whether it is kept."""
    return resample_by_quality(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
