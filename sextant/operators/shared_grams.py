"""Dice scores of every probe with every word that shares a gram with it, without a table of such pairs.

Probes and words are dealt into parts, and each part of the probes meets each part
of the words in one task. The task lists the words of its part by gram and counts, one
probe at a time, how many grams each word shares with it. Pairs that are not kept
exist only in these counts, so what is shuffled grows with the strings and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sextant.session import ship_code

PART = 1 << 15
ROWS = 50_000


def _scored(batches: Iterator[pa.RecordBatch], min_score: float, best: int | None) -> Iterator[tuple]:
    """Per probe: its name, the names of the kept words and their scores; words come before probes in each task."""
    place = None
    for batch in batches:
        for task, is_probe, name, grams in zip(*(batch[column].to_pylist() for column in ("task", "is_probe", "name", "grams"))):
            if task != place:
                place, names, sizes, holders, shared = task, [], [], {}, None
            if not is_probe:
                for gram in grams:
                    holders.setdefault(gram, []).append(len(names))
                names.append(name)
                sizes.append(len(grams))
                continue
            if shared is None:
                names, sizes, shared = np.array(names, dtype=object), np.array(sizes), np.zeros(len(names), np.int32)
                holders = {gram: np.array(own) for gram, own in holders.items()}
            for gram in grams:
                if gram in holders:
                    shared[holders[gram]] += 1
            # A word has at least the grams that it shares, so fewer than this can't reach the score.
            met = np.flatnonzero(shared >= max(1, ceil(min_score * len(grams) / (2.0 - min_score) - 1e-9)))
            scores = 2.0 * shared[met] / (len(grams) + sizes[met])
            shared[:] = 0
            if best is not None and len(met) > best:
                high = scores >= np.partition(scores, -best)[-best]
                met, scores = met[high], scores[high]
                first = np.argsort(-scores, kind="stable")[:best]
                met, scores = met[first], scores[first]
            kept = scores >= min_score
            if kept.any():
                yield name, names[met[kept]], scores[kept]


def _batches(found: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        columns = [[name for name, words, _ in held for _ in range(len(words))],
                   np.concatenate([words for _, words, _ in held]), np.concatenate([scores for *_, scores in held])]
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, schema.types)], schema=schema)

    held, rows = [], 0
    for own in found:
        held.append(own)
        rows += len(own[1])
        if rows >= ROWS:
            yield batch()
            held, rows = [], 0
    if held:
        yield batch()


def dice_scores(probes: DataFrame, words: DataFrame, min_score: float = 0.0, best: int | None = None,
                part: int = PART) -> DataFrame:
    """Pairs (p, w, score) that share a gram and score at least ``min_score``.

    ``probes`` has name and grams, a set; ``words`` has rank too. With ``best``, each probe keeps
    that many words of each part, ties to the smaller rank: its best ones overall are among them.
    """
    spark = probes.sparkSession
    ship_code(spark)
    n_probes, n_words = probes.count(), words.count()
    word_parts = max(1, ceil(n_words / part))
    spread = min(ceil(n_probes / 64), ceil(2 * spark.sparkContext.defaultParallelism / word_parts))
    probe_parts = max(1, ceil(n_probes / part), spread)

    def dealt(parts: int):
        return F.pmod(F.xxhash64("name", "grams"), F.lit(parts)).cast("int")

    # Each word goes to all parts of the probes, and each probe to all parts of the words.
    column, row = dealt(word_parts), dealt(probe_parts) * word_parts
    to_probes = F.explode(F.sequence(column, column + (probe_parts - 1) * word_parts, F.lit(word_parts)))
    to_words = F.explode(F.sequence(row, row + word_parts - 1))
    entries = (words.select(to_probes.alias("task"), F.lit(False).alias("is_probe"), "rank", "name", "grams")
               .unionByName(probes.select(to_words.alias("task"), F.lit(True).alias("is_probe"),
                                          F.lit(0).cast("long").alias("rank"), "name", "grams")))
    kinds = [probes.schema["name"].dataType, words.schema["name"].dataType, T.DoubleType()]
    fields = T.StructType([T.StructField(name, kind) for name, kind in zip(("p", "w", "score"), kinds)])
    arrow = pa.schema([(name, pa.string() if kind == T.StringType() else pa.int64() if kind == T.LongType() else pa.float64())
                       for name, kind in zip(fields.names, kinds)])
    return (entries.repartitionById(word_parts * probe_parts, "task").sortWithinPartitions("task", "is_probe", "rank")
            .mapInArrow(lambda batches: _batches(_scored(batches, min_score, best), arrow), fields))
