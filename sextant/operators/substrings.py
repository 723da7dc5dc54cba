"""Which of many strings contain which others, by a suffix index sorted over the cluster.

A string contains a term where one of its suffixes begins with it. All suffixes and
all terms are sorted together; in this order the terms that a suffix begins with are
those still open from just before it. The order is cut into ranges, one task each,
and a term that is a prefix of anything in a later range is copied there, so no task
needs more than its own range and the chain of terms open at the moment.

Suffixes are cut to ``HEAD`` characters. A longer term is first looked for by its
head; suffixes that begin with the head of such a term are then compared in full.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.session import ship_code, written

HEAD = 48
AFTER_ALL = "\U0010FFFF"
ENTRIES = "range int, key string, term long, holder long, start int"
MATCHES = "holder long, start int, terms array<long>"
ENTRIES_ARROW = pa.schema([("range", pa.int32()), ("key", pa.string()), ("term", pa.int64()), ("holder", pa.int64()),
                           ("start", pa.int32())])
MATCHES_ARROW = pa.schema([("holder", pa.int64()), ("start", pa.int32()), ("terms", pa.list_(pa.int64()))])
ROWS = 50_000


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*held), schema.types)], schema=schema)


def _suffix_entries(batches: Iterator[pa.RecordBatch], bounds: list[str], length: int) -> Iterator[tuple]:
    """Heads of all suffixes of (string, number), each in its range."""
    for batch in batches:
        for string, number in zip(*(column.to_pylist() for column in batch.columns)):
            for start in range(len(string)):
                head = string[start:start + length]
                yield bisect_right(bounds, head), head, None, number, start


def _whole_entries(batches: Iterator[pa.RecordBatch], bounds: list[str]) -> Iterator[tuple]:
    """Whole suffixes (key, holder, start), each in its range."""
    for batch in batches:
        for key, holder, start in zip(*(column.to_pylist() for column in batch.columns)):
            yield bisect_right(bounds, key), key, None, holder, start


def _term_entries(batches: Iterator[pa.RecordBatch], bounds: list[str]) -> Iterator[tuple]:
    """Terms (key, number) in every range that may hold a suffix beginning with them."""
    for batch in batches:
        for key, number in zip(*(column.to_pylist() for column in batch.columns)):
            for place in range(bisect_right(bounds, key), bisect_left(bounds, key + AFTER_ALL) + 1):
                yield place, key, number, None, None


def _open_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Sorted entries: for each suffix, the terms that it begins with."""
    keys, terms, place = [], [], -1
    for batch in batches:
        for own, key, term, holder, start in zip(*(column.to_pylist() for column in batch.columns)):
            if own != place:
                keys, terms, place = [], [], own
            while keys and not key.startswith(keys[-1]):
                keys.pop()
                terms.pop()
            if term is not None:
                keys.append(key)
                terms.append(term)
            elif terms:
                yield holder, start, terms.copy()


def _entries(table: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]) -> DataFrame:
    return table.mapInArrow(lambda batches: _batches(rows(batches), ENTRIES_ARROW), ENTRIES)


def _range_bounds(strings: DataFrame, ranges: int, length: int, seed: int = 1) -> list[str]:
    """Strings that cut the order of all suffixes into about equal ranges, from a sample of bounded size."""
    count = strings.count()
    sampled = strings.sample(min(1.0, 40 * ranges / max(count, 1)), seed).select("string")
    heads = sorted(row[0][start:start + length] for row in sampled.limit(80 * ranges).toLocalIterator()
                   for start in range(0, len(row[0]), 1 + len(row[0]) // 50))
    return sorted({heads[place * len(heads) // ranges] for place in range(1, ranges)}) if heads else []


def _matched(suffixes: DataFrame, terms: DataFrame, ranges: int) -> DataFrame:
    """Suffix entries and term entries brought together and read in order."""
    return (suffixes.unionByName(terms).repartition(ranges, "range")
            .sortWithinPartitions("range", "key", F.col("term").isNull())
            .mapInArrow(lambda batches: _batches(_open_terms(batches), MATCHES_ARROW), MATCHES))


def contained_strings(strings: DataFrame, head: int = HEAD) -> DataFrame:
    """For each of distinct non-empty strings (string, number): itself and the others that it contains.

    Returns holder and terms, an array of numbers; a holder may have several rows and a term may be repeated.
    """
    spark = strings.sparkSession
    ship_code(spark)
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    bounds = _range_bounds(strings, ranges, head)
    long = F.length("string") > head
    named = strings.select("string", "number")
    # Heads of longer terms have no number of their own: -1 marks the suffixes to compare in full.
    heads = named.where(long).select(F.left("string", F.lit(head)).alias("string")).distinct()
    keys = named.where(~long).unionByName(heads.withColumn("number", F.lit(-1).cast("long")))
    found = _matched(_entries(named, lambda batches: _suffix_entries(batches, bounds, head)),
                     _entries(keys, lambda batches: _term_entries(batches, bounds)), ranges)
    found = written(found, "contained_strings")
    short = found.select("holder", F.array_remove("terms", -1).alias("terms"))

    full = (found.where(F.array_contains("terms", -1)).join(named.where(long), F.col("holder") == F.col("number"))
            .select(F.substring("string", F.col("start") + 1, F.length("string")).alias("key"), "holder", "start"))
    whole = _matched(_entries(full, lambda batches: _whole_entries(batches, bounds)),
                     _entries(named.where(long), lambda batches: _term_entries(batches, bounds)), ranges)
    return short.unionByName(whole.select("holder", "terms")).where(F.size("terms") > 0)


def documents_holding(texts: pa.Table, held: pa.Table) -> pa.Table:
    """How many of a block's texts have a token that contains each term: number, df.

    ``texts`` has a column text; ``held`` has each token of theirs once as string, with the numbers of its terms.
    """
    places = {string: place for place, string in enumerate(held["string"].to_pylist())}
    lists = [chunk for chunk in held["terms"].chunks if len(chunk)]
    ends = np.cumsum(np.concatenate([[0], *(np.diff(chunk.offsets) for chunk in lists)]), dtype=np.int64)
    numbers, terms = np.unique(np.concatenate([np.zeros(0, np.int64), *(chunk.flatten() for chunk in lists)]), return_inverse=True)
    terms = terms.astype(np.int32)
    df = np.zeros(len(numbers), np.int64)
    for chunk in texts["text"].chunks:
        for text in chunk:
            own = [places[token] for token in set(text.as_py().split(" ")) if token in places]
            if own:
                df[np.unique(np.concatenate([terms[ends[place]:ends[place + 1]] for place in own]))] += 1
    return pa.table({"number": numbers, "df": df})
