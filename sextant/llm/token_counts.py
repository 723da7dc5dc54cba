"""Token counts of whole texts by merging many pre-tokens at once.

A batch's distinct pre-tokens lie behind one another in flat arrays. Each round
finds every pre-token's lowest-ranked pair and merges it wherever it stands;
finished pre-tokens leave the arrays. Only the number of symbols left is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.corpus import read_documents, text_of
from sextant.llm.vocabulary import Merges, merge_table, pre_tokens, special_tokens, tokenizer_file
from sextant.session import ship_code

NO_RANK = np.iinfo(np.int64).max


def surviving_symbols(words: list[bytes], merges: Merges) -> np.ndarray:
    """The number of tokens of each word; no word is empty."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    symbols = merges.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), counts)
    while len(symbols) > 1:
        pair = symbols[:-1] << 32 | symbols[1:]
        rule = np.minimum(np.searchsorted(merges.pairs, pair), len(merges.pairs) - 1)
        known = (merges.pairs[rule] == pair) & (owner[:-1] == owner[1:])
        rank = np.append(np.where(known, merges.ranks[rule], NO_RANK), NO_RANK)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        lengths = np.diff(first, append=len(owner))
        lowest = np.minimum.reduceat(rank, first)
        at = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != NO_RANK))
        # Where pairs overlap (a a a), every other one merges, from the left.
        fresh = np.diff(at, prepend=-2) != 1
        within = np.arange(len(at)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1] if len(at) else at
        at = at[within % 2 == 0]
        symbols[at] = merges.merged[rule[at]]
        stays = np.repeat(lowest != NO_RANK, lengths)
        stays[at + 1] = False
        counts -= np.bincount(owner[at], minlength=len(counts))
        symbols, owner = symbols[stays], owner[stays]
    return counts


def token_counter(merges: Merges, special: list[str], at_once: int = 2_000_000, remembered: int = 1_000_000):
    """A function from series of texts to series of token counts.

    It handles about ``at_once`` characters at a time and remembers the counts of
    up to ``remembered`` pre-tokens within a task.
    """
    cut = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}

        def settle(waiting: list[tuple[int, list[str]]], totals: np.ndarray) -> None:
            new = list({word for _, words in waiting for word in words if word not in known})
            if new:
                if len(known) > remembered:
                    known.clear()
                    new = list({word for _, words in waiting for word in words})
                known.update(zip(new, surviving_symbols([word.encode() for word in new], merges).tolist()))
            for row, words in waiting:
                totals[row] += sum(map(known.__getitem__, words))
            waiting.clear()

        for texts in batches:
            totals, waiting, size = np.zeros(len(texts), np.int64), [], 0
            for row, text in enumerate(texts):
                parts = cut.split(text) if cut else [text]
                totals[row] += len(parts) - 1
                for part in parts:
                    for words in pre_tokens(part, at_once):
                        waiting.append((row, words))
                        size += sum(map(len, words)) if len(part) > at_once else len(part)
                        if size >= at_once:
                            settle(waiting, totals)
                            size = 0
            settle(waiting, totals)
            yield pd.Series(totals)

    return count


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens, over_limit.

    ``vocabulary`` is a byte-level BPE .json file. Special strings inside a text
    are one token each, as the file's own library takes them. Null and empty
    texts have no tokens; an empty table gives an empty result.
    """
    ship_code(docs.sparkSession)
    counter = F.pandas_udf(token_counter(merge_table(vocabulary), list(special_tokens(vocabulary))), "long")
    text = text_of(text_col)
    return (docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        counter(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_tokens_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every stored document."""
    return count_tokens(read_documents(spark, data_dir), vocabulary or tokenizer_file("byte_bpe_50k.json"))
