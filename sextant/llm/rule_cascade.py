"""Quality rules for texts, each tried only on documents that the rules before it let pass.

A document is kept if no rule rejects it, so the order of the rules changes only
the work. It is worked out on a sample of the documents: every rule is timed on
all of them, then the rule with the most rejections a second comes first, the one
with the most among the documents left comes second, and so on.

A document with null text has no words. Documents without a word are rejected by
the first rule; an empty table gives an empty result. Copies count each for itself.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from time import perf_counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.corpus import arrow_schema
from sextant.llm.ngrams import in_groups
from sextant.session import ship_code

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\x0b\f\r"
FOLLOWING_BYTES = bytes(range(0x80, 0xC0))  # of a character of several bytes
CAPITALS = bytes(range(65, 91))
NO_LETTERS = bytes(set(range(128)) - {*SPACE, *CAPITALS, *range(97, 123)})
WINDOW = 8
PIECE = 4 << 20
GROUP_BYTES = 4 << 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Counts(NamedTuple):
    """Words, characters in words, symbols, repeated lines and words in repeated windows of a text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def without(text: bytes, characters: bytes) -> int:
    return len(text.translate(None, characters))


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size."""
    start = 0
    while len(text) - start > PIECE:
        space = re.compile(rb"[ \t-\r]").search(text, start + PIECE)
        if not space:
            break
        yield text[start:space.start()].split()
        start = space.end()
    yield text[start:].split()


def word_numbers(text: bytes) -> np.ndarray:
    """The words of a text as numbers, equal for equal words."""
    numbers: dict[bytes, int] = {}
    fresh = count()
    return np.concatenate([np.fromiter((numbers.setdefault(word, next(fresh)) for word in words), np.int64, len(words))
                           for words in word_lists(text)])


def repeated_words(texts: list[np.ndarray], window: int = WINDOW) -> list[int]:
    """For each text, given as word numbers, the words in windows that it has twice or more.

    Windows are numbered exactly: runs of one word, then of two, four and eight.
    """
    lengths = np.array([len(words) for words in texts])
    ends = np.cumsum(lengths)
    text_no = np.repeat(np.arange(len(texts)), lengths)
    runs = np.concatenate([*texts, np.zeros(0, np.int64)])
    if len(runs) < window:
        return [0] * len(texts)
    _, runs = np.unique(text_no << 40 | runs, return_inverse=True)
    reach = 1
    while reach < window:
        _, runs = np.unique(runs[:-reach] << 32 | runs[reach:], return_inverse=True)
        reach *= 2
    starts = np.flatnonzero(text_no[:len(runs)] == text_no[window - 1:])
    again = starts[np.bincount(runs[starts], minlength=1)[runs[starts]] > 1] if len(starts) else starts
    covered = np.zeros(len(text_no) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + window, -1)
    before = np.append(0, np.cumsum(np.cumsum(covered[:-1]) > 0))
    return (before[ends] - before[ends - lengths]).tolist()


def count_texts(texts: list[bytes]) -> list[Counts]:
    """The counts of each UTF-8 text; words are runs of anything but ASCII white space."""
    numbers = [word_numbers(text) for text in texts]
    found = []
    for text, words, repeated in zip(texts, numbers, repeated_words(numbers)):
        lines = [line for line in text.split(b"\n") if line.strip()]
        found.append(Counts(len(words), without(text, SPACE + FOLLOWING_BYTES), len(text) - without(text, SYMBOLS),
                            len(lines) - len(set(lines)), repeated))
    return found


class Rule(NamedTuple):
    """A name, and whether a UTF-8 text with its counts is to be rejected."""

    name: str
    rejects: Callable[[bytes, Counts], bool]


def few_words_with_letters(text: bytes, counts: Counts) -> bool:
    return 10 * len(text.translate(None, NO_LETTERS).split()) < 6 * counts.n_words


def mostly_one_word(text: bytes, counts: Counts) -> bool:
    found: Counter[bytes] = Counter()
    for words in word_lists(text):
        found.update(words)
    return 10 * max(found.values(), default=0) > 3 * counts.n_words


def packs_too_well(text: bytes, counts: Counts) -> bool:
    packer = zlib.compressobj(1)
    size = sum(len(packer.compress(text[start:start + PIECE])) for start in range(0, len(text), PIECE))
    return 12 * (size + len(packer.flush())) < len(text)


RULES = (
    Rule("words too short or too long", lambda text, n: not 2 * n.n_words <= n.word_chars <= 15 * n.n_words),
    Rule("symbols", lambda text, n: 10 * n.n_symbols > n.n_words),
    Rule("repeated lines", lambda text, n: 2 * n.n_dup_lines > (text.count(b"\n") + 1)),
    Rule("capitals", lambda text, n: 10 * (len(text) - without(text, CAPITALS)) > 4 * n.word_chars),
    Rule("exclamation marks", lambda text, n: 10 * text.count(b"!") > 2 * n.n_words),
    Rule("few words with letters", few_words_with_letters),
    Rule("mostly one word", mostly_one_word),
    Rule("packs too well", packs_too_well),
)


def fails_base(counts: Counts) -> bool:
    """Fewer than 20 words, or more than 30 % of them in repeated windows."""
    return counts.n_words < 20 or 100 * counts.n_repeat_words > 30 * counts.n_words


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes], list[Counts]]]:
    """Identifiers, texts and counts of documents in groups of bounded size."""
    rows = ((key.as_py(), text.as_py()) for batch in batches for key, text in zip(batch["doc_id"], batch["text"]))
    for group in in_groups(rows, lambda row: len(row[1]) + 50, GROUP_BYTES):
        keys, texts = zip(*group)
        yield list(keys), list(texts), count_texts(list(texts))


def tried(batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]) -> Iterator[pa.RecordBatch]:
    """For each set of rules that reject a document together: documents, and seconds of each rule."""
    for _, texts, counts in groups(batches):
        kept = [pair for pair in zip(texts, counts) if not fails_base(pair[1])]
        together, seconds = np.zeros(len(kept), np.int64), []
        for place, rule in enumerate(rules):
            start = perf_counter()
            together |= np.array([rule.rejects(*pair) for pair in kept], np.int64) << place
            seconds.append(perf_counter() - start)
        sets, documents = np.unique(together, return_counts=True)
        spent = [[second * n / max(len(kept), 1) for second in seconds] for n in documents]
        yield pa.record_batch([pa.array(sets, pa.int64()), pa.array(documents, pa.int64()),
                               pa.array(spent, pa.list_(pa.float64()))], ["rejected_by", "documents", "seconds"])


def by_rejections_a_second(found: list[tuple[int, int, list[float]]], n_rules: int) -> list[int]:
    """Places of the rules in the order to try them, from (set of rejecting rules, documents, seconds by rule).

    Rules that reject nothing more come last, the quickest first.
    """
    seconds = [sum(row[2][rule] for row in found) + 1e-9 for rule in range(n_rules)]
    left, order = list(found), []
    while len(order) < n_rules:
        rejected = {rule: sum(n for together, n, _ in left if together >> rule & 1)
                    for rule in range(n_rules) if rule not in order}
        best = max(rejected, key=lambda rule: (rejected[rule] / seconds[rule], -seconds[rule]))
        order.append(best)
        left = [row for row in left if not row[0] >> best & 1]
    return order


def cascade_order(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 5000, seed: int = 7) -> list[int]:
    """The order of the rules, worked out on about ``sample_rows`` documents; it affects only the work."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    tries = (docs.sample(share, seed).select(F.lit(0).alias("doc_id"), utf8("text").alias("text"))
             .mapInArrow(lambda batches: tried(batches, rules), "rejected_by long, documents long, seconds array<double>"))
    together = tries.groupBy("rejected_by").agg(F.sum("documents"), F.array(*[
        F.sum(F.col("seconds")[rule]) for rule in range(len(rules))]))
    return by_rejections_a_second([tuple(row) for row in together.collect()], len(rules))


def utf8(column: str):
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def judged(batches: Iterator[pa.RecordBatch], rules: Sequence[Rule], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Documents with counts and the first rule that rejects them."""
    for keys, texts, counts in groups(batches):
        verdicts = ["base" if fails_base(own) else
                    next((rule.name for rule in rules if rule.rejects(text, own)), None)
                    for text, own in zip(texts, counts)]
        columns = [keys, *zip(*counts), verdicts]
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, schema.types)], schema=schema)


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 5000) -> DataFrame:
    """Per document: doc_id, its counts, and rejected_by.

    rejected_by is 'base' for too few or too many repeated words, else the rule that
    rejected the document, or null if it is to be kept. Where several rules would
    reject it, the one named may differ between runs.
    """
    ship_code(docs.sparkSession)
    ordered = [rules[place] for place in cascade_order(docs, rules, sample_rows)]
    ddl = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
           + ", ".join(f"{name} long" for name in COUNTS) + ", rejected_by string")
    schema = arrow_schema(ddl)
    return (docs.select("doc_id", utf8("text").alias("text"))
            .mapInArrow(lambda batches: judged(batches, ordered, schema), ddl))


def judge_documents_job(spark, data_dir: str) -> DataFrame:
    """Counts and verdict of every stored document."""
    found = judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *COUNTS, F.col("rejected_by").eqNullSafe("base").alias("base_failed"),
                        F.col("rejected_by").isNull().alias("kept"))
