"""Language of texts, with spans where it changes.

Each language is a table of log probabilities of hashed letter n-grams. The
script of a word narrows its candidates to the languages that were seen in that
script. A Viterbi pass over a text's words then finds the most likely sequence of
languages, in which every change costs a fixed penalty; equal neighbours form a
span. The language with the most letters names the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.corpus import arrow_schema, read_documents
from sextant.llm.ngrams import in_groups, mixed
from sextant.session import ship_code

# First code point of each stretch of code points that belongs to one script.
SCRIPTS = {0x41: "Latin", 0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew", 0x600: "Arabic",
           0x900: "Devanagari", 0x980: "Indic", 0xE00: "Thai", 0xE80: "other", 0x10A0: "Georgian", 0x1100: "Hangul",
           0x1200: "other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other", 0x3040: "Kana", 0x3130: "Hangul",
           0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han", 0xFB00: "other"}
GRAMS = 1 << 17
SPACE = np.uint64(32)
UNKNOWN = "und"


@cache
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point its small letter, or a space if it is no letter, and the number of its script."""
    small = np.full(0x110000, SPACE, np.uint64)
    for code in range(0x110000):
        if chr(code).isalpha():
            small[code] = ord(chr(code).lower()[0])
    names = sorted(set(SCRIPTS.values()))
    script = np.repeat([names.index(name) for name in SCRIPTS.values()],
                       np.diff([*SCRIPTS, 0x110000]))
    return small, np.concatenate([np.zeros(0x41, np.int64), script])


class Words(NamedTuple):
    """The words of several texts: n-gram of every position, and per word its place, script and text."""

    grams: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    owner: np.ndarray
    offsets: np.ndarray


def words_of(texts: list[str]) -> Words:
    """N-grams are up to four letters that end at a position or, with a space, behind a word.

    Positions outside words have the n-gram number GRAMS.
    """
    codes = np.frombuffer((" " + " ".join(texts) + "  ").encode("utf-32-le"), np.uint32)
    small, script = letter_tables()
    now = small[codes]
    one, two, three = (np.append(np.full(n, SPACE), now[:-n]) for n in (1, 2, 3))
    two[one == SPACE] = SPACE
    three[two == SPACE] = SPACE
    # Four code points of 21 bits do not fit, so the first is folded in.
    grams = (mixed((now | one << np.uint64(21) | two << np.uint64(42)) ^ three * np.uint64(0x9E3779B97F4A7C15))
             >> np.uint64(47)).astype(np.int64)
    grams[(now == SPACE) & (one == SPACE)] = GRAMS
    edges = np.flatnonzero(np.diff(now != SPACE)) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])[:len(texts)]
    return Words(grams, starts, ends, script[codes[starts]], np.searchsorted(offsets, starts, "right") - 1, offsets)


class Model(NamedTuple):
    """Languages in order, log probability [n-gram, language], and candidates [script, language]."""

    languages: list[str]
    table: np.ndarray
    candidates: np.ndarray


def train(texts: DataFrame, per_language: int = 5000) -> Model:
    """Fit on (doc_id, text, lang): up to ``per_language`` documents of each, chosen by hash."""
    languages = sorted(row[0] for row in texts.select("lang").distinct().collect())
    ids = texts.select("doc_id", "lang")
    chosen = ids.limit(0)
    for language in languages:
        chosen = chosen.unionByName(ids.where(F.col("lang") == language)
                                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_language))
    n_scripts = len(set(SCRIPTS.values()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), GRAMS + 1 + n_scripts), np.int64)
        rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1].to_pylist()))
        for group in in_groups(rows, lambda row: len(row[1]), 1_000_000):
            for place, language in enumerate(languages):
                if own := [text for lang, text in group if lang == language]:
                    words = words_of(own)
                    totals[place] += np.bincount(words.grams, minlength=totals.shape[1])
                    totals[place] += np.bincount(words.scripts + GRAMS + 1, minlength=totals.shape[1])
        for place, own in enumerate(totals):
            found = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), place)), pa.array(found), pa.array(own[found])],
                                             ["lang", "feature", "n"])

    # Broadcast: at most ``per_language`` rows for each language.
    found = (texts.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"]).select("lang", "text")
             .mapInArrow(count, "lang long, feature long, n long")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    totals = np.zeros((GRAMS + 1 + n_scripts, len(languages)))
    totals[found["feature"].to_numpy(), found["lang"].to_numpy()] = found["n"].to_numpy()
    seen = totals[:GRAMS] + 0.1
    scripts = totals[GRAMS + 1:]
    table = np.append(np.log(seen / seen.sum(0)), np.zeros((1, len(languages))), 0).astype(np.float32)
    return Model(languages, table, scripts >= 0.01 * scripts.sum(0) + 1e-9)


def most_likely(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, for texts of ``lengths`` words that lie behind one another.

    All texts take their first step together, then their second, and so on;
    sorted by length, those that still have words are always the first ones.
    """
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    starts = (np.cumsum(lengths) - lengths)[order]
    change = np.empty(scores.shape, bool)
    before = np.empty(len(scores), np.int64)
    best = np.zeros((len(lengths), scores.shape[1]))
    for step, n in enumerate(active):
        at, so_far = starts[:n] + step, best[:n]
        before[at] = top = so_far.argmax(1)
        jump = so_far[np.arange(n), top][:, None] - penalty
        change[at] = jump > so_far
        best[:n] = np.maximum(so_far, jump) + scores[at]
    path = np.empty(len(scores), np.int64)
    state = best.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(change[at, state[:n]], before[at], state[:n])
    return path


def identify(docs: DataFrame, model: Model, penalty: float = 12.0, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score, spans.

    ``score`` is the share of letters in the named language. ``spans`` lists start
    and end (code points) and language. Null texts and those without a letter are
    ``und`` with score 0 and no span; so is everything if no language is known.
    Of languages with equally many letters the first by name wins. Repeated rows
    stay. An empty table gives an empty result.
    """
    ship_code(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    out = (f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
           "spans array<struct<start: int, end: int, lang: string>>")
    schema = arrow_schema(out)
    names = [*model.languages, UNKNOWN]
    n = len(model.languages)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1].to_pylist()))
        for group in in_groups(rows, lambda row: len(row[1]), 8_000_000 // max(4, n)):
            words = words_of([text for _, text in group])
            if not n or not len(words.starts):
                words = words._replace(starts=words.starts[:0], ends=words.ends[:0], owner=words.owner[:0])
                path = np.zeros(0, np.int64)
            else:
                scores = np.add.reduceat(model.table[words.grams], words.starts, axis=0)
                allowed = model.candidates[words.scripts]
                scores[~allowed & allowed.any(1, keepdims=True)] -= 1e6
                path = most_likely(scores, np.bincount(words.owner, minlength=len(group)), penalty)
            letters = np.bincount(words.owner * max(n, 1) + path, words.ends - words.starts,
                                  len(group) * max(n, 1)).reshape(len(group), -1)
            total = letters.sum(1)
            named = np.where(total > 0, letters.argmax(1), n)
            first = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(words.owner, prepend=-1) != 0))
            last = np.append(first[1:], len(path))[:len(first)] - 1
            owner = words.owner[first]
            spans = pa.StructArray.from_arrays(
                [pa.array((words.starts[first] - words.offsets[owner]).astype(np.int32)),
                 pa.array((words.ends[last] - words.offsets[owner]).astype(np.int32)),
                 pa.array([names[place] for place in path[first]], pa.string())], ["start", "end", "lang"])
            limits = np.append(0, np.cumsum(np.bincount(owner, minlength=len(group)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key for key, _ in group], schema.types[0]), pa.array([names[place] for place in named]),
                 pa.array(letters.max(1) / np.maximum(total, 1)), pa.ListArray.from_arrays(pa.array(limits), spans)
                 .cast(schema.types[3])], schema=schema)

    return texts.mapInArrow(label, out)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the identifier, that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, data_dir)
    model = train(docs.where(~held_out()).where("text is not null and lang is not null").select("doc_id", "text", "lang"))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
