"""Containment among strings and substring document frequency against direct comparison of made-up strings."""

import math
import random

import pyarrow as pa
import pytest

from sextant.operators import substrings
from sextant.plans import text


@pytest.mark.parametrize("head", [48, 3])
def test_contained_strings(spark, head):
    draw = random.Random(1)
    strings = sorted({"".join(draw.choices("ab\nç\U0010FFFF", [9, 9, 2, 2, 1], k=draw.randint(1, 9))) for _ in range(300)}
                     | {"a" * 70, "a" * 60 + "b", "b" + "a" * 55, "a" * 49})
    table = spark.createDataFrame(list(enumerate(strings)), "number long, string string").repartition(5)
    got = {}
    for row in substrings.contained_strings(table, head).collect():
        got.setdefault(row.holder, set()).update(row.terms)
    assert got == {i: {j for j, part in enumerate(strings) if part in whole} for i, whole in enumerate(strings)}


def test_substring_document_frequency(spark):
    texts = ["the other  theme", "he", "", None, "a\nthe", "xyz xyz", "the other  theme"]
    docs = spark.createDataFrame([(text_, 1) for text_ in texts], "text string, df int")
    kept = [text_.split(" ") for text_ in texts if text_ is not None]
    want = {term: sum(any(term in token for token in tokens) for tokens in kept) for tokens in kept for term in tokens}
    got = {row.term: (row.df, row.idf) for row in text.substring_document_frequency(docs).collect()}
    assert got == {term: (df, pytest.approx(math.log10(len(kept) / df))) for term, df in want.items()}
    assert text.substring_document_frequency(docs.where("false")).count() == 0


def test_documents_holding_sends_a_sum_per_term():
    held = pa.table({"string": ["theme", "the", "xyz"], "terms": [[7, 5, 9], [5, 9], [3]]})
    texts = pa.table({"text": ["the theme the", "theme", "", "xyz the"]})
    got = substrings.documents_holding(texts, held).to_pydict()
    assert dict(zip(got["number"], got["df"])) == {3: 1, 5: 3, 7: 2, 9: 3}
    assert substrings.documents_holding(texts, held.slice(0, 0)).num_rows == 0


def test_frequency_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(text, "BLOCK_CHARS", 8)
    docs = spark.range(40).selectExpr("concat('a', id % 3, ' ba', id % 2) AS text").coalesce(2)
    got = {row.term: row.df for row in text.substring_document_frequency(docs).collect()}
    assert got == {"a0": 27, "a1": 26, "a2": 13, "ba0": 20, "ba1": 20}
