"""Spelling variants and their index against comparison of all pairs of made-up words."""

import random

import pytest

from sextant.llm.spelling import spelling_variants, word_counts
from sextant.llm.word_index import WordIndex


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def vocabulary(seed, n, letters, lengths):
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(letters, k=draw.randint(*lengths))) for _ in range(n)})


@pytest.mark.parametrize("letters,lengths", [("ab", (1, 9)), ("abcé\U0001F600", (2, 6)), ("xyzw", (5, 7))])
def test_index_finds_every_neighbour_once(letters, lengths):
    held = vocabulary(1, 400, letters, lengths)
    asked = vocabulary(2, 300, letters + "q", lengths)
    index = WordIndex(held)
    for left in (True, False):
        got = sorted(zip(*(side.tolist() for side in index.near(asked, left, at_once=50))))
        want = []
        for i, a in enumerate(asked):
            half = len(a) // 2
            for j, b in enumerate(held):
                exact = b.startswith(a[:half]) if left else b.endswith(a[half:])
                if one_apart(a, b) and exact:
                    want.append((i, j))
        assert got == want


@pytest.mark.parametrize("block_words", [20_000, 40])
def test_variants_of_all_words(spark, block_words):
    draw = random.Random(4)
    words = {word: draw.choice([1, 2, 3, 5, 8, 20, 50, 200]) for word in vocabulary(3, 700, "abcü", (1, 7))}
    rows = [*words.items(), (None, 4), ("a", 0)]
    table = spark.createDataFrame(rows, "word string, n int").selectExpr("*", "1 AS root", "2 AS block").repartition(3)
    got = {row["word"]: row for row in spelling_variants(table, block_words).collect()}
    assert got.keys() == words.keys()

    def form(word):
        near = [other for other in words if one_apart(word, other)]
        best = min(near, key=lambda other: (-words[other], other), default=None)
        return len(near), best if best and words[best] >= 2 * words[word] else None

    for word, n in words.items():
        n_near, usual = form(word)
        root = word
        while (further := form(root)[1]) is not None:
            root = further
        assert tuple(got[word]) == (word, usual, root, n, n_near, words.get(usual))


def test_words_of_texts(spark):
    texts = ["Straße straße, STRASSE x1Élan élan Élan", None, "", "straße-élan Élans"]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    assert dict(map(tuple, word_counts(docs, 4, 2).collect())) == {"straße": 3, "Élan": 2, "élan": 2}
    assert spelling_variants(word_counts(docs.where("false"))).count() == 0
