"""Text counts and the rule cascade against plain recounts on made-up texts."""

import random
import re
from collections import Counter

import pytest

from sextant.llm import rule_cascade
from sextant.llm.rule_cascade import COUNTS, RULES, Counts, by_rejections_a_second, count_texts, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, window in enumerate(windows) if often[window] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return Counts(len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                  len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    found = [None, "", " \n\t\x0b ", "one", "naïve 東京 x " * 9, "a " * 40, "Line one.\n" * 30, "#$% | <b>\n" * 12]
    for size in range(120):
        words = ["".join(draw.choices("abcdEé", k=draw.randint(1, 9))) for _ in range(3 + size % 11)]
        found.append("".join(draw.choice(words) + draw.choice(["", ".", "!", "$", "|"]) + draw.choice("   \n\t\r")
                             for _ in range(size * 3)))
    found.append(" ".join(f"w{number}" for number in range(30_000)))
    return found


def test_counts(texts, monkeypatch):
    whole = count_texts([(text or "").encode() for text in texts])
    assert whole == [recount(text or "") for text in texts]
    monkeypatch.setattr(rule_cascade, "PIECE", 50)  # long texts are cut at white space
    assert count_texts([(text or "").encode() for text in texts]) == whole


def test_order_by_rejections_left():
    # Made-up sample: rule 0 rejects most but is slow; rule 2 rejects only what rule 1 does.
    found = [(0b001, 60, [3.0, 0.5, 0.1]), (0b110, 40, [3.0, 0.5, 0.1]), (0b010, 30, [0.0, 0.0, 0.0])]
    assert by_rejections_a_second(found, 3) == [2, 1, 0]
    assert by_rejections_a_second([], 3) == [0, 1, 2]


def test_verdicts_do_not_depend_on_the_order(spark, texts):
    rows = [(number, text, 0, "x") for number, text in enumerate(texts)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, n_words int, rejected_by string").repartition(4)
    got = judge_documents(docs, sample_rows=100).collect()
    assert len(got) == 2 * len(texts)
    for row in got:
        counts = recount(texts[row["doc_id"]] or "")
        assert tuple(row[name] for name in COUNTS) == counts
        encoded = (texts[row["doc_id"]] or "").encode()
        base = counts.n_words < 20 or 100 * counts.n_repeat_words > 30 * counts.n_words
        rejecting = {rule.name for rule in RULES if rule.rejects(encoded, counts)}
        assert row["rejected_by"] in ({"base"} if base else rejecting or {None})
    assert judge_documents(docs.where("false")).count() == 0
