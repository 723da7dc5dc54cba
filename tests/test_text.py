"""TF-IDF and bigram Dice on the worked examples, plus laws on the stored corpus."""

import math

import pytest
from pyspark.sql import functions as F

from sextant.functions.text import char_bigrams
from sextant.operators.relational import top_k_per_group
from sextant.operators.shared_grams import dice_scores
from sextant.plans import text

# The worked example's three sentences and the terms it scores.
SENTENCES = [
    (1, "O rato roeu a roupa do rei de Roma"),
    (2, "Nenhum rato rói a roupa do rei de Roma sem punição"),
    (3, "A rota de fuga do rato foi rápida"),
]
EXPECTED = {("O", 1): 0.05301347274662915, ("roeu", 1): 0.05301347274662915,
            ("roupa", 2): 0.016008296277789203, ("Roma", 3): 0.0}

WORDS = ["night", "nightly", "eight", "light", "tiger"]


@pytest.mark.parametrize("match", ["token", "substring"])
def test_recorded_tfidf_values(spark, match):
    docs = spark.createDataFrame(SENTENCES, "doc_id long, text string")
    got = {(r.term, r.doc_id): r.score for r in text.term_scores(docs, ["O", "roeu", "roupa", "Roma"], match).collect()}
    for key, value in EXPECTED.items():
        assert got[key] == pytest.approx(value, abs=1e-12)
    assert len(got) == 12


def test_substring_frequency_counts_tokens_containing_the_term(spark):
    docs = spark.createDataFrame(SENTENCES + [(4, None)], "doc_id long, text string")
    df = {r.term: (r.df, r.idf) for r in text.substring_document_frequency(docs, ["rat", "zzz", "ro"]).collect()}
    assert df["rat"] == (3, 0.0) and df["zzz"] == (0, None) and df["ro"][0] == 3


def test_tf_sums_to_one_and_common_terms_weigh_zero(spark, sf_dir):
    docs = text.documents(spark, sf_dir)
    sums = text.term_frequency(docs).groupBy("doc_id").agg(F.sum("tf").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    w = text.tf_idf(docs)
    n = docs.filter(F.col("text").isNotNull()).count()
    idf = text.inverse_document_frequency(docs)
    everywhere = idf.filter(F.col("df") == n).select("term")
    assert w.join(everywhere, on="term").filter(F.col("tfidf") != 0).count() == 0


def test_worked_dice_scores(spark):
    lexicon = spark.createDataFrame(list(enumerate(WORDS)), "entry_no long, word string")
    probes = spark.createDataFrame([(0, "nigh")], "probe_id long, probe string")
    scores = {WORDS[r.entry_no]: r.score for r in text.dice_similarity(probes, lexicon, min_score=0.01).collect()}
    # Pairs of "nigh": ni ig gh.
    assert scores == pytest.approx({"night": 6 / 7, "nightly": 6 / 9, "eight": 4 / 7, "light": 4 / 7, "tiger": 2 / 7})
    best = text.closest_word(probes, lexicon).collect()
    assert [(r.word, r.score) for r in best] == [("night", pytest.approx(6 / 7))]


def test_dice_is_symmetric_and_bounded(spark, sf_dir):
    lexicon = spark.read.parquet(f"{sf_dir}/lexicon.parquet")
    probes = lexicon.select(F.col("entry_no").alias("probe_id"), F.col("word").alias("probe"))
    pairs = text.dice_similarity(probes, lexicon, min_score=0.3)
    d = {(r.probe_id, r.entry_no): r.score for r in pairs.collect()}
    assert all(0 <= v <= 1 for v in d.values())
    assert all(math.isclose(v, d[(b, a)]) for (a, b), v in d.items())


def test_prefix_filter_finds_every_pair(spark, sf_dir):
    lexicon = spark.read.parquet(f"{sf_dir}/lexicon.parquet")
    probes = spark.read.parquet(f"{sf_dir}/probes.parquet")
    fast = {(r.probe_id, r.entry_no) for r in text.dice_similarity(probes, lexicon, 0.4).collect()}
    words = [(r.entry_no, r.word) for r in lexicon.collect() if r.word is not None]
    brute = set()
    for p in probes.collect():
        if p.probe is None:
            continue
        pg = {p.probe[i:i + 2] for i in range(len(p.probe) - 1)}
        for e, w in words:
            wg = {w[i:i + 2] for i in range(len(w) - 1)}
            if pg or wg:
                if 2 * len(pg & wg) / (len(pg) + len(wg)) >= 0.4:
                    brute.add((p.probe_id, e))
    assert fast == brute and fast


@pytest.mark.parametrize("query", [text.dice_similarity, text.closest_word])
def test_fuzzy_matching_plans_no_join_on_grams(spark, query):
    """A join on grams makes a row of every pair that shares one, which grows with probes times words."""
    lexicon = spark.createDataFrame(list(enumerate(WORDS)), "entry_no long, word string")
    probes = spark.createDataFrame([(0, "nigh")], "probe_id long, probe string")
    plan = query(probes, lexicon)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "gram" in line]


def test_best_words_do_not_depend_on_the_parts(spark):
    words = [f"ab{c}bc{d}" for c in "xyz" for d in "xyzw"]
    words = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "name string, rank long")
    words = words.withColumn("grams", char_bigrams(F.col("name")))
    ranks = words.select(F.col("name").alias("w"), "rank")
    whole, parted = ({(r.p, r.w, r.score) for r in top_k_per_group(
        dice_scores(words.drop("rank"), words, best=2, part=part).join(ranks, on="w"),
        ["p"], [F.col("score").desc(), F.col("rank").asc()], 2).collect()} for part in (100, 3))
    assert whole == parted and len(whole) == 24


def test_weights_leave_document_term_pairs_in_their_block(spark):
    """Pairs outnumber the terms of a block, so they are not shuffled to be joined with the frequencies."""
    docs = spark.createDataFrame(SENTENCES + [(4, None), (5, " a  a ")], "doc_id long, text string")
    weights = text.tf_idf(docs, block=1)
    assert "Join" not in weights._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.doc_id, r.term): (r.tf, r.idf) for r in weights.collect()}
    assert got[5, ""] == (3 / 5, pytest.approx(math.log10(4))) and got[5, "a"] == (2 / 5, pytest.approx(math.log10(4 / 3)))
    assert len(got) == 9 + 11 + 8 + 2
