"""The stages of the corpus pipeline on small made-up tables with repeated rows and missing identifiers."""

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
LONG = " ".join(f"word{i}" for i in range(60))


def table(spark, rows):
    return spark.createDataFrame([(doc_id, text, "en", source, len(text or "")) for doc_id, text, source in rows], SCHEMA)


def kept(df):
    assert df.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    return Counter((row.doc_id, row.text) for row in df.collect())


@pytest.fixture(scope="module")
def rows():
    return [(1, "same", "a"), (2, "same", "a"), (2, "same", "a"), (None, "same", "b"), (None, "own", "b"),
            (None, "own", "b"), (3, None, "a"), (4, "", None), (5, "one id", "a"), (5, "two texts", "a")]


def test_exact_dedup_leaves_each_text_once(spark, rows):
    got = kept(corpus_pipeline.drop_exact_copies(spark, table(spark, rows), ""))
    assert got == Counter([(2, "same"), (None, "own"), (4, ""), (5, "one id"), (5, "two texts")])


def test_near_copies_leave_one_document_of_each_group(spark, rows):
    near = [(None, LONG, "a"), (None, LONG + " more", "a"), (7, LONG + " other", "b"), (7, LONG + " other", "b")]
    got = kept(corpus_pipeline.drop_near_copies(spark, table(spark, rows + near), ""))
    assert sum(n for (_, text), n in got.items() if (text or "").startswith("word0")) == 1
    short = Counter(text for _, text in got.elements() if not (text or "").startswith("word0"))
    assert short == Counter(["same", "own", "one id", "two texts", None, ""])


def test_mix_takes_each_document_at_most_twice_for_each_of_its_rows(spark, rows):
    given = Counter((doc_id, text) for doc_id, text, _ in rows)
    got = kept(corpus_pipeline.mix(spark, table(spark, rows), ""))
    assert got and all(n <= 2 * given[document] for document, n in got.items())


def test_quality_decides_by_identifier_and_text(spark, tmp_path):
    good, bad = "the river runs past the old mill ", "buy cheap pills now $$$ click "
    rows = [(i, f"{(good, bad)[i % 2]} {i} " * 20, "a") for i in range(80)]
    rows += [(None, good * 30, "a"), (None, bad * 30, "a"), (0, rows[0][1], "a")]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = kept(corpus_pipeline.keep_good_quality(spark, table(spark, rows), str(tmp_path)))
    assert got[(None, good * 30)] == 1 and got[(None, bad * 30)] == 0 and got[(0, rows[0][1])] == 2


def test_tokens_decode_to_the_texts_with_one_python_step_in_a_task(spark, rows):
    tokens = corpus_pipeline.tokenize(spark, table(spark, rows), "")
    plan = tokens._jdf.queryExecution().executedPlan().toString()
    assert plan.count("InArrow") == 1 and "Exchange" not in plan
    got = Counter((row.doc_id, bytes(row.decoded).decode()) for row in tokens.collect())
    assert got == Counter((doc_id, text or "") for doc_id, text, _ in rows)


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), str(tmp_path)).collect() == []
