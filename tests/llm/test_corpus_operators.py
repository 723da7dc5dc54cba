"""Corpus operators against brute force on small tables made up for the tests.

The rows hold nulls, empty and repeated texts, ties, and columns whose names clash
with those of the results.
"""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sextant.llm import (exact_dedup, jaccard_join, language, mixing, quality, sharding, token_counts, token_files,
                         winnowing, word_bpe)
from sextant.llm.ngrams import shingles, word_hashes
from sextant.llm.vocabulary import PATTERN, merge_table, rank_table, tokenizer_file
from sextant.session import run_folder

SCHEMA = "doc_id long, text string, source string, size long, kept string, run int"
MULTI = "byte_bpe_multi_50k.tiktoken"


def words(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; 40 to 59 are a text and edited copies of it."""
    rows = [(i, " ".join(words(i, 3 * i + 1)), "abc"[i % 3], 1, "x", 0) for i in range(40)]
    base = words(99, 80)
    for i in range(20):
        rows.append((40 + i, " ".join(base[:4 * i] + ["Edit" + "x" * i] + base[4 * i + 1:]) if i else " ".join(base), "a", 1, "x", 0))
    rows += [(60, None, None, None, None, None), (61, "", "a", 1, "x", 0), (62, " \n ", "a", 1, "x", 0),
             (63, "One", "b", 1, "x", 0), (64, "one", "b", 1, "x", 0), (65, rows[5][1], "c", 1, "x", 0),
             (66, "naïve <|endoftext|> 東京 don't  stop\n\n 1234 aaaaaaa", "c", 1, "x", 0),
             (67, "long " * 30_000 + "y" * 3000, None, 1, "x", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.mark.parametrize("keep,best", [("largest", max), ("smallest", min)])
def test_exact_duplicates(docs, texts, keep, best):
    got = by_id(exact_dedup.exact_duplicates(docs, keep=keep))
    for doc_id, text in texts.items():
        same = [other for other, own in texts.items() if own == text]
        row = got[doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (best(same), len(same), best(same) == doc_id)


def test_repeated_rows_are_one_document(docs):
    twice = docs.unionByName(docs)
    got = exact_dedup.exact_duplicates(twice).collect()
    assert len(got) == docs.count() and sum(row.group_size for row in got if row.kept) == twice.count()


@pytest.mark.parametrize("keep,best", [("largest", max), ("smallest", min)])
def test_runs_merge_to_the_best_identifier(spark, keep, best):
    rnd = random.Random(4)
    rows = [(i, rnd.choice(["hot"] * 8 + ["a", "b", f"own {i}"])) for i in range(500)]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), keep=keep, fan_in=3, levels=3)
    groups = {text: [i for i, other in rows if other == text] for _, text in rows}
    assert {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in got.collect()} == {
        i: (best(groups[text]), len(groups[text]), i == best(groups[text])) for i, text in rows}


def shingle_set(text: str) -> frozenset:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    return frozenset(tuple(low[i:i + 5]) for i in range(max(1, len(low) - 4))) if low else frozenset()


def brute_force_components(texts: dict[int, str]) -> tuple[dict[int, int], dict[int, int]]:
    """Size of every shingle set, and the smallest identifier that links reach."""
    sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root, before = {doc_id: doc_id for doc_id in sets}, None
    while root != before:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {doc_id: len(found) for doc_id, found in sets.items()}, root


def test_jaccard_components(docs, texts):
    sizes, root = brute_force_components(texts)
    got = by_id(jaccard_join.jaccard_components(docs))
    assert {k: (row.n_shingles, row.component_id) for k, row in got.items()} == {k: (sizes[k], root[k]) for k in sizes}
    assert Counter(root.values())[40] == 20


@pytest.mark.parametrize("cells", [1 << 10, 1 << 23])
def test_copies_edited_near_the_limit(spark, cells):
    # Made up: copies share some edits and differ in length, so that many pairs are just above or below the limit.
    rnd, texts = random.Random(8), {}
    for base in (words(71, 30), words(72, 90), words(73, 200)):
        for _ in range(60):
            text = list(base[:len(base) - rnd.randint(0, len(base) // 5)])
            for place in rnd.sample(range(0, len(text), 6), rnd.randint(0, len(text) // 24 + 1)):
                text[place] = f"edit{rnd.randint(0, 2)}"
            texts[len(texts)] = " ".join(text)
    got = jaccard_join.jaccard_components(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), cells=cells)
    root = brute_force_components(texts)[1]
    assert {row.doc_id: row.component_id for row in got.collect()} == root
    assert len(set(root.values())) > 3


def test_copies_linked_only_through_each_other(spark):
    # Made up: each text differs from the one before by two words in 100, and the original is missing.
    chain, rows = words(3, 100), []
    for i in range(12):
        chain = [f"new{i}" if place in (7 * i, 7 * i + 1) else word for place, word in enumerate(chain)]
        rows.append((11 - i, " ".join(chain)))
    got = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.component_id for row in got.collect()} == {0}


def test_shared_passages_alone_fetch_no_sets(spark, monkeypatch):
    # Made up: each text shares half its words with the next, far too few for a link.
    fetched, write = [], jaccard_join.settled

    def watched(df, job):
        table = write(df, job)
        fetched.extend(table.collect() if job == "jaccard_join/sets" else [])
        return table

    monkeypatch.setattr(jaccard_join, "settled", watched)
    rows = [(i, " ".join(words(1000 + i, 50) + words(1001 + i, 50))) for i in range(60)]
    got = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), cells=1 << 10)
    assert all(row.component_id == row.doc_id for row in got.collect()) and not fetched


def test_mix_comes_near_its_targets(spark):
    rnd = random.Random(5)
    sizes = [(i, " ".join(["w"] * rnd.randint(0, 60)), rnd.choice(["a"] * 6 + ["b", "c", None])) for i in range(600)]
    got = mixing.mix_sources(spark.createDataFrame(sizes, "doc_id long, text string, source string")).collect()
    source, size = {i: s for i, _, s in sizes}, {i: len(t.split()) for i, t, _ in sizes}
    names = ["a", "b", "c", None]
    own = {s: sum(size[i] for i in size if source[i] == s) for s in names}
    targets, left, open_ = {}, 1.5 * sum(own.values()), dict(zip(names, (5, 2, 1, 5)))
    while over := [s for s in open_ if left * open_[s] / sum(open_.values()) > 2 * own[s]]:
        for s in over:
            targets[s] = 2 * own[s]
            del open_[s]
        left = 1.5 * sum(own.values()) - sum(targets.values())
    targets |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for name in names:
        rows = [row for row in got if source[row.doc_id] == name]
        assert all(row.target == pytest.approx(targets[name]) and row.source_size == own[name] for row in rows)
        assert abs(sum(row.taken for row in rows) - targets[name]) <= 60
    assert all(row.size == size[row.doc_id] and row.taken in (0, row.size, 2 * row.size) for row in got)


def test_shards(spark, docs, texts, tmp_path):
    got = sharding.write_shards(docs, f"{tmp_path}/shards", shards=4, bucket_bytes=20_000).collect()
    assert sorted(row.record.doc_id for row in got) == sorted(texts)
    slots = {shard: sorted(row.slot for row in got if row.shard == shard) for shard in range(4)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert all(row.grown_shard in (row.shard, 4) and row.size == len(texts[row.record.doc_id].encode()) + 1 for row in got)
    for shard in range(4):
        files = list((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        stored = [pq.ParquetFile(file).read(["slot"])["slot"].to_pylist() for file in files]
        assert all(own == sorted(own) for own in stored) and sorted(sum(stored, [])) == slots[shard]


def test_rows_without_an_identifier_share_a_shard(spark, tmp_path):
    rows = [(None, f"text {i}") for i in range(300)] + [(7, "same")] * 5
    got = sharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string"), f"{tmp_path}/shards",
                                bucket_bytes=50).collect()
    nameless = {row.shard for row in got if row.record.doc_id is None}
    assert len(got) == 305 and len(nameless) == 1
    slots = [row.slot for row in got if row.shard in nameless]
    assert sorted(slots) == list(range(len(slots)))


def test_token_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = by_id(token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")))
    for doc_id, text in texts.items():
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (got[doc_id].n_tokens, got[doc_id].n_bytes, got[doc_id].over_limit) == (n, len(text.encode()), n > 1024)


def test_overlapping_pairs_merge_from_the_left():
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    runs = ["a" * n for n in range(1, 40)] + ["=" * n for n in range(1, 40)]
    counts = token_counts.surviving_symbols([run.encode() for run in runs], merge_table(tokenizer_file("byte_bpe_50k.json")))
    assert counts.tolist() == [len(library.encode(run, add_special_tokens=False).ids) for run in runs]


def test_word_bpe_equals_the_library_and_decodes(docs, texts):
    ranks = rank_table(tokenizer_file(MULTI))
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(word_bpe.decode(word_bpe.encode(docs, ranks, block_chars=2000), ranks))
    for doc_id, text in texts.items():
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == library.encode_ordinary(text)
        assert got[doc_id].decoded == text.encode()


def test_packed_numbers_come_back():
    for numbers in ([], [0, 254, 255, 256, 2**32 - 1], range(1000)):
        assert word_bpe.unpacked(word_bpe.packed(np.array(numbers, np.uint32))).tolist() == list(numbers)


def test_token_files_round_trip(spark, docs, texts):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    folder = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"))
    got, start = by_id(token_files.read_token_files(spark, folder)), 0
    files, place = token_files.TokenFiles(folder), [(p, r) for p, part in enumerate(
        token_files.TokenFiles(folder).manifest["parts"]) for r in range(part["n_docs"])]
    for (part, row), doc_id in zip(place, sorted(texts), strict=True):
        ids = [*library.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        assert (got[doc_id].start, np.frombuffer(got[doc_id].ids, "<u4").tolist()) == (start, ids)
        if doc_id % 10 == 0:
            assert files.document(part, row).tolist() == ids
        start += len(ids)


def test_dictionary_sample_leaves_token_ids_as_they_are(spark, docs):
    few, many = (by_id(token_files.read_token_files(spark, token_files.write_token_files(
        docs, tokenizer_file("byte_bpe_50k.json"), dictionary_chars=n))) for n in (5, 20_000))
    assert few == many


def test_fingerprints(docs, texts):
    got = by_id(winnowing.fingerprints_with_edits(docs))
    down = sorted(texts, reverse=True)
    for doc_id, after in zip(down, [*down[1:], down[0]]):
        text, third = texts[doc_id], len(texts[doc_id]) // 3
        assert got[doc_id].edited == text[:len(text) - third] + texts[after][:third]
    assert got[5].selected == got[65].selected
    # A shared passage of window + k - 1 characters gives a shared hash.
    hashes = {i: {x >> winnowing.PLACE_BITS for x in got[i].selected} for i in (40, 59)}
    assert hashes[40] & hashes[59] and got[59].near_next > 0.5


def test_fingerprints_of_short_texts_and_of_texts_without_spaces(spark):
    # Made-up texts: a short sentence, and a passage behind 5 and behind 18 other characters.
    rnd = random.Random(3)
    def signs(n): return "".join(chr(rnd.randint(0x4E00, 0x9FA5)) for _ in range(n))
    passage = signs(60)
    rows = [(3, "Over the hills and far away."), (2, signs(5) + passage + signs(9)), (1, signs(18) + passage)]
    got = by_id(winnowing.fingerprints_with_edits(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[3].near_edited > 0 and len(got[3].selected) > 2
    assert got[2].near_next > 0.3


def test_a_filter_on_fingerprints_computes_them_once(spark):
    # Texts long enough that the test would not end if the filter repeated the steps inside each other.
    rows = [(i, " ".join(words(i, 300))) for i in range(8)]
    got = winnowing.fingerprints_with_edits(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where("near_edited < 2").select("doc_id").count() == 8


def test_selected_hashes_are_the_smallest_of_each_window(spark):
    text = " ".join(words(5, 40))
    df = spark.createDataFrame([(text,), ("abc",), (None,)], "text string")
    for k, window in ((6, 8), (4, 5), (3, 1)):
        every, some = ([row.found for row in winnowing.with_fingerprint(df, "text", "found", k, w).collect()] for w in (1, window))
        assert len(every[0]) == len(text.replace(" ", "")) - k + 1
        for grams, selected in zip(every, some):
            assert selected == list(dict.fromkeys(min(grams[i:i + window]) for i in range(max(1, len(grams) - window + 1))))


def test_language_on_held_out_documents(spark, sf_dir):
    stored = {row.doc_id: row.lang for row in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang").collect()}
    held = [row for row in language.identify_job(spark, sf_dir).collect() if row.held_out]
    assert len(held) > 100 and np.mean([row.lang_pred == stored[row.doc_id] for row in held]) > 0.95


def test_language_spans_and_texts_without_letters(spark):
    # Made-up languages: one of the letters a to d, one of w to z, one in Cyrillic.
    rnd = random.Random(1)
    def say(letters, n): return " ".join("".join(rnd.choices(letters, k=5)) for _ in range(n))
    rows = [(i, say(letters, 50), lang) for i, (lang, letters) in enumerate([("one", "abcd"), ("two", "wxyz"), ("three", "бвгд")] * 20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = say("abcd", 20) + ". " + say("wxyz", 30) + " " + say("бвгд", 5)
    got = by_id(language.identify(spark.createDataFrame([(1, mixed), (2, None), (3, "12 !?")], "doc_id long, text string"), model))
    assert [span.lang for span in got[1].spans] == ["one", "two", "three"] and got[1].lang_pred == "two"
    assert mixed[got[1].spans[1].start:got[1].spans[1].end] == mixed[121:300]
    assert [(got[i].lang_pred, got[i].score, got[i].spans) for i in (2, 3)] == [("und", 0.0, [])] * 2


def test_quality_keeps_good_documents(spark, sf_dir):
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    got = [row for row in quality.resample_by_quality_job(spark, sf_dir).collect() if row.doc_id in labels]
    assert np.mean([row.kept for row in got if labels[row.doc_id] == 1]) > 0.98
    assert np.mean([row.kept for row in got if labels[row.doc_id] == 0]) < 0.15


def test_quality_keeps_a_good_text_with_many_unlabelled_copies(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    good = docs.join(labels.where("quality = 1"), "doc_id").where("length(text) > 300").orderBy("doc_id").limit(4).collect()
    labels = labels.where(~F.col("doc_id").isin([row.doc_id for row in good]))
    copies = (spark.range(10**9, 10**9 + 12_000)
              .selectExpr("id AS doc_id", "CAST(id % 4 AS INT) AS which")
              .withColumn("text", F.get(F.array(*[F.lit(row.text) for row in good]), "which")).drop("which"))
    got = quality.resample_by_quality(docs.unionByName(copies), labels).where(F.col("doc_id") >= 10**9)
    kept = {row["which"]: row["count"] for row in got.where("kept").groupBy((F.col("doc_id") % 4).alias("which")).count().collect()}
    assert len(kept) == 4 and min(kept.values()) > 2900


def test_kth_largest(spark):
    values = [random.Random(2).choice([0.5, 1e-9, -3.0, 7.25, i / 7]) for i in range(500)]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    for k in (1, 2, 250, 500):
        assert quality.kth_largest(df, "value", k, bins=4) == sorted(values, reverse=True)[k - 1]


def test_shingles_depend_on_their_words_alone():
    alone, together = word_hashes([b"one two"])[0], word_hashes([b"", b"zero", b" one\ttwo "])
    assert together[0][1:].tolist() == alone.tolist() and together[1].tolist() == [0, 1, 2]
    hashes, counts = shingles([b"a b c d e f", b"a b", b"", b"b c d e f"], 5)
    assert counts.tolist() == [2, 1, 0, 1] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, mixing.mix_sources, winnowing.fingerprints_with_edits,
    jaccard_join.jaccard_components,
    lambda docs: sharding.write_shards(docs, run_folder(docs.sparkSession, "no_shards")),
    lambda docs: token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")),
    lambda docs: word_bpe.encode(docs, rank_table(tokenizer_file(MULTI))),
    lambda docs: quality.resample_by_quality(docs, docs.selectExpr("doc_id", "1 AS quality")),
    lambda docs: language.identify(docs, language.train(docs.selectExpr("doc_id", "text", "source AS lang"))),
    lambda docs: token_files.read_token_files(
        docs.sparkSession, token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"))),
])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
