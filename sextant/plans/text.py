"""Text weighting (TF-IDF) over a corpus and fuzzy word matching by bigram Dice score.

Tokens are the pieces of a text split at every single space: nothing is
trimmed or folded, so case, punctuation and empty tokens all count. Term
counts are a word count within blocks of documents; document frequencies are
computed once for the corpus and sent to the blocks that hold the term.

Fuzzy matching scores probes and words in parts that meet pairwise
(``operators.shared_grams``): every pair sharing a gram is counted exactly, and
only pairs that reach the threshold, or are a probe's best, leave a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.functions.text import char_bigrams
from sextant.operators.relational import top_k_per_group, with_row_id
from sextant.operators.shared_grams import dice_scores
from sextant.operators.substrings import contained_strings, documents_holding
from sextant.session import run_folder, ship_code, written
from sextant.sources.tables import load_table

# Terms the worked example scores, in the order it prints them.
EXAMPLE_TERMS = ["O", "roeu", "roupa", "Roma"]
# Documents whose terms are weighted together by one task.
BLOCK = 4096
# Characters of text whose documents are searched for contained terms by one task.
BLOCK_CHARS = 1 << 25


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


# ---------------------------------------------------------------- TF-IDF

def term_frequency(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per (document, term): occurrences n and tf = n / tokens in the document."""
    # Split once into a column: an expression beside a generator is re-evaluated per generated row.
    tokens = (docs.filter(F.col(text_col).isNotNull())
              .select(F.col(id_col).alias("doc_id"), F.split(F.col(text_col), " ", -1).alias("_toks")))
    exploded = tokens.select("doc_id", F.size("_toks").alias("_tokens"), F.explode("_toks").alias("term"))
    return (exploded.groupBy("doc_id", "term", "_tokens").agg(F.count(F.lit(1)).alias("n"))
            .select("doc_id", "term", "n", (F.col("n") / F.col("_tokens")).alias("tf")))


def inverse_document_frequency(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per term: df (documents holding it as a whole token) and idf = log10(N / df), unsmoothed.

    Each document contributes its distinct tokens once, so df is a partial
    count per term with no shuffle of (document, term) pairs.
    """
    with_text = docs.filter(F.col(text_col).isNotNull())
    n_docs = with_text.agg(F.count(F.lit(1))).scalar()
    terms = with_text.select(F.explode(F.array_distinct(F.split(F.col(text_col), " ", -1))).alias("term"))
    return (terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .select("term", "df", F.log10(n_docs / F.col("df")).alias("idf")))


def tf_idf(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """Per (document, term): tf, idf and tfidf = tf × idf.

    Documents are dealt into blocks of about ``block``. Texts travel to their block, and so does the
    idf of each term that the block holds; the far more numerous (document, term) pairs stay there.
    """
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-docs.count() // block))
    texts = docs.filter(F.col(text_col).isNotNull()).select(
        F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("_block"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    n_docs = texts.agg(F.count(F.lit(1))).scalar()
    held = (texts.select("_block", "_text").repartitionById(blocks, "_block")
            .select("_block", F.explode(F.array_distinct(F.split("_text", " ", -1))).alias("term"))
            .groupBy("_block", "term").agg(F.count(F.lit(1)).alias("_df")))
    idf = held.select("_block", F.col("term").alias("_text"),
                      F.log10(n_docs / F.sum("_df").over(Window.partitionBy("term"))).alias("_idf"))
    # A term has no spaces, so its row splits into the term alone.
    tokens = (texts.unionByName(idf, allowMissingColumns=True).repartitionById(blocks, "_block")
              .select("_block", "doc_id", "_idf", F.split("_text", " ", -1).alias("_toks")))
    counts = (tokens.select("_block", "doc_id", "_idf", F.size("_toks").alias("_tokens"), F.explode("_toks").alias("term"))
              .groupBy("_block", "doc_id", "term", "_tokens", "_idf").agg(F.count(F.lit(1)).alias("n")))
    tf = F.col("n") / F.col("_tokens")
    return (counts.withColumn("idf", F.max("_idf").over(Window.partitionBy("_block", "term"))).filter(F.col("_idf").isNull())
            .select("doc_id", "term", tf.alias("tf"), "idf", (tf * F.col("idf")).alias("tfidf")))


def substring_document_frequency(docs: DataFrame, terms: list[str] | None = None,
                                 text_col: str = "text") -> DataFrame:
    """Per term: documents having a token that contains it, and idf = log10(N / df).

    By default all distinct tokens of the corpus are the terms. Which of them hold which others is worked
    out once for the vocabulary and sent to blocks of documents, which count in place: only a sum per
    block and term leaves them, not the far more numerous (document, term) pairs.
    """
    if terms is not None:
        return _listed_substring_frequency(docs, terms, text_col)
    spark = docs.sparkSession
    ship_code(spark)
    texts = docs.filter(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    n_docs, chars = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    rows = min(BLOCK_CHARS * n_docs // max(chars, 1), n_docs // spark.sparkContext.defaultParallelism) + 1
    # Neighbouring rows form a block, so that tasks send each of its tokens once. The numbers hold for the written table.
    texts = written(with_row_id(texts, "row").select(F.floor(F.col("row") / rows).alias("block"), "text"), "document_blocks")
    tokens = texts.select("block", F.explode(F.array_distinct(F.split("text", " ", -1))).alias("string")).distinct()
    tokens = written(tokens, "block_tokens")
    strings = written(with_row_id(tokens.select("string").distinct(), "number"), "tokens")
    held = (contained_strings(strings.filter("string <> ''")).groupBy("holder")
            .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")))
    holders = strings.join(held, F.col("number") == F.col("holder")).select("string", "terms")
    df = (texts.groupBy("block").cogroup(tokens.join(holders, on="string").groupBy("block"))
          .applyInArrow(documents_holding, "number long, df long")
          .groupBy("number").agg(F.sum("df").alias("df")))
    # Every token holds the empty one.
    return (strings.join(df, on="number", how="left")
            .select(F.col("string").alias("term"), F.coalesce("df", F.lit(n_docs)).alias("df"))
            .select("term", "df", F.log10(n_docs / F.col("df")).alias("idf")))


def _listed_substring_frequency(docs: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    """Per listed term: documents having a token that contains it, and idf = log10(N / df).

    The term list is exploded per document (no join); a term found nowhere has
    df 0 and a NULL idf.
    """
    chosen = sorted(set(terms))
    with_text = docs.filter(F.col(text_col).isNotNull())
    n_docs = with_text.agg(F.count(F.lit(1))).scalar()
    pairs = with_text.select(F.split(F.col(text_col), " ", -1).alias("_toks"),
                                     F.explode(F.array(*[F.lit(t) for t in chosen]).cast("array<string>")).alias("term"))
    hits = pairs.select("term", F.exists("_toks", lambda tok: F.instr(tok, F.col("term")) > 0).alias("_hit"))
    df = hits.groupBy("term").agg(F.count_if("_hit").alias("df"))
    return df.select("term", "df", F.when(F.col("df") > 0, F.log10(n_docs / F.col("df"))).alias("idf"))


def term_scores(docs: DataFrame, terms: list[str] = EXAMPLE_TERMS, match: str = "token",
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """TF-IDF of chosen terms in every document with text; 0 where the term is absent.

    ``match='substring'`` counts a document toward a term's document frequency
    when one of its tokens contains the term, as the worked example does; tf
    always counts whole tokens. Every (document, term) row comes from exploding
    the term list per document, so no cross join is planned; the weights of
    the listed terms then join on (document, term).
    """
    chosen = sorted(set(terms))
    if match == "token":
        weights = tf_idf(docs, id_col, text_col).filter(F.col("term").isin(*chosen)).select("doc_id", "term", "tfidf")
    elif match == "substring":
        idf = substring_document_frequency(docs, chosen, text_col).select("term", "idf")
        weights = (term_frequency(docs, id_col, text_col).filter(F.col("term").isin(*chosen))
                   .join(idf, on="term").select("doc_id", "term", (F.col("tf") * F.col("idf")).alias("tfidf")))
    else:
        raise ValueError(f"match must be 'token' or 'substring', not {match!r}")
    grid = (docs.filter(F.col(text_col).isNotNull())
            .select(F.col(id_col).alias("doc_id"),
                    F.explode(F.array(*[F.lit(t) for t in chosen]).cast("array<string>")).alias("term")))
    return (grid.join(weights, on=["doc_id", "term"], how="left")
            .select("doc_id", "term", F.coalesce(F.col("tfidf"), F.lit(0.0)).alias("score")))


def tfidf_top_terms(docs: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The k highest-weighted terms of each document, ties to the smaller term."""
    ranked = top_k_per_group(tf_idf(docs, id_col, text_col), ["doc_id"],
                             [F.col("tfidf").desc(), F.col("term").asc()], k, rank_col="rank")
    return ranked.select("doc_id", F.col("rank").cast("int").alias("rank"), "term", "tfidf")


def corpus_tfidf_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the corpus weights keyed by (doc_id, term) and return the written table."""
    folder = run_folder(spark, "corpus_tfidf", out_dir)
    tf_idf(documents(spark, data_dir)).write.mode("errorifexists").parquet(folder, compression="zstd")
    return spark.read.parquet(folder)


def term_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_frequency(documents(spark, data_dir))


def inverse_document_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inverse_document_frequency(documents(spark, data_dir))


def substring_document_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return substring_document_frequency(documents(spark, data_dir))


def term_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_scores(documents(spark, data_dir))


def tfidf_top_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf_top_terms(documents(spark, data_dir))


_TOKENS = """WITH t AS (SELECT doc_id, unnest(string_split(text, ' ')) AS term, len(string_split(text, ' ')) AS ntok
           FROM documents WHERE text IS NOT NULL),
tf AS (SELECT doc_id, term, count(*) AS n, count(*) / any_value(ntok) AS tf FROM t GROUP BY doc_id, term),
idf AS (SELECT term, count(*) AS df,
               log10((SELECT count(*) FROM documents WHERE text IS NOT NULL) / count(*)) AS idf
        FROM tf GROUP BY term)"""

SUBSTRING_DOCUMENT_FREQUENCY_SQL = """
WITH toks AS (SELECT doc_id, list_distinct(string_split(text, ' ')) AS own FROM documents WHERE text IS NOT NULL),
terms AS (SELECT DISTINCT unnest(own) AS term FROM toks),
places AS (SELECT token, unnest(range(1, length(token) + 1)) AS i FROM (SELECT DISTINCT unnest(own) AS token FROM toks)),
parts AS (SELECT token, i, unnest(range(1, length(token) - i + 2)) AS n FROM places),
held AS (SELECT DISTINCT token, substr(token, i, n) AS term FROM parts WHERE substr(token, i, n) IN (FROM terms)),
df AS (SELECT term, count(DISTINCT doc_id) AS df FROM (SELECT doc_id, unnest(own) AS token FROM toks) JOIN held USING (token)
       GROUP BY term
       UNION ALL SELECT '', count(*) FROM toks HAVING '' IN (FROM terms))
SELECT term, df, log10((SELECT count(*) FROM toks) / df) AS idf FROM df
"""
TERM_FREQUENCY_SQL = f"{_TOKENS} SELECT doc_id, term, n, tf FROM tf"
INVERSE_DOCUMENT_FREQUENCY_SQL = f"{_TOKENS} SELECT term, df, idf FROM idf"
CORPUS_TFIDF_SQL = f"{_TOKENS} SELECT doc_id, term, tf, idf, tf * idf AS tfidf FROM tf JOIN idf USING (term)"
TERM_SCORES_SQL = f"""{_TOKENS},
w AS (SELECT doc_id, term, tf * idf AS tfidf FROM tf JOIN idf USING (term)),
g AS (SELECT doc_id, unnest(['O', 'Roma', 'roeu', 'roupa']) AS term FROM documents WHERE text IS NOT NULL)
SELECT g.doc_id, g.term, coalesce(w.tfidf, 0.0) AS score FROM g LEFT JOIN w USING (doc_id, term)
"""
TFIDF_TOP_TERMS_SQL = f"""{_TOKENS},
w AS (SELECT doc_id, term, tf * idf AS tfidf FROM tf JOIN idf USING (term)),
r AS (SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term) AS INTEGER) AS rank,
             term, tfidf FROM w)
SELECT doc_id, rank, term, tfidf FROM r WHERE rank <= 10
"""


# ---------------------------------------------------------------- bigrams and Dice

def lexicon_grams(lexicon: DataFrame) -> DataFrame:
    """Distinct bigrams of every non-null lexicon word, in order of first appearance."""
    return lexicon.filter(F.col("word").isNotNull()).select("entry_no", "word", char_bigrams(F.col("word")).alias("grams"))


def char_bigrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon_grams(load_table(spark, data_dir, "lexicon"))


CHAR_BIGRAMS_SQL = """
SELECT entry_no, word,
       CASE WHEN length(word) < 2 THEN CAST([] AS VARCHAR[]) ELSE
         list_distinct_ordered
       END AS grams
FROM (SELECT entry_no, word,
             list_filter(list_transform(range(1, length(word)), lambda i: substr(word, i, 2)),
                         lambda g, j: list_position(list_transform(range(1, length(word)), lambda i: substr(word, i, 2)), g) = j)
               AS list_distinct_ordered
      FROM lexicon WHERE word IS NOT NULL)
"""


def _named(df: DataFrame, name: str, text_col: str) -> DataFrame:
    """Non-null strings as (name, grams), named by the column ``name``."""
    return df.filter(F.col(text_col).isNotNull()).select(F.col(name).alias("name"), char_bigrams(F.col(text_col)).alias("grams"))


def dice_similarity(probes: DataFrame, lexicon: DataFrame, min_score: float = 0.5) -> DataFrame:
    """All (probe_id, entry_no) pairs whose bigram Dice score reaches ``min_score``."""
    if not 0.0 < min_score <= 1.0:
        raise ValueError("min_score must lie in (0, 1]; a zero threshold pairs every probe with every word")
    words = _named(lexicon, "entry_no", "word").withColumn("rank", F.lit(0).cast("long"))
    return dice_scores(_named(probes, "probe_id", "probe"), words, min_score).withColumnsRenamed({"p": "probe_id", "w": "entry_no"})


def dice_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dice_similarity(load_table(spark, data_dir, "probes"), load_table(spark, data_dir, "lexicon"))


def closest_word(probes: DataFrame, lexicon: DataFrame, k: int = 1) -> DataFrame:
    """For each non-null probe, the k most similar lexicon entries, ties to the smaller entry_no.

    Distinct strings are scored; the k best entries belong to the k best words,
    ranked by score and first entry. A probe that shares no gram with any entry
    gets one row with a NULL entry and score 0.
    """
    named = probes.filter(F.col("probe").isNotNull()).select("probe_id", "probe")
    entries = lexicon.filter(F.col("word").isNotNull()).select("word", "entry_no")
    words = entries.groupBy("word").agg(F.min("entry_no").alias("rank"))
    scored = dice_scores(_named(named.select("probe").distinct(), "probe", "probe"),
                         words.select(F.col("word").alias("name"), char_bigrams(F.col("word")).alias("grams"), "rank"), best=k)
    firsts = top_k_per_group(entries, ["word"], [F.col("entry_no").asc()], k).drop("_rank")
    matches = scored.withColumnsRenamed({"p": "probe", "w": "word"}).join(firsts, on="word")
    best = top_k_per_group(matches, ["probe"], [F.col("score").desc(), F.col("entry_no").asc()], k)
    return named.join(best, on="probe", how="left").select(
        "probe_id", "probe", "entry_no", "word", F.coalesce(F.col("score"), F.lit(0.0)).alias("score"))


def closest_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return closest_word(load_table(spark, data_dir, "probes"), load_table(spark, data_dir, "lexicon"))


_GRAMS = """
g(s, grams) AS (
  SELECT s, CASE WHEN length(s) < 2 THEN CAST([] AS VARCHAR[])
                 ELSE list_distinct(list_transform(range(1, length(s)), lambda i: substr(s, i, 2))) END
  FROM strings)"""

_PAIRS = f"""WITH strings AS (SELECT probe AS s FROM probes WHERE probe IS NOT NULL
                 UNION SELECT word FROM lexicon WHERE word IS NOT NULL),
{_GRAMS},
pairs AS (
  SELECT p.probe_id, p.probe, l.entry_no, l.word,
         CASE WHEN len(gp.grams) + len(gw.grams) = 0 THEN 0.0
              ELSE 2.0 * len(list_intersect(gp.grams, gw.grams)) / (len(gp.grams) + len(gw.grams)) END AS score
  FROM probes p JOIN g gp ON gp.s = p.probe
  JOIN lexicon l ON l.word IS NOT NULL JOIN g gw ON gw.s = l.word)"""

DICE_SIMILARITY_SQL = f"""{_PAIRS}
SELECT probe_id, entry_no, CAST(score AS DOUBLE) AS score FROM pairs WHERE score >= 0.5
"""
CLOSEST_WORD_SQL = f"""{_PAIRS},
best AS (SELECT * FROM pairs WHERE score > 0
         QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, entry_no) = 1)
SELECT p.probe_id, p.probe, b.entry_no, b.word, CAST(coalesce(b.score, 0.0) AS DOUBLE) AS score
FROM probes p LEFT JOIN best b USING (probe_id) WHERE p.probe IS NOT NULL
"""
