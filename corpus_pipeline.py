"""From stored documents to training tokens, one written table per stage.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before
kept, and returns the rows it keeps in the columns of the documents; the last one
returns their token ids.

A document is an identifier with a text, and a null text counts as empty. Rows may
lack an identifier or share one, so decisions are joined back by both. An empty table
gives an empty table in every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.corpus import read_documents, settled, text_of
from sextant.llm.exact_dedup import exact_duplicates
from sextant.llm.jaccard_join import jaccard_components
from sextant.llm.mixing import mix_sources
from sextant.llm.quality import resample_by_quality
from sextant.llm.vocabulary import rank_table, tokenizer_file
from sextant.llm.word_bpe import decode, encode
from sextant.session import run_folder

DIGEST, KEY = "_text_sha256", "_document"


def document_key(digest: str) -> Column:
    """A number for an identifier and the digest of its text, as the operators take numbers."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", digest)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the digest of the text and the number of the document."""
    return docs.withColumn(DIGEST, F.sha2(text_of("text"), 256)).withColumn(KEY, document_key(DIGEST))


def chosen(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """Each document of the keyed ``rows`` as often as ``copies`` (its number, copies) says in all.

    Documents that rows repeat come once before they are copied.
    """
    kept = copies.groupBy(KEY).agg(F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
    return (rows.join(kept, KEY).dropDuplicates([KEY, DIGEST])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .drop(KEY, DIGEST, "_copies", "_copy"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps; repeated rows stay or go together."""
    rows = keyed(docs)
    labels = (rows.select("doc_id", KEY).join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id")
              .select(F.col(KEY).alias("doc_id"), "quality"))
    kept = resample_by_quality(rows, labels, id_col=KEY).where("kept").select(F.col("doc_id").alias(KEY)).distinct()
    return rows.join(kept, KEY, "left_semi").drop(KEY, DIGEST)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest identifier; repeated rows become one."""
    kept = (exact_duplicates(docs).where("kept")
            .select(document_key("text_sha256").alias(KEY), F.lit(1).alias("copies")))
    # Repeated rows are reduced before the shuffle of the join, as they may be many.
    return chosen(keyed(docs).dropDuplicates([KEY, DIGEST]), kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by shared word shingles; documents without words all stay."""
    rows = keyed(docs)
    kept = (jaccard_components(rows, id_col=KEY).where("doc_id = component_id").distinct()
            .select(F.col("doc_id").alias(KEY), F.lit(1).alias("copies")))
    return chosen(rows, kept)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; repeated rows add up."""
    rows = keyed(docs)
    return chosen(rows, mix_sources(rows, id_col=KEY).select(F.col("doc_id").alias(KEY), "copies"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row, and the bytes they decode to."""
    ranks = rank_table(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    # Decoding in the tasks that encode would take two Python workers for each, and executors keep them for later jobs.
    return decode(settled(encode(docs, ranks, block_chars=6_000_000), "corpus_pipeline/ids"), ranks)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again."""
    docs, folder = read_documents(spark, sf_dir), run_folder(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
