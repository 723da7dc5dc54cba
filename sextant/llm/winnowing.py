"""Document fingerprints by winnowing.

A text is the sequence of its characters without white space, whatever its
script. Each ``k`` neighbouring characters have a hash; of every ``window``
neighbouring hashes the smallest is selected, the rightmost one where several are
equal. Any passage of ``window + k - 1`` characters that two texts share, at any
place, thus gives both the same selected hash. Selected hashes keep their position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.llm.corpus import partitions, read_documents, text_of

WHITE = r"[\x20\x09-\x0D]+"
PLACE_BITS = 26
LAST_PLACE = (1 << PLACE_BITS) - 1


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that it may name often, though Spark computes the value only once.

    A column named twice is computed twice when Spark moves a filter below it. As an
    array's only element it is a variable of the expression itself.
    """
    return F.get(F.transform(F.array(value), then), F.lit(0))


def with_fingerprint(df: DataFrame, text_col: str, name: str, k: int = 6, window: int = 8) -> DataFrame:
    """``df`` with the selected hashes of a text column as an array of numbers in ``name``.

    A number has 37 bits of hash above 26 bits of position, counted down, so that
    the smallest number of a window is its smallest hash, the rightmost first. A
    text of fewer than ``k`` characters has one hash of all it has; null is empty.
    """
    mask = F.lit((1 << 37) - 1)

    def grams(text: Column) -> Column:
        # Four bytes for each character.
        places = F.sequence(F.lit(0), F.greatest((F.octet_length(text) / 4).cast("int") - k, F.lit(0)))
        return F.transform(places, lambda place: F.shiftleft(
            F.xxhash64(F.substring(text, 4 * place + 1, F.lit(4 * k))).bitwiseAND(mask), PLACE_BITS)
            + (LAST_PLACE - place % (LAST_PLACE + 1)))

    def least_from(step: int) -> Callable[[Column], Column]:
        return lambda numbers: F.transform(
            numbers, lambda least, place: F.least(least, F.get(numbers, place + step)))

    found, span = once(F.encode(F.regexp_replace(text_of(text_col), WHITE, ""), "UTF-32"), grams), 1
    while span < window:
        # Each number becomes the smallest of the ``span`` numbers from it on.
        step = min(span, window - span)
        found = once(found, least_from(step))
        span += step
    # The last numbers have no whole window of their own.
    return df.withColumn(name, F.array_distinct(once(found, lambda numbers: F.slice(
        numbers, F.lit(1), F.greatest(F.size(numbers) - window + 1, F.lit(1))))))


def likeness(one: str, other: str) -> Column:
    """Share of the hashes in either fingerprint that are in both, positions aside."""
    hashes = [F.transform(name, lambda selected: F.shiftright(selected, PLACE_BITS)) for name in (one, other)]
    return F.size(F.array_intersect(*hashes)) / F.size(F.array_union(*hashes))


def written(fingerprint: str) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each selected hash with its position."""
    return F.array_join(F.transform(fingerprint, lambda selected: F.lpad(F.hex(selected), 16, "0")), "")


def in_id_order(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, Window]:
    """(doc_id, text, range, border) and the window that runs down the identifiers of a range.

    Ranges hold about equally many documents. Behind the last document of a range
    stands, marked as ``border``, the first one of the next range, and behind the
    last of all the first of all; so every document sees its follower.
    """
    spark = docs.sparkSession
    n = 4 * partitions(spark)
    bounds = docs.agg(F.percentile_approx(id_col, [i / n for i in range(1, n)], 10_000)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(bounds)))) if bounds else F.array().cast("array<long>")
    rows = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).withColumn(
        "range", F.size(F.filter(bounds, lambda bound: bound < F.col("doc_id"))))
    # One row per range: a bounded table.
    first = rows.groupBy("range").agg(F.max("doc_id").alias("first_id"))
    all_down = Window.orderBy(F.desc("range"))
    heads = (rows.join(F.broadcast(first), "range").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
             .groupBy("range", "doc_id").agg(F.max("text").alias("text"))
             .withColumn("range", F.coalesce(F.lag("range").over(all_down),
                                             F.min("range").over(Window.partitionBy())))
             .withColumn("border", F.lit(True)))
    down = Window.partitionBy("range").orderBy("border", F.desc_nulls_last("doc_id"), F.desc("text"))
    return rows.withColumn("border", F.lit(False)).unionByName(heads), down


def fingerprints_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's fingerprint beside that of an edited text and that of its follower.

    The edited text has its last third replaced by the start of the follower, the
    document with the next smaller identifier (after the last: the first).
    Columns: doc_id, n_chars, edited (text), selected, edited_selected, near_edited,
    near_next. Null texts count as empty, repeated rows follow one another, null
    identifiers come last. An empty table gives an empty result. Identifiers are
    numbers.
    """
    rows, down = in_id_order(docs, id_col, text_col)
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = (rows.withColumn("next_text", F.lead("text").over(down))
              .withColumn("n_chars", F.length("text"))
              .withColumn("edited", F.concat(F.left("text", F.col("n_chars") - third),
                                             F.left(F.coalesce("next_text", F.lit("")), third)))
              .drop("next_text"))
    both = with_fingerprint(with_fingerprint(edited, "text", "selected").drop("text"), "edited", "edited_selected")
    return (both.withColumn("next_selected", F.lead("selected").over(
                Window.partitionBy("range").orderBy("border", F.desc_nulls_last("doc_id"))))
            .where(~F.col("border"))
            .select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited", "selected", "edited_selected",
                    likeness("selected", "edited_selected").alias("near_edited"),
                    likeness("selected", "next_selected").alias("near_next")))


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every stored document and of its edited text, and how alike they are."""
    return fingerprints_with_edits(read_documents(spark, data_dir)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written("selected").alias("fingerprint"),
        written("edited_selected").alias("edited_fingerprint"), "near_edited", "near_next")
