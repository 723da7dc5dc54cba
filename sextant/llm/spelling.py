"""Spelling variants: words of a corpus grouped under the common form that they are one letter away from.

If two words differ by one letter, they agree in the left or in the right half of
either. So words are dealt into blocks by these halves, and each word looks for its
neighbours only in the blocks of its own two halves. A block is an FM-index that is
read in both directions: one half is matched exactly, the other with one error.

Blocks hold a bounded number of words. Where more share one half, they are spread
over several blocks, and the words with that half search all of them.

Null words are left out, equal words are one with the largest n, an empty table gives
an empty result, and of equally frequent forms the smallest in code-point order counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.llm.corpus import arrow_schema, settled
from sextant.llm.word_index import WordIndex
from sextant.operators.relational import by_key_for_heavy_groups
from sextant.session import ship_code

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
BLOCK_WORDS = 20_000
FOUND = "word string, n long, n_near long, form_n long, form string"


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Words of whole texts with their occurrences n; A-Z are lower-cased, no other letter is."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def halves() -> Column:
    """The halves under which a word is held, and whether it asks there itself.

    A neighbour may be a letter shorter or longer, and so have shorter or longer halves.
    """
    length = F.length("word")

    def held(left: bool) -> Column:
        own = F.floor((length + (0 if left else 1)) / 2)
        sizes = F.array_distinct(F.array(*[F.floor((length + more + (0 if left else 1)) / 2) for more in (-1, 0, 1)]))
        return F.transform(sizes, lambda size: F.struct(
            F.lit(left).alias("left"),
            (F.substring("word", F.lit(1), size) if left else F.right("word", size)).alias("half"),
            (size == own).alias("asks")))
    return F.concat(held(True), held(False))


def in_blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Words by block: block, left, word, n, held (part of the index), asks (searches it)."""
    entries = words.select("word", "n", F.explode(halves()).alias("_")).select("word", "n", "_.*")
    blocks = -(-4 * words.count() // block_words) or 1
    # At most one half in block_words entries is as common as this, so the table is small.
    common = (entries.groupBy("left", "half").agg(F.count("*").alias("entries")).where(F.col("entries") > block_words)
              .select("left", "half", F.ceil(F.col("entries") / block_words).alias("parts")))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    return (entries.join(F.broadcast(common), ["left", "half"], "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("own", own)
            .withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                                          .otherwise(F.array("own"))))
            .withColumn("block", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("left", "half"), F.lit(blocks)))
                        .otherwise(F.xxhash64("left", "half", "part")))
            .groupBy("block", "left", "word", "n")
            .agg(F.bool_or(F.col("part") == F.col("own")).alias("held"), F.bool_or("asks").alias("asks")))


def neighbours(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """For each asking word of a block: its neighbours held there, and the most frequent of them."""
    left = table["left"][0].as_py()
    rows = sorted(zip(*(table[name].to_pylist() for name in ("word", "n", "held", "asks"))))
    held = [(word, n) for word, n, is_held, _ in rows if is_held]
    asking = [(word, n) for word, n, _, asks in rows if asks]
    near = np.zeros(len(asking), np.int64)
    best: dict[int, tuple[int, str]] = {}
    if held and asking:
        vocabulary, counts = map(list, zip(*held))
        asked, numbers = WordIndex(vocabulary).near([word for word, _ in asking], left)
        pairs = zip(asked.tolist(), numbers.tolist())
        if not left:  # with equal left halves too, the pair is found there
            pairs = ((place, number) for place, number in pairs
                     if not vocabulary[number].startswith(asking[place][0][:len(asking[place][0]) // 2]))
        for place, number in pairs:
            near[place] += 1
            best[place] = min(best.get(place, (1, "")), (-counts[number], vocabulary[number]))
    forms = [best.get(place) for place in range(len(asking))]
    columns = [[word for word, _ in asking], [n for _, n in asking], near.tolist(),
               [form and -form[0] for form in forms], [form and form[1] for form in forms]]
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, schema.types)], schema=schema)


def with_roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last. Each is twice as frequent as the one before, so chains are short."""
    links = settled(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(ahead, "root", "left")
        if further.where("next IS NOT NULL").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
        links = settled(further.select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")


def spelling_variants(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per word: form, root, n, n_near, form_n.

    ``words`` has word and n. form is the most frequent word one letter away, if it
    is at least twice as frequent, else null; form_n its n. root is reached by
    following forms. n_near counts all words one letter away.
    """
    ship_code(words.sparkSession)
    words = settled(words.where("word IS NOT NULL").groupBy("word").agg(F.max("n").cast("long").alias("n")), "spelling_words")
    schema = arrow_schema(FOUND)
    found = (by_key_for_heavy_groups(in_blocks(words, block_words), "block", "left").groupBy("block", "left")
             .applyInArrow(lambda table: neighbours(table, schema), FOUND))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), F.col("form"))))
    usual = F.when(-F.col("best.col1") >= 2 * F.col("n"), F.col("best"))
    forms = (found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
             .withColumn("best", usual)
             .select("word", F.col("best.form").alias("form"), "n", "n_near", (-F.col("best.col1")).alias("form_n")))
    return with_roots(settled(forms, "spelling_forms")).select("word", "form", "root", "n", "n_near", "form_n")
