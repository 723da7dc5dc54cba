"""Mixing sources to target weights by entropy balancing.

A document may be taken up to ``most_copies`` times. Among all mixes that take
the target number of words from a source, the one closest to taking every
document alike gives a document of ``size`` words the rate
``most_copies / (1 + exp(-tilt * size))``: one exponential tilt per source, the
minimum of a convex dual. Newton steps find all tilts at once; a step is one
aggregation over the table of (source, size) counts, which stands for all
documents exactly. The rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.llm.corpus import WORD, read_documents, settled, text_of


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Per source: source_no, source_size, target.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times the size of everything. No target exceeds ``most_copies``
    times its source; the excess goes to the others by weight. That is a common
    level per unit of weight, found by filling the smallest sources first.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("room", "source_no")
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(in_order))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.col("source_no") - 1) % len(weights) + 1))
            .withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
            .withColumn("room", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * share
                                  - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.max(F.when(F.col("level") < F.col("room"), F.col("level"))).over(everything))
            .select("source", "source_no", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def balanced_tilts(counts: DataFrame, targets: DataFrame, most_copies: int,
                   tolerance: float = 1e-7, most_steps: int = 60) -> DataFrame:
    """Per source_no the tilt at which its expected words equal its target.

    Newton's method inside a bracket: a step that would leave the bracket, or
    has none yet on its side, is replaced by halving or doubling. Sources whose
    target is all they can give take every document ``most_copies`` times.
    """
    rate = most_copies / (1 + F.exp(-F.col("tilt") * F.col("size")))
    state = settled(targets.where(F.col("target") < most_copies * F.col("source_size"))
                    .select("source_no", "target", F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"),
                            F.lit(None).cast("double").alias("high"), F.lit(False).alias("done")), "mixing/tilts")
    for _ in range(most_steps):
        step = (counts.join(state, "source_no")
                .withColumn("rate", rate)
                .groupBy("source_no", "target", "tilt", "low", "high")
                .agg((F.sum(F.col("n_docs") * F.col("size") * F.col("rate")) - F.first("target")).alias("excess"),
                     F.sum(F.col("n_docs") * F.col("size") * F.col("size") * F.col("rate")
                           * (1 - F.col("rate") / most_copies)).alias("slope"))
                .withColumn("low", F.when(F.col("excess") < 0, F.col("tilt")).otherwise(F.col("low")))
                .withColumn("high", F.when(F.col("excess") >= 0, F.col("tilt")).otherwise(F.col("high")))
                .withColumn("newton", F.col("tilt") - F.try_divide("excess", "slope"))
                .withColumn("inside", F.coalesce(F.col("newton") > F.col("low"), F.col("excess") >= 0)
                            & F.coalesce(F.col("newton") < F.col("high"), F.col("excess") < 0)
                            & (F.abs("newton") <= 4 * F.abs("tilt") + 1e-3))
                .withColumn("safe", F.when(F.col("low").isNull(), 4 * F.col("tilt") - 1e-3)
                            .when(F.col("high").isNull(), 4 * F.col("tilt") + 1e-3)
                            .otherwise((F.col("low") + F.col("high")) / 2))
                .withColumn("done", F.abs("excess") <= tolerance * F.col("target") + 1e-6)
                .select("source_no", "target",
                        F.when(F.col("done"), F.col("tilt")).when(F.col("inside"), F.col("newton"))
                        .otherwise(F.col("safe")).alias("tilt"), "low", "high", "done"))
        state = settled(step, "mixing/tilts")
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("source_no", "tilt")


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                cell_rows: int = 10_000, starts: int = 16) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target, copies, taken.

    ``size`` counts words (null text: none), ``copies`` how often the mix takes
    the document, ``taken`` the words this gives. Rates are rounded along the
    documents of a source in order of size, so that all copies up to any size
    are right within one; of ``starts`` evenly spaced starts of this rounding
    each source uses the one that comes closest to its target. Equally long
    documents of a source are dealt their copies by a hash of the identifier, in
    cells of about ``cell_rows``, so that no window holds a whole hot source.
    Runs over the same rows agree. An empty table gives an empty result.
    """
    sizes = settled(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size")),
                    "mixing/sizes")
    targets = settled(source_targets(sizes, share, weights, most_copies), "mixing/targets")
    # Sources are few beside documents, but may be null, so documents take on their number.
    numbered = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")
    counts = settled(numbered.groupBy("source_no", "size").agg(F.count("*").alias("n_docs")), "mixing/counts")
    tilts = balanced_tilts(counts, targets, most_copies)

    cells = F.ceil(F.col("n_docs") / cell_rows)
    placed = settled(numbered.join(counts, ["source_no", "size"])
                     .withColumn("cell", F.pmod(F.xxhash64("doc_id"), cells)).drop("n_docs"), "mixing/cells")
    along = Window.partitionBy("source_no").orderBy("size", "cell")
    rated = (placed.groupBy("source_no", "size", "cell", "target").agg(F.count("*").alias("n_docs"))
             .join(tilts, "source_no", "left")
             .withColumn("due", F.col("n_docs") * F.coalesce(
                 most_copies / (1 + F.exp(-F.col("tilt") * F.col("size"))), F.lit(float(most_copies))))
             .withColumn("upto", F.sum("due").over(along))
             .withColumn("before", F.lag("upto", 1, 0.0).over(along))
             .withColumn("start", F.explode(F.array(*[F.lit(i / starts) for i in range(starts)])))
             .withColumn("given", F.least(F.floor(F.col("upto") + F.col("start")) - F.floor(F.col("before") + F.col("start")),
                                          most_copies * F.col("n_docs"))))
    best = (rated.groupBy("source_no", "start")
            .agg(F.abs(F.sum(F.col("size") * F.col("given")) - F.first("target")).alias("off"))
            .groupBy("source_no").agg(F.min_by("start", F.struct("off", "start")).alias("start")))
    given = rated.join(best, ["source_no", "start"]).select("source_no", "size", "cell", "n_docs", "given")
    turn = F.row_number().over(Window.partitionBy("source_no", "size", "cell")
                               .orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id"))
    return (placed.join(given, ["source_no", "size", "cell"])
            .withColumn("copies", F.expr("given div n_docs")
                        + (turn <= F.expr("given % n_docs")).cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every stored document the default mix takes."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
