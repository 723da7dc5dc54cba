"""Documents whose word shingles overlap by a given share, by T-occurrence search.

Two sets of sizes a and b with a Jaccard similarity of t share at least
T = t / (1 + t) * (a + b) shingles. As in the DivideSkip algorithm, the inverted
lists of a document's shingles are divided by length. The short ones, of its
rarest shingles, are merged: this takes one list more than a partner may miss,
and counts how often two documents meet. The long ones are never merged; a pair
that met often enough to reach T is probed for their shingles by binary search in
its sorted sets. Small sketches first rule out most pairs that share only a passage,
so that their sets need not be fetched.

Only connections matter here, so pairs inside a component need no check. First
each short list is checked against one pivot, the document with the fewest
shingles of its own, which is the original where the others are edited copies of
it. That costs one check per member however large a group is. Lists that still
hold several components are then searched in full, which loses no link. All sets
list their shingles in one order, so the first that two partners share stands near
the front of both; a member whose shingle stands too far back for partners of some
size is left out of the search among those.

Equal shingle sets are one node. Sets and shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.llm.components import component_roots
from sextant.llm.corpus import drop_finished_shuffles, read_documents, settled, small_batches, text_of
from sextant.llm.ngrams import LOWER, in_groups, mixed, shingles
from sextant.session import ship_code

GROUP_BYTES = 1 << 18


def shingle_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and sorted distinct shingles of a few texts at a time, from (key, text) batches."""
    rows = ((key, text.as_py().encode().translate(LOWER)) for batch in batches
            for key, text in zip(batch[0].to_pylist(), batch[1]))
    for group in in_groups(rows, lambda row: len(row[1]), GROUP_BYTES):
        hashes, counts = shingles([text for _, text in group], n)
        ends = np.cumsum(counts)
        yield [key for key, _ in group], [np.unique(hashes[a:b]) for a, b in zip(ends - counts, ends)]


def set_hash(found: np.ndarray) -> int:
    """A 64-bit hash of a sorted set."""
    place = np.arange(1, len(found) + 1, dtype=np.uint64)
    return int(mixed(mixed(found + place)).sum(dtype=np.uint64).astype(np.int64))


def sketch(found: np.ndarray) -> bytes:
    """How many shingles of a set fall into each of 256 hash cells, 255 at most."""
    return np.minimum(np.bincount((found >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8).tobytes()


def frequency_levels(texts: DataFrame, n: int, cells: int, pieces: int = 1024) -> tuple[np.ndarray, int]:
    """How frequent the shingles of each of ``cells`` hash cells are over all ``texts``, on a log scale of one byte.

    A table of fixed size, summed in ``pieces``. A cell's count is that of its most
    frequent shingle plus what the others in it add by chance, which is alike for
    all. Second comes the highest level that a shingle of one document reaches.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.uint32)
        sets = (own for _, some in shingle_sets(batches, n) for own in some)
        for group in in_groups(sets, len, 400_000):
            place, found = np.unique(cell_of(np.concatenate(group), cells), return_counts=True)
            counts[place] += found.astype(np.uint32)
        parts = counts.reshape(pieces, -1)
        for piece in np.flatnonzero(parts.any(1)):
            # Most counts are 0 or 1, so their low bytes, taken together, need about a bit each.
            packed = zstandard.compress(parts[piece].view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
            yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([packed], pa.binary())], ["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"]):
                total = totals.setdefault(piece, np.zeros(cells // pieces, np.int64))
                low_to_high = np.frombuffer(zstandard.decompress(counts.as_py()), np.uint8).reshape(4, -1)
                total += np.ascontiguousarray(low_to_high.T).view(np.uint32)[:, 0]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()),
                                          pa.array([total.sum() for total in totals.values()], pa.int64()),
                                          pa.array([level(total).tobytes() for total in totals.values()], pa.binary())],
                                         ["piece", "total", "levels"])

    def level(count: np.ndarray) -> np.ndarray:
        return (8 * np.log2(1 + count)).astype(np.uint8)

    summed = (texts.mapInArrow(count, "piece long, counts binary").repartition("piece")
              .mapInArrow(add, "piece long, total long, levels binary"))
    with small_batches(texts.sparkSession):
        found = summed.toArrow()
    levels = np.zeros((pieces, cells // pieces), np.uint8)
    for piece, own in zip(found["piece"].to_pylist(), found["levels"]):
        levels[piece] = np.frombuffer(own.as_py(), np.uint8)
    usual = sum(found["total"].to_pylist()) / cells
    return levels.ravel(), int(level(np.array(max(1, usual + 3 * np.sqrt(usual)))))


def cell_of(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each hash; ``cells`` is a power of two."""
    return (hashes & np.uint64(cells - 1)).astype(np.int64)


def described(texts: DataFrame, n: int, percent: int, levels: np.ndarray, alone: int, kind: str) -> DataFrame:
    """Per document: node (hash of its set), n_shingles, own (those in no other document), short (its short lists), sketch."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in shingle_sets(batches, n):
            nodes, own, short = [], [], []
            for found in sets:
                level = levels[cell_of(found, len(levels))]
                lists = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                short.append(found[np.argsort(level, kind="stable")[:lists]].view(np.int64))
                own.append(int((level <= alone).sum()))
                nodes.append(set_hash(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, batches_type), pa.array(nodes, pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(own, pa.int64()), pa.array(short, pa.list_(pa.int64())), pa.array(map(sketch, sets), pa.binary())],
                ["doc_id", "node", "n_shingles", "own", "short", "sketch"])

    batches_type = pa.from_numpy_dtype(np.int64) if kind == "bigint" else None
    return texts.mapInArrow(describe, f"doc_id {kind}, node long, n_shingles long, own long, short array<long>, sketch binary")


def candidates(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that met in enough short lists, from a row (one, other) for each meeting.

    Of two sets that share T shingles, the one whose short lists end first has all
    but its own misses among them in the short lists of the other.
    """
    sizes = [F.col("one.n_shingles"), F.col("other.n_shingles")]
    least = needed_overlap(percent, *sizes) - F.ceil(percent * F.greatest(*sizes) / 100) + 1
    return (met.where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            .groupBy(F.col("one.node").alias("a"), F.col("other.node").alias("b"), least.alias("least"))
            .agg(F.count("*").alias("met")).where("met >= least").select("a", "b"))


def marked(hashes: DataFrame, column: str, bits: int = 27) -> np.ndarray:
    """A bitmap of fixed size with the bits set that the first ``bits`` of the hashes name.

    It spares most rows without a partner a shuffle. What it lets through in
    vain, more in a larger corpus, is dropped by the join that follows.
    """
    place = F.shiftrightunsigned(column, 64 - bits)
    found = (hashes.select(place.alias("place")).groupBy(F.expr("place div 64").alias("slot"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow())
    bitmap = np.zeros(1 << bits - 6, np.uint64)
    bitmap[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of these 64-bit hashes are set."""
    place = hashes >> np.uint64(64 - (len(bitmap) * 64).bit_length() + 1)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def shared_entries(nodes: DataFrame, shared: np.ndarray) -> DataFrame:
    """(shingle, place, node, n_shingles, own) for every short list that may have more than one member.

    ``place`` is how many shingles of the set stand before this one.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["short"]
            shingle = lists.flatten().to_numpy(zero_copy_only=False)
            lengths = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            keep = np.flatnonzero(in_bitmap(shared, shingle.view(np.uint64)))
            some = batch.select(["node", "n_shingles", "own"]).take(pa.array(row[keep]))
            yield pa.RecordBatch.from_arrays([pa.array(shingle[keep]), pa.array(place[keep]), *some.columns],
                                             ["shingle", "place", "node", "n_shingles", "own"])

    return nodes.mapInArrow(pick, "shingle long, place long, node long, n_shingles long, own long")


def needed_overlap(percent: int, one: Column, other: Column) -> Column:
    """Shingles that two sets of these sizes must share."""
    return F.ceil(percent * (one + other) / (100 + percent))


def crossing_pairs(entries: DataFrame, percent: int, step: float = 1.1) -> DataFrame:
    """Pairs (a, b) of nodes of different components that may link, from (shingle, place, node, n_shingles, root).

    Sizes fall into classes, each ``step`` times the last. An entry joins the search
    among partners of a class only if what follows it in its set is enough for the
    overlap with them, and a search is held only where both classes and several components take part.
    All this is settled where a list's entries have met, so that they move once.
    """
    size = F.col("n_shingles")
    class_of = lambda n: F.floor(F.log(n) / float(np.log(step)))
    # One less than the smallest size of a class, so that rounding can't lose a partner.
    smallest = F.greatest(F.ceil(percent * size / 100), F.floor(F.pow(F.lit(step), "partner")) - 1)
    search = ["shingle", "low", "high"]
    searched = (differing(entries, ["shingle"], "root").withColumn("class", class_of(size))
                .withColumn("partner", F.explode(F.sequence(class_of(F.ceil(percent * size / 100)),
                                                            class_of(F.floor(100 * size / percent)))))
                .where(size - F.col("place") >= needed_overlap(percent, size, smallest))
                .select("shingle", F.least("class", "partner").alias("low"), F.greatest("class", "partner").alias("high"),
                        "node", "n_shingles", "place", "class", "root"))
    group = Window.partitionBy(*search)
    searched = (differing(searched, search, "root")
                .withColumns({"least": F.min("class").over(group), "most": F.max("class").over(group)})
                .where("least = low and most = high")
                .select(*search, F.struct("node", "n_shingles", "place", "class", "root").alias("entry")))
    searched = settled(searched, "jaccard_join/searched")
    one, other = (searched.withColumnRenamed("entry", name) for name in ("one", "other"))
    rest = F.least(*(F.col(f"{name}.n_shingles") - F.col(f"{name}.place") for name in ("one", "other")))
    return (one.join(other, search)
            .where("one.root < other.root and (low = high or one.class <> other.class)")
            .where(rest >= needed_overlap(percent, F.col("one.n_shingles"), F.col("other.n_shingles")))
            .select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct())


def differing(rows: DataFrame, keys: list[str], column: str) -> DataFrame:
    """The rows of those groups in which ``column`` has several values."""
    group = Window.partitionBy(*keys)
    return (rows.withColumns({"_first": F.min(column).over(group), "_last": F.max(column).over(group)})
            .where("_first <> _last").drop("_first", "_last"))


def close_enough(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those whose sketches differ too much for the overlap.

    Each shingle that only one of two sets has changes one cell by one at most, so
    that the sketches never differ by more than the sets do, and no link is lost.
    """
    @F.pandas_udf("long")
    def difference(left: pd.Series, right: pd.Series) -> pd.Series:
        one, other = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, 256).astype(np.int16) for side in (left, right))
        return pd.Series(np.abs(one - other).sum(1, dtype=np.int64))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    known = nodes.select("node", "n_shingles", "sketch").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    for end in ("a", "b"):
        pairs = pairs.join(known.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}"),
                                        F.col("sketch").alias(f"sketch_{end}")), end)
    most = F.col("n_a") + F.col("n_b") - 2 * needed_overlap(percent, F.col("n_a"), F.col("n_b"))
    return pairs.where(difference("sketch_a", "sketch_b") <= most).select("a", "b")


def stored_sets(texts: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """(node, set) for the ``wanted`` nodes, made again from the texts and written."""
    bitmap = marked(wanted, "node")

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in shingle_sets(batches, n):
            nodes = np.array([set_hash(found) for found in sets], np.int64)
            keep = np.flatnonzero(in_bitmap(bitmap, nodes.view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[keep]), pa.array([sets[i].tobytes() for i in keep], pa.binary())],
                                             ["node", "set"])

    return settled(texts.mapInArrow(make, "node long, set binary").dropDuplicates(["node"]), "jaccard_join/sets")


def linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, n: int) -> DataFrame:
    """The pairs (a, b) of nodes that reach the overlap, by binary search of one set in the other."""
    @F.pandas_udf("boolean")
    def reaches(left: pd.Series, right: pd.Series) -> pd.Series:
        def reach(a: bytes, b: bytes) -> bool:
            small, large = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
            places = np.minimum(np.searchsorted(large, small), len(large) - 1)
            shared = int((large[places] == small).sum())
            return 100 * shared >= percent * (len(small) + len(large) - shared)

        return pd.Series(map(reach, left, right), dtype=bool)

    pairs = settled(close_enough(settled(pairs, "jaccard_join/met"), nodes, percent), "jaccard_join/pairs")
    sets = stored_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")), n)
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
            .where(reaches("set_a", "set_b")).select("a", "b"))


def jaccard_components(docs: DataFrame, percent: int = 80, n: int = 5, id_col: str = "doc_id",
                       text_col: str = "text", cells: int = 1 << 23) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    Two documents link when ``100 * intersection >= percent * union`` holds for
    their sets of ``n``-word shingles, A-Z in lower case. A document with fewer
    words has its whole sequence as its only shingle; one without words, or with
    a null text, has none and links with nothing. ``component_id`` is the smallest
    identifier that links reach; null only where nothing
    linked has one. ``cells``, a power of two, is the size of the table of rough
    frequencies that orders the lists; it changes the cost, not the result. Repeated
    rows stay. An empty table gives an empty result. Identifiers are integers.
    """
    spark = docs.sparkSession
    ship_code(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    levels, alone = frequency_levels(texts, n, cells)
    nodes = settled(described(texts, n, percent, levels, alone, kind), "jaccard_join/nodes")

    shared = (nodes.select(F.explode("short").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
              .where("n > 1"))
    # Rows of equal sets are dropped and the pivot is found where a list's members have met.
    members = (shared_entries(nodes, marked(shared, "shingle"))
               .select("shingle", "place", F.struct("own", "node", "n_shingles").alias("member"))
               .repartition("shingle").distinct())
    lists = settled(differing(members, ["shingle"], "member")
                    .withColumn("pivot", F.min("member").over(Window.partitionBy("shingle"))), "jaccard_join/lists")
    drop_finished_shuffles(spark)

    starred = candidates(lists.where("member.node <> pivot.node")
                         .select(F.col("member").alias("one"), F.col("pivot").alias("other")), percent)
    drop_finished_shuffles(spark)
    links = settled(linked(starred, nodes, texts, percent, n), "jaccard_join/links")
    drop_finished_shuffles(spark)
    roots = component_roots(links)

    rooted = (lists.select("shingle", "place", "member.node", "member.n_shingles").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    crossing = crossing_pairs(rooted, percent)
    drop_finished_shuffles(spark)
    roots = component_roots(links.unionByName(linked(crossing, nodes, texts, percent, n)))

    drop_finished_shuffles(spark)
    placed = (nodes.join(roots, "node", "left")
              .select("doc_id", "n_shingles", "node", F.coalesce("root", "node").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(smallest, "root")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def jaccard_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with its group of near copies: five-word shingles, similarity 0.8."""
    return jaccard_components(read_documents(spark, data_dir))
