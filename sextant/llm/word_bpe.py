"""Byte-level BPE encoding that merges each distinct pre-token once.

Tasks number the distinct pre-tokens of a block of documents and keep the
documents as the numbers in order of position. The distinct pre-tokens are
shuffled by their hash, so that equal ones meet in one partition and are encoded
there once; their ids return to the blocks, where the positions put the documents
together again. A word that stands in every document costs one row per block, not
one per occurrence. Decoding looks ids up in the table of token bytes.

A block carries a name made of its partition and its place in it, so ``docs``
must read the same rows in the same order when a lost task runs again, as a
stored table does.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from sextant.llm.corpus import arrow_schema, partitions, read_documents, text_of
from sextant.llm.vocabulary import PATTERN, pre_tokens, rank_table, tokenizer_file
from sextant.session import ship_code

SEPARATOR = b"\xff"  # never part of UTF-8


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed: one byte each, and those from 255 on again behind them all."""
    wide = np.ascontiguousarray(numbers[numbers >= 255], "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(len(numbers).to_bytes(8, "little") + np.minimum(numbers, 255).astype(np.uint8).tobytes()
                              + wide.tobytes(), 3)


def unpacked(data: bytes) -> np.ndarray:
    data = zstandard.decompress(data)
    n = int.from_bytes(data[:8], "little")
    numbers = np.frombuffer(data, np.uint8, n, 8).astype(np.uint32)
    wide = np.frombuffer(data, np.uint8, offset=8 + n).reshape(4, -1) if len(data) > 8 + n else np.zeros((4, 0), np.uint8)
    numbers[numbers == 255] = np.ascontiguousarray(wide.T).view("<u4").ravel()
    return numbers


def numbered_blocks(schema: pa.Schema, buckets: int, block_chars: int):
    """Tables of (doc_id, text) to one row for a block's documents and one for each bucket of its words."""

    def block_rows(name: str, ids: list, counts: list[int], codes: list[np.ndarray], numbers: dict) -> pa.RecordBatch:
        words, codes = [word.encode() for word in numbers], np.concatenate(codes)
        # The most frequent words get the smallest numbers, which take the least room.
        rank = np.empty(len(words), np.uint32)
        rank[np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")] = np.arange(len(words))
        bucket = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % buckets
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
        groups = [order[a:b] for a, b in zip(edges[:-1], edges[1:])]
        return pa.RecordBatch.from_pydict({
            "block": [name] * (len(groups) + 1),
            "bucket": [None, *(int(bucket[group[0]]) for group in groups)],
            "doc_ids": [ids, *[None] * len(groups)],
            "n_words": [counts, *[None] * len(groups)],
            "codes": [packed(rank[codes]), *(packed(rank[group]) for group in groups)],
            "words": [None, *(zstandard.compress(SEPARATOR.join(words[i] for i in group), 3) for group in groups)],
        }, schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, chars, ids, counts, codes = 0, 0, [], [], []
        numbers: dict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        task = TaskContext.get().partitionId()
        for batch in batches:
            for key, text in zip(batch[0].to_pylist(), batch[1]):
                before = len(codes)
                codes += [np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))
                          for words in pre_tokens(text.as_py())]
                ids.append(key)
                counts.append(sum(map(len, codes[before:])))
                chars += len(text.as_py())
                if chars >= block_chars:
                    yield block_rows(f"{task}-{made}", ids, counts, codes, numbers)
                    made, chars, ids, counts, codes = made + 1, 0, [], [], []
                    numbers.clear()
        if ids:
            yield block_rows(f"{task}-{made}", ids, counts, codes, numbers)

    return blocks


def word_encoder(ranks: dict[bytes, int], schema: pa.Schema):
    """Rows of words to rows of their ids; rows of documents pass."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            ids, lengths = [], []
            for words in batch["words"]:
                if not words.is_valid:
                    ids.append(None)
                    lengths.append(None)
                    continue
                found = []
                for word in zstandard.decompress(words.as_py()).split(SEPARATOR):
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word.decode())
                    found.append(known[word])
                lengths.append(packed(np.fromiter(map(len, found), np.uint32, len(found))))
                ids.append(packed(np.concatenate([np.array(some, np.uint32) for some in found])))
            yield pa.RecordBatch.from_arrays(
                [batch["block"], batch["doc_ids"], batch["n_words"], batch["codes"],
                 pa.array(lengths, pa.binary()), pa.array(ids, pa.binary())], schema=schema)

    return encode


def reassembler(schema: pa.Schema):
    """All rows of a block to its documents' ids."""

    def assemble(block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        documents = next(row for row in rows if row["doc_ids"] is not None)
        words = [row for row in rows if row["doc_ids"] is None]
        codes = unpacked(documents["codes"])
        counts = np.array(documents["n_words"], np.int64)
        size = np.zeros(sum(len(unpacked(row["lengths"])) for row in words) + 1, np.int64)
        start, pieces, so_far = np.zeros_like(size), [], 0
        for row in words:
            own, lengths = unpacked(row["codes"]), unpacked(row["lengths"]).astype(np.int64)
            size[own], start[own] = lengths, so_far + np.cumsum(lengths) - lengths
            pieces.append(unpacked(row["ids"]))
            so_far += len(pieces[-1])
        table = np.concatenate([*pieces, np.zeros(0, np.uint32)])
        n_tokens, data = [], []
        ends = np.cumsum(counts)
        for first, last in zip(ends - counts, ends):
            own = codes[first:last]
            lengths = size[own]
            upto = np.cumsum(lengths)
            places = np.repeat(start[own] - upto + lengths, lengths) + np.arange(upto[-1] if len(own) else 0)
            data.append(table[places].astype("<u4").tobytes())
            n_tokens.append(len(places))
        return pa.table([pa.array(documents["doc_ids"], schema.field("doc_id").type),
                         pa.array(n_tokens, pa.int64()), pa.array(data, pa.binary())], schema=schema)

    return assemble


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           block_chars: int = 16_000_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, ids (little-endian unsigned 32-bit numbers).

    Special strings are ordinary text. Null and empty texts have no ids; repeated
    rows stay; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_code(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    cut = f"block string, bucket int, doc_ids array<{kind}>, n_words array<int>, codes binary, words binary"
    sent = f"block string, doc_ids array<{kind}>, n_words array<int>, codes binary, lengths binary, ids binary"
    out = f"doc_id {kind}, n_tokens long, ids binary"
    parts = partitions(spark)
    return (texts.mapInArrow(numbered_blocks(arrow_schema(cut), 4 * parts, block_chars), cut)
            .repartition(parts, F.coalesce(F.col("bucket").cast("string"), "block"))
            .mapInArrow(word_encoder(ranks, arrow_schema(sent)), sent)
            .groupBy("block").applyInArrow(reassembler(arrow_schema(out)), out))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for in ``decoded``."""
    ship_code(encoded.sparkSession)
    token_bytes = {rank: token for token, rank in ranks.items()}
    out = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    schema = to_arrow_schema(out)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(first, 500) for first in range(0, len(batch), 500)):
                decoded = [b"".join(map(token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                           for ids in some[ids_col].to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(decoded, pa.binary())], schema=schema)

    return encoded.mapInArrow(join, out)


def encode_and_decode_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every stored document, with digests of its ids and of the text they decode to."""
    ranks = rank_table(vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return decode(encode(read_documents(spark, data_dir), ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
