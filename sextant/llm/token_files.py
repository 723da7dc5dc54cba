"""Token ids in compressed files that give back single short documents.

Layout of a folder:

- ``dictionary``: a zstandard dictionary trained on serialised id arrays;
- ``<part>-<attempt>.tokens``: one zstandard frame per document, each compressed
  alone with that dictionary, in ascending order of document identifiers;
- ``<part>-<attempt>.index``: an Arrow file with a row per document: doc_id,
  offset and length of its frame, n_tokens;
- ``manifest.json``: the dictionary's SHA-256, the ids' type, and per part its
  files' name, documents, and the ids of all documents before it.

Only the manifest makes files part of the data, so what a lost or repeated task
leaves behind is never read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.corpus import arrow_schema, partitions, read_documents, text_of
from sextant.llm.vocabulary import PATTERN, rank_table, special_tokens, tokenizer_file
from sextant.session import run_folder, ship_code

PART = "part int, name string, n_docs long, n_tokens long"


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary for ``samples``; too few of them serve as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:] or bytes(8)


class Encoder:
    """Texts to serialised ids with the end id behind; special strings in texts get their ids."""

    def __init__(self, vocabulary: str, end_id: int):
        self.ranks, self.special, self.end_id = rank_table(vocabulary), special_tokens(vocabulary), end_id
        most = max([end_id, *self.ranks.values(), *self.special.values()])
        self.dtype = "<u2" if most < 1 << 16 else "<u4"

    def start(self):
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks,
                                     special_tokens=self.special)
        allowed = set(self.special)
        return lambda text: np.append(encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()),
                                      np.uint32(self.end_id)).astype(self.dtype)


def part_writer(folder: str, encoder: Encoder, dictionary: bytes, index_schema: pa.Schema, part_schema: pa.Schema):
    """A sorted partition of (doc_id, text) to its two files and one row of the manifest."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        store, root = fs.FileSystem.from_uri(folder)
        frame = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        ids_of, at, docs, tokens = encoder.start(), 0, 0, 0
        with (store.open_output_stream(f"{root}/{name}.tokens") as data,
              store.open_output_stream(f"{root}/{name}.index") as sink,
              pa.ipc.new_file(sink, index_schema) as index):
            for batch in batches:
                offsets, lengths, counts = [], [], []
                for text in batch[1]:
                    ids = ids_of(text.as_py())
                    data.write(packed := frame(ids.tobytes()))
                    offsets.append(at)
                    lengths.append(len(packed))
                    counts.append(len(ids))
                    at += len(packed)
                index.write_batch(pa.record_batch(
                    [batch[0].cast(index_schema.types[0]), *(pa.array(x, pa.int64()) for x in (offsets, lengths, counts))],
                    schema=index_schema))
                docs, tokens = docs + len(counts), tokens + sum(counts)
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "name": [name], "n_docs": [docs],
                                          "n_tokens": [tokens]}, part_schema)

    return write


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int = 0, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text", dictionary_bytes: int = 64 << 10,
                      dictionary_docs: int = 1000, dictionary_chars: int = 20_000) -> str:
    """Write the ids of every row of ``docs`` to a new folder, which is returned.

    Rows are in ascending order of identifier (null first, repeated ones by
    text); null texts count as empty and hold the end id alone. The dictionary
    is trained on the first ``dictionary_chars`` characters of ``dictionary_docs``
    documents chosen by hash; both change only the size of the files, which hold
    all ids of every text. The manifest has a row per partition.
    """
    spark = docs.sparkSession
    ship_code(spark)
    folder = folder or run_folder(spark, "token_files")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    encoder = Encoder(vocabulary, end_id)
    ids_of = encoder.start()
    chosen = texts.orderBy(F.xxhash64("doc_id"), "doc_id").limit(dictionary_docs).select(F.left("text", F.lit(dictionary_chars)))
    dictionary = train_dictionary([ids_of(row[0]).tobytes() for row in chosen.toLocalIterator()], dictionary_bytes)

    kind = texts.schema["doc_id"].dataType.simpleString()
    index = arrow_schema(f"doc_id {kind}, offset long, length long, n_tokens long")
    parts = (texts.repartitionByRange(partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")
             .mapInArrow(part_writer(folder, encoder, dictionary, index, arrow_schema(PART)), PART).collect())
    listed, start = [], 0
    for part in sorted(parts):
        listed.append({"name": part["name"], "n_docs": part["n_docs"], "start": start})
        start += part["n_tokens"]
    for name, content in (("dictionary", dictionary), ("manifest.json", json.dumps({
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(), "dtype": encoder.dtype, "id_type": kind,
            "parts": listed}).encode())):
        with store.open_output_stream(f"{root}/{name}") as file:
            file.write(content)
    return folder


class TokenFiles:
    """A written folder: its manifest, and frames read through its dictionary."""

    def __init__(self, folder: str):
        self.folder = folder
        store, root = fs.FileSystem.from_uri(folder)
        self.manifest = json.loads(store.open_input_stream(f"{root}/manifest.json").read())
        self.dictionary = store.open_input_stream(f"{root}/dictionary").read()
        if hashlib.sha256(self.dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(f"{folder}: the dictionary is not the one its frames were written with")

    def open(self, name: str):
        """The index and the open data file of a part, and the function that reads a frame."""
        store, root = fs.FileSystem.from_uri(self.folder)
        frame = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(self.dictionary)).decompress
        index = pa.ipc.open_file(store.open_input_file(f"{root}/{name}.index"))
        return (index, store.open_input_file(f"{root}/{name}.tokens"),
                lambda data: np.frombuffer(frame(data), self.manifest["dtype"]))

    def document(self, part: int, row: int) -> np.ndarray:
        """The ids of one document, reading nothing else of the data."""
        index, data, ids_of = self.open(self.manifest["parts"][part]["name"])
        place = index.read_all().slice(row, 1).to_pylist()[0]
        data.seek(place["offset"])
        return ids_of(data.read(place["length"]))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every written document: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    ship_code(spark)
    files = TokenFiles(folder)
    out = f"doc_id {files.manifest['id_type']}, start long, n_tokens long, ids binary"
    schema = arrow_schema(out)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                index, data, ids_of = files.open(name)
                for i in range(index.num_record_batches):
                    rows = index.get_batch(i)
                    for some in (rows.slice(k, 1000) for k in range(0, len(rows), 1000)):
                        counts = some["n_tokens"].to_numpy()
                        ids = [ids_of(data.read(n)).astype("<u4").tobytes() for n in some["length"].to_pylist()]
                        yield pa.RecordBatch.from_arrays(
                            [some["doc_id"], pa.array(start + np.cumsum(counts) - counts), some["n_tokens"],
                             pa.array(ids, pa.binary())], schema=schema)
                        start += int(counts.sum())

    parts = files.manifest["parts"]
    listed = spark.createDataFrame([(part["name"], part["start"]) for part in parts], "name string, start long")
    return listed.repartition(max(1, len(parts))).mapInArrow(read, out)


def token_files_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place, length and checksum of every stored document's ids, read back from the written files."""
    folder = write_token_files(read_documents(spark, data_dir), vocabulary or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
