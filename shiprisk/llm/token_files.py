"""Token ids of documents in binary files with a shared compression dictionary.

Each file holds the documents of one range of ids, in ascending order::

    "TOKZ" | sha256 of the dictionary (32 bytes) | compressed documents, one after another
    index: doc_id, id count, end offset of each document (three int64 arrays, zstd)
    length of the index, document count (two little-endian uint64)

A document is its ids as little-endian uint32, compressed alone as a zstandard frame. The
dictionary gives short documents the context they lack, and the index gives access to any
document with two small reads. Files lie on any file system that Arrow reaches by URI.
"""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.llm.tables import read_table, written
from shiprisk.llm.word_tokens import word_tokenizer
from shiprisk.session import fresh_path

MAGIC = b"TOKZ"
END_ID = 1
#: Stands for a missing document id.
NO_ID = -(2**63)
#: Most ranges of ids that documents are dealt by, so that finding their bounds costs the same for any table.
MAX_RANGES = 10_000


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri)


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A zstandard dictionary over serialized id arrays; a plain one from their bytes if there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


class TokenFileWriter:
    """Writes one token file; documents come in ascending order of id."""

    def __init__(self, sink, dictionary: bytes):
        self.sink, self.at = sink, 36
        self.index: list[tuple[int, int, int]] = []
        self.packer = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        sink.write(MAGIC + hashlib.sha256(dictionary).digest())

    def add(self, doc_id: int, ids: bytes) -> None:
        self.at += self.sink.write(frame := self.packer.compress(ids)) or len(frame)
        self.index.append((doc_id, len(ids) // 4, self.at))

    def close(self) -> None:
        index = zstandard.compress(np.array(self.index, "<i8").reshape(-1, 3).T.tobytes())
        self.sink.write(index + struct.pack("<QQ", len(index), len(self.index)))
        self.sink.close()


class TokenFile:
    """Reads a token file from a seekable source."""

    def __init__(self, source, dictionary: bytes):
        self.source = source
        if source.read(36) != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError("not a token file, or written with another dictionary")
        source.seek(source.size() - 16)
        size, n = struct.unpack("<QQ", source.read(16))
        source.seek(source.size() - 16 - size)
        self.doc_ids, self.counts, ends = np.frombuffer(zstandard.decompress(source.read(size)), "<i8").reshape(3, n)
        self.offsets = np.concatenate([[36], ends])
        self.unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, k: int) -> np.ndarray:
        """The ids of the k-th document."""
        self.source.seek(int(self.offsets[k]))
        return np.frombuffer(self.unpacker.decompress(self.source.read(int(self.offsets[k + 1] - self.offsets[k]))), "<u4")


def tokenized(documents: DataFrame, tokenizer_file: str, cuts: tuple[int, ...] = (), end_id: int = END_ID) -> DataFrame:
    """``part, doc_id, ids`` of each document: little-endian uint32 ids, ``end_id`` last.

    ``part`` is the number of ``cuts`` below the id. A NULL id becomes -2^63.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, ids, bounds in word_tokenizer(tokenizer_file).encode_batches(batches, end_id):
            body = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            keys = texts["doc_id"].cast(pa.int64()).fill_null(NO_ID)
            part = np.searchsorted(np.array(cuts, np.int64), keys.to_numpy(), "left")
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), keys, pa.array(body, pa.binary())], names=["part", "doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "part bigint, doc_id bigint, ids binary")


def training_pieces(tokens: DataFrame, ids: int = 1024) -> list[bytes]:
    """``ids`` ids in a row of each document, from a place that a hash of its id chooses; shorter documents whole."""
    places = F.greatest(F.floor(F.length("ids") / 4) - ids, F.lit(0)) + 1
    first = 1 + 4 * F.pmod(F.xxhash64("doc_id", F.lit("piece")), places)
    return [bytes(r.piece) for r in tokens.select(F.substring("ids", first.cast("int"), F.lit(4 * ids)).alias("piece")).toLocalIterator()]


def write_files(documents: DataFrame, folder: str, tokenizer_file: str, docs_per_file: int = 20_000, sample: int = 2_000) -> tuple[DataFrame, bytes]:
    """Write token files of about ``docs_per_file`` documents below ``folder``; returns their list and the dictionary.

    The list has ``part, file, path, docs, tokens``; files ascend with the ids. Each range of ids, a part, is written
    by a task of its own, which begins another file when one holds twice ``docs_per_file``. The dictionary is
    trained on a piece of each of about ``sample`` documents, chosen by a hash of their id. Rows with a NULL id
    are written first, as id -2^63; rows that share an id stand next to each other. A task
    that runs again writes its own files anew, and the list names those that count.
    """
    ids = documents.select("doc_id")
    n = ids.count()
    ranges = min(-(-n // docs_per_file), MAX_RANGES)
    cuts = ids.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    cuts = tuple(sorted({int(c) for c in cuts}))
    picked = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(n, 1))) < sample)
    dictionary = train_dictionary(training_pieces(tokenized(picked, tokenizer_file)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        made, writer, now = [], None, None
        for batch in batches:
            for part, doc_id, body in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                if part != now or len(writer.index) >= 2 * docs_per_file:
                    if writer:
                        writer.close()
                    now, path = part, f"{root}/part-{part:08d}-{len(made):04d}-{os.urandom(6).hex()}.tokz"
                    writer = TokenFileWriter(system.open_output_stream(path, compression=None), dictionary)
                    made.append((part, path, writer))
                writer.add(doc_id, body.as_buffer().to_pybytes())
        if writer:
            writer.close()
        rows = [{"part": p, "file": k, "path": path, "docs": len(w.index), "tokens": sum(x[1] for x in w.index)} for k, (p, path, w) in enumerate(made)]
        kinds = {"part": pa.int64(), "file": pa.int64(), "path": pa.string(), "docs": pa.int64(), "tokens": pa.int64()}
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    dealt = tokenized(documents, tokenizer_file, cuts).repartitionById(len(cuts) + 1, F.col("part").cast("int"))
    files = dealt.sortWithinPartitions("part", "doc_id").mapInArrow(write, "part bigint, file bigint, path string, docs bigint, tokens bigint")
    return written(files, "token-file-list"), dictionary


def read_files(files: DataFrame, folder: str, dictionary: bytes) -> DataFrame:
    """Each document of the listed files: ``doc_id, start, n_tokens, ids_crc32`` from the stored ids.

    ``start`` counts the ids of all documents before it, in the order of the files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(row["path"]) as source:
                    file = TokenFile(source, dictionary)
                    sums = [zlib.crc32(file.ids(k)) for k in range(len(file.counts))]
                start = row["first"] + np.cumsum(file.counts) - file.counts
                ids = pa.array(file.doc_ids, mask=file.doc_ids == NO_ID)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(start), pa.array(file.counts), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    # One row per file, so the running sum over all of them stays small.
    order = Window.orderBy("part", "file")
    first = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    placed = files.select("path", first.alias("first"), F.row_number().over(order).alias("number"))
    return placed.repartitionById(max(1, files.count()), "number").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files and list the documents from what the files hold."""
    folder = fresh_path(spark, "llm", "token-files")
    files, dictionary = write_files(read_table(spark, tables_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_files(files, folder, dictionary)
