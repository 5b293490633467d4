"""Token counts of documents in flat token files without an index.

A flat file is nothing but little-endian uint16 ids, document after document, each followed
by the end-of-document id. Tasks scan fixed-size blocks for that id with numpy. A document
may begin in one block and end in another, so each block reports its first and last
separator; a running maximum over the blocks of a file finds where it began.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.llm.tables import read_table, written
from shiprisk.llm.token_files import open_folder
from shiprisk.llm.word_tokens import word_tokenizer
from shiprisk.session import fresh_path

END_OF_DOCUMENT = 49407
BLOCK_BYTES = 8 << 20


def write_flat(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Write ``text`` as flat token files, one for each task; returns ``path, doc_ids`` in the order written.

    Special tokens' strings in a text count as ordinary text, so only ends of documents give
    the separator. NULL texts are written as empty documents.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        path = f"{root}/{os.urandom(8).hex()}.u16"
        with system.open_output_stream(path, compression=None) as sink:
            for part, ids, _ in word_tokenizer(tokenizer_file, plain_specials=True).encode_batches(batches, end_id):
                sink.write(ids.astype("<u2").tobytes())
                doc_ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["doc_id"].cast(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([path]), doc_ids], names=["path", "doc_ids"])

    rows = documents.select("doc_id", "text").mapInArrow(write, "path string, doc_ids array<bigint>")
    # Position of each group of ids within its file: rows keep their order within a task.
    return written(rows.select("path", F.monotonically_increasing_id().alias("place"), "doc_ids"), "flat-file-list")


def scan_separators(paths: DataFrame, folder: str, end_id: int = END_OF_DOCUMENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, document, n_tokens`` for each document of the flat files in ``paths`` (column ``path``).

    ``document`` counts from 0 in its file. The end id is not counted. Ids after the last
    separator of a file, left by a writer that broke off, form no document.
    """
    step = block_bytes // 2 * 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                at = np.arange(0, system.get_file_info(path).size, step)
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(at), pa.string()), pa.array(at, pa.int64())], names=["path", "at"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path, at in zip(batch["path"].to_pylist(), batch["at"].to_pylist(), strict=True):
                with system.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(step, at)[: step], "<u2")
                ends = np.flatnonzero(ids == end_id) + at // 2
                row = {"path": path, "at": at, "docs": len(ends), "gaps": np.diff(ends) - 1}
                row |= {"first": ends[0], "last": ends[-1]} if len(ends) else {}
                yield pa.RecordBatch.from_pylist([row], schema=block)

    integer = pa.int64()
    block = pa.schema([("path", pa.string()), ("at", integer), ("docs", integer), ("first", integer), ("last", integer), ("gaps", pa.list_(integer))])
    blocks = paths.select("path").distinct().mapInArrow(cut, "path string, at bigint").repartition("path", "at")
    blocks = written(blocks.mapInArrow(scan, "path string, at bigint, docs bigint, first bigint, last bigint, gaps array<bigint>"), "separators")
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # The last separator before a block, and the documents that ended there, from one small row per block.
    scanned = blocks.select("path", "at", "docs", "first", "last")
    scanned = scanned.withColumns({"end": F.coalesce(F.max("last").over(before), F.lit(-1)), "documents": F.coalesce(F.sum("docs").over(before), F.lit(0))})
    scanned = scanned.where("docs > 0").select("path", "at", "documents", (F.col("first") - F.col("end") - 1).alias("head"))
    whole = blocks.select("path", "at", "gaps").join(scanned, ["path", "at"])
    found = whole.select("path", "documents", F.posexplode(F.concat(F.array("head"), "gaps")).alias("k", "n_tokens"))
    return found.select("path", (F.col("documents") + F.col("k")).alias("document"), "n_tokens")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as flat token files, then count each one's tokens from the separators alone."""
    folder = fresh_path(spark, "llm", "flat-tokens")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    groups = write_flat(read_table(spark, tables_dir, "documents"), folder, tokenizer_file)
    before = Window.partitionBy("path").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("documents", F.coalesce(F.sum(F.size("doc_ids")).over(before), F.lit(0)))
    names = groups.select("path", "documents", F.posexplode("doc_ids").alias("k", "doc_id"))
    names = names.select("path", (F.col("documents") + F.col("k")).alias("document"), "doc_id")
    return names.join(scan_separators(groups, folder), ["path", "document"]).select("doc_id", "n_tokens")
