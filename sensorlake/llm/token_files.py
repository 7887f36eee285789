"""Store a tokenized corpus in seekable Zstandard files with random access to documents.

Each document is one frame of little-endian token ids. A file's note (its metadata) lists each
frame's `doc_id` as a little-endian 64-bit integer. The folder's Parquet `manifest` lists the files
in `doc_id` order.

Each task attempt writes to unique file names, and Spark commits manifest rows only for the
successful attempt, so a partial file left by a lost executor is never read.
"""

import os
import uuid
from collections.abc import Collection, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.arrays import Batches, counts_to_offsets, chunk_batches, run_starts
from sensorlake.llm.seekable import FrameReader, FrameWriter
from sensorlake.llm.steps import select_id_and_text, stored, task_count
from sensorlake.llm.tokenizing import Encoder, narrowest_id_type
from sensorlake.primitives import files

BATCH_BYTES = 1 << 21
FILE_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, documents long, tokens long"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    file_bytes: int = 1 << 27,
) -> DataFrame:
    """Tokenize each text in full, append `eos_token_id`, and write in ascending `doc_id` order.

    Null or empty text encodes to just `eos_token_id`. Rows with duplicate ids are all written,
    ordered by text. Rows with a null id are dropped, other columns are ignored, and invalid UTF-8
    is replaced with U+FFFD. Returns the manifest, which is empty for an empty corpus. Raises
    `FileExistsError` if the folder already has a manifest.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    files.make_folder(spark, folder)
    folder_uri = _to_uri(spark, folder)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    id_type = narrowest_id_type(tokenizer_json.value, eos_token_id)
    eos_bytes = np.array([eos_token_id], id_type).tobytes()

    def write_partition(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer_json.value, id_type)
        encoded_docs = (
            (doc_id, ids + eos_bytes)
            for chunk in chunk_batches(batches, "text", BATCH_BYTES)
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            )
        )
        for first_doc in encoded_docs:
            entry = _write_file(
                folder_uri, chain([first_doc], encoded_docs), id_type, file_bytes
            )
            yield pa.RecordBatch.from_pylist([entry])

    entries_df = stored(
        select_id_and_text(documents)
        .repartitionByRange(task_count(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(write_partition, FILE_SCHEMA)
        .withColumn("place", F.monotonically_increasing_id())
    )
    token_offset = F.sum("tokens").over(Window.orderBy("place")) - F.col("tokens")
    manifest_df = entries_df.withColumns(
        {"start": token_offset, "id_type": F.lit(id_type)}
    ).drop("place")
    manifest_df.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per file, where `start` is the file's global token offset."""
    schema = f"{FILE_SCHEMA}, start long, id_type string"
    return spark.read.schema(schema).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only the frames of `doc_ids` if given.

    `ids` holds little-endian unsigned 32-bit integers, and `start` is the document's token offset
    in the whole stored corpus. A checksum mismatch in a frame fails the read.
    """
    folder_uri = _to_uri(spark, folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(folder_uri, entry, requested_ids)

    manifest_df = read_manifest(spark, folder).repartition(task_count(spark))
    return manifest_df.mapInArrow(read_partition, DOCUMENT_SCHEMA)


def default_tokenizer_file() -> str:
    """Return the path of the 50,257-token byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _to_uri(spark: SparkSession, folder: str) -> str:
    """Convert the folder path to an escaped URI, as pyarrow's file systems expect."""
    return (
        files.hadoop_path(spark, files.qualify_path(spark, folder))[1]
        .toUri()
        .toASCIIString()
    )


def _write_file(
    folder_uri: str,
    documents: Iterator[tuple[int, bytes]],
    id_type: str,
    file_bytes: int,
) -> dict:
    """Write documents until the file reaches `file_bytes`, and return its manifest entry."""
    file_name = f"tokens-{uuid.uuid4().hex}.zst"
    file_system, path = FileSystem.from_uri(f"{folder_uri}/{file_name}")
    doc_ids, uncompressed_bytes = [], 0
    with file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        writer = FrameWriter(stream)
        for doc_id, ids in documents:
            writer.add(ids)
            doc_ids.append(doc_id)
            uncompressed_bytes += len(ids)
            if stream.tell() >= file_bytes:
                break
        writer.finish(np.array(doc_ids, "<i8").tobytes())
    return {
        "file": file_name,
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "documents": len(doc_ids),
        "tokens": uncompressed_bytes // np.dtype(id_type).itemsize,
    }


def _read_file(
    folder_uri: str, entry: dict, requested_ids: np.ndarray | None
) -> Batches:
    if requested_ids is not None:
        requested_ids = requested_ids[
            (requested_ids >= entry["first_doc_id"])
            & (requested_ids <= entry["last_doc_id"])
        ]
        if not len(requested_ids):
            return
    id_type = np.dtype(entry["id_type"])
    file_system, path = FileSystem.from_uri(f"{folder_uri}/{entry['file']}")
    with file_system.open_input_file(path) as file:
        reader = FrameReader(file)
        doc_ids = np.frombuffer(reader.note(), "<i8")
        token_counts = reader.sizes // id_type.itemsize
        token_offsets = entry["start"] + counts_to_offsets(token_counts)
        frame_indices = np.arange(len(doc_ids))
        if requested_ids is not None:
            frame_indices = frame_indices[np.isin(doc_ids, requested_ids)]
        for batch in np.split(
            frame_indices,
            run_starts(np.cumsum(reader.sizes[frame_indices]) // BATCH_BYTES),
        ):
            ids = [
                np.frombuffer(reader.frame(index), id_type).astype("<u4").tobytes()
                for index in batch
            ]
            columns = [
                doc_ids[batch],
                token_offsets[batch],
                token_counts[batch],
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
