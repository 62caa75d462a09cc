"""Store token ids as fixed-length sequences in Arrow stream files, for zero-copy random access.

A token folder contains:

- `shards/*.arrows`: Arrow IPC streams with two fixed-size-list columns, `input_ids` and
  `attention_mask`. Documents are packed in ascending `doc_id` order and may span sequences.
  Only a shard's last sequence is padded, and the mask is false for the padding.
- `documents/`: a Parquet table of each document's `shard`, `file`, `position` and `n_tokens`.
- `manifest/`: a Parquet table of each `shard`'s `file`, `n_tokens` and `first_token`.

Each task attempt writes its own file, and only files referenced by the tables are valid.
A lost executor can therefore leave an orphaned file, but cannot corrupt the output.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.errors import TargetError
from reelforge.llm import arrays, tasks, tokens
from reelforge.llm.corpus import estimate_corpus_bytes, select_texts
from reelforge.sinks import filesystem

# Caps the manifest, which is summed in one task and broadcast. Past this limit, shards get larger.
MAX_SHARDS = 200_000


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    shard_bytes: int = 2**25,
) -> DataFrame:
    """Tokenize all documents into the new token folder `folder`, and return its manifest.

    `end_id` is appended to each document, so a null or empty text yields only that id. Each shard
    covers about `shard_bytes` of stored input and is written in batches. Empty input produces no
    shards. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    spark = docs.sparkSession
    existing_entries = filesystem.list_folder(spark, folder)
    if existing_entries or not filesystem.make_folder(spark, f"{folder}/shards"):
        raise TargetError(f"{folder} must be a new or empty folder")
    texts = select_texts(docs)
    n_shards = tasks.compute_partition_count(estimate_corpus_bytes(docs), shard_bytes)
    n_shards = min(max(n_shards, spark.sparkContext.defaultParallelism), MAX_SHARDS)
    write = partial(
        _write_shard,
        folder=filesystem.qualify_path(spark, folder),
        tokenizer=tokens.broadcast_tokenizer(spark, tokenizer_path),
        end_id=end_id,
        shape=(sequences_per_batch, sequence_length),
    )
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    schema = "doc_id long, shard int, file string, position long, n_tokens long"
    doc_index = tasks.write_table(
        tasks.map_partitions(sorted_texts, write, schema), f"{folder}/documents"
    )

    shard_sizes = doc_index.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    return tasks.write_table(
        shard_sizes.withColumn("first_token", first_token), f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset. `ids` holds little-endian 32-bit integers.
    """
    shard_offsets = spark.read.parquet(f"{folder}/manifest").select(
        "shard", "first_token"
    )
    doc_index = spark.read.parquet(f"{folder}/documents").join(
        F.broadcast(shard_offsets), "shard"
    )
    read = partial(_read_documents, folder=filesystem.qualify_path(spark, folder))
    return tasks.map_partitions(
        doc_index, read, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for the sequences of one shard. Use it as a context manager.

    All batches but the last are the same size, so any batch's byte offset can be computed from the
    first. Local files are memory-mapped, and sequences are returned as zero-copy views.
    """

    def __init__(self, path: str):
        arrow_fs, location = _resolve_filesystem(path)
        is_local = isinstance(arrow_fs, fs.LocalFileSystem)
        self._file = (
            pa.memory_map(location) if is_local else arrow_fs.open_input_file(location)
        )
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(self._file))
        self._first_byte = self._file.tell()
        self._batch_rows = self._next_batch().num_rows
        self._batch_bytes = self._file.tell() - self._first_byte
        self.sequence_length = self._schema.field("input_ids").type.list_size

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at `index`."""
        batch_index, row = divmod(index, self._batch_rows)
        ids, mask = self._batch(batch_index).slice(row, 1).columns
        return ids.flatten().to_numpy(), mask.flatten()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return a copy of the token ids in `[start, stop)`, which may span sequences."""
        batch_size = self._batch_rows * self.sequence_length
        parts = []
        for index in range(start // batch_size, (stop - 1) // batch_size + 1):
            ids = self._batch(index)["input_ids"].flatten().to_numpy()
            parts.append(
                ids[max(start - index * batch_size, 0) : stop - index * batch_size]
            )
        return np.concatenate(parts)

    def _batch(self, index: int) -> pa.RecordBatch:
        self._file.seek(self._first_byte + index * self._batch_bytes)
        return self._next_batch()

    def _next_batch(self) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)


class _SequenceWriter:
    """Buffers token ids and writes them in batches of `shape` (rows, sequence length)."""

    def __init__(self, sink: pa.NativeFile, dtype: type, shape: tuple[int, int]):
        n_rows, self._length = shape
        self._batch_ids = n_rows * self._length
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), self._length),
                "attention_mask": pa.list_(pa.bool_(), self._length),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._waiting = np.empty(0, dtype)

    def write(self, ids: np.ndarray) -> None:
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._batch_ids:
            self._write_batch(self._waiting[: self._batch_ids])
            self._waiting = self._waiting[self._batch_ids :]

    def finish(self) -> None:
        if len(self._waiting):
            self._write_batch(self._waiting)
        self._stream.close()

    def _write_batch(self, ids: np.ndarray) -> None:
        padding = (0, -len(ids) % self._length)
        columns = [
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.pad(values, padding)), self._length
            )
            for values in (ids, np.ones(len(ids), bool))
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    shape: tuple[int, int],
) -> Iterator[tasks.Columns]:
    batches = tasks.split_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    encoder = tokens.encoder_for(tokenizer.value, end_id)
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    file_name = f"{shard:06d}-{uuid.uuid4().hex[:12]}.arrows"
    arrow_fs, location = _resolve_filesystem(f"{folder}/shards/{file_name}")
    with arrow_fs.open_output_stream(location) as sink:
        writer = _SequenceWriter(sink, encoder.dtype, shape)
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"])
            writer.write(ids)
            shard_columns = [
                pa.repeat(value, len(batch)) for value in (shard, file_name)
            ]
            yield batch["doc_id"], *shard_columns, tokens_written + offsets[
                :-1
            ], np.diff(offsets)
            tokens_written += len(ids)
        writer.finish()


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[tasks.Columns]:
    """Read documents, coalescing contiguous ones in a shard into reads of about a million ids."""
    for batch in batches:
        shards, positions, lengths, shard_offsets = (
            batch[name].to_numpy()
            for name in ("shard", "position", "n_tokens", "first_token")
        )
        stops = positions + lengths
        is_boundary = (np.diff(shards) != 0) | (positions[1:] != stops[:-1])
        is_boundary |= np.diff(positions // tasks.BATCH_BYTES) != 0
        for low, high in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
            with TokenShard(f"{folder}/shards/{batch['file'][low].as_py()}") as shard:
                ids = shard.ids(positions[low], stops[high - 1]).astype("<u4")
            rows = slice(low, high)
            packed_ids = arrays.pack_binary(ids, arrays.offsets_of(lengths[rows]))
            yield batch["doc_id"][rows], shard_offsets[rows] + positions[rows], lengths[
                rows
            ], packed_ids


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    # Hadoop uses the s3a:// scheme, whereas Arrow expects s3://.
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
