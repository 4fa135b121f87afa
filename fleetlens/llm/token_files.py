"""Read and write Arrow files of fixed-length token sequences that a trainer can memory-map for random access.

A directory contains Arrow IPC files (record batches followed by an index footer) and a Parquet ``manifest`` that lists
them in order. Documents are packed contiguously, and only the last sequence of each file is padded. Each row has:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for larger vocabularies,
- ``attention_mask``: a fixed-size list of booleans, false for padding,
- ``documents``: the ``doc_id`` and ``position`` of each document that starts in the sequence.
"""

import itertools
import math
import os
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length, substring

from fleetlens.llm.batches import binary_array, slice_batches, lengths_to_offsets
from fleetlens.llm.tokenization import TextEncoder, WordEncoder
from fleetlens.operators.ordering import with_running_aggregates, running_sum
from fleetlens.session import with_setting
from fleetlens.sources import files
from fleetlens.sources.staging import stage

_BATCH_BYTES = 3 << 20
_RANGE_BYTES = 64
_WRITE_RESULT_SCHEMA = "part bigint, file string, n_tokens bigint, n_sequences bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"


class _FileLayout(NamedTuple):
    id_type: pa.DataType
    sequence_length: int
    batch_sequences: int
    pad_id: int

    def schema(self) -> pa.Schema:
        fields = {
            "input_ids": pa.list_(self.id_type, self.sequence_length),
            "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
            "documents": pa.list_(
                pa.struct({"doc_id": pa.int64(), "position": pa.int32()})
            ),
        }
        return pa.schema(fields, {"batch_sequences": str(self.batch_sequences)})


class _Stream(NamedTuple):
    """Contiguous token ids, with the ids and offsets of the documents that start within them."""

    ids: np.ndarray
    doc_ids: pa.Array
    starts: np.ndarray

    @classmethod
    def empty(cls) -> "_Stream":
        return cls(
            np.zeros(0, np.uint16), pa.array([], pa.int64()), np.zeros(0, np.int64)
        )

    def followed_by(self, other: "_Stream") -> "_Stream":
        starts = np.append(self.starts, other.starts + len(self.ids))
        return _Stream(
            np.append(self.ids, other.ids),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            starts,
        )

    def split(self, offset: int) -> tuple["_Stream", "_Stream"]:
        n_head_docs = np.searchsorted(self.starts, offset)
        head = _Stream(
            self.ids[:offset], self.doc_ids[:n_head_docs], self.starts[:n_head_docs]
        )
        return head, _Stream(
            self.ids[offset:],
            self.doc_ids[n_head_docs:],
            self.starts[n_head_docs:] - offset,
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
    pad_id: int = 0,
    text_bytes_per_file: int = 256 << 20,
) -> DataFrame:
    """Tokenize all documents, write them to a new directory in ``doc_id`` order, and return the manifest.

    The EOS token ``end_id`` is appended to each document. ``tokenizer_file`` is a Hugging Face ``tokenizers`` file.
    If the tokenizer replaces whitespace with end-of-word markers, ``by_word`` avoids most of the tokenization work.
    ``folder`` must be accessible to executors through PyArrow.

    Each task attempt writes to a unique file name and the manifest lists only files from successful attempts, so a
    lost executor leaves at worst an orphaned file that is never read.

    Null text is treated as empty and produces only the EOS token. Null ids sort first, rows with duplicate ids are all
    written, ordered by text, and an empty table produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    folder, tokenizer_json = files.qualify_path(spark, folder), Path(
        tokenizer_file
    ).read_text(encoding="utf-8")
    encoder_type = WordEncoder if by_word else TextEncoder
    max_token_id = max(
        end_id, pad_id, *encoder_type(tokenizer_json).tokenizer.get_vocab().values()
    )
    layout = _FileLayout(
        pa.uint16() if max_token_id < 1 << 16 else pa.uint32(),
        sequence_length,
        batch_sequences,
        pad_id,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encode = encoder_type(tokenizer_json)
            slices = slice_batches(
                itertools.chain([first_batch], batches), "text", 2 * _BATCH_BYTES
            )
            yield _write_file(
                folder,
                (
                    _append_eos(batch["doc_id"], encode(batch["text"]), end_id)
                    for batch in slices
                ),
                layout,
            )

    texts_df = docs.select(col("doc_id").cast("bigint"), "text")
    # Partitioning on a text prefix spreads out skewed ids, such as null, while keeping the range bounds small.
    text_prefix = substring(col("text").cast("binary"), 1, _RANGE_BYTES)
    partitioned_df = texts_df.repartitionByRange(
        _file_count(texts_df, text_bytes_per_file), "doc_id", text_prefix
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text").withColumn(
        "text", make_valid_utf8("text")
    )
    # The sort fills the heap, so the buffers on both sides of the Arrow stream are kept small.
    with with_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    ):
        file_stats_df = stage(
            sorted_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
        )
    offsets = {
        "first_token": running_sum("n_tokens"),
        "first_sequence": running_sum("n_sequences"),
    }
    with_running_aggregates(file_stats_df, [], ["part"], **offsets).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of token files and return one row per document.

    ``start`` is the document's global token offset, ``n_tokens`` includes the EOS token, and ``token_bytes`` holds
    the token ids as little-endian unsigned 32-bit integers.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with TokenFile(f"{folder}/{entry['file']}") as file:
                    yield from file.documents(entry["first_token"])

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    partitioned_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), col("part").cast("int")
    )
    return partitioned_df.mapInArrow(read_partition, _DOCUMENTS_SCHEMA)


class TokenFile:
    """Random-access reader of ``(input_ids, attention_mask)`` pairs. Local files are memory-mapped (zero-copy)."""

    def __init__(self, path: str):
        filesystem, path = _resolve_filesystem(path)
        self._source = (
            pa.memory_map(path)
            if isinstance(filesystem, LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])
        last_batch_index = self._reader.num_record_batches - 1
        self._length = last_batch_index * self._batch_sequences + len(
            self._reader.get_batch(last_batch_index)
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *error) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row_index = divmod(
            range(self._length)[number], self._batch_sequences
        )
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row_index].values,
        )

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield this file's ``read_documents`` rows. ``token_offset`` is the global offset of its first token."""
        pending = _Stream.empty()
        for batch_index in range(self._reader.num_record_batches):
            stream = pending.followed_by(
                _from_batch(self._reader.get_batch(batch_index))
            )
            complete, pending = stream.split(stream.starts[-1])
            yield _document_rows(complete, token_offset)
            token_offset += len(complete.ids)
        yield _document_rows(pending, token_offset)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a local or Hadoop-qualified path to a PyArrow filesystem and a path within it."""
    scheme, separator, rest = path.partition("://")
    if not separator or scheme == "file":
        return LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{quote(rest, safe='/:@')}"
    )


def _file_count(texts_df: DataFrame, bytes_per_file: int) -> int:
    """Return the file count needed for ``bytes_per_file``, rounded up to a multiple of the default parallelism."""
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    total_bytes = texts_df.select(F.sum(octet_length("text"))).first()[0] or 1
    return math.ceil(total_bytes / bytes_per_file / parallelism) * parallelism


def _append_eos(doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int) -> _Stream:
    lengths = token_ids.value_lengths().to_numpy()
    ids = np.insert(token_ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
    return _Stream(ids, doc_ids, lengths_to_offsets(lengths + 1)[:-1])


def _write_file(
    folder: str, streams: Iterable[_Stream], layout: _FileLayout
) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    tokens_per_batch = layout.sequence_length * layout.batch_sequences
    pending = _Stream.empty()
    n_tokens = 0
    with filesystem.open_output_stream(f"{path}/{file_name}") as sink, pa.ipc.new_file(
        sink, layout.schema()
    ) as writer:
        for stream in streams:
            pending, n_tokens = pending.followed_by(stream), n_tokens + len(stream.ids)
            while len(pending.ids) > tokens_per_batch:
                chunk, pending = pending.split(tokens_per_batch)
                writer.write_batch(_to_batch(chunk, layout))
        writer.write_batch(_to_batch(pending, layout))
    n_sequences = math.ceil(n_tokens / layout.sequence_length)
    return pa.RecordBatch.from_pylist(
        [
            {
                "part": partition_id,
                "file": file_name,
                "n_tokens": n_tokens,
                "n_sequences": n_sequences,
            }
        ]
    )


def _to_batch(stream: _Stream, layout: _FileLayout) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(
        stream.ids, (0, -len(stream.ids) % length), constant_values=layout.pad_id
    )
    positions = (stream.starts % length).astype(np.int32)
    doc_starts = pa.StructArray.from_arrays(
        [stream.doc_ids, positions], ["doc_id", "position"]
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(padded, layout.id_type), length),
        pa.FixedSizeListArray.from_arrays(
            pa.array(np.arange(len(padded)) < len(stream.ids)), length
        ),
        pa.ListArray.from_arrays(
            np.searchsorted(stream.starts, np.arange(0, len(padded) + 1, length)),
            doc_starts,
        ),
    ]
    return pa.record_batch(columns, layout.schema())


def _from_batch(batch: pa.RecordBatch) -> _Stream:
    ids = batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
    doc_ids, positions = batch["documents"].flatten().flatten()
    row_indices = pc.list_parent_indices(batch["documents"]).to_numpy()
    return _Stream(
        ids.to_numpy(),
        doc_ids,
        row_indices * batch["input_ids"].type.list_size + positions.to_numpy(),
    )


def _document_rows(stream: _Stream, token_offset: int) -> pa.RecordBatch:
    bounds = np.append(stream.starts, len(stream.ids))
    columns = {
        "doc_id": stream.doc_ids,
        "start": token_offset + stream.starts,
        "n_tokens": np.diff(bounds),
        "token_bytes": binary_array(stream.ids.astype("<u4"), 4 * bounds).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)
