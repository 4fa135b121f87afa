"""Read and write one text file per log on a mounted file system, using direct file I/O in Spark tasks.

A fleet has about as many logs as machines, and most are small. Spark's text writer spawns several processes per file
to set permissions, and the application then moves, lists and tracks each file individually. Here tasks write their
files in place, and the ``_index`` table maps each block of complete lines to a file and byte range.
"""

import os
from collections.abc import Iterator
from urllib.parse import quote, quote_plus

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode_outer, shiftleft, struct

from fleetlens.functions.scalars import or_default
from fleetlens.sources import files

_FILE_KEYS = ["folder", "source"]
_INDEX_PATH = "_index/blocks"
_INDEX_SCHEMA = (
    "folder string, source string, name string, part bigint, start bigint, size bigint"
)
# Target input size per read task.
_BYTES_PER_TASK = 16 << 20
# Number of bits reserved for an offset within one part file.
_POSITION_BITS = 40


def write_logs(lines_df: DataFrame, path: str) -> None:
    """Write deduplicated, sorted ``(folder, source, line_no, line)`` rows, splitting large logs into part files."""
    root = files.mounted_path(lines_df.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        prev_log_key = None
        offset = 0
        for batch in filter(len, _deduplicate_sorted_batches(batches)):
            index_rows = []
            for log_key, text in _iter_log_texts(batch):
                name = _part_file_path(log_key, partition_id)
                offset = offset if log_key == prev_log_key else 0
                _write_at(f"{root}/{name}", offset, text)
                index_rows.append(
                    log_key
                    | {
                        "name": name,
                        "part": partition_id,
                        "start": offset,
                        "size": len(text),
                    }
                )
                prev_log_key, offset = log_key, offset + len(text)
            yield pa.RecordBatch.from_pylist(index_rows)

    normalized_df = lines_df.fillna("", _FILE_KEYS).select(
        *_FILE_KEYS, "line_no", col("line").cast("binary")
    )
    sorted_df = normalized_df.repartitionByRange(
        *_FILE_KEYS, "line_no"
    ).sortWithinPartitions(*normalized_df.columns)
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{path}/{_INDEX_PATH}"
    )


def is_indexed(spark: SparkSession, path: str) -> bool:
    return files.mounted_path(spark, path) is not None and files.exists(
        spark, f"{path}/{_INDEX_PATH}"
    )


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the indexed files as ``(folder, source, block, line_no, line)`` rows, partitioned by block."""
    root = files.mounted_path(spark, path)

    @arrow_udf("array<binary>")
    def read_block_lines(
        names: pa.Array, offsets: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        byte_ranges = zip(names.to_pylist(), offsets.to_pylist(), sizes.to_pylist())
        texts = [
            _read_at(f"{root}/{name}", offset, size)[:-1]
            for name, offset, size in byte_ranges
        ]
        return pc.split_pattern(pa.array(texts, pa.binary()), b"\n")

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/{_INDEX_PATH}")
    (total_bytes,) = index_df.select(or_default(F.sum("size"), 0)).first()
    num_partitions = max(
        total_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    block_keys = (*_FILE_KEYS, "block")
    blocks_df = index_df.repartition(num_partitions).select(
        *_FILE_KEYS,
        struct("part", "start").alias("block"),
        read_block_lines("name", "start", "size").alias("lines"),
    )
    # Shuffle each block as a single row so that downstream per-block operations avoid shuffling individual lines.
    sorted_df = blocks_df.repartition(num_partitions, *block_keys).sortWithinPartitions(
        *block_keys
    )
    lines_df = sorted_df.select(
        *block_keys, posexplode_outer("lines").alias("position", "line")
    )
    line_no = (
        shiftleft("block.part", _POSITION_BITS) + col("block.start") + col("position")
    )
    return lines_df.select(
        *block_keys, line_no.alias("line_no"), col("line").cast("string")
    )


def _run_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of rows that differ from the previous row, using null-safe comparison."""
    row_changed = np.zeros(len(batch) - 1, bool)
    for column in batch.columns:
        previous, current = column[:-1], column[1:]
        value_changed = pc.coalesce(
            pc.not_equal(previous, current),
            pc.or_(previous.is_valid(), current.is_valid()),
        )
        row_changed |= value_changed.to_numpy(zero_copy_only=False)
    return np.append(True, row_changed)


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows across sorted batches. Unlike ``distinct``, this needs no hash table of all the task's lines."""
    prev_tail = []
    for batch in filter(len, batches):
        yield batch.filter(
            _run_start_mask(pa.concat_batches([*prev_tail, batch]))[len(prev_tail) :]
        )
        prev_tail = [batch[-1:]]


def _iter_log_texts(batch: pa.RecordBatch) -> Iterator[tuple[dict, bytes]]:
    """Iterate over the logs in a sorted batch, pairing each key (folder and source) with its concatenated lines."""
    log_keys = batch.select(_FILE_KEYS)
    lines = batch["line"].fill_null(b"")
    start_indices = np.flatnonzero(_run_start_mask(log_keys))
    lines_by_log = pa.LargeListArray.from_arrays(
        np.append(start_indices, len(batch)), lines
    )
    texts = pc.binary_join(lines_by_log, pa.scalar(b"\n", lines.type))
    return zip(
        log_keys.take(start_indices).to_pylist(),
        (text + b"\n" for text in texts.to_pylist()),
    )


def _part_file_path(log_key: dict, partition_id: int) -> str:
    """Return a part file's relative path, matching Spark's partition layout for URL-encoded folder and source."""

    def escape_partition_value(value: str) -> str:
        return (
            quote(quote_plus(value, safe="*").replace("~", "%7E"), safe="+")
            or "__HIVE_DEFAULT_PARTITION__"
        )

    return f"folder={escape_partition_value(log_key['folder'])}/source={escape_partition_value(log_key['source'])}/part-{partition_id:05d}.txt"


def _write_at(path: str, offset: int, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    # Every task attempt writes the same bytes at the same offsets, so no attempt may truncate the file.
    with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
        file.seek(offset)
        file.write(data)


def _read_at(path: str, offset: int, size: int) -> bytes:
    with open(path, "rb") as file:
        file.seek(offset)
        data = file.read(size)
    if len(data) < size:
        raise EOFError(f"{path} is shorter than its index says")
    return data
