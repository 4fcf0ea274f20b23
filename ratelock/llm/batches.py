"""Helpers for processing Arrow batches with NumPy inside Spark tasks, using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratelock.session import add_package_to_worker_path, set_defaults

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 2**20


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and let local Python workers import this package without installing it."""
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})
    add_package_to_worker_path(spark)


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's non-empty Arrow batches.

    `func` must yield dicts mapping column names to lists, NumPy arrays or Arrow arrays.
    """
    configure_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply `func` to chunks of about 1 MiB of text, split on row boundaries.

    Columns in `schema` that `func` does not return are passed through.
    """

    def process_partition(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            end_offsets = np.cumsum(
                pc.binary_length(batch[text_col]).to_numpy(), dtype=np.int64
            )
            for start, stop in pairwise(
                [*find_run_starts(end_offsets // _SLICE_BYTES), batch.num_rows]
            ):
                chunk = batch.slice(start, stop - start)
                yield dict(zip(chunk.schema.names, chunk.columns)) | func(chunk)

    return map_partitions(df, process_partition, schema)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, with the total size as the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_strings(column: pa.Array) -> list[bytes]:
    """Return a string column's values as raw UTF-8 bytes, without decoding them."""
    return column.cast(pa.large_binary()).to_pylist()


def byte_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets (the inverse of `to_list_array`). Null lists are treated as empty."""
    return list_array.flatten(), sizes_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its published constants."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class WordBuffer:
    """A contiguous buffer of words from several texts, split on ASCII whitespace and each followed by one space.

    Word `i` starts at `data[starts[i]]`, and text `t` spans word indices `first[t]` to `first[t + 1]` (exclusive).
    """

    def __init__(self, texts: list[bytes]) -> None:
        raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        is_space = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
        prev_is_space = np.concatenate([[True], is_space[:-1]])
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self.first = np.searchsorted(
            np.flatnonzero(prev_is_space & ~is_space), text_starts
        )
        self.data = np.where(is_space, np.uint8(0x20), raw)[~(is_space & prev_is_space)]
        self.starts = np.concatenate([[0], np.flatnonzero(self.data == 0x20) + 1])

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    def array(self) -> pa.Array:
        """Return all words as an Arrow array, each with its trailing space."""
        return byte_slices(self.data, self.starts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
        chunk_offsets = sizes_to_offsets((np.diff(self.starts) + 7) // 8)
        word_indices = offsets_to_parent_indices(chunk_offsets)
        byte_offsets = self.starts[word_indices] + 8 * (
            np.arange(len(word_indices)) - chunk_offsets[word_indices]
        )
        remaining_bytes = (self.starts[1:][word_indices] - byte_offsets).astype(
            np.uint64
        )
        sliding_windows = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        chunk_values = sliding_windows[byte_offsets] << 8 * (
            8 - np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            _splitmix64_finalise(_splitmix64_finalise(chunk_values) + remaining_bytes),
            chunk_offsets[:-1],
        )

    def joined(self, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the space-joined words in each `[start, stop)` range. Ranges must be non-empty."""
        data = self.data.tobytes()
        return [
            data[lo:hi]
            for lo, hi in zip(
                self.starts[start].tolist(), (self.starts[stop] - 1).tolist()
            )
        ]
