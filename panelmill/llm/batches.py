"""Helpers for running NumPy code over a task's texts in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from panelmill.llm.arrays import lengths_to_offsets

# Small enough for a slice's arrays to fit in the CPU cache.
SLICE_BYTES = 512 << 10
# Per-row overhead, so that many empty texts do not form one oversized slice.
_ROW_BYTES = 256


def broadcast_with_code[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a size-bounded object with its code, which need not be installed on executors."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


class _PickledPayload(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_slices` to its ``text`` column."""
    for batch in batches:
        for rows in iter_slices(batch["text"], max_bytes):
            yield batch[rows]


def map_text(
    text: Column | str,
    func: Callable[..., pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
    beside: Sequence[str] = (),
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF, sending only ``text`` and ``beside`` to Python."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in every filter on its result.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()(
        sanitize_text(text), *beside
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    binary_texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    start = np.frombuffer(offsets_buffer, np.int64)[binary_texts.offset]
    return np.frombuffer(data_buffer, np.uint8)[start : start + offsets[-1]], offsets


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists_by_row(rows: np.ndarray, n_rows: int, values: pa.Array) -> pa.ListArray:
    """Group values into one list per row. ``rows`` holds their row indices and must be sorted."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
