"""Helpers for processing text with NumPy in bounded slices and joining results to source rows."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmirror.functions.names import columns
from shopmirror.llm.core.ragged import Ragged, changes

# Intermediate arrays use about 30x the text size. A text over this limit is never split.
SLICE_BYTES = 1 << 21


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def row_key() -> Column:
    """Build a non-null join key shared only by rows with the same ``doc_id`` and text."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row_key")


def pack_rows(documents: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(
        row_key(), F.struct(*columns(documents.columns)).alias("row")
    )


def text_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of each string or binary value."""
    if len(texts) == 0:
        return Ragged.of([], np.uint8)
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def binary_array(lists: Ragged) -> pa.Array:
    """Serialize each list as one Arrow binary value."""
    offsets = pa.py_buffer(lists.offsets * lists.values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(lists.values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def string_array(encoded: Ragged) -> pa.Array:
    """Convert each list of UTF-8 bytes to an Arrow string."""
    return binary_array(encoded).cast(pa.string())


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def column_to_array(table: pa.Table, name: str) -> pa.Array:
    """Combine the chunks of a table column into a single array."""
    return table[name].combine_chunks()


def slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about ``SLICE_BYTES`` bytes or elements."""
    is_list = pa.types.is_list(values.type)
    offsets = values.offsets.to_numpy() if is_list else text_bytes(values).offsets
    starts = np.flatnonzero(changes(offsets[:-1] // SLICE_BYTES)).tolist() or [0]
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def apply_in_slices(
    func: Callable[..., pa.Array], return_type: str, *cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``cols``, sized by the first column."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices(arrays[0]):
                yield func(*(array[row_slice] for array in arrays))

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for every reference.
    return F.arrow_udf(apply, return_type).asNondeterministic()(*cols)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map ``func``, which returns a dict of columns, over batch slices sized by ``text``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                yield pa.record_batch(func(batch[row_slice]))

    return df.mapInArrow(apply, schema)
