"""Process Arrow batches of text with NumPy in blocks that fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import fields
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from tillroll.llm.columns import unique_column_name

Model = TypeVar("Model")
Kernel = Callable[[pa.Array], dict[str, pa.Array | np.ndarray]]

BLOCK_BYTES = 2**19
MAX_MODEL_BYTES = 2**28
NUM_CODE_POINTS = 0x110000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def block_slices(values: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slice strings or lists into blocks of whole values, exceeding ``size`` by at most one value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)[:-1]
    block_starts = np.flatnonzero(np.diff(offsets // size, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*block_starts, len(values)]))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, without copying it."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each newline-terminated, and the text offsets."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    )


def build_lowercase_table(keep: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Build a lowercase lookup table indexed by code point, with zero where ``keep`` is false."""
    code_points = np.arange(NUM_CODE_POINTS, dtype=np.uint32)
    characters = code_points.view("U1")
    table = np.where(keep(characters), code_points, 0)
    uppercase_points = np.flatnonzero(np.strings.isupper(characters) & (table > 0))
    table[uppercase_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_points
    ]
    return table


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of arrays after validating its size, and return a getter for tasks."""
    model_fields = {field.name: getattr(model, field.name) for field in fields(model)}
    validate_model_size(
        sum(getattr(value, "nbytes", 0) for value in model_fields.values())
    )
    model_cls = type(model)
    broadcast = spark.sparkContext.broadcast(model_fields)
    return lambda: model_cls(**broadcast.value)


def validate_model_size(size: int) -> None:
    """Raise ``ValueError`` if the model is too large for each task to hold in memory."""
    if size > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {size:,} bytes exceeds the limit of {MAX_MODEL_BYTES:,}"
        )


def add_kernel_columns(
    rows: DataFrame, values: Column, start: Callable[[], Kernel], columns: str
) -> DataFrame:
    """Add ``columns`` by applying a kernel to blocks of ``values``, without a shuffle.

    Each task calls ``start`` once to initialize its kernel. The other columns stay in the JVM.
    """
    schema = StructType.fromDDL(columns)
    names = schema.names

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = start()
        for batch in batches:
            for block in block_slices(batch):
                outputs = kernel(batch[block])
                yield pa.StructArray.from_arrays(
                    [outputs[name] for name in names], names
                )

    # Mark the UDF nondeterministic so a filter on its result doesn't evaluate it a second time.
    result = arrow_udf(apply_kernel, schema).asNondeterministic()(values)
    temp_col = unique_column_name(rows, "kernel_result")
    output_cols = {name: col(temp_col)[name] for name in names}
    return rows.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)
