"""Arrow batches as numpy arrays, for functions given to ``mapInArrow``."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text that are turned into numpy arrays at once; a longer text goes alone.
PART_BYTES = (1 << 21) - 1
#: The same for steps that hash words, which take some hundred bytes of memory for each byte of text.
WORDS_BYTES = (1 << 19) - 1


def free_memory() -> None:
    """Give memory that is no longer used back to the system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):  # the second one is also numpy's and Python's
        pool.release_unused()


#: What this Python worker remembers from task to task, and the step that it does so for.
_caches: list = []
_current = {"step": ""}


def step_cache(size: int) -> Callable:
    """``lru_cache`` for a function whose results are only worth keeping within a step."""

    def wrap(function: Callable) -> Callable:
        cached = lru_cache(maxsize=size)(function)
        _caches.append(cached)
        return cached

    return wrap


def begin_step(step: str) -> None:
    """Forget what was remembered for any other step."""
    if step != _current["step"]:
        for cached in _caches:
            cached.cache_clear()
        gc.collect()
        free_memory()
        _current["step"] = step


def map_batches(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow``, after which a worker gives back its free memory: it waits for its next task beside others that work."""
    name = f"{step.__module__}.{step.__qualname__}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_step(name)
        yield from step(batches)
        free_memory()

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, and the offset of each value and of the end; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return content, at - at[0]


def text_parts(column: pa.Array, size: int = PART_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column in parts of about ``size`` bytes: the rows, their bytes and offsets."""
    data, offsets = utf8(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Batches sorted by ``keys``, regrouped into tables that never cut a group in two."""
    held: list[pa.RecordBatch] = []

    def row(batch: pa.RecordBatch, i: int) -> tuple:
        return tuple(batch.column(k)[i].as_py() for k in keys)

    for batch in batches:
        if not batch.num_rows:
            continue
        last = row(batch, batch.num_rows - 1)
        if held and row(held[-1], 0) != row(batch, 0):
            yield pa.Table.from_batches(held)
            held = []
        other = np.zeros(batch.num_rows, bool)
        for key, value in zip(keys, last, strict=True):
            other |= batch.column(key).to_numpy(zero_copy_only=False) != value
        cut = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
