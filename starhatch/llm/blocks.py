"""Utilities for passing text between Spark and NumPy in size-bounded blocks.

Texts are never split across blocks, so task memory is proportional to the block size or to the longest text.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starhatch.llm.arrays import lengths_to_offsets, runs

BLOCK_BYTES = 128 << 10
BLOCK_ROWS = 4096


def bounded_slices(
    sizes: np.ndarray, max_size: int, most_rows: int = BLOCK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices within the size and row limits. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + most_rows)
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or of each struct's ``text`` field. Nulls have length 0."""
    texts = texts.field("text") if pa.types.is_struct(texts.type) else texts
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks based on the byte size of their ``text`` column."""
    for batch in batches:
        for rows in bounded_slices(byte_lengths(batch["text"]), max_bytes):
            yield batch[rows]


def make_text_udf(
    transform: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    return_type: str,
    max_bytes: int = BLOCK_BYTES,
    most_rows: int = BLOCK_ROWS,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a text column. ``transform`` takes a task's blocks and yields one array per block."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(
            texts[rows]
            for texts in batches
            for rows in bounded_slices(byte_lengths(texts), max_bytes, most_rows)
        )

    return arrow_udf(process_batches, return_type)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no key group spans two batches. The input must be sorted by the integer columns ``keys``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = runs(*(batch[key].to_numpy() for key in keys))[0][-1]
        if last_group_start or (
            pending and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode("utf-8", "replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def flatten_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and their offsets."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in texts])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    buffers = [
        None,
        offsets_buffer,
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class CharacterTable:
    """Lookup table from code points to non-negative integers, computed lazily once per distinct character."""

    def __init__(self, describe: Callable[[str], int]):
        self._describe = describe
        self._known = np.full(0x110000, -1, np.int32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._known.take(code_points)
        if values.min(initial=0) < 0:
            uncached = np.flatnonzero(np.bincount(code_points[values < 0]))
            self._known[uncached] = [
                self._describe(chr(code_point)) for code_point in uncached
            ]
            values = self._known.take(code_points)
        return values.view(np.uint32)
