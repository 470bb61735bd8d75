"""Write token ids in training order as binary shards that a trainer reads sequentially.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed permutation assigns
each sequence a slot in the training order. The slot is computed from the sequence number alone, so no sort or lookup
table is needed. Each shard holds a contiguous range of slots, and a sequence's byte offset is its row number in the
shard times the stride.
"""

import hashlib
import json
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from starhatch.folders import resolve_hadoop_path
from starhatch.llm.arrays import (
    mix64,
    lengths_to_offsets,
    owners,
    random_keys,
    concat_ranges,
)
from starhatch.llm.blocks import to_binary_array, make_text_udf, flatten_utf8
from starhatch.llm.frames import (
    SHUFFLE_CLEANUP_SETTINGS,
    select_id_and_text,
    materialize_large,
)
from starhatch.llm.tokens import TOKEN_BLOCK_BYTES, CachingEncoder, Vocabulary
from starhatch.session import scoped_settings

FEISTEL_ROUNDS = 8
STREAM_SECTIONS = 1 << 17

_FRAGMENTS_SCHEMA = (
    "slot bigint, sequence_no bigint, place bigint, doc_id bigint, ids binary"
)
_INDEX_SCHEMA = (
    "slot bigint, sequence_no bigint, shard bigint, byte_offset bigint, n_tokens bigint, ids_crc32 bigint, "
    "doc_ids array<bigint>"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. Saved as ``manifest.json`` after all shards are written."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    padding_id: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def permute(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(count)`` determined by ``key``.

    A balanced Feistel network permutes a domain rounded up to the next power of four. Out-of-range results are fed
    through the network again (cycle-walking), which takes at most four passes on average.
    """
    half_bits = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = random_keys(
        FEISTEL_ROUNDS,
        int.from_bytes(hashlib.sha256(key.encode()).digest()[:8], "little"),
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= count]
    return slots.astype(np.int64)


def write_training_order(
    docs_df: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    permutation_key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    waves: int = 3,
) -> DataFrame:
    """Tokenize documents into ``shard-<number>.bin`` files in a new directory and return the sequence index.

    The index is also saved to ``index/`` and has one row per sequence: ``slot``, ``sequence_no`` (position in the
    stream), ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding), ``ids_crc32`` (checksum of its bytes) and
    ``doc_ids`` (source documents). Only the last sequence of the stream is padded, using the end token. The output
    depends on the rows and the permutation key, but not on input ordering or partitioning.

    Shards are written in ``waves`` passes, so executor disks hold only that fraction of the tokens at a time.
    Each task builds one shard in memory; for a very large corpus, use the largest shard size that fits in a task.

    Null or empty text produces only the end token, and long text spans as many sequences as needed. Duplicate rows
    and rows with a null id are written like any other, extra columns are ignored, and empty input produces a
    manifest and no shards.
    """
    # Qualify the path so that tasks and Spark resolve a path without a scheme to the same location.
    hadoop_fs, hadoop_path = resolve_hadoop_path(docs_df.sparkSession, output_dir)
    output_dir = hadoop_fs.makeQualified(hadoop_path).toString()
    filesystem, root = _resolve_filesystem(output_dir)
    if filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{output_dir} is not empty")
    tokens_df = _build_token_stream(docs_df, vocabulary)
    section_starts = _compute_section_starts(tokens_df)
    layout = ShardLayout(
        int(section_starts[-1]),
        sequence_length,
        sequences_per_shard,
        vocabulary.dtype.str,
        vocabulary.end_id,
    )
    filesystem.create_dir(f"{root}/index")
    wave_size = max(1, -(-layout.n_shards // waves))
    for start in range(0, layout.n_shards, wave_size):
        _write_wave(
            tokens_df,
            section_starts,
            layout,
            permutation_key,
            range(start, min(start + wave_size, layout.n_shards)),
            output_dir,
        )
    _write_atomically(output_dir, "manifest.json", json.dumps(asdict(layout)).encode())
    return docs_df.sparkSession.read.schema(_INDEX_SCHEMA).parquet(
        f"{output_dir}/index"
    )


def read_sequences(input_dir: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``start_slot``. Resuming takes one seek and does not require Spark."""
    filesystem, root = _resolve_filesystem(input_dir)
    with filesystem.open_input_stream(f"{root}/manifest.json") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    if start_slot >= layout.n_sequences:
        return
    first_shard, start_row = divmod(start_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.n_shards):
        with filesystem.open_input_file(f"{root}/{_shard_name(shard)}") as file:
            file.seek(start_row * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


def _build_token_stream(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document and assign it a stream ``section`` and a ``start`` offset within that section.

    Documents are ordered by hash to interleave the sources.
    """

    def encode(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = CachingEncoder(vocabulary)
        return (to_binary_array(*encoder.encode(texts)) for texts in blocks)

    token_ids = make_text_udf(encode, "binary", TOKEN_BLOCK_BYTES)("text")
    encoded_df = select_id_and_text(docs_df).select(
        "doc_id", xxhash64("doc_id", "text").alias("draw"), token_ids.alias("ids")
    )
    n_tokens = (octet_length("ids") / vocabulary.dtype.itemsize).cast("bigint")
    encoded_df = encoded_df.withColumns(
        {"section": pmod("draw", lit(STREAM_SECTIONS)), "n_tokens": n_tokens}
    )
    running_window = (
        Window.partitionBy("section")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialize_large(
        encoded_df.withColumn(
            "start", F.sum("n_tokens").over(running_window) - col("n_tokens")
        ).drop("draw")
    )


def _compute_section_starts(tokens_df: DataFrame) -> np.ndarray:
    totals = (
        tokens_df.groupBy("section").agg(F.sum("n_tokens").alias("n_tokens")).toArrow()
    )
    lengths = np.zeros(STREAM_SECTIONS, np.int64)
    lengths[totals["section"].to_numpy()] = totals["n_tokens"].to_numpy()
    return lengths_to_offsets(lengths)


def _write_wave(
    tokens_df: DataFrame,
    section_starts: np.ndarray,
    layout: ShardLayout,
    permutation_key: str,
    shards: range,
    output_dir: str,
) -> None:
    sequences_per_shard = layout.sequences_per_shard

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fragments = _split_into_fragments(
                batch, section_starts, layout, permutation_key
            )
            shard = fragments["slot"].to_numpy() // sequences_per_shard
            yield fragments.filter((shard >= shards.start) & (shard < shards.stop))

    # Slots are contiguous, so partition boundaries are known without sampling.
    partition_id = (expr(f"slot div {sequences_per_shard}") - shards.start).cast("int")
    fragments_df = tokens_df.mapInArrow(
        split_batches, _FRAGMENTS_SCHEMA
    ).repartitionById(len(shards), partition_id)
    index_df = fragments_df.mapInArrow(
        lambda batches: _write_shard(batches, layout, output_dir), _INDEX_SCHEMA
    )
    with scoped_settings(tokens_df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        index_df.write.mode("append").parquet(f"{output_dir}/index")


def _split_into_fragments(
    batch: pa.RecordBatch,
    section_starts: np.ndarray,
    layout: ShardLayout,
    permutation_key: str,
) -> pa.RecordBatch:
    """Split the documents in a batch at sequence boundaries."""
    seq_len = layout.sequence_length
    dtype = np.dtype(layout.dtype)
    data, offsets = flatten_utf8(batch["ids"])
    doc_starts = section_starts[batch["section"].to_numpy()] + batch["start"].to_numpy()
    fragment_counts = (
        (doc_starts + batch["n_tokens"].to_numpy() - 1) // seq_len
        - doc_starts // seq_len
        + 1
    )
    seq_idx = concat_ranges(doc_starts // seq_len, fragment_counts)
    doc_idx = owners(lengths_to_offsets(fragment_counts))
    fragment_starts = np.maximum(seq_idx * seq_len, doc_starts[doc_idx])
    token_ids = data.view(dtype)
    bounds = np.append(
        offsets[doc_idx] // dtype.itemsize + fragment_starts - doc_starts[doc_idx],
        len(token_ids),
    )
    return pa.record_batch(
        {
            "slot": permute(seq_idx, layout.n_sequences, permutation_key),
            "sequence_no": seq_idx,
            "place": fragment_starts % seq_len,
            "doc_id": batch["doc_id"].take(doc_idx),
            "ids": to_binary_array(token_ids, bounds),
        }
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout, output_dir: str
) -> Iterator[pa.RecordBatch]:
    """Assemble one shard from its fragments, write the file and yield its index rows."""
    sequences = np.full(
        (layout.sequences_per_shard, layout.sequence_length),
        layout.padding_id,
        layout.dtype,
    )
    sequence_numbers, token_counts = np.zeros((2, layout.sequences_per_shard), np.int64)
    doc_ids_by_row: dict[int, dict[int, int | None]] = {}
    for batch in batches:
        for slot, sequence_no, offset, doc_id, token_bytes in zip(
            *batch.to_pydict().values()
        ):
            shard, row = divmod(slot, layout.sequences_per_shard)
            token_ids = np.frombuffer(token_bytes, layout.dtype)
            sequences[row, offset : offset + len(token_ids)] = token_ids
            sequence_numbers[row] = sequence_no
            token_counts[row] += len(token_ids)
            doc_ids_by_row.setdefault(row, {})[offset] = doc_id
    rows = np.arange(len(doc_ids_by_row))
    _write_atomically(
        output_dir, _shard_name(shard), sequences[: len(rows)].data.cast("B")
    )
    yield pa.record_batch(
        {
            "slot": shard * layout.sequences_per_shard + rows,
            "sequence_no": sequence_numbers[rows],
            "shard": np.full(len(rows), shard),
            "byte_offset": rows * layout.stride,
            "n_tokens": token_counts[rows],
            "ids_crc32": [zlib.crc32(sequences[row]) for row in rows],
            "doc_ids": pa.array(
                [
                    [doc_id for _, doc_id in sorted(doc_ids_by_row[row].items())]
                    for row in rows
                ],
                pa.list_(pa.int64()),
            ),
        }
    )


def _write_atomically(
    output_dir: str, filename: str, content: bytes | memoryview
) -> None:
    """Write to a temporary file and rename it, so a failed or duplicate task attempt leaves no partial output file."""
    filesystem, root = _resolve_filesystem(output_dir)
    temp_path = f"{root}/_{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    filesystem.move(temp_path, f"{root}/{filename}")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if not urlparse(path).scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"
