"""Pack whole documents into training sequences using best-fit-decreasing bin packing.

Pieces of equal length are interchangeable, as are identically filled sequences. The packing plan therefore depends
only on the histogram of piece lengths, whose size is bounded by the capacity. Spark counts, ranks and assigns the
pieces, and the result is equivalent to a single best-fit-decreasing pass over the whole corpus.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from starhatch.llm.arrays import lengths_to_offsets, owners, concat_ranges
from starhatch.llm.blocks import to_binary_array, iter_text_blocks
from starhatch.llm.frames import select_id_and_text, materialize_large
from starhatch.llm.tokens import TOKEN_BLOCK_BYTES, CachingEncoder, Vocabulary
from starhatch.operators.joins import lookup_join

PIECES_PER_SALT = 2048

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Placement(NamedTuple):
    """Assigns ``count`` equal-length pieces, from ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence ids indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequences: range) -> None:
        """Register a range of sequences that each have ``free_space`` tokens of capacity left."""
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(free_space, sequences)`` for ``length`` in one tree descent, or None if nothing fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._ranges[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``counts[length]`` pieces of each length, longest first, each to the fullest sequence it fits in.

    A sequence that receives a piece remains the best fit for that length until no more fit, followed by the other
    sequences in its range, so one tree lookup places many pieces. Each length adds at most three ranges, so the
    size of the result is bounded by the capacity regardless of the number of pieces.
    """
    open_sequences = OpenSequences(capacity)
    placements = []
    next_id = 0
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_left := counts[length] - n_placed:
            best_fit = open_sequences.take_tightest(length)
            free_space, sequences = best_fit or (
                capacity,
                range(next_id, next_id - (-n_left // (capacity // length))),
            )
            next_id = max(next_id, sequences.stop)
            per_sequence = free_space // length
            count = min(n_left, per_sequence * len(sequences))
            placements.append(
                Placement(
                    length,
                    n_placed,
                    count,
                    sequences.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_filled, remainder = divmod(count, per_sequence)
            n_used = n_filled + (remainder > 0)
            open_sequences.add(free_space - per_sequence * length, sequences[:n_filled])
            open_sequences.add(
                free_space - remainder * length, sequences[n_filled:n_used]
            )
            open_sequences.add(free_space, sequences[n_used:])
            n_placed += count
    return placements


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens; only the first piece may be shorter.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document,
    ``length``, and ``ids`` as little-endian 32-bit integers. Every document ends with the end-of-document token, so a
    null or empty text yields one piece of length 1. Duplicate rows and rows with a null id are processed like any
    other, and other columns are ignored.
    """

    def split_into_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(vocabulary)
        for block in iter_text_blocks(batches, TOKEN_BLOCK_BYTES):
            token_ids, offsets = encoder.encode(block["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_index = owners(lengths_to_offsets(piece_counts))
            piece_index = concat_ranges(0, piece_counts)
            bounds = np.append(
                0,
                offsets[doc_index + 1]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_index],
                    "length": np.diff(bounds),
                    "ids": to_binary_array(token_ids.astype("<u4"), bounds),
                }
            )

    return select_id_and_text(docs).mapInArrow(split_into_pieces, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    key_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Pieces of equal ``length`` are ordered using ``key_cols``, so the result does not depend on partitioning.
    Duplicate rows are packed separately. Existing columns with the new names are replaced, and empty input gives
    empty output. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    rows = materialize_large(
        pieces.select(
            col("length").cast("bigint").alias("length"),
            struct(*key_cols).alias("identity"),
            struct("*").alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    plan = np.array(best_fit_decreasing(counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, plan.T)))
    )
    assigned = (
        _rank_within_length(rows, counts, capacity)
        .join(broadcast(placements), "length")
        .withColumn("turn", col("rank") - col("first_rank"))
        .filter(col("turn").between(0, col("count") - 1))
    )
    sequence_id = expr("first_sequence + turn div per_sequence")
    offset = expr("first_offset + turn % per_sequence * length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "length")))
    token_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)")
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def _rank_within_length(
    pieces: DataFrame, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each length.

    Frequent lengths are salted to avoid skew. Each salt is ranked separately, then offset by the preceding row count.
    """
    salts_by_length = [
        1 + counts.get(length, 0) // PIECES_PER_SALT for length in range(capacity + 1)
    ]
    n_salts = from_json(lit(str(salts_by_length)), "array<bigint>")[
        col("length").cast("int")
    ]
    salted = pieces.withColumn("salt", pmod(xxhash64("identity"), n_salts))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("identity")) - 1
    )
    return lookup_join(salted, salt_offsets, ["length", "salt"]).withColumn(
        "rank", col("before") + local_rank
    )
