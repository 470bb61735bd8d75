"""Tests for tokenization, sequence packing, and writing shards in training order."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starhatch.llm import jobs, packing
from starhatch.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack_pieces,
)
from starhatch.llm.tokens import CachingEncoder, Vocabulary
from starhatch.llm.training_order import permute, read_sequences, write_training_order
from tests.llm.corpus import make_corpus_df, make_edge_case_rows

vocabulary = cache(Vocabulary.load)
encoder = cache(lambda: CachingEncoder(vocabulary()))
tokenizer = cache(lambda: Tokenizer.from_str(vocabulary().definition))

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "é",
    "à",
    "1",
    "!",
    "😀",
]


def plain_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids + [0]


def reference_sequence_lengths(lengths, capacity):
    """Pack pieces one at a time using best-fit decreasing and return the sorted sequence lengths."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            seq_length for seq_length in seq_lengths if seq_length + length <= capacity
        ]
        if candidates:
            seq_lengths[seq_lengths.index(max(candidates))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def get_sequence_lengths(rows):
    """Return the sorted sequence lengths, asserting that piece offsets and sequence IDs are contiguous."""
    seq_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])
            | st.text(max_size=3)
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = encoder().encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_bpe_vocab = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=49407
    )
    ids, _ = CachingEncoder(word_bpe_vocab).encode(pa.array(["Hello  World", None]))
    expected = (
        Tokenizer.from_str(word_bpe_vocab.definition)
        .encode("Hello  World", add_special_tokens=False)
        .ids
    )
    assert not word_bpe_vocab.encodes_by_word
    assert ids.tolist() == [*expected, 49407, 49407]


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_packing_plan_matches_reference_best_fit_decreasing(lengths):
    seq_lengths = Counter()
    for placement in best_fit_decreasing(Counter(lengths), 16):
        for piece_index in range(placement.count):
            seq_index, position = divmod(piece_index, placement.per_sequence)
            assert (
                seq_lengths[placement.first_sequence + seq_index]
                == placement.first_offset + position * placement.length
            )
            seq_lengths[placement.first_sequence + seq_index] += placement.length
    assert sorted(seq_lengths.values()) == reference_sequence_lengths(lengths, 16)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(
            best_fit_decreasing(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_packing_round_trips_edge_case_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SALT", 50)
    packed_df = pack_pieces(
        tokenize_and_split(
            make_corpus_df(spark, make_edge_case_rows()), vocabulary(), 256
        ),
        256,
    )
    rows = packed_df.collect()
    assert get_sequence_lengths(rows) == reference_sequence_lengths(
        [row.length for row in rows], 256
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in rows
    )
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        ids = plain_ids(text)
        bounds = [0, *reversed(range(len(ids), 0, -256))]
        for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected[(doc_id, piece, start, *ids[start:end])] += 1
    assert actual == expected


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length int, `offset` string"
    packed_df = pack_pieces(
        make_corpus_df(spark, [(1, 0, 5, "old"), (2, 0, 3, "old")], schema), 8
    )
    assert sorted(
        (row.sequence_id, row.offset, row.row) for row in packed_df.collect()
    ) == [(0, 0, "row"), (0, 5, "row")]
    assert (
        pack_pieces(tokenize_and_split(make_corpus_df(spark, []), vocabulary())).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_corpus_df(spark, [(1, 0, 9, ""), (2, 0, None, "")], schema), 8)


def test_packing_job_covers_every_sample_document(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    token_ids = {
        row.doc_id: plain_ids(row.text)
        for row in jobs.read_corpus_table(spark, data_dir).collect()
    }
    rows = jobs.packed_sequences(spark, data_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    assert sum(row.length for row in rows) == sum(map(len, token_ids.values()))
    assert get_sequence_lengths(rows) == reference_sequence_lengths(
        [row.length for row in rows], 2048
    )


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 4097])
def test_permute_is_bijective(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_permutations_are_uncorrelated_and_deterministic_per_key():
    indices = np.arange(20_000)
    permuted_a = permute(indices, len(indices), "one")
    permuted_b = permute(indices, len(indices), "other")
    assert (
        np.abs(np.corrcoef([indices, permuted_a, permuted_b]) - np.eye(3)).max() < 0.03
    )
    assert (permute(indices[500:510], len(indices), "one") == permuted_a[500:510]).all()


def test_shards_round_trip_edge_case_documents_and_resume_from_any_slot(
    spark, tmp_path
):
    docs_df = make_corpus_df(spark, make_edge_case_rows())
    output_dir = str(tmp_path / "first run")
    index = sorted(
        write_training_order(
            docs_df, output_dir, vocabulary(), "key", 128, 300, waves=2
        ).collect()
    )
    sequences = list(read_sequences(output_dir))
    assert [(row.slot, row.ids_crc32) for row in index] == list(
        enumerate(map(zlib.crc32, sequences))
    )
    assert all(
        (row.shard, row.byte_offset) == (row.slot // 300, row.slot % 300 * 256)
        for row in index
    )
    assert sum(row.n_tokens < 128 for row in index) <= 1

    actual_docs = [[]]
    doc_ids_by_position = defaultdict(set)
    expected_docs = [plain_ids(text) for _, text in make_edge_case_rows()]
    for row in sorted(index, key=lambda row: row.sequence_no):
        first_doc_position = len(actual_docs)
        for token in sequences[row.slot][: row.n_tokens].tolist():
            actual_docs[-1].append(token)
            doc_ids_by_position[len(actual_docs)].add(
                row.doc_ids[len(actual_docs) - first_doc_position]
            )
            if token == 0 and actual_docs[-1] in expected_docs:
                actual_docs.append([])
    restored = Counter(
        (*doc_ids_by_position[position], *ids)
        for position, ids in enumerate(actual_docs[:-1], 1)
    )
    assert restored == Counter(
        (doc_id, *plain_ids(text)) for doc_id, text in make_edge_case_rows()
    )

    for slot in (299, 300, len(index) - 1, len(index)):
        assert list(map(zlib.crc32, read_sequences(output_dir, slot))) == [
            row.ids_crc32 for row in index[slot:]
        ]
    write_training_order(
        docs_df.repartition(3),
        str(tmp_path / "second"),
        vocabulary(),
        "key",
        128,
        300,
        waves=1,
    )
    for shard in Path(output_dir).glob("*.bin"):
        assert shard.read_bytes() == (tmp_path / "second" / shard.name).read_bytes()


def test_empty_corpus_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    assert (
        write_training_order(
            make_corpus_df(spark, []), str(tmp_path), vocabulary()
        ).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_training_order(make_corpus_df(spark, []), str(tmp_path), vocabulary())
