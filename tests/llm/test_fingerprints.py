"""Test Order MinHash against a reference implementation and check its sensitivity to edits."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starhatch.llm.arrays import ODD_MULTIPLIER, mix64, random_keys, window_hashes
from starhatch.llm.fingerprints import OrderMinHash, with_fingerprints
from tests.llm.corpus import (
    replace_random_words,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)

HIGH_PRECISION_MINHASH = OrderMinHash(coordinates=512)


def likeness(left, right):
    left_sig, right_sig = (
        np.frombuffer(raw, "<u4")
        for raw in HIGH_PRECISION_MINHASH.signatures(
            pa.array([left, right])
        ).to_pylist()
    )
    return np.mean(left_sig == right_sig)


def reference_signature(text, minhash):
    kmers = window_hashes(np.array(list(map(ord, text))), minhash.k)
    counts, indexed_kmers = Counter(), []
    for kmer in kmers.tolist():
        indexed_kmers.append(kmer >> 32 << 32 | counts[kmer])
        counts[kmer] += 1
    hashes = mix64(np.array(indexed_kmers, np.uint64)).tolist()
    signature = b""
    for key in random_keys(minhash.coordinates, minhash.seed).tolist():
        ranked = sorted(
            range(len(hashes)), key=lambda index: hashes[index] * (key | 1) % 2**32
        )
        digest = np.zeros(1, np.uint64)
        for index in sorted(ranked[: minhash.tuple_size]):
            digest = mix64(digest * ODD_MULTIPLIER + kmers[index])
        signature += digest.astype("<u4").tobytes()
    return signature


@pytest.mark.parametrize(
    "kind", [OrderMinHash(), OrderMinHash(k=3, tuple_size=3, coordinates=8, seed=5)]
)
def test_signatures_match_reference(kind):
    texts = [
        generate_text(1, 10),
        "ab" * 40,
        generate_text(2, 900),
        generate_text(3, 900)[: 2048 + kind.k],
    ]
    assert kind.signatures(pa.array(texts)).to_pylist() == [
        reference_signature(text, kind) for text in texts
    ]


def test_similarity_decreases_with_edit_count():
    text = generate_text(0, 400)
    scores = [
        likeness(text, replace_random_words(text, 1, num_edits))
        for num_edits in (0, 5, 30, 100, 400)
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[-1] < 0.02


def test_similarity_depends_on_kmer_order_and_frequency():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    assert likeness(first + second, second + first) == pytest.approx(0.5, abs=0.1)
    assert likeness(first, first * 4) < 0.15


def test_computes_fingerprints_for_edge_case_rows(spark):
    minhash = OrderMinHash()
    fingerprinted_df = with_fingerprints(make_corpus_df(spark, make_edge_case_rows()))
    rows = fingerprinted_df.withColumn(
        "same", minhash.likeness("fingerprint", "fingerprint")
    ).collect()
    signatures = {row.doc_id: bytes(row.fingerprint) for row in rows}
    assert [(len(row.fingerprint), row.same) for row in rows] == [(256, 1.0)] * len(
        make_edge_case_rows()
    )
    assert (
        signatures[1] == signatures[2]
        and signatures[7] == signatures[8]
        and len(set(signatures.values())) == len(signatures) - 2
    )
    pairs_df = spark.createDataFrame(
        [(signatures[6], signatures[7]), (signatures[6], None)],
        "one binary, other binary",
    )
    assert [
        row[0] for row in pairs_df.select(minhash.likeness("one", "other")).collect()
    ] == [0, 0]
    assert with_fingerprints(make_corpus_df(spark, [])).collect() == []
