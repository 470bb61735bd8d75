"""Tests for secret scanning, compared with a brute-force regex scan. All credentials are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhatch.llm import jobs
from starhatch.llm.secret_scan import (
    DEFAULT_RULES,
    drop_secrets,
    find_secrets,
    mask_secrets,
)
from starhatch.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.corpus import make_corpus_df, make_edge_case_rows
from tests.support import to_multiset

HEX = "0123456789abcdef" * 2
PATTERNS = [
    "abc",
    "a(b|cc)?ab",
    "(?i)AB[a-c]+CA",
    "(ab){2,}c",
    "a.b|bca",
    r"\bab?c*aa",
    "é[^a]bca",
    "(a)\\1bc(?!a)a?",
]
LEAKS = [
    (101, f'😀 API_Key" = "{HEX}" end'),
    (102, "AKIA" + "X" * 12 + " AKIA" + "X" * 11),
    (103, "see https://user:not-real@host.example/ and ghp_" + "x" * 36),
    (
        104,
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
    ),
]
NEAR_MISSES = [
    (201, "password: short"),
    (202, HEX[1:]),
    (203, "paſſword=abcdefghij toKen\t=abcdefghij"),
]


def reference_spans(text):
    spans = [
        (rule.kind, *match.span(0 if rule.kind == "assign" else rule.group))
        for rule in DEFAULT_RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("source", PATTERNS + [rule.pattern for rule in DEFAULT_RULES])
@settings(deadline=None, max_examples=25)
@given(data=st.data())
def test_trigram_index_has_no_false_negatives(source, data):
    pattern = re.compile(source, re.ASCII)
    match_strategy = st.from_regex(pattern, alphabet=st.characters(max_codepoint=255))
    texts = data.draw(
        st.lists(
            match_strategy | st.text("abcAé ", max_size=12), min_size=1, max_size=5
        )
    )
    candidates = TrigramIndex(pa.array(texts)).candidates(build_trigram_query(pattern))
    assert candidates >= {
        row_index for row_index, text in enumerate(texts) if pattern.search(text)
    }


def test_trigram_index_prunes_candidates_unless_rule_has_no_trigrams():
    queries = {
        rule.kind: build_trigram_query(re.compile(rule.pattern, re.ASCII))
        for rule in DEFAULT_RULES
    }
    index = TrigramIndex(
        pa.array(["a TOKEN", "tok", "en", None, "apikey", "pass word"])
    )
    assert index.candidates(queries["assign"]) == {0, 4}
    assert [kind for kind, query in queries.items() if query == MATCH_ALL] == ["hex"]
    assert index.candidates(MATCH_ALL) == set(range(6))


def test_finds_drops_and_masks_secrets(spark):
    clean_rows = make_edge_case_rows() + NEAR_MISSES
    docs_df = make_corpus_df(spark, clean_rows + LEAKS)
    spans_by_doc = {
        row.doc_id: list(map(tuple, row.secrets))
        for row in find_secrets(docs_df).collect()
        if row.secrets
    }
    assert spans_by_doc == {
        101: [("assign", 2, 46), ("hex", 14, 46)],
        102: [("access", 0, 16)],
        103: [("url_password", 17, 25), ("github_token", 44, 84)],
        104: [("private_key", 0, 74)],
    }
    assert to_multiset(drop_secrets(docs_df)) == to_multiset(
        make_corpus_df(spark, clean_rows)
    )
    masked = [
        '😀 API_Key" = "*" end',
        "* AKIA" + "X" * 11,
        "see https://user:*@host.example/ and *",
        "*",
    ]
    assert to_multiset(mask_secrets(docs_df, mask="*")) == to_multiset(
        make_corpus_df(spark, clean_rows + list(enumerate(masked, 101)))
    )
    assert find_secrets(make_corpus_df(spark, [])).collect() == []


def test_masks_all_secrets_in_large_document(spark):
    (row,) = mask_secrets(
        make_corpus_df(spark, [(1, "é token=not-a-real-one\n" * 100_000)]), mask="*"
    ).collect()
    assert row.text.splitlines() == ["é token=*"] * 100_000


def test_secrets_job_includes_key_name_in_assignment_span(spark, tmp_path):
    rows = [
        (1, f"😀 Token = '{HEX}' password=7_chars passwd:AKIA{'X' * 12} ftp://a:b@c"),
        (2, None),
    ]
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:2:43,hex:11:43,assign:62:85,access:69:85"
    assert sorted(jobs.document_secrets(spark, str(tmp_path)).collect()) == [
        (
            1,
            2,
            1,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},url_password:94:95",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_secrets_job_matches_full_scan_of_sample_corpus(spark, catalog_dir):
    expected = []
    for doc in jobs.read_corpus_table(spark, catalog_dir).collect():
        spans = reference_spans(doc.text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(jobs.document_secrets(spark, catalog_dir)) == to_multiset(
        expected
    )
