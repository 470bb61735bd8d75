"""Detect and mask credentials in text.

The trigram index is partitioned by document: each task indexes its input one segment at a time, intersects the
posting lists for each rule, and runs the rule's regex only on the candidate texts. A rule with no required trigrams
runs on every text. No shuffle is needed, and each additional rule costs little more than scanning its candidates.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, size

from starhatch.llm.blocks import strings, make_text_udf
from starhatch.llm.trigrams import SEGMENT_ROWS, TrigramIndex, build_trigram_query

SEGMENT_BYTES = 512 << 10

_Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class Rule:
    """A regex rule that detects one kind of secret.

    The secret is capture ``group`` of each leftmost, non-overlapping match, and must have at least ``min_length``
    characters. With ``whole_match``, the reported span covers the full match, such as a name and its value.
    Masking always replaces only the group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}KEY-----",
    ),
    Rule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_api_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("json_web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer_token", r"(?i)\bauthorization: *bearer +([A-Za-z0-9._~+/=-]+)", 1, 16),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", 1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def secret_spans(text: Column | str, rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Return all secrets in a text as an array of (``kind``, ``start``, ``end``), ordered by start, then by rule.

    Offsets are zero-based code point indices, and the end is exclusive. Spans of different kinds may overlap. Null
    or empty text returns an empty array. Character classes such as ``\\w`` and case folding are ASCII-only.
    """
    scan_segment = _make_segment_scanner(rules)

    def scan_segments(segments: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(scan_segment(segment), _SPANS_TYPE) for segment in segments)

    return make_text_udf(
        scan_segments,
        "array<struct<kind: string, start: int, end: int>>",
        SEGMENT_BYTES,
        SEGMENT_ROWS,
    )(text)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add or replace ``secrets`` with the ``secret_spans`` of ``text``. Preserves all rows, including duplicates."""
    return docs.withColumn("secrets", secret_spans("text", rules))


def drop_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Filter out rows whose text contains a secret. Rows with null or empty text are kept."""
    return docs.filter(size(secret_spans("text", rules)) == 0)


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``. Overlapping secrets share one mask, and null text stays null."""
    scan_segment = _make_segment_scanner(
        [replace(rule, whole_match=False) for rule in rules]
    )

    def mask_spans(text: str, spans: list[_Span]) -> str:
        unmasked_parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                unmasked_parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*unmasked_parts, text[cursor:]])

    def mask_segments(segments: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for segment in segments:
            texts_with_spans = zip(strings(segment), scan_segment(segment))
            yield pa.array(
                [
                    mask_spans(text, spans) if spans else None
                    for text, spans in texts_with_spans
                ],
                pa.string(),
            )

    masked_text = make_text_udf(mask_segments, "string", SEGMENT_BYTES, SEGMENT_ROWS)(
        "text"
    )
    return docs.withColumn("text", coalesce(masked_text, "text"))


def _make_segment_scanner(
    rules: Sequence[Rule],
) -> Callable[[pa.Array], list[list[_Span]]]:
    """Build a function that indexes a segment and returns each text's secret spans, ordered by start, then by rule."""
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    queries = [build_trigram_query(pattern) for pattern in patterns]

    def scan_segment(segment: pa.Array) -> list[list[_Span]]:
        index = TrigramIndex(segment)
        texts = strings(segment)
        spans_by_row: list[list[_Span]] = [[] for _ in texts]
        for rule, pattern, query in zip(rules, patterns, queries):
            for row in index.candidates(query):
                spans_by_row[row] += [
                    (rule.kind, *match.span(0 if rule.whole_match else rule.group))
                    for match in pattern.finditer(texts[row])
                    if match.end(rule.group) - match.start(rule.group)
                    >= rule.min_length
                ]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    return scan_segment
