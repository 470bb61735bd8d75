"""Extract the main text of web pages by inferring each site's template from token equivalence classes.

A token's occurrence vector holds its count on each page of a host. Tokens with equal vectors come from the same part
of the site's template and form an equivalence class (Arasu and Garcia-Molina, "Extracting structured data from web
pages", 2003). Each vector is represented as a sum of hashes, so Spark can use partial aggregation and no task has to
hold all pages of a host. The pages themselves are not shuffled as long as the templates are small enough to broadcast.
Otherwise, each page is joined only to the template members it contains, so row size does not grow with the number of
layouts on its host.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from starhatch.llm.blocks import strings, iter_text_blocks, make_text_udf
from starhatch.llm.frames import materialize_large
from starhatch.llm.markup import Text, tokenize_html
from starhatch.llm.templates import TemplateMember, extract_article_text
from starhatch.operators.joins import Lookup, find_hot_keys, salted_join

_PAGE_BLOCK_BYTES = 1 << 20
_OCCURRENCE_COLUMNS = (
    "site",
    "page",
    "role",
    "times",
    "first_place",
    "holder",
    "chars",
    "link_chars",
)
_NO_PARENT = -1


def infer_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """Infer site templates, returning one row per ``site`` (host hash) and ``TemplateMember``.

    An equivalence class must include an HTML element and occur on at least ``min_pages`` pages, regardless of site size.
    """
    occurrences = _tokenize_pages(pages)
    token_stats = materialize_large(
        occurrences.groupBy("site", "role", "holder", "chars").agg(
            F.count("*").alias("pages"),
            F.sum("times").alias("times"),
            F.sum(F.hash("page", "times")).alias("vector"),
            F.sum("first_place").alias("rank"),
            F.max("link_chars").alias("link_chars"),
        )
    )
    frequent_tokens = materialize_large(
        token_stats.filter(col("pages") >= min_pages)
        .withColumns(
            {
                "group": xxhash64("pages", "times", "vector"),
                "repeats": col("times") > col("pages"),
            }
        )
        .select("site", "role", "holder", "group", "rank", "repeats")
    )
    element_groups = frequent_tokens.filter(col("holder") == _NO_PARENT).select(
        "site", "group"
    )
    metrics = {
        "texts": col("times"),
        "chars": col("times") * col("chars"),
        "link_chars": col("times") * col("link_chars"),
        "novel_chars": col("chars") - col("link_chars"),
    }
    text_stats = token_stats.groupBy("site", col("holder").alias("role")).agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    members = frequent_tokens.join(element_groups, ["site", "group"], "left_semi").join(
        text_stats, ["site", "role"], "left"
    )
    return members.fillna(0).select("site", *TemplateMember._fields)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add or replace ``text`` with the article in each page's ``html``. By default, templates are inferred from ``pages``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. All rows are preserved, including duplicates. Pages that are null, empty or have no article yield an
    empty string. If the ``url`` has no host or the site has no template, extraction uses only the page's own markup.
    """
    members = Lookup.of(
        infer_templates(pages) if templates is None else templates, ["site", "role"]
    )
    extracted = (
        _extract_with_broadcast(pages, members.table)
        if members.is_small
        else _extract_with_join(pages, members)
    )
    return extracted.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _extract_with_broadcast(pages: DataFrame, members: DataFrame) -> DataFrame:
    """Return each page as a ``row`` struct with its extracted ``text``. All templates must fit in each task's memory."""
    table = members.select("site", *TemplateMember._fields).toArrow()

    def extract(blocks: Iterator[pa.StructArray]) -> Iterator[pa.Array]:
        templates = defaultdict(dict)
        for site, role, *rest in zip(*(column.to_pylist() for column in table.columns)):
            templates[site][role] = TemplateMember(role, *rest)
        for block in blocks:
            yield _extract_main_texts(
                block,
                (templates.get(site, {}) for site in block.field("site").to_pylist()),
            )

    text = make_text_udf(extract, "string", _PAGE_BLOCK_BYTES)(
        struct(col("html").alias("text"), _site_hash())
    )
    return pages.select(struct("*").alias("row"), text.alias("text"))


def _extract_with_join(pages: DataFrame, members: Lookup) -> DataFrame:
    """Return ``row`` and ``text`` for templates of any size, joining each page to at most one member per token."""

    def extract(blocks: Iterator[pa.StructArray]) -> Iterator[pa.Array]:
        for block in blocks:
            templates = (template.as_py() or () for template in block.field("members"))
            yield _extract_main_texts(
                block,
                (
                    {member["role"]: TemplateMember(**member) for member in template}
                    for template in templates
                ),
            )

    join_keys = ["site", "page"]
    page_members = members.join(
        materialize_large(_tokenize_pages(pages).select(*join_keys, "role"))
    )
    page_templates = materialize_large(
        page_members.groupBy(*join_keys).agg(
            collect_set(struct(*TemplateMember._fields)).alias("members")
        )
    )
    keyed_pages = pages.select(_site_hash(), _page_hash(), struct("*").alias("row"))
    keyed_pages = salted_join(
        keyed_pages,
        page_templates,
        join_keys,
        find_hot_keys(keyed_pages, join_keys),
        "left",
    )
    text = make_text_udf(extract, "string", _PAGE_BLOCK_BYTES)(
        struct(col("row.html").alias("text"), "members")
    )
    return keyed_pages.select("row", text.alias("text"))


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    keyed_pages = pages.select(
        _site_hash(), _page_hash(), col("html").alias("text")
    ).filter(col("site").isNotNull())
    return keyed_pages.mapInArrow(
        _count_token_occurrences,
        ", ".join(f"{name} bigint" for name in _OCCURRENCE_COLUMNS),
    )


def _page_hash() -> Column:
    return xxhash64("url", "html").alias("page")


def _site_hash() -> Column:
    host = lower(regexp_extract("url", r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return when(host != "", xxhash64(host)).alias("site")


def _count_token_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _PAGE_BLOCK_BYTES):
        rows = []
        for site, page, html in zip(
            block["site"].to_pylist(), block["page"].to_pylist(), strings(block["text"])
        ):
            tokens = tokenize_html(html)
            pending_counts = Counter(token.role for token in tokens)
            for position, token in enumerate(tokens):
                if count := pending_counts.pop(token.role, 0):
                    is_text = isinstance(token, Text)
                    text_fields = (
                        (token.parent.role, len(token.text), token.link_chars)
                        if is_text
                        else (_NO_PARENT, 0, 0)
                    )
                    rows.append((site, page, token.role, count, position, *text_fields))
        yield pa.record_batch(list(np.array(rows, np.int64).T), _OCCURRENCE_COLUMNS)


def _extract_main_texts(
    pages: pa.StructArray, templates: Iterable[dict[int, TemplateMember]]
) -> pa.Array:
    html_template_pairs = zip(strings(pages.field("text")), templates)
    return pa.array(
        [
            extract_article_text(tokenize_html(html), template)
            for html, template in html_template_pairs
        ],
        pa.string(),
    )
