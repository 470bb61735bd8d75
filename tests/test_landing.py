"""Tests for fetch and landing job outputs, with JSON results validated against Python's JSON parser."""

import ast
import re

import pytest

from starhatch.functions.records import CREATURE_COLUMNS, WANTED_KEYS
from starhatch.plans import fetch, landing, staging
from starhatch.schemas import NAME_FEEDS, RECORD_FEEDS
from starhatch.sources.staging import parse_creature_records
from tests.support import (
    to_multiset,
    to_canonical_json,
    parse_json_object,
    query,
    query_expected_rows,
    stopped_while_writing,
    strict_json,
    read_text_lines,
)


def landed(lake, feed):
    return [strict_json(line) for line in read_text_lines(lake.feed(feed))]


def classify_and_parse_content(content):
    if content is not None and not content.strip(" \t\r\n"):
        return "blank", {}
    for form, parser in (("json", strict_json), ("literal", ast.literal_eval)):
        try:
            return form, parser((content or "").strip())
        except (ValueError, SyntaxError):
            pass
    return "broken", None


def test_projected_records_preserve_selected_fields(spark, data_dir):
    bodies = dict(
        query(data_dir, "SELECT response_id, body FROM api_responses").fetchall()
    )
    expected = []
    for response_id, endpoint, _, outcome, _ in query_expected_rows(
        "route_responses", data_dir
    ):
        if outcome == "ok":
            body, selected_keys = strict_json(bodies[response_id]), set(
                WANTED_KEYS[endpoint]
            )
            record = to_canonical_json(
                {key: body[key] for key in selected_keys & body.keys()}
            )
            expected.append(
                (
                    response_id,
                    endpoint,
                    sorted(body.keys() - selected_keys),
                    sorted(selected_keys - body.keys()),
                    record,
                )
            )
    rows = fetch.project_record_keys(spark, data_dir).collect()
    assert to_multiset(
        (*row[:-1], to_canonical_json(strict_json(row.record))) for row in rows
    ) == to_multiset(expected)


def test_text_repair_preserves_parsed_values(spark, lake, data_dir):
    files = query(
        data_dir, "SELECT file_id, content FROM landing_files WHERE path LIKE '%.json'"
    ).fetchall()
    expected = {
        file_id: classify_and_parse_content(content) for file_id, content in files
    }
    rows = landing.repair_landing_text(spark, data_dir, lake.root).collect()
    actual = to_multiset(
        (
            row.file_id,
            row.form,
            to_canonical_json(row.json_text and strict_json(row.json_text)),
        )
        for row in rows
    )
    assert actual == to_multiset(
        (file_id, form, to_canonical_json(value))
        for file_id, (form, value) in expected.items()
    )
    malformed = {file for file in files if expected[file[0]][0] == "broken"}
    assert to_multiset(
        lake.quarantine("unrepaired_files").read().select("file_id", "content")
    ) == to_multiset(malformed)
    assert lake.table("landing/repaired").read().count() == len(expected) - len(
        malformed
    )


def test_latest_file_versions_are_staged_idempotently(spark, lake, data_dir):
    versions = query(
        data_dir,
        "SELECT path, file_id, content FROM landing_files ORDER BY modified_at, file_id",
    )
    expected, malformed = [], []
    for path, file_id, content in {
        version[0]: version for version in versions.fetchall()
    }.values():
        if feed_match := re.search(
            r"(?:^|/)(creature|generation|type|move)\.json$", path
        ):
            _, value = classify_and_parse_content(content)
            documents = value if isinstance(value, list) else [value]
            if all(isinstance(document, dict) for document in documents):
                expected += [
                    (file_id, index, feed_match[1], len(doc), to_canonical_json(doc))
                    for index, doc in enumerate(documents)
                ]
            else:
                malformed.append((file_id, content))

    first_run, second_run = (
        staging.stage_landing_files(spark, data_dir, lake.root).collect()
        for _ in range(2)
    )
    assert to_multiset(first_run) == to_multiset(second_run)
    assert to_multiset(
        (*row[:4], to_canonical_json(strict_json(row.json_data))) for row in second_run
    ) == to_multiset(expected)
    assert all(row.copied_at and row.copied_by for row in second_run)
    assert to_multiset(
        staging.Staging(lake).quarantine().select("file_id", "content")
    ) == to_multiset(malformed)
    assert spark.table("stg_move").count() == sum(
        row.feed == "move" for row in second_run
    )


def test_packed_documents_contain_latest_record_per_key(spark, lake, data_dir):
    documents_sql = "SELECT json_data FROM staged_documents WHERE feed = 'creature' ORDER BY copied_at, document_id"
    records = {}
    for (text,) in query(data_dir, documents_sql).fetchall():
        records |= parse_json_object(text) or {}
    ids = sorted(int(key) for key in records if re.fullmatch("[0-9]{1,18}", key))
    chunk_size = 17
    expected = [
        (
            chunk_number,
            chunk[0],
            chunk[-1],
            len(chunk),
            to_canonical_json({str(key): records[str(key)] for key in chunk}),
        )
        for chunk_number, chunk in enumerate(
            (
                ids[start : start + chunk_size]
                for start in range(0, len(ids), chunk_size)
            ),
            1,
        )
    ]
    rows = landing.pack_keyed_documents(
        spark, data_dir, lake.root, chunk_size
    ).collect()
    assert to_multiset(
        (*row[:-1], to_canonical_json(strict_json(row.document))) for row in rows
    ) == to_multiset(expected)
    assert sorted(read_text_lines(lake.text("landing/packed/creature.json"))) == sorted(
        row.document for row in rows
    )


def test_landed_creature_records_round_trip(spark, lake, awkward_dir):
    result_df = landing.land_creature_records(spark, awkward_dir, lake.root).drop(
        "response_id"
    )
    documents_df = (
        lake.feed("creature")
        .read()
        .selectExpr("'creature' AS feed", "line AS json_data")
    )
    assert to_multiset(
        parse_creature_records(documents_df, *CREATURE_COLUMNS)
    ) == to_multiset(result_df)
    assert all(
        int(key) == record["id"]
        for document in landed(lake, "creature")
        for key, record in document.items()
    )
    routed = query_expected_rows("route_responses", awkward_dir)
    rejected = [
        (row[0], row[3]) for row in routed if row[1] == "creature" and row[3] != "ok"
    ]
    assert to_multiset(
        lake.quarantine("creature_responses").read().select("response_id", "reason")
    ) == to_multiset(rejected)


def test_landed_generation_pages_are_keyed_by_id(spark, lake, awkward_dir):
    pages_df = landing.land_generation_records(spark, awkward_dir, lake.root).select(
        "generation_id", "name", "species"
    )
    actual = [
        item for document in landed(lake, "generation") for item in document.items()
    ]
    assert to_multiset(
        (int(key), page["name"], page["creature_species"]) for key, page in actual
    ) == to_multiset(pages_df)
    assert not lake.quarantine("generation_responses").read().isEmpty()


def test_landed_names_overwrite_previous_run(spark, lake, catalog_dir, awkward_dir):
    landing.land_name_listings(spark, catalog_dir, lake.root)
    names_df = landing.land_name_listings(spark, awkward_dir, lake.root).drop(
        "listing_id"
    )
    actual = [
        (feed, *entry.values())
        for feed in NAME_FEEDS
        for page in landed(lake, feed)
        for entry in page[feed]
    ]
    assert to_multiset(actual) == to_multiset(names_df)
    assert {row.reason for row in lake.quarantine("listed_names").read().collect()} == {
        "bad_id"
    }


def test_upsert_preserves_all_fields_of_unchanged_records(spark, lake, awkward_dir):
    files_sql = "SELECT content FROM landing_files WHERE '/' || path LIKE '%/creature.json' ORDER BY modified_at, file_id"
    existing = {}
    for (content,) in query(awkward_dir, files_sql).fetchall():
        _, value = classify_and_parse_content(content)
        documents = value if isinstance(value, list) else [value]
        if all(isinstance(document, dict) for document in documents):
            existing |= {
                key: record
                for document in documents
                for key, record in document.items()
            }
    rows = landing.upsert_landed_creatures(spark, awkward_dir, lake.root).collect()
    with stopped_while_writing("creature.json"):
        landing.upsert_landed_creatures(spark, awkward_dir, lake.root)
    staging_rows = query_expected_rows("stream_stage_landing_files", awkward_dir)
    malformed = [
        (row[0], "broken")
        for row in staging_rows
        if row[1:3] == ("creature", "rejected")
    ]
    assert malformed and to_multiset(
        lake.quarantine("creature_files").read().select("file_id", "reason")
    ) == to_multiset(malformed)
    merged = {
        key: record
        for document in landed(lake, "creature")
        for key, record in document.items()
    }
    assert len(landed(lake, "creature")) == len(rows)
    for row in rows:
        record = merged[str(row.creature_id)]
        if row.action == "kept":
            assert to_canonical_json(record) == to_canonical_json(
                existing[str(row.creature_id)]
            )
        else:
            assert (record["name"], len(record["moves"])) == (row.name, row.move_count)


def test_routing_writes_one_target_per_route(spark, lake, awkward_dir):
    routed_df = fetch.route_responses(spark, awkward_dir, lake.root)
    routed_table = lake.table(
        "fetch/routed", fetch.ROUTED_RESPONSE_SCHEMA, split_by="target"
    )
    conditions = {feed: f"outcome = 'ok' AND route = '{feed}'" for feed in RECORD_FEEDS}
    for target, condition in {**conditions, "quarantine": "outcome <> 'ok'"}.items():
        assert to_multiset(
            routed_table.read(target).select(routed_df.columns)
        ) == to_multiset(routed_df.filter(condition))


def test_fetch_job_logs_its_failure_and_can_be_restarted(spark, lake, catalog_dir):
    with stopped_while_writing("generation.json"):
        fetch.fetch_and_land_catalog(spark, catalog_dir, lake.root)
    report = {
        row.feed: row
        for row in fetch.fetch_and_land_catalog(spark, catalog_dir, lake.root).collect()
    }
    assert to_multiset(report.values()) == query_expected_rows(
        "fetch_and_land_catalog", catalog_dir
    )
    assert len(landed(lake, "creature")) == report["creature"].ids
    assert len(landed(lake, "generation")) == report["generation"].landed
    worklist_urls = {row.url for row in lake.table("fetch/worklist").read().collect()}
    response_urls = dict(
        query(catalog_dir, "SELECT response_id, url FROM api_responses").fetchall()
    )
    routed = query_expected_rows("route_responses", catalog_dir)
    rejected = [
        (row[0], row[3])
        for row in routed
        if row[3] != "ok" and response_urls[row[0]] in worklist_urls
    ]
    assert rejected and to_multiset(
        lake.quarantine("responses").read().select("response_id", "reason")
    ) == to_multiset(rejected)
    entries = [
        line.split(": ")[1] for line in read_text_lines(lake.text("logs/fetch.log"))
    ]
    # Names and records are landed concurrently, so their log order within a run is nondeterministic.
    names_entry = "INFO] Landing names finished"
    assert (
        names_entry in entries[1:3]
        and names_entry in entries[5:7]
        and len(entries) == 8
    )
    assert [entry for entry in entries if entry != names_entry] == [
        "INFO] Listing urls finished",
        "ERROR] Landing records failed",
        "ERROR] Fetch failed",
        "INFO] Listing urls finished",
        "INFO] Landing records finished",
        "INFO] Fetch finished",
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        (fetch.fetch_worklist, "fetch/run_worklists"),
        (fetch.resume_fetch_worklist, "fetch/remaining_worklists"),
    ],
)
def test_worklists_are_persisted(spark, lake, catalog_dir, job, table):
    assert to_multiset(job(spark, catalog_dir, lake.root)) == to_multiset(
        lake.table(table).read()
    )
