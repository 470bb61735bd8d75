"""Tests for the command-line interface."""

import pytest

from starhatch.cli import main
from starhatch.jobs import discover_jobs
from starhatch.plans.audits import InvalidValuesError
from tests.support import to_multiset, query_expected_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert discover_jobs().keys() <= set(capsys.readouterr().out.split())


def test_run_accepts_job_parameters_as_flags(spark, catalog_dir, tmp_path):
    main(
        [
            "run",
            "top_moves_per_type",
            "--data-dir",
            catalog_dir,
            "--size",
            "2",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    expected = [
        row
        for row in query_expected_rows("top_moves_per_type", catalog_dir)
        if row[1] <= 2
    ]
    assert to_multiset(spark.read.parquet(str(tmp_path / "top"))) == to_multiset(
        expected
    )


def test_run_propagates_job_errors(spark, awkward_dir):
    with pytest.raises(InvalidValuesError):
        main(["run", "audit_staged_casts", "--data-dir", awkward_dir, "--strict"])


def test_sql_can_query_input_tables_and_marts(lake, catalog_dir, capsys):
    dir_args = ["--data-dir", catalog_dir, "--out-dir", lake.root]
    main(["run", "creature_rating", *dir_args, "--show", "0"])
    main(
        [
            "sql",
            "SELECT count(*) FROM creature_rating SEMI JOIN fact_table USING (creature_id)",
            *dir_args,
        ]
    )
    expected_count = sum(
        row[0] is not None
        for row in query_expected_rows("creature_rating", catalog_dir)
    )
    assert f" {expected_count}|" in capsys.readouterr().out
