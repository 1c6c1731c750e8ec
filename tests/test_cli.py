"""Test the command-line interface."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelflog.cli import JOBS, build_parser, main
from shelflog.plans import service_sql
from tests.support import assert_same_rows, run_sql


def test_job_writes_output_tables_and_report(spark, messy_source, tmp_path, output):
    report_dir = tmp_path / "report"
    main(
        ["brand_changes", messy_source, "--output", output, "--report", str(report_dir)]
    )
    assert_same_rows(
        pq.read_table(report_dir), run_sql(service_sql.BRAND_CHANGES, messy_source)
    )
    assert Path(output, "brand_changelog").is_dir()


def test_prints_preview_without_report_dir(spark, messy_source, capsys):
    main(["top_brands_per_category", messy_source, "--places", "1"])
    assert "brand_rank" in capsys.readouterr().out


def test_options_are_parsed_using_parameter_types():
    parse = build_parser().parse_args
    assert parse(["catalog_as_of", "in", "--cutoff", "2025-02-01"]).cutoff == datetime(
        2025, 2, 1
    )
    assert parse(["decode_records", "in", "--output", "out", "--strict"]).strict is True
    assert parse(["key_collisions", "in", "--conf", "a=b=c"]).conf == [("a", "b=c")]


def test_job_that_writes_tables_requires_output_dir():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["catalog_replay", "in"])


def test_help_supports_percent_sign_in_job_summary():
    def job(spark, source):
        """Keep 85% of the rows."""

    assert "85% of" in build_parser({"job": job}).format_help()


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
