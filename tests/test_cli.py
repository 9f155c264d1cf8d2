"""Tests for the command-line interface."""

from datetime import date

import pytest

from mastlens.cli import build_parser, main
from mastlens.jobs import JOBS
from tests.support import assert_rows_equal, make_cell_row, write_tables


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_parsed_to_declared_types():
    args = build_parser().parse_args(
        ["monthly_outlet_run", "in", "--run-date", "2022-03-31", "--output-dir", "out"]
    )
    assert (args.data_dir, args.run_date, args.output_dir) == (
        "in",
        date(2022, 3, 31),
        "out",
    )


@pytest.mark.parametrize(
    "job",
    [
        "daily_fact_store",
        "lapse_campaign_run",
        "monthly_outlet_run",
        "recharge_late_merge",
    ],
)
def test_resumable_job_requires_output_dir(job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "tables"])
    assert "required: --output-dir" in capsys.readouterr().err


def test_where_option_filters_rows(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        cell_sites=[
            make_cell_row("1", "NORTH"),
            make_cell_row("2", "SOUTH"),
            make_cell_row("3", "WEST"),
        ],
    )
    main(["cell_site_pairs", data_dir, "--where", "site_id IN ('NORTH', 'WEST')"])
    stdout = capsys.readouterr().out
    assert "NORTH" in stdout and "WEST" in stdout and "SOUTH" not in stdout


def test_site_lookup_deduplicates_ids_and_reports_unmatched(spark, tmp_path, capsys):
    sites = [
        {"site_id": site_id, "kabupaten": f"{site_id} town"}
        for site_id in ("NORTH", "SOUTH")
    ]
    main(
        [
            "site_lookup",
            write_tables(tmp_path, sites=sites),
            "--site-ids",
            "NORTH",
            "north",
            "NORTH",
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        stdout.count("NORTH town"),
        stdout.count("north"),
        stdout.count("false"),
    ) == (1, 1, 1) and "SOUTH" not in stdout


def test_save_writes_result_and_fails_if_path_exists(spark, sample_dir, tmp_path):
    argv = [
        "cell_site_pairs",
        sample_dir,
        "--months",
        "202110",
        "202112",
        "--save",
        str(tmp_path / "pairs"),
    ]
    main(argv)
    months_df = (
        spark.read.parquet(str(tmp_path / "pairs")).select("yearmonth").distinct()
    )
    assert_rows_equal(months_df, [("202110",), ("202112",)])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(argv)
