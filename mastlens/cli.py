"""Command-line interface with one subcommand per job, generated from the job function's signature."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from mastlens.jobs import JOBS
from mastlens.runtime import build_session
from mastlens.sources.csv_files import csv_writer
from mastlens.sources.tables import Months

_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Months: {"nargs": "+", "metavar": "YYYYMM"},
    list[str] | None: {"nargs": "+"},
}
# These jobs require ``output_dir``: they build on their previous output, which a new directory wouldn't contain.
_INCREMENTAL_JOBS = {
    "daily_fact_store",
    "lapse_campaign_run",
    "monthly_outlet_run",
    "recharge_late_merge",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    output_group = common_parser.add_argument_group("what to do with the job's result")
    output_group.add_argument(
        "--where",
        metavar="CONDITION",
        help="keep only some rows, as in \"site_id IN ('A', 'B')\"",
    )
    output_group.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows to a folder that doesn't exist yet",
    )
    output_group.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="of the saved rows",
    )
    output_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print unless saving",
    )

    parser = argparse.ArgumentParser(
        prog="mastlens", description="Site, outlet and subscriber analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, parents=[common_parser]
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if name in _INCREMENTAL_JOBS and parameter.name == "output_dir":
                parameter = parameter.replace(default=parameter.empty)
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation]
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **options)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **options)
    else:
        help_text = f"default: {parameter.default}" if parameter.default else None
        parser.add_argument(flag, default=parameter.default, help=help_text, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then print or save its result."""
    options = vars(build_parser().parse_args(argv))
    job_name, save_path, file_format, num_rows = (
        options.pop(name) for name in ("job", "save", "format", "show")
    )
    condition = options.pop("where")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("mastlens").setLevel(logging.INFO)

    result_df = JOBS[job_name](build_session(), **options)
    if condition:
        result_df = result_df.filter(condition)
    if save_path is None:
        result_df.show(num_rows, truncate=40)
    else:
        (
            csv_writer(result_df)
            if file_format == "csv"
            else result_df.write.format("parquet")
        ).save(save_path)
