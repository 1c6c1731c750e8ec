"""Command-line interface: ``shelflog JOB SOURCE [options]``.

Each job's options are generated from its function signature, and its help from its docstring.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame

from shelflog.plans import (
    hierarchy,
    history,
    imports,
    integrity,
    learning,
    names,
    recovery,
    reports,
    service,
    steps,
    wire,
)
from shelflog.settings import build_session
from shelflog.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    service,
    streams,
    wire,
    imports,
    recovery,
    history,
    integrity,
    hierarchy,
    reports,
    names,
    learning,
    steps,
)
JOBS: dict[str, Job] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

_CONVERTERS = {
    int: int,
    float: float,
    Fraction: Fraction,
    datetime: datetime.fromisoformat,
}
# Help for options shared by several jobs. Job-specific options are documented in job docstrings.
_OPTION_HELP = {
    "output": "the folder for the job's tables and its saved progress",
    "interval": "follow new input until stopped, looking this often, such as '1 minute'",
    "deliveries": "without an interval, replay stored rows in this many ordered batches;"
    " 0 makes as few as their size allows",
    "strict": "fail on a record that cannot be decoded",
    "schema": "a JSON file with the records' field numbers, status numbers and schema ids",
    "first_seq": "the seq from which written commands are numbered",
}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] = JOBS) -> None:
    """Run a job and either write its report as Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    report_path = options.pop("report")
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    report_df = job(spark, **options)
    if report_path:
        report_df.write.parquet(report_path)
    else:
        report_df.show()


def build_parser(jobs: dict[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelflog", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("source", help="the folder of input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--report", help="a new folder to save the job's report in"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            metavar="NAME=VALUE",
            help="a Spark setting; may be repeated",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    text = _OPTION_HELP.get(parameter.name, "")
    if parameter.name == "output":
        parser.add_argument(flag, required=True, help=text)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true", help=text)
    else:
        converter = _CONVERTERS.get(parameter.annotation, str)
        text += "" if parameter.default is None else " (default: %(default)s)"
        parser.add_argument(flag, type=converter, default=parameter.default, help=text)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
