"""Run one job from the command line: `python -m letmill available_homes --data-dir DATA --out-dir OUT`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from letmill.catalog import batch_jobs, streaming_jobs
from letmill.session import build_session

_OPTION_TYPES = {"str": str, "int": int, "date": date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each `str`, `int` or `date` parameter."""
    parser = argparse.ArgumentParser(prog="letmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((batch_jobs() | streaming_jobs()).items()):
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default 20)",
        )
        subparser.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            if converter := _OPTION_TYPES.get(
                parameter.annotation.removesuffix(" | None")
            ):
                required = (
                    parameter.default is parameter.empty or parameter.name == "out_dir"
                )
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option, type=converter, required=required, default=argparse.SUPPRESS
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, optionally save the result, and print its first rows."""
    options = vars(build_parser().parse_args(argv))
    job, show_rows, save_path = (options.pop(name) for name in ("job", "show", "save"))
    spark = build_session()
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if show_rows:
        result.show(show_rows)


if __name__ == "__main__":
    main()
