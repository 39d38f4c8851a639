"""Run one job from the command line."""

import argparse
import importlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom.session import build_session


def _resolve_job(name: str) -> Callable[..., DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"riskloom.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no job {name!r}") from None


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, then write its result to Parquet or print the first rows."""
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "job", type=_resolve_job, help="a job of riskloom.plans, as drift.drift_report"
    )
    parser.add_argument("source", help="the folder or file that the job reads")
    parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="NAME=VALUE",
        help="the job's other arguments, as JSON or plain text",
    )
    parser.add_argument("--result", help="write the result to this new Parquet folder")
    args = parser.parse_intermixed_args(argv)

    result_df = args.job(build_session(), args.source, **dict(args.options))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(50, truncate=40)
