"""The command line: ``python -m tallymill JOB --input-dir ... [--output-dir ...]``.

Every entry point is a subcommand, and its parameters are the options.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from tallymill.functions.dates import DateRange
from tallymill.plans.marketing import jobs as marketing
from tallymill.plans.marketplace import jobs as marketplace
from tallymill.plans.returns import jobs as returns
from tallymill.plans.reviews import jobs as reviews
from tallymill.plans.sales import jobs as sales
from tallymill.session import get_session
from tallymill.sources.warehouse import Outputs
from tallymill.streaming import jobs as streaming

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: function
    for module in (marketing, sales, marketplace, reviews, returns, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(
    arguments: Sequence[str] | None = None,
    jobs: Jobs = JOBS,
    program: str = "tallymill",
) -> None:
    """Run one job and show the first rows of its result. With ``--output-dir`` its tables are published there."""
    options = vars(_build_parser(jobs, program).parse_args(arguments))
    name = options.pop("job")
    output_dir = options.pop("output_dir")
    job = jobs[name]
    spark = get_session(f"{program} {name}")
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, output_dir=output_dir, **options)
    elif output_dir is not None:
        result = Outputs(spark, output_dir).table(name).replace(job(spark, **options))
    else:
        result = job(spark, **options)
    result.show(truncate=40)


def date_range(text: str) -> DateRange:
    first, _, last = text.partition("..")
    return DateRange(date.fromisoformat(first), date.fromisoformat(last))


def _build_parser(jobs: Jobs, program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description=main.__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output-dir", help="folder of the published tables")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    required=parameter.name == "run_date",
                    **_argparse_options(parameter.annotation),
                )
    return parser


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` keyword arguments."""
    origin = get_origin(annotation)
    type_args = [arg for arg in get_args(annotation) if arg is not NoneType]
    if origin is UnionType:
        return _argparse_options(type_args[0])
    if origin is Sequence:
        return {"nargs": "*", **_argparse_options(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    options_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM:SSZ"},
        DateRange: {"type": date_range, "metavar": "FIRST..LAST"},
    }
    return options_by_type.get(annotation, {"type": annotation})
