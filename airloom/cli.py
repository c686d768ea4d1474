"""Command-line interface: ``python -m airloom <job> <data_dir> [options]``.

Each job is a subcommand whose options are generated from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from airloom.catalog import JOBS, Job
from airloom.session import get_session
from airloom.streaming.job import StreamOptions


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _argparse_kwargs(hint: Any) -> dict[str, Any]:
    """Map a type hint to keyword arguments for ``add_argument``."""
    if isinstance(hint, UnionType):
        (hint,) = set(get_args(hint)) - {NoneType}
    if hint is bool:
        return {"action": "store_true"}
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if get_origin(hint) is Sequence:
        return {"nargs": "+", "type": get_args(hint)[0]}
    return {"type": _parse_utc_time if hint is datetime else hint}


def _add_options(parser: argparse.ArgumentParser, function: Callable[..., Any]) -> None:
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if hints[name] is StreamOptions:
            _add_options(parser, StreamOptions)
            parser.epilog = inspect.getdoc(StreamOptions)
        elif parameter.default is not parameter.empty:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_kwargs(hints[name]),
            )


def build_parser(
    jobs: Mapping[str, Job] = JOBS, prog: str = "airloom"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=prog, description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--cores", type=int, help="run on this machine with so many threads"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    prog: str = "airloom",
) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    args = vars(build_parser(jobs, prog).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("airloom").setLevel(logging.INFO)
    name = args.pop("job")
    cores = args.pop("cores")
    output_path = args.pop("save")
    if "options" in inspect.signature(jobs[name]).parameters:
        fields = inspect.signature(StreamOptions).parameters
        args["options"] = StreamOptions(**{field: args.pop(field) for field in fields})
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    result = jobs[name](get_session(f"airloom {name}", cores, spark_conf), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
