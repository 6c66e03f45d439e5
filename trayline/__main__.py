"""The command line: ``python -m trayline <job> --source-dir ... [--warehouse-dir ...]``."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from trayline.jobs import discover_jobs
from trayline.session import build_session


def _get_argparse_kwargs(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    candidate_types = [annotation, *typing.get_args(annotation)]
    if bool in candidate_types:
        return {"action": "store_true"}
    is_list = any(typing.get_origin(type_) is Sequence for type_ in candidate_types)
    return {
        "type": next(
            (type_ for type_ in (int, float) if type_ in candidate_types), str
        ),
        "nargs": "+" if is_list else None,
    }


def _add_options(parser: argparse.ArgumentParser, job_func: Callable) -> None:
    """Add a command-line option for each job parameter after the SparkSession."""
    for name, parameter in list(inspect.signature(job_func).parameters.items())[1:]:
        is_required = parameter.default is inspect.Parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=is_required,
            default=argparse.SUPPRESS,
            help=(
                f"default: {parameter.default}"
                if not is_required and parameter.default
                else None
            ),
            **_get_argparse_kwargs(parameter.annotation),
        )


def build_parser(package: str = "trayline") -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job in ``package``."""
    parser = argparse.ArgumentParser(
        prog=f"python -m {package}", description="Run one job."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job_func in discover_jobs(package).items():
        description = inspect.getdoc(job_func)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job_func)
        _add_options(subparser, job_func)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, package: str = "trayline") -> None:
    """Run the selected job, then display its result, if any, or write it to Parquet."""
    options = vars(build_parser(package).parse_args(argv))
    job_func = options.pop("function")
    output_dir = options.pop("output")
    result = job_func(build_session(), **options)
    if result is None:
        return
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
