"""Command-line interface to list plans or run one against a directory of source tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin

from shopgauge.plans.catalog import all_plans
from shopgauge.session import build_session

_OPTION_HELP = {
    "output": "folder in which the plan keeps its stored tables",
    "model": "output folder of an earlier run, to score with its model instead of training",
    "every": 'keep running, with a batch at this interval, such as "5 minutes"',
    "since": "the first day to read (default: all history)",
    "until": "the last day to read (default: all history)",
    "experiment": "the experiment_id to roll out (default: the one with the greatest effect)",
}


def build_parser(
    plans: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="shopgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="plan", metavar="PLAN", required=True)
    for name, plan in (plans or all_plans()).items():
        summary = plan.__doc__.replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=plan.__doc__)
        command.add_argument(
            "source", help="the tables: FOLDER, catalog:DATABASE or stored:FOLDER"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        command.add_argument(
            "--format", default="parquet", help="of --save (default: parquet)"
        )
        for parameter in inspect.signature(plan, eval_str=True).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=arg_type.fromisoformat if issubclass(arg_type, date) else arg_type,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
    )


def main(
    argv: Sequence[str] | None = None, plans: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected plan, then save its result or show the first rows."""
    plans = plans or all_plans()
    options = vars(build_parser(plans).parse_args(argv))
    plan_name, source, master, save_path, file_format = (
        options.pop(key) for key in ("plan", "source", "master", "save", "format")
    )
    result_df = plans[plan_name](build_session(master), source, **options)
    if save_path:
        result_df.write.format(file_format).option("header", True).save(save_path)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
