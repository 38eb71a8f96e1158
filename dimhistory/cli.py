"""The command line: run configured loads, or one of the ready-made employee jobs."""

from __future__ import annotations

import argparse
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from dimhistory.config import run_loads
from dimhistory.errors import DimensionError
from dimhistory.functions.times import moment_text
from dimhistory.runtime import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a job rejects its input."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except DimensionError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dimhistory", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", help="load each configured dimension from its source"
    )
    load_parser.add_argument(
        "config", help="a TOML file with one section per dimension"
    )
    load_parser.add_argument(
        "--at", type=moment_text, help="the load time in UTC; by default, now"
    )
    load_parser.set_defaults(command=_load_command)

    run_parser = subparsers.add_parser("run", help="run a job of dimhistory.plans")
    run_parser.add_argument(
        "plan", type=_resolve_plan, help="such as merges.merge_snapshot"
    )
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "--out", help="a new folder for the result as Parquet; by default, show it"
    )
    run_parser.set_defaults(command=_run_command)
    return parser


def _resolve_plan(name: str) -> Callable:
    try:
        plan = pkgutil.resolve_name(f"dimhistory.plans.{name}")
    except (ImportError, AttributeError):
        plan = None
    if not callable(plan):
        raise argparse.ArgumentTypeError(f"there is no job {name} in dimhistory.plans")
    return plan


def _load_command(options: argparse.Namespace) -> None:
    results = run_loads(build_session(), options.config, options.at)
    print(json.dumps({name: asdict(counts) for name, counts in results.items()}))


def _run_command(options: argparse.Namespace) -> None:
    result_df = options.plan(build_session(), options.data_dir)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show()
