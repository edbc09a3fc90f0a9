"""Command-line interface: ``python -m winnowry list | run | show``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from winnowry.jobs import JOBS
from winnowry.plans.cleaning_run import CleaningPolicy
from winnowry.plans.layers import STEPS
from winnowry.session import build_session
from winnowry.sources.store import TableStore


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="winnowry", description="Data-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")

    run_parser = subparsers.add_parser(
        "run", help="run a job and store its result as the table <job>_result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "input",
        help="folder of input tables or CSV files, or another job's output folder",
    )
    run_parser.add_argument("output", help="folder for the tables that the job writes")
    run_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the day to take as today (default: today)",
    )
    run_parser.add_argument(
        "--policy",
        type=CleaningPolicy,
        metavar="{purge,retain}",
        help="for induced orphans and empty orders",
    )
    run_parser.add_argument(
        "--rules",
        type=lambda path: json.loads(Path(path).read_text()),
        help="JSON file of rules",
    )
    run_parser.add_argument(
        "--steps",
        nargs="+",
        choices=STEPS,
        help="the steps of staging_to_clean to take (default: all)",
    )

    show_parser = subparsers.add_parser(
        "show", help="list the tables of an output folder, or preview one"
    )
    show_parser.add_argument("output")
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument(
        "--version", type=int, help="as of this commit (default: the latest)"
    )
    return parser


def _run(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    option_names = ("run_date", "policy", "rules", "steps")
    cli_options = {
        name: value
        for name in option_names
        if (value := getattr(args, name)) is not None
    }
    for name in cli_options.keys() - job_params.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    defaults = {"output_dir": args.output, "run_date": date.today()}
    job_kwargs = {
        name: value
        for name, value in {**defaults, **cli_options}.items()
        if name in job_params
    }

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("winnowry").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, args.input, **job_kwargs)
    TableStore(spark, args.output).save(f"{args.job}_result", result_df).show(
        truncate=40
    )


def _show_table(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    store = TableStore(build_session(), args.output)
    if args.version is not None:
        if not 1 <= args.version <= store.version:
            parser.error(f"{args.output} has {store.version} commits")
        store = TableStore(store.spark, args.output, args.version)
    if args.table is None:
        print(*store.names(), sep="\n")
    elif args.table in store:
        store.read(args.table).show(truncate=40)
    else:
        parser.error(f"{args.output} has no table {args.table}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "run":
        _run(parser, args)
    elif args.command == "show":
        _show_table(parser, args)
    else:
        for name, job in JOBS.items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
