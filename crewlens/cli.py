"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

import crewlens
from crewlens.catalog import JOBS
from crewlens.functions.names import NamePools
from crewlens.schema import TABLES_BY_NAME, Table
from crewlens.session import start_session
from crewlens.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, show_rows, save_dir, as_csv = (
        options.pop(key) for key in ("job", "show", "save", "csv")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(crewlens.__name__).setLevel(logging.INFO)

    spark = start_session()
    result_df = JOBS[job_name](spark, **options)
    if save_dir:
        store = Store(spark, save_dir)
        store.export(job_name, result_df, "csv" if as_csv else "parquet")
        store.commit()
        result_df = store.read(job_name)
        print(f"Saved to {store.paths(job_name)[0]}")
    if show_rows:
        result_df.show(show_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewlens", description=crewlens.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job_name, help=summary, description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_options(parameter),
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the whole result in this folder"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="with --save: as CSV instead of Parquet"
        )
    return parser


def json_value(text: str) -> object:
    """Parse inline JSON, or a JSON file given as ``@path``. Using a file keeps passwords off the command line."""
    return json.loads(
        Path(text[1:]).read_text(encoding="utf-8") if text.startswith("@") else text
    )


def name_pools(text: str) -> NamePools:
    return NamePools(**json_value(text))


def table_list(text: str) -> list[Table]:
    names = text.split(",")
    if unknown := set(names) - set(TABLES_BY_NAME):
        raise argparse.ArgumentTypeError(f"no such table: {', '.join(sorted(unknown))}")
    return [TABLES_BY_NAME[name] for name in names]


_OPTION_OVERRIDES = {
    "source": {"help": "folder of <table>.parquet, or the output folder of a job"},
    # Required because a temporary output directory would be deleted when the command exits.
    "output": {"required": True, "help": "folder for the tables that the job writes"},
    "run_date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "parameters": {"type": json_value, "help": "JSON object or @file"},
    "properties": {"type": json_value, "help": "JSON object or @file"},
    "column_names": {
        "type": json_value,
        "help": "JSON object from the source's names to the declared ones, or @file",
    },
    "programs": {
        "type": json_value,
        "help": "JSON list of [title, topic, hours], or @file",
    },
    "benefits": {
        "type": json_value,
        "help": "JSON list of [name, type, description], or @file",
    },
    "pools": {
        "type": name_pools,
        "help": "JSON object with the lists female, male, neutral and last, or @file",
    },
    "tables": {
        "type": table_list,
        "help": "table names, separated by commas (default: all)",
    },
}


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    options = {"required": default is parameter.empty, "default": argparse.SUPPRESS}
    if parameter.name in _OPTION_OVERRIDES:
        return options | _OPTION_OVERRIDES[parameter.name]
    if isinstance(default, bool):
        return options | {
            "action": argparse.BooleanOptionalAction,
            "help": f"default: {default}",
        }
    if isinstance(default, int | float | date):
        parse = date.fromisoformat if isinstance(default, date) else type(default)
        return options | {"type": parse, "help": f"default: {default}"}
    return options
