"""Command-line interface: ``python -m pricedesk <job> --data-dir <folder> [options]``.

Each job's options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from pricedesk.plans.models import learned
from pricedesk.plans.pages import addresses, audits, extraction, intake
from pricedesk.plans.prices import bookkeeping, markets, series
from pricedesk.plans.reports import (
    health,
    publishing,
    records,
    reruns,
    schedule,
    summary,
    upkeep,
)
from pricedesk.plans.sheets import archive, workbooks
from pricedesk.rules import Rules
from pricedesk.session import build_session
from pricedesk.streaming import fetches, prices, reports

_JOB_MODULES = (
    *(summary, publishing, reruns, upkeep, records, health, schedule),
    *(intake, extraction, audits, addresses, workbooks, archive),
    *(bookkeeping, series, markets, learned, reports, prices, fetches),
)

# Job registry: the public functions defined in these modules that return a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and function.__annotations__["return"] == "DataFrame"
}


def load_rules(path: str) -> Rules:
    """Load rules from a JSON file, using the defaults for any omitted fields."""
    return Rules(**json.loads(Path(path).read_text(encoding="utf-8")))


_PARSERS = {
    "int": int,
    "float": float,
    "str": str,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Rules": load_rules,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="pricedesk", description="Turn captured market reports into price tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS[parameter.annotation.removesuffix(" | None")],
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or write the full result to Parquet."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    path = options.pop("save")
    result_df = job(build_session(), **options)
    if path:
        result_df.write.parquet(path)
    else:
        result_df.show(truncate=60)
