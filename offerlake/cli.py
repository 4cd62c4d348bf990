"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Literal, get_args, get_origin

from offerlake import models, plans, streaming
from offerlake.plans.campaign_intake import load_campaign_delivery
from offerlake.plans.dimensions import ingest_catalog_files, load_dimension_files
from offerlake.plans.erasure import erase_listed_subscribers
from offerlake.plans.events import publish_event_files
from offerlake.plans.extract import copy_voucher_log
from offerlake.plans.gold import count_gold_reads, preview_gold, run_daily_gold
from offerlake.run_book import run_files_to_gold
from offerlake.session import build_session
from offerlake.sources.database import Database
from offerlake.streaming.live import follow_events, follow_vouchers
from offerlake.streaming.voucher_service import serve_vouchers

# Jobs that connect to external systems. All other jobs only need a table directory.
_OPERATIONS = (
    run_files_to_gold,
    load_dimension_files,
    load_campaign_delivery,
    ingest_catalog_files,
    publish_event_files,
    serve_vouchers,
    follow_events,
    follow_vouchers,
    copy_voucher_log,
    run_daily_gold,
    preview_gold,
    count_gold_reads,
    erase_listed_subscribers,
)


def discover_table_jobs() -> list[Callable]:
    """Find all public functions that can be called as ``job(spark, data_dir)``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_params(function) == ["spark", "data_dir"]
    ]


def build_parser(jobs: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each of ``jobs``, defaulting to all voucher jobs."""
    parser = argparse.ArgumentParser(prog="offerlake", description="Run one job.")
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for job in jobs or (*_OPERATIONS, *discover_table_jobs()):
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to a new table"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=50, help="default: 50"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = ()) -> None:
    """Run the selected job, then save its result or print the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, save_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerlake").setLevel(logging.INFO)
    result = job(build_session(f"offerlake {job.__name__}"), **options)
    if result is None:
        return
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)


def _get_required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    if get_origin(parameter.annotation) is Literal:
        return {"choices": get_args(parameter.annotation), "required": True}
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    converters = {
        date: date.fromisoformat,
        datetime: _moment,
        timedelta: lambda minutes: timedelta(minutes=float(minutes)),
        Database: Database.from_environment,
    }
    kwargs = {"type": converters.get(value_type, value_type)}
    display_default = parameter.default
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "*"
        display_default = ", ".join(map(str, parameter.default)) or None
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    return {
        **kwargs,
        "default": parameter.default,
        "help": f"default: {display_default}",
    }


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
