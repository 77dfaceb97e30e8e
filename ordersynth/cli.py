"""CLI to ``generate`` an order dataset, ``load`` raw inputs or ``run`` a table job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ordersynth import queries
from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.plans.dataset import generate_and_export_dataset
from ordersynth.plans.input_load import compute_control_totals, load_inputs
from ordersynth.session import build_session
from ordersynth.sources.files import check_no_input_overwrite
from ordersynth.sources.inputs import MULTILINE_INPUTS, InputPaths
from ordersynth.sources.orders import read_order_export

_INPUT_HELP = InputPaths(
    product_scrape="headed CSV with name, price, sku and breadcrumb",
    us_cities="headed CSV with city_ascii and population",
    canada_cities="headed CSV with city_ascii, population and postal",
    world_cities="headed CSV with city_ascii, population and country",
    customer_names="CSV without a header whose first column is the name",
)
_SETTING_OPTIONS = {
    "seed": (int, "seed of all random draws"),
    "start": (str, "first day of orders, as YYYY-MM-DD"),
    "end": (str, "day after the last day of orders"),
    "customers": (int, "exact number of customers (default: a share of the names)"),
    "one_time_orders": (
        int,
        "expected number of one-time orders (default: a mean per customer)",
    ),
    "site": (str, "host name written into every order"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with a message and status 1 on invalid settings or missing inputs."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, OSError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the :mod:`ordersynth.queries` modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ == module_info.name and not name.startswith("_"):
                jobs[name] = job
    return jobs


def _generate(options: argparse.Namespace) -> None:
    config = _config(options) or DEFAULT_CONFIG
    paths = InputPaths(*(getattr(options, name) for name in InputPaths._fields))
    spark = build_session(options.master)
    order_count = generate_and_export_dataset(
        spark,
        paths,
        options.output,
        config,
        single_file=options.single_file,
        multiline=options.multiline,
        escape=options.escape,
    )
    if options.show:
        read_order_export(spark, options.output).show(options.show)
    print(f"wrote {order_count} orders to {options.output}")


def _load(options: argparse.Namespace) -> None:
    layouts = json.loads(options.layouts.read_text()) if options.layouts else None
    paths = InputPaths(*(getattr(options, name) for name in InputPaths._fields))
    tables = load_inputs(build_session(options.master), paths, options.output, layouts)
    compute_control_totals(tables).show(
        sum(len(df.columns) for df in tables.values()), truncate=False
    )


def _run(options: argparse.Namespace) -> None:
    job = get_table_jobs().get(options.job)
    if job is None:
        raise ValueError(
            f"there is no job {options.job}; the list command shows them all"
        )
    job_options = {
        "output": options.output,
        "config": _config(options),
        "fraction_digits": options.fraction_digits,
        "least_shared": options.least_shared,
    }
    job_kwargs = {
        name: value for name, value in job_options.items() if value is not None
    }
    if unsupported_args := sorted(
        set(job_kwargs) - set(inspect.signature(job).parameters)
    ):
        raise ValueError(f"{options.job} takes no {' and no '.join(unsupported_args)}")

    spark = build_session(options.master)
    if options.output:
        check_no_input_overwrite(spark, options.output, [options.tables])
    result_df = job(spark, options.tables, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(options.show, truncate=False)


def _list(_: argparse.Namespace) -> None:
    for name, job in get_table_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _config(options: argparse.Namespace) -> ShopConfig | None:
    """Load the config file and apply CLI overrides. Return None if no settings are given."""
    settings = json.loads(options.config.read_text()) if options.config else {}
    for name in _SETTING_OPTIONS:
        if getattr(options, name) is not None:
            settings[name] = getattr(options, name)
    return ShopConfig.from_settings(settings) if settings else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordersynth", description="Synthetic retail orders."
    )
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or local)"
    )
    commands = parser.add_subparsers(required=True)

    generate = commands.add_parser(
        "generate", help="turn the five raw inputs into a CSV of orders"
    )
    generate.set_defaults(command=_generate)
    generate.add_argument(
        "--output", required=True, help="folder; an earlier export is replaced"
    )
    generate.add_argument(
        "--multiline",
        nargs="*",
        choices=InputPaths._fields,
        default=MULTILINE_INPUTS,
        metavar="INPUT",
        help="inputs whose values may span lines, at one task per file (default: product_scrape)",
    )
    generate.add_argument(
        "--escape", default='"', help="what precedes a quote in quoted input"
    )
    generate.add_argument(
        "--single-file", action="store_true", help="write one file, by one task"
    )
    generate.add_argument(
        "--show", type=int, default=0, metavar="ROWS", help="print some orders"
    )

    load = commands.add_parser(
        "load", help="load the five raw inputs into typed Parquet tables"
    )
    load.set_defaults(command=_load)
    load.add_argument(
        "--output", required=True, help="folder; an earlier load is superseded"
    )
    load.add_argument(
        "--layouts", type=Path, help="JSON file with CSV options by input name"
    )

    for command in (generate, load):
        for name, description in _INPUT_HELP._asdict().items():
            command.add_argument(
                _to_cli_flag(name), required=True, metavar="PATH", help=description
            )

    run = commands.add_parser(
        "run", help="run a job over a folder of the shop's tables"
    )
    run.set_defaults(command=_run)
    run.add_argument("job")
    run.add_argument(
        "--tables", required=True, help="folder of <table>.parquet files or folders"
    )
    run.add_argument(
        "--output", help="folder for what the job itself stores (default: scratch)"
    )
    run.add_argument(
        "--result", help="new Parquet folder for the returned rows (default: print)"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    run.add_argument(
        "--fraction-digits",
        type=int,
        help="decimals of loaded times (default: 3; own exports: 6)",
    )
    run.add_argument(
        "--least-shared", type=int, help="buyers that relate products (default: 3)"
    )

    for command in (generate, run):
        command.add_argument(
            "--config", type=Path, help="JSON file with any fields of ShopConfig"
        )
        for name, (arg_type, description) in _SETTING_OPTIONS.items():
            command.add_argument(_to_cli_flag(name), type=arg_type, help=description)

    commands.add_parser("list", help="list the jobs that run accepts").set_defaults(
        command=_list
    )
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
