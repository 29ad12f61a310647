"""Command-line interface for ``python -m pumpledger``."""

import argparse
import inspect
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pumpledger.plans.exports import price_list
from pumpledger.queries import (
    audits,
    layers,
    market,
    metrics,
    models,
    operations,
    steps,
    streams,
    trends,
)
from pumpledger.refresh import refresh
from pumpledger.session import build_session
from pumpledger.sources.csv_files import write_csv
from pumpledger.sources.landing import Landing, create_standard_fuel_types
from pumpledger.warehouse import Warehouse

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return the public functions of ``pumpledger.queries``, keyed by name."""
    return {
        name: function
        for module in (
            layers,
            operations,
            metrics,
            audits,
            trends,
            market,
            streams,
            models,
            steps,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, literal=options.literal)


def _seed(options: argparse.Namespace) -> None:
    """Write the standard fuel type lookup table to a landing area."""
    Landing(options.landing).seed_fuel_types(
        create_standard_fuel_types(build_session())
    )


def _refresh(options: argparse.Namespace) -> None:
    """Process newly landed files through the bronze, silver and gold layers."""
    refresh(Landing(options.landing), _open_warehouse(options), strict=options.strict)


def _metrics(options: argparse.Namespace) -> None:
    """Query a warehouse metric view for count and median price."""
    warehouse = _open_warehouse(options)
    view = warehouse.original_view() if options.original else warehouse.cleaned_view()
    filters = defaultdict(list)
    for dimension, value in options.where:
        filters[dimension].append(value)
    result_df = view.query(options.by, options.measures, filters)
    _write_or_show(result_df.orderBy(*options.by) if options.by else result_df, options)


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables and metric views."""
    warehouse = _open_warehouse(options)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.request), options)


def _export(options: argparse.Namespace) -> None:
    """Export the price list of open stations as CSV, replacing the previous export."""
    warehouse = _open_warehouse(options)
    price_list_df = price_list(
        warehouse.active_forecourts.read(), warehouse.latest_prices.read()
    )
    write_csv(price_list_df, options.path)


def _superseded(options: argparse.Namespace) -> None:
    """List the warehouse directories that are no longer referenced by any table."""
    for table in _open_warehouse(options).tables().values():
        for directory in table.superseded_folders():
            print(directory)


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query against an archive directory."""
    _write_or_show(
        available_queries()[options.name](build_session(), options.archive), options
    )


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in available_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    landing, warehouse, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    landing.add_argument(
        "landing", help="folder with prices/, postcode/ and fuel_types/"
    )
    warehouse.add_argument("warehouse", help="folder of the stored tables")
    warehouse.add_argument(
        "--literal", action="store_true", help="use the legacy cleaning rules"
    )
    output.add_argument("--output", help="write all rows as Parquet to this new folder")
    output.add_argument(
        "--show", type=int, default=50, help="otherwise, print this many rows"
    )

    parser = argparse.ArgumentParser(prog="pumpledger")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        command.set_defaults(run=run)
        return command

    add_command(_seed, landing)
    refresh_parser = add_command(_refresh, landing, warehouse)
    refresh_parser.add_argument(
        "--strict", action="store_true", help="fail on unreadable text"
    )
    metrics_parser = add_command(_metrics, warehouse, output)
    metrics_parser.add_argument(
        "--original", action="store_true", help="prices as they were sent"
    )
    metrics_parser.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics_parser.add_argument("--measures", nargs="+", metavar="MEASURE")
    metrics_parser.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("DIMENSION", "VALUE")
    )
    add_command(_sql, warehouse, output).add_argument(
        "request", help="a SELECT statement"
    )
    add_command(_export, warehouse).add_argument(
        "path", help="folder that readers find the list in"
    )
    add_command(_superseded, warehouse)
    query_parser = add_command(_query, output)
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("archive", help="folder with the archived tables")
    add_command(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pumpledger").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.run(options)
