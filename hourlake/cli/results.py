"""CLI commands for derived tables, streaming views and queries."""

import inspect
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from hourlake.cli import options
from hourlake.cli.options import add_command, open_lake, open_topic, build_trigger
from hourlake.jobs import derive
from hourlake.operators.wire import decode_valid_actions
from hourlake.plans.index import PLANS
from hourlake.sinks.lake import Lake
from hourlake.sources.lookups import read_cities, read_products
from hourlake.streaming.hourly import HourlyAudience, HourlyCounts
from hourlake.streaming.views import AreaClicks, OrderPayments, UserStates, UserVisits

_VIEWS = {
    "hourly-counts": HourlyCounts,
    "user-states": UserStates,
    "user-visits": UserVisits,
    "order-payments": OrderPayments,
    "area-clicks": AreaClicks,
}


def add_commands(subparsers: options.Commands) -> None:
    """Register the commands that write derived tables, maintain views and run queries."""
    lake = options.lake
    topic = options.topic
    trigger = options.trigger

    parser = add_command(subparsers, "enrich", _enrich, lake, _add_output_option)
    _add_lookup_options(parser, "cities", "products")

    parser = add_command(
        subparsers, "product-lines", _product_lines, lake, _add_output_option
    )
    _add_lookup_options(parser, "products")

    parser = add_command(
        subparsers, "local-time", _local_time, lake, _add_output_option
    )
    parser.add_argument(
        "--zone", required=True, help="a time zone, such as America/New_York"
    )

    parser = add_command(
        subparsers, "follow", _follow, topic, options.start, _add_output_option, trigger
    )
    parser.add_argument("view", choices=_VIEWS)
    parser.add_argument(
        "--lake", help="for hourly-counts: the lake whose rows to count first"
    )
    _add_lookup_options(parser, "cities", "products", required=False)

    add_command(subparsers, "refresh", _refresh, lake, _add_output_option, trigger)

    parser = add_command(subparsers, "query", _query)
    parser.add_argument(
        "name", choices=PLANS, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="folder of tables named <table>.parquet"
    )
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    parser.add_argument(
        "--set",
        type=options.key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a parameter of the query, such as cutoff=2024-03-08; may be repeated",
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder of the table to write")


def _add_lookup_options(
    parser: ArgumentParser, *names: str, required: bool = True
) -> None:
    for name in names:
        parser.add_argument(f"--{name}", required=required, help=f"text file of {name}")


def _read_lookups(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    if not (args.cities and args.products):
        raise SystemExit("--cities and --products are needed")
    return read_cities(spark, args.cities), read_products(spark, args.products)


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Write a denormalized copy of the lake with city, area, product name and seller type."""
    derive.write_enriched(spark, args.lake, *_read_lookups(spark, args), args.output)


def _product_lines(spark: SparkSession, args: Namespace) -> None:
    """Write one line item per ordered or paid product."""
    derive.write_product_lines(
        spark, args.lake, read_products(spark, args.products), args.output
    )


def _local_time(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the lake partitioned by local date and hour."""
    derive.write_in_zone(spark, args.lake, args.zone, args.output)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a materialized view from the topic."""
    lookups = _read_lookups(spark, args) if _VIEWS[args.view] is AreaClicks else ()
    view = _VIEWS[args.view](spark, args.output, *lookups)
    if args.lake:
        if not isinstance(view, HourlyCounts):
            raise SystemExit("only hourly-counts can start from a lake")
        view.start_from(Lake(spark, args.lake).read())
    messages = open_topic(spark, args).stream(view.table.checkpoint, args.start)
    view.follow(decode_valid_actions(messages), build_trigger(args)).awaitTermination()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute user and session counts for each hour affected by the lake's commits."""
    HourlyAudience(open_lake(spark, args), args.output).follow(
        build_trigger(args)
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report, audit, model or trial job on a directory of tables."""
    plan = PLANS[args.name]
    parameters = inspect.signature(plan).parameters.values()
    param_types = {
        param.name: type(param.default)
        for param in parameters
        if param.default is not param.empty
    }
    if unknown_params := dict(args.set).keys() - param_types.keys():
        raise SystemExit(
            f"{args.name} takes {sorted(param_types)}, not {sorted(unknown_params)}"
        )
    result = plan(
        spark, args.data, **{key: param_types[key](value) for key, value in args.set}
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
