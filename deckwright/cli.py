"""Load cards, enrich commanders, build the recommendation marts, and query them."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deckwright.errors import ConfigurationError, DeckwrightError
from deckwright.jobs.cards import load_card_files, load_cards
from deckwright.jobs.checks import validate_sources
from deckwright.jobs.enrichment import enrich
from deckwright.jobs.fetch import fetch_lookups
from deckwright.jobs.models import model_sizes, register_sql_views, run_models
from deckwright.jobs.publish import publish
from deckwright.jobs.refresh import refresh
from deckwright.queries.catalog import get_all_queries
from deckwright.session import build_session
from deckwright.sources.database import Database
from deckwright.sources.provider import create_url_provider
from deckwright.sources.warehouse import DESTINATION_CHOICES, Destinations, Warehouse

log = logging.getLogger("deckwright")

_OPTIONS = {
    "--tables": {"required": True, "nargs": "+", "help": "folders of source tables"},
    "--raw": {
        "required": True,
        "help": "folder of raw manifests, documents and responses",
    },
    "--files": {
        "required": True,
        "help": "folder of files that hold one JSON array each",
    },
    "--warehouse": {"required": True, "help": "root of the local warehouse"},
    "--cloud": {"help": "root of the cloud warehouse"},
    "--destination": {
        "choices": DESTINATION_CHOICES,
        "default": "both",
        "help": "default: both",
    },
    "--set-aside": {
        "action": "store_true",
        "help": "leave out incomplete commanders, do not fail",
    },
    "--url": {
        "required": True,
        "help": "the provider's address, with {lookup} and {name} in it",
    },
    "--resume": {
        "action": "store_true",
        "help": "make only the calls that the latest run owes",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "calls open at a time (default: 8)",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {
        "type": int,
        "default": 20,
        "help": "rows to print otherwise (default: 20)",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `DeckwrightError`."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except DeckwrightError as error:
        log.error("%s", error)
        return 1
    return 0


def _load_cards(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the card table with the download referenced by the latest manifest."""
    load_cards(
        Database(spark, options.raw), _destinations(spark, options), options.destination
    )


def _load_card_files(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the card table with the cards in downloaded bulk files."""
    load_card_files(
        spark, options.files, _destinations(spark, options), options.destination
    )


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch provider lookups for every commander, with retries, and store the raw responses."""
    cards = Warehouse.at(spark, options.warehouse).database("cards")
    provider = create_url_provider(options.url)
    fetch_lookups(cards, options.raw, provider, options.resume, options.connections)


def _enrich(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the commander and list tables from the latest raw responses."""
    destinations = _destinations(spark, options)
    raw = Database(spark, options.raw)
    cards = destinations.home(options.destination).database("cards")
    enrich(cards, raw, destinations, options.destination, strict=not options.set_aside)


def _transform(spark: SparkSession, options: Namespace) -> None:
    """Build all models from the loaded tables and print their row counts."""
    warehouse = Warehouse.at(spark, options.warehouse)
    cards = warehouse.database("cards")
    enrichment = warehouse.database("enrichment")
    models = run_models(cards, enrichment, enrichment.read("list_types"), warehouse)
    model_sizes(models).show(len(models), truncate=False)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Run load-cards, enrich and transform, stopping at the first failure."""
    destinations = _destinations(spark, options)
    raw = Database(spark, options.raw)
    refresh(raw, destinations, options.destination, strict=not options.set_aside)


def _check(spark: SparkSession, options: Namespace) -> None:
    """Validate keys, values, references and ranges in the loaded tables; fail on any violation."""
    validate_sources(Database(spark, options.tables))


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Copy the loaded tables to the destinations and print their row and key counts."""
    destinations = _destinations(spark, options)
    publish(Database(spark, options.tables), destinations, options.destination).show()


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over a warehouse's tables, child tables and views."""
    warehouse = Warehouse.at(spark, options.warehouse)
    register_sql_views(warehouse, warehouse.database("enrichment").read("list_types"))
    _output_result(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the named jobs and reports."""
    query = get_all_queries()[options.name]
    kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_keyword_parameters(query)
    }
    _output_result(query(spark, options.tables, **kwargs), options)


def _unused(spark: SparkSession, options: Namespace) -> None:
    """Print the warehouse folders that are no longer referenced by any table."""
    for table in Warehouse.at(spark, options.warehouse).written_tables().values():
        for folder in table.unused_folders():
            print(folder.uri)


def _destinations(spark: SparkSession, options: Namespace) -> Destinations:
    if options.destination != "local" and not options.cloud:
        raise ConfigurationError("Give --cloud, or choose --destination local")
    return Destinations.at(spark, options.warehouse, options.cloud)


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="deckwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *flags: str) -> ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return _add_options(command, *flags)

    target_flags = ("--warehouse", "--cloud", "--destination")
    add_command("load-cards", _load_cards, "--raw", *target_flags)
    add_command("load-card-files", _load_card_files, "--files", *target_flags)
    add_command(
        "fetch", _fetch, "--raw", "--warehouse", "--url", "--resume", "--connections"
    )
    add_command("enrich", _enrich, "--raw", *target_flags, "--set-aside")
    add_command("transform", _transform, "--warehouse")
    add_command("refresh", _refresh, "--raw", *target_flags, "--set-aside")
    add_command("check", _check, "--tables")
    add_command("publish", _publish, "--tables", *target_flags)
    add_command("sql", _sql, "--warehouse", "--output", "--show").add_argument(
        "statement"
    )
    add_command("unused", _unused, "--warehouse")

    query_parsers = add_command("query", _query).add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query in get_all_queries().items():
        description = inspect.getdoc(query)
        command = query_parsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(command, "--tables", "--output", "--show")
        for parameter in _get_keyword_parameters(query):
            _add_parameter_option(command, parameter)
    return parser


def _add_options(command: ArgumentParser, *flags: str) -> ArgumentParser:
    for flag in flags:
        command.add_argument(flag, **_OPTIONS[flag])
    return command


def _get_keyword_parameters(query: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_parameter_option(
    command: ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Expose a query's keyword parameter as a CLI option, inferring the type from its default.

    Output locations are required because they would otherwise default to a scratch folder.
    """
    default = parameter.default
    is_list = isinstance(default, tuple)
    sample_value, nargs = (
        (next(iter(default), None), "+") if is_list else (default, None)
    )
    command.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=default,
        required=parameter.name in ("warehouse", "folder"),
        help="default: %(default)s",
        **(
            {"action": "store_true"}
            if default is False
            else {
                "type": str if sample_value is None else type(sample_value),
                "nargs": nargs,
            }
        ),
    )
