"""Command-line interface: ``python -m ordermill COMMAND ...``."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from ordermill import commands
from ordermill.lifecycle.sizing import HOT_LIMIT_MB
from ordermill.plans.catalog import named_queries
from ordermill.session import open_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    args.run(spark or open_session(f"ordermill {args.command}"), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="ordermill", description="Order analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *argument_adders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    query = add_command("query", commands.query, _add_data_args, _add_output_args)
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of those below"
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {fn.__doc__}" for name, fn in named_queries().items()
    )

    generate = add_command("generate", commands.generate, _add_topic_args)
    generate.add_argument("--count", type=int, required=True, help="number of orders")
    generate.add_argument(
        "--seed", type=int, default=0, help="one seed gives the same order ids"
    )

    stream = add_command(
        "stream", commands.stream, _add_warehouse_args, _add_topic_args
    )
    stream.add_argument("job", choices=commands.STREAMING_JOBS)
    trigger_group = stream.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", type=int, metavar="SECONDS", help="default 10; live-kpis 60"
    )
    trigger_group.add_argument(
        "--until-done", action="store_true", help="stop when the backlog is read"
    )

    add_command(
        "refresh",
        commands.refresh,
        _add_warehouse_args,
        _add_topic_args,
        _add_size_limit_arg,
    )
    add_command("batch", commands.batch, _add_warehouse_args).add_argument(
        "job", choices=commands.BATCH_JOBS
    )
    add_command(
        "dashboard", commands.show_dashboard, _add_warehouse_args, _add_output_args
    )
    add_command(
        "sql", commands.sql, _add_warehouse_args, _add_output_args
    ).add_argument("statement")
    add_command("snapshot", commands.snapshot, _add_warehouse_args, _add_size_limit_arg)
    add_command(
        "move-cold", commands.move_cold, _add_warehouse_args, _add_size_limit_arg
    )
    add_command("purge", commands.purge_hot, _add_warehouse_args)

    merge = add_command("merge", commands.merge, _add_warehouse_args)
    merge.add_argument("folder", help="folder of message files")
    merge.add_argument("--into", nargs="+", required=True, choices=commands.MERGE_JOBS)

    restore = add_command("restore", commands.restore, _add_warehouse_args)
    restore.add_argument(
        "first", type=date.fromisoformat, help="first order date, as 2025-05-01"
    )
    restore.add_argument(
        "last", type=date.fromisoformat, help="last order date, included"
    )

    add_command(
        "import-files", commands.import_files, _add_warehouse_args
    ).add_argument("folder")
    add_command("replay", commands.replay, _add_warehouse_args, _add_topic_args)
    add_command("adopt", commands.adopt, _add_warehouse_args, _add_data_args)
    add_command("load", commands.load, _add_warehouse_args, _add_external_source_args)
    add_command(
        "export", commands.export, _add_warehouse_args, _add_external_source_args
    )

    sync = add_command("sync", commands.sync, _add_warehouse_args)
    sync.add_argument(
        "--format", required=True, help="Spark data source, such as mongodb"
    )
    _add_key_value_arg(
        sync,
        "--option",
        "NAME=VALUE",
        "option of the data source; one must hold {table}",
    )

    compact = add_command("compact", commands.compact, _add_warehouse_args)
    compact.add_argument(
        "--rewrite", action="store_true", help="also lay out adopted data anew"
    )
    add_command("obsolete", commands.obsolete, _add_warehouse_args)
    return parser


def _add_data_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="warehouse, or folder of <table>.parquet"
    )


def _add_warehouse_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    _add_key_value_arg(
        parser, "--location", "TABLE=FOLDER", "keep a table outside the root folder"
    )


def _add_topic_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="folder of message files, or a Kafka topic"
    )
    parser.add_argument("--brokers", help="Kafka bootstrap servers, for a Kafka topic")
    _add_key_value_arg(
        parser, "--option", "NAME=VALUE", "option of Spark's file or Kafka source"
    )


def _add_external_source_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "table", choices=commands.TABLES, metavar="TABLE", help="%(choices)s"
    )
    parser.add_argument(
        "--format", required=True, help="Spark data source, such as mongodb"
    )
    _add_key_value_arg(parser, "--option", "NAME=VALUE", "option of the data source")


def _add_size_limit_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--limit-mb",
        type=float,
        default=HOT_LIMIT_MB,
        help="hot table size (default %(default)s)",
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )


def _add_key_value_arg(
    parser: ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected {metavar}, got {text!r}")
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )
