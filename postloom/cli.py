"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postloom.model.documents import INPUTS
from postloom.model.tables import ALL_TABLES
from postloom.operators.integrity import IntegrityError
from postloom.plans import deliveries, erasure, importing, loading, repair
from postloom.scratch import temporary_tables
from postloom.session import build_session
from postloom.sources.database import Database
from postloom.sources.dataset import Dataset
from postloom.sources.warehouse import Warehouse
from postloom.streaming.posts import stage_arriving_posts

QUERY_PACKAGES = (
    "plans",
    "quality",
    "analytics",
    "graph",
    "learning",
    "sources",
    "operators",
    "functions",
)

_OPTIONS = {
    "authors": {"required": True, "help": "file, folder or glob of author profiles"},
    "posts": {"required": True, "help": "file, folder or glob of posts"},
    "rejects": {
        "metavar": "FOLDER",
        "help": "publish only if no line is faulty; list faults here",
    },
    "batch-lines": {
        "type": int,
        "help": "commit after this many lines, and resume from there",
    },
    "inbox": {"required": True, "help": "folder in which post files arrive"},
    "every": {"help": "keep running and look this often, such as '1 minute'"},
    "further": {
        "action": "store_true",
        "help": "put the archive after posts that are staged",
    },
    "staged": {
        "help": "dataset or warehouse to start from, if nothing is published here yet"
    },
    "corrections": {
        "required": True,
        "help": "dataset folder with the corrected lines",
    },
    "delivery": {
        "type": int,
        "default": 1,
        "help": "the delivery whose lines are corrected",
    },
    "requests": {
        "required": True,
        "help": "Parquet table with the author_id of each request",
    },
    "into": {"required": True, "help": "root of a new warehouse for what remains"},
    "url": {"required": True, "help": "JDBC URL of a PostgreSQL or Derby database"},
    "properties": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as user and password",
    },
    "output": {
        "help": "new folder for the result as Parquet; without it, the top is shown"
    },
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"postloom.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _import(warehouse: Warehouse, args: Namespace) -> None:
    """Import author and post archives, then validate and publish the ten tables."""
    if not args.rejects:
        importing.run_import(args.authors, args.posts, warehouse)
        _tables(warehouse, args)
        return
    rejects = Warehouse(warehouse.spark, args.rejects)
    report = importing.import_strictly(args.authors, args.posts, warehouse, rejects)
    report.orderBy("input_name", "first_seq").show(truncate=False)
    if not report.filter("NOT published").isEmpty():
        sys.exit(f"nothing was published; the faulty lines are in {args.rejects}")


def _load_authors(warehouse: Warehouse, args: Namespace) -> None:
    """Stage authors from an archive, skipping ids that are already staged."""
    if args.batch_lines is None:
        loading.load_authors(args.authors, warehouse)
    else:
        loading.load_authors_in_batches(args.authors, warehouse, args.batch_lines)


def _load_posts(warehouse: Warehouse, args: Namespace) -> None:
    """Load a post archive into the eight staging tables."""
    if args.batch_lines is None:
        loading.load_conversations(args.posts, warehouse, args.further)
    else:
        loading.load_conversations_in_batches(
            args.posts, warehouse, args.batch_lines, args.further
        )


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Stage the post files that have arrived since the last run."""
    stage_arriving_posts(args.inbox, warehouse, every=args.every).awaitTermination()


def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Repair, validate and publish the staging tables."""
    repair.repair(loading.staged_tables(warehouse.snapshot()), warehouse)


def _append(warehouse: Warehouse, args: Namespace) -> None:
    """Append an incremental delivery to the published tables."""
    staged = (
        Dataset(warehouse.spark, args.staged).staged_tables() if args.staged else None
    )
    deliveries.append_delivery(staged, args.authors, args.posts, warehouse)


def _reload(warehouse: Warehouse, args: Namespace) -> None:
    """Load corrected versions of quarantined lines into the published tables."""
    corrections = map(Dataset(warehouse.spark, args.corrections).corrections, INPUTS)
    deliveries.reload_rejected(*corrections, warehouse, args.delivery)


def _erase(warehouse: Warehouse, args: Namespace) -> None:
    """Apply author erasure requests and publish the result to a new warehouse."""
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    tables = repair.published_tables(snapshot)
    tables[repair.DANGLING_REFERENCES] = snapshot.read(repair.DANGLING_REFERENCES)
    requests = spark.read.parquet(args.requests)
    target = Warehouse(spark, args.into)
    if error := erasure.erase_authors(tables, requests, target).refusal:
        raise error


def _deliver(warehouse: Warehouse, args: Namespace) -> None:
    """Export published rows to a relational database, skipping rows that already exist."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(warehouse.spark, args.url, properties)
    database.deliver(repair.published_tables(warehouse.snapshot()), ALL_TABLES)


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the small data directories left by batched and streaming loads."""
    transaction = warehouse.begin()
    for name in transaction.names:
        transaction.compact(name)
    transaction.commit()


def _unused(warehouse: Warehouse, args: Namespace) -> None:
    """List directories no longer referenced by any table, without deleting them."""
    for folder in warehouse.snapshot().unused_folders():
        print(folder)


def _tables(warehouse: Warehouse, args: Namespace) -> None:
    """List the tables and their row counts."""
    snapshot = warehouse.snapshot()
    for name in snapshot.names:
        print(f"{name:40}{snapshot.row_count(name):>16,}")


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL statement on the tables."""
    warehouse.snapshot().create_views()
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a named query on a warehouse or a dataset directory."""
    with temporary_tables(warehouse.spark):
        _write_or_show(
            named_queries()[args.name](warehouse.spark, warehouse.root), args.output
        )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="postloom", description=import_module("postloom").__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("folder", help="root of the warehouse")
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=handler)
        return subparser

    add_command("import", _import, "authors", "posts", "rejects")
    add_command("load-authors", _load_authors, "authors", "batch-lines")
    add_command("load-posts", _load_posts, "posts", "batch-lines", "further")
    add_command("watch", _watch, "inbox", "every")
    add_command("repair", _repair)
    add_command("append", _append, "staged", "authors", "posts")
    add_command("reload", _reload, "corrections", "delivery")
    add_command("erase", _erase, "requests", "into")
    add_command("deliver", _deliver, "url", "properties")
    add_command("compact", _compact)
    add_command("unused", _unused)
    add_command("tables", _tables)
    add_command("sql", _sql, "output").add_argument("statement")
    add_command("query", _query, "output").add_argument(
        "name", choices=named_queries(), metavar="name"
    )
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid input, exit with an error message and a non-zero status."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in named_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("postloom").setLevel(logging.INFO)
    try:
        args.run(
            Warehouse(SparkSession.getActiveSession() or build_session(), args.folder),
            args,
        )
    except IntegrityError as error:
        sys.exit(f"nothing was published: {error}")
    except (AnalysisException, LookupError, ValueError) as error:
        sys.exit(str(error))
