"""Command-line interface. Each command exits with status 1 if it reports a problem with a run, file, batch or key."""

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wickyard.ingest.csv_archive import is_batch_file, is_csv
from wickyard.plans.adopt import migrate_legacy_facts
from wickyard.plans.backfill import refetch_gaps
from wickyard.plans.collect import UNREADABLE_FILES, extract_and_tidy, transform_files
from wickyard.plans.database_load import upsert_database
from wickyard.plans.end_to_end import load_responses, load_tidy_runs
from wickyard.plans.export import control_totals, export_star
from wickyard.plans.fetch import (
    DEFAULT_COINS,
    KNOWN_PAIRS,
    coin_list,
    fetch_latest,
    pair_list,
)
from wickyard.plans.merge_coins import merge_coins
from wickyard.plans.populate import open_warehouse, populate
from wickyard.plans.repair import (
    FOLDERS_WITHOUT_CSV,
    PREVIEW,
    deliver_repaired_files,
    repair_newest_files,
)
from wickyard.plans.stage import STAGING_REPORT, stage_newest_batches, staged_batches
from wickyard.schemas import FACTS, SNAPSHOT_FEED, STAGED_BATCHES
from wickyard.session import build_session
from wickyard.sources.database import Database
from wickyard.sources.exchange import CANDLES_PER_REQUEST, Exchange
from wickyard.sources.files import read_newest_files, read_snapshot_files
from wickyard.sources.filesystem import make_unique_path
from wickyard.sources.store import TableStore
from wickyard.sources.tidy_csv import BATCH_PREFIX
from wickyard.streaming.snapshots import keep_warehouse
from wickyard.warehouse.integrity import find_foreign_key_violations
from wickyard.warehouse.star import HOURLY, Interval, Star

log = logging.getLogger(__name__)

# Each command returns its error reports, keyed by heading.
Problems = dict[str, DataFrame]


def collect(spark: SparkSession, options: Namespace) -> Problems:
    """Fetch the latest candles and write JSON snapshots and a tidy CSV batch."""
    summary = extract_and_tidy(*_fetch(spark, options), options.output)
    return {"Failed runs": summary.runs.filter(col("failed_coin").isNotNull())}


def sync(spark: SparkSession, options: Namespace) -> Problems:
    """Fetch the latest candles and load them into the warehouse."""
    store = TableStore(spark, options.warehouse)
    return {
        "Failed runs": load_responses(
            store, *_fetch(spark, options), options.interval
        ).failures
    }


def backfill(spark: SparkSession, options: Namespace) -> Problems:
    """Fetch and load every hour that is missing or incomplete inside a stored series."""
    store = TableStore(spark, options.warehouse)
    summary = refetch_gaps(
        store,
        _build_pair_lookup(spark, options.pairs),
        Exchange(options.url),
        options.currency,
    )
    return {"Failed requests": summary.failures}


def transform(spark: SparkSession, options: Namespace) -> Problems:
    """Convert a folder of JSON snapshots into one tidy CSV batch per run."""
    folder = transform_files(
        read_snapshot_files(spark, options.folder, options.one_per_line), options.output
    )
    log.info("Wrote the batches to %s", folder)
    return {
        "Unreadable files": TableStore(spark, options.output).read(UNREADABLE_FILES)
    }


def load(spark: SparkSession, options: Namespace) -> Problems:
    """Stage the newest CSV batch of each collector's folder and load it into the warehouse."""
    store = TableStore(spark, options.warehouse)
    stage_newest_batches(
        store,
        _read_eligible_files(spark, options.folder, is_batch_file(options.prefix)),
        options.prefix,
    )
    rejected_df = populate(store, staged_batches(store), options.interval)
    return {
        "Folders not staged": store.read(STAGING_REPORT).filter(
            col("status") != "staged"
        ),
        "Rejected batches": rejected_df,
    }


def load_tidy(spark: SparkSession, options: Namespace) -> Problems:
    """Load a folder of tidy batches written by `collect` or `transform` into the warehouse."""
    store = TableStore(spark, options.warehouse)
    failed_df = load_tidy_runs(store, options.folder, options.interval)
    store.publish()
    return {"Failed runs": failed_df}


def load_database(spark: SparkSession, options: Namespace) -> Problems:
    """Upsert a Parquet table of staged batches into a keyed star schema in a relational database."""
    staging_df = spark.read.schema(STAGED_BATCHES).parquet(options.folder)
    rows_changed, rejected_df = upsert_database(
        Database(options.jdbc_url), staging_df, options.interval
    )
    log.info("Rows changed: %s", rows_changed)
    return {"Rejected batches": rejected_df}


def merge_spellings(spark: SparkSession, options: Namespace) -> Problems:
    """Merge coins whose codes differ only in case or leading and trailing spaces."""
    merge_coins(_open_existing_store(spark, options.warehouse))
    return {}


def follow(spark: SparkSession, options: Namespace) -> Problems:
    """Stream the snapshot feed from a folder of Parquet files into the warehouse."""
    reader = spark.readStream.schema(SNAPSHOT_FEED).option(
        "maxBytesPerTrigger", options.max_bytes
    )
    feed_df = reader.parquet(options.folder)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    keep_warehouse(feed_df, options.warehouse).trigger(
        **trigger
    ).start().awaitTermination()
    return {}


def repair(spark: SparkSession, options: Namespace) -> Problems:
    """Rewrite the newest CSV of each folder with ISO timestamps, alongside a backup."""
    store = TableStore(spark, options.output)
    repair_newest_files(store, _read_eligible_files(spark, options.folder, is_csv()))
    folder = make_unique_path(options.output, "files")
    deliver_repaired_files(store, folder)
    log.info("Wrote the repaired files to %s", folder)
    store.read(PREVIEW).show(truncate=False)
    return {"Folders without a CSV": store.read(FOLDERS_WITHOUT_CSV)}


def init(spark: SparkSession, options: Namespace) -> Problems:
    """Initialise a warehouse by copying five existing tables. An existing warehouse is left unchanged."""
    open_warehouse(spark, options.data_dir, options.warehouse)
    return {}


def adopt_facts(spark: SparkSession, options: Namespace) -> Problems:
    """Deduplicate and migrate a legacy Parquet fact table. Run `init` first to load its dimensions."""
    store = TableStore(spark, options.warehouse)
    if not migrate_legacy_facts(
        store, spark.read.schema(FACTS).parquet(options.folder)
    ):
        log.info("This warehouse has already adopted a fact table.")
    return {
        "Facts without a dimension row": find_foreign_key_violations(
            Star.from_store(store).by_name()
        )
    }


def export(spark: SparkSession, options: Namespace) -> Problems:
    """Copy the warehouse to a relational database."""
    star = Star.from_store(_open_existing_store(spark, options.warehouse))
    control_totals(export_star(star, Database(options.jdbc_url))).show()
    return {}


def sql(spark: SparkSession, options: Namespace) -> Problems:
    """Run a Spark SQL statement over the warehouse's five tables."""
    Star.from_store(_open_existing_store(spark, options.warehouse)).create_views()
    return _write_result(spark.sql(options.statement), options.save)


def unused(spark: SparkSession, options: Namespace) -> Problems:
    """List the paths that the warehouse no longer needs. Nothing is removed."""
    for path in _open_existing_store(spark, options.warehouse).unused_paths():
        print(path)
    return {}


def query(spark: SparkSession, options: Namespace) -> Problems:
    """Run one query over a folder of input tables."""
    return _write_result(
        pkgutil.resolve_name(f"wickyard.{options.name}")(spark, options.data_dir),
        options.save,
    )


def _build_pair_lookup(spark: SparkSession, assignments: Sequence[str]) -> DataFrame:
    overrides = dict(
        assignment.split("=", 1) for assignment in assignments if "=" in assignment
    )
    return pair_list(spark, {**KNOWN_PAIRS, **overrides})


def _fetch(spark: SparkSession, options: Namespace) -> tuple[DataFrame, DataFrame]:
    coins_df = coin_list(spark, (coin.partition("=")[0] for coin in options.coins))
    pairs_df = _build_pair_lookup(spark, options.coins)
    exchange = Exchange(options.url, options.interval.name, options.limit)
    return fetch_latest(coins_df, pairs_df, exchange, options.currency), pairs_df


def _read_eligible_files(
    spark: SparkSession, folder: str, is_eligible: Column
) -> DataFrame:
    files_df = read_newest_files(spark, folder, is_eligible)
    if files_df.isEmpty():
        raise SystemExit(f"There are no files under {folder}.")
    return files_df


def _open_existing_store(spark: SparkSession, location: str) -> TableStore:
    """Open the store or exit if it is missing, so a mistyped path is never read or exported as an empty warehouse."""
    store = TableStore(spark, location)
    if not store.version:
        raise SystemExit(f"There is no warehouse at {location}.")
    return store


def _write_result(result_df: DataFrame, folder: str | None) -> Problems:
    if folder:
        result_df.write.parquet(folder)
    else:
        result_df.show()
    return {}


_ARGUMENTS = {
    "folder": {"help": "folder to read"},
    "output": {"help": "folder to write to"},
    "warehouse": {"help": "the warehouse's folder"},
    "data_dir": {"help": "folder of <table>.parquet inputs"},
    "jdbc_url": {"help": "JDBC URL of the target database"},
    "statement": {
        "help": "a query over dim_coin, dim_currency, dim_interval, dim_time and fact_candle"
    },
    "name": {"help": "module and function, such as analytics.quality.candle_gaps"},
    "--url": {"required": True, "help": "the exchange's klines endpoint"},
    "--coins": {
        "nargs": "+",
        "default": DEFAULT_COINS,
        "metavar": "COIN[=PAIR]",
        "help": "coins to fetch",
    },
    "--pairs": {
        "nargs": "+",
        "default": (),
        "metavar": "COIN=PAIR",
        "help": "pairs that do not follow from the code",
    },
    "--currency": {"default": "usd", "help": "label under which the prices are kept"},
    "--interval": {
        "type": Interval.parse,
        "default": HOURLY,
        "help": "candle length, such as 15m, 4h or 1d",
    },
    "--limit": {
        "type": int,
        "default": CANDLES_PER_REQUEST,
        "help": "candles to fetch per coin",
    },
    "--max-bytes": {
        "type": int,
        "default": 2**33,
        "help": "most bytes of files to load in one increment",
    },
    "--prefix": {"default": BATCH_PREFIX, "help": "how the names of batch files begin"},
    "--one-per-line": {
        "action": "store_true",
        "help": "the files hold one document per line",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look this often, such as '5 minutes'",
    },
    "--output": {
        "dest": "save",
        "metavar": "FOLDER",
        "help": "write the result as Parquet instead of showing it",
    },
}
_COMMANDS = {
    collect: ("output", "--url", "--coins", "--currency", "--interval", "--limit"),
    sync: ("warehouse", "--url", "--coins", "--currency", "--interval", "--limit"),
    backfill: ("warehouse", "--url", "--pairs", "--currency"),
    transform: ("folder", "output", "--one-per-line"),
    load: ("folder", "warehouse", "--prefix", "--interval"),
    load_tidy: ("folder", "warehouse", "--interval"),
    load_database: ("folder", "jdbc_url", "--interval"),
    merge_spellings: ("warehouse",),
    follow: ("folder", "warehouse", "--every", "--max-bytes"),
    repair: ("folder", "output"),
    init: ("data_dir", "warehouse"),
    adopt_facts: ("folder", "warehouse"),
    export: ("warehouse", "jdbc_url"),
    sql: ("warehouse", "statement", "--output"),
    unused: ("warehouse",),
    query: ("name", "data_dir", "--output"),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wickyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wickyard").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()

    problems = {
        heading: df
        for heading, df in options.command(spark, options).items()
        if not df.isEmpty()
    }
    for heading, df in problems.items():
        print(f"{heading}:")
        df.show(truncate=False)
    return 1 if problems else 0
