"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from ebbflow.catalog import discover_queries
from ebbflow.feed.loading import to_sources
from ebbflow.feed.sample import generate_sample_orders
from ebbflow.jobs import classification, enriched, order_headers, refresh, state_history
from ebbflow.period import HISTORY_START, REPORTING_PERIOD, Period
from ebbflow.plans.sales import read_sales
from ebbflow.session import build_session
from ebbflow.sources.csv_files import write_csv
from ebbflow.sources.tables import store
from ebbflow.sources.warehouse import loaded_since, read_source, read_sources
from ebbflow.streaming.attribution import LastTouchJob, OrderAttributionJob
from ebbflow.streaming.crm import CrmMatchJob
from ebbflow.streaming.feed import FeedFolderIngestJob, FeedIngestJob
from ebbflow.streaming.sales import CustomerStateJob, DailySalesJob

STREAMS = {
    job.name: job
    for job in (
        LastTouchJob,
        OrderAttributionJob,
        DailySalesJob,
        CustomerStateJob,
        CrmMatchJob,
        FeedIngestJob,
        FeedFolderIngestJob,
    )
}

# Argparse settings for command parameters. Each becomes an option of the same name, required unless it has a default.
OPTIONS = {
    "sources": {"help": "the folder that holds the source tables"},
    "output": {"help": "the folder that the tables are written to"},
    "landing": {
        "help": "the folder in which new files arrive, with a subfolder for each source"
    },
    "start": {
        "type": date.fromisoformat,
        "help": "a day of the first analysis month (default: %(default)s)",
    },
    "end": {
        "type": date.fromisoformat,
        "help": "a day of the last analysis month, or a model's cutoff",
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "a day of the current month (default: today)",
    },
    "loaded_from": {
        "type": datetime.fromisoformat,
        "help": "the earliest loaded_at that has not been applied yet",
    },
    "name": {"help": "the name of the query or of the backfill"},
    "months_per_step": {
        "type": int,
        "help": "how many months are written at a time (default: %(default)s)",
    },
    "rebuild": {
        "action": "store_true",
        "help": "replace the whole history instead of merging one month",
    },
    "job": {"choices": STREAMS},
    "every": {
        "help": "keep looking for files at this interval, such as '5 minutes' (default: stop when done)"
    },
    "customers": {
        "type": int,
        "help": "how many customers to make up (default: %(default)s)",
    },
    "seed": {"type": int},
}


def run_refresh(
    spark: SparkSession,
    sources: str,
    output: str,
    start: date = HISTORY_START,
    run_date: date | None = None,
) -> None:
    """Rebuild the enriched table, classify all months and publish the marts."""
    refresh.refresh(spark, sources, output, start, run_date)


def run_update(
    spark: SparkSession,
    sources: str,
    output: str,
    loaded_from: datetime,
    start: date = HISTORY_START,
    run_date: date | None = None,
) -> None:
    """Merge newly loaded rows, then classify and publish the affected months."""
    refresh.update(spark, sources, output, loaded_from, start, run_date)


def run_build(spark: SparkSession, sources: str, output: str) -> None:
    """Rebuild the enriched table."""
    enriched.build(read_sources(spark, sources), enriched.enriched_table(spark, output))


def run_merge_late(
    spark: SparkSession, sources: str, output: str, loaded_from: datetime
) -> None:
    """Merge newly loaded source rows into the enriched table."""
    enriched.merge_late_rows(
        read_sources(spark, sources),
        loaded_from,
        enriched.enriched_table(spark, output),
    )


def run_load_month(
    spark: SparkSession, output: str, run_date: date | None = None
) -> None:
    """Overwrite one month of the classification table from the enriched table."""
    tables = enriched.enriched_table(
        spark, output
    ), classification.classification_table(spark, output)
    classification.load_month(*tables, run_date)


def run_load_marts(
    spark: SparkSession, output: str, run_date: date | None = None
) -> None:
    """Overwrite one month of the three marts from the classification table."""
    month = (run_date or date.today()).replace(day=1)
    refresh.publish_marts(
        classification.classification_table(spark, output), output, [month]
    )


def run_backfill(
    spark: SparkSession,
    output: str,
    name: str,
    start: date = HISTORY_START,
    run_date: date | None = None,
    months_per_step: int = classification.MONTHS_PER_STEP,
) -> None:
    """Backfill the classification table in batches of months; rerun with the same name to resume."""
    tables = enriched.enriched_table(
        spark, output
    ), classification.classification_table(spark, output)
    classification.backfill(
        *tables, Period(start, run_date or date.today()), name, months_per_step
    )


def run_upsert_orders(
    spark: SparkSession, sources: str, output: str, loaded_from: datetime = datetime.min
) -> None:
    """Upsert order header records into the current orders table."""
    records = read_source(spark, sources, "order_headers").where(
        loaded_since(loaded_from)
    )
    order_headers.upsert_orders(
        records, order_headers.current_orders_table(spark, output)
    )


def run_state_history(
    spark: SparkSession,
    sources: str,
    output: str,
    start: date = HISTORY_START,
    run_date: date | None = None,
    rebuild: bool = False,
) -> None:
    """Merge one month into the customer state history table, or rebuild it in full."""
    update_history = state_history.rebuild if rebuild else state_history.merge_month
    period = Period(start, run_date or date.today())
    update_history(
        read_sales(spark, sources), period, state_history.history_table(spark, output)
    )


def run_stream(
    spark: SparkSession, job: str, landing: str, output: str, every: str | None = None
) -> None:
    """Run a streaming job on the files in a landing directory."""
    STREAMS[job].serve(spark, landing, output, every)


def run_query(
    spark: SparkSession,
    name: str,
    sources: str,
    output: str | None = None,
    start: date = REPORTING_PERIOD.start,
    end: date | None = None,
) -> None:
    """Run a catalog query; write its result to <output>/results, or show the first rows."""
    query = discover_queries()[name]
    kwargs = {
        "period": Period(start, end or REPORTING_PERIOD.end),
        "cutoff": end,
        "output_dir": output,
    }
    query_params = inspect.signature(query).parameters
    result = query(
        spark,
        sources,
        **{
            key: value for key, value in kwargs.items() if value and key in query_params
        },
    )
    if output:
        store(result, f"{output}/results/{name}")
    else:
        result.show(truncate=40)


def run_sample(
    spark: SparkSession, output: str, customers: int = 800, seed: int = 42
) -> None:
    """Write synthetic orders as flat CSV files and as the four source tables."""
    orders = generate_sample_orders(spark, customers, seed)
    write_csv(orders, f"{output}/order_csv")
    for name, df in to_sources(orders)._asdict().items():
        df.write.parquet(f"{output}/{name}.parquet")


COMMANDS = {
    "refresh": run_refresh,
    "update": run_update,
    "build": run_build,
    "merge-late": run_merge_late,
    "load-month": run_load_month,
    "load-marts": run_load_marts,
    "backfill": run_backfill,
    "upsert-orders": run_upsert_orders,
    "state-history": run_state_history,
    "stream": run_stream,
    "query": run_query,
    "sample": run_sample,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each entry in ``COMMANDS``, plus ``list``."""
    parser = argparse.ArgumentParser(
        prog="ebbflow", description="Customer lifecycle analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe all queries.")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
    elif command == "query" and options["name"] not in discover_queries():
        parser.error(
            f"there is no query called {options['name']}; the list command names them all"
        )
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("ebbflow").setLevel(logging.INFO)
        COMMANDS[command](build_session(), **options)
