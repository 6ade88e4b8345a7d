"""Run the warehouse's jobs and reports.

A LAYER is a folder of Parquet tables, catalog:DATABASE, or database:SCHEMA. A database layer
connects to the JDBC URL in BRANCHLEDGER_DB_URL, as BRANCHLEDGER_DB_USER with
BRANCHLEDGER_DB_PASSWORD. JDBC reads are partitioned by src_row_id or, with
database:SCHEMA:COLUMN,COLUMN, by the first listed integer column present in each table. Arguments
can be stored in a file, one per line, and passed as @FILE.
"""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from branchledger import catalogue
from branchledger.jobs import deliveries, raw, risk_increments
from branchledger.jobs.database import copy_query
from branchledger.jobs.gold import ALL_OUTPUTS, DAILY_OUTPUTS, silver_to_gold
from branchledger.jobs.refresh import full_refresh
from branchledger.jobs.roster import load_roster
from branchledger.jobs.silver import bronze_to_silver
from branchledger.jobs.sql_access import register_sql_views
from branchledger.jobs.warehouse import Warehouse
from branchledger.operators.conform import InvalidNumbersError, MissingColumnsError
from branchledger.session import build_session
from branchledger.sources.bank import read_typed
from branchledger.sources.jdbc import Database, JdbcLayer
from branchledger.sources.layers import CatalogLayer, Layer, open_layer
from branchledger.sources.roster import read_lines
from branchledger.streaming import accounts, statements, transactions
from branchledger.streaming.home import StreamWorkspace
from branchledger.tables import DELIVERY, INVESTMENTS, ROW_ID

log = logging.getLogger("branchledger")

# Exit code for a job that failed input validation and wrote nothing. Not retryable.
EXIT_INVALID_INPUT = 3

STREAMS = {
    "silver-transactions": partial(
        transactions.stream_silver_transactions, run_time=None
    ),
    "delivery-intake": transactions.stream_delivery_dedup,
    "region-totals": transactions.stream_region_daily_totals,
    "current-accounts": accounts.stream_account_upsert,
    "branch-counts": accounts.stream_branch_account_counts,
    "loan-to-deposit": statements.stream_loan_to_deposit,
    "statement-pairs": statements.stream_statement_risk_pairs,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(spark or build_session(f"branchledger {options.command}"), options)
    except (InvalidNumbersError, MissingColumnsError) as error:
        log.error("input refused: %s", error)
        return EXIT_INVALID_INPUT
    return 0


def parse_layer(spark: SparkSession, text: str) -> Layer:
    layer_type, _, name = text.partition(":")
    if layer_type == "catalog":
        return CatalogLayer(spark, name)
    if layer_type == "database":
        schema, _, columns = name.partition(":")
        partition_columns = (*filter(None, columns.split(",")), ROW_ID)
        return JdbcLayer(spark, _database_from_environment(), schema, partition_columns)
    return open_layer(spark, text)


def _database_from_environment() -> Database:
    url = os.environ.get("BRANCHLEDGER_DB_URL")
    if not url:
        raise SystemExit("set BRANCHLEDGER_DB_URL to the JDBC URL of the database")
    credentials = {
        key: os.environ.get(f"BRANCHLEDGER_DB_{key.upper()}")
        for key in ("user", "password")
    }
    return Database(url, {key: value for key, value in credentials.items() if value})


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh silver and gold from bronze, or resume today's run if it was interrupted."""
    warehouse = Warehouse.open(
        spark,
        *(
            parse_layer(spark, location)
            for location in (options.bronze, options.silver, options.gold)
        ),
        exports=options.exports,
        journal=options.journal,
        table_names=dict(options.table_name),
        gold_names=dict(options.gold_name),
    )
    outputs = ALL_OUTPUTS if options.with_marts else DAILY_OUTPUTS
    if options.only == "silver":
        bronze_to_silver(warehouse, options.run_time)
    elif options.only == "gold":
        silver_to_gold(warehouse, outputs)
    else:
        full_refresh(warehouse, options.run_time, outputs)


def _copy_raw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy tables to another layer with an audit timestamp and no type casting."""
    source = parse_layer(spark, options.source)
    target = parse_layer(spark, options.target)
    raw.copy_tables(source, target, options.tables, options.run_time)


def _split_raw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split the two wide tables into untyped employee, branch, customer and account tables."""
    source = parse_layer(spark, options.source)
    target = parse_layer(spark, options.target)
    raw.normalize_entities(source, target, options.run_time)


def _copy_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Push a query down to the database and save the result with an audit timestamp."""
    target = parse_layer(spark, options.target)
    source = parse_layer(spark, f"database:{options.schema}")
    copy_query(source, options.query, target, options.table, options.run_time)


def _load_roster(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of branch and employee CSV files."""
    load_roster(read_lines(spark, options.files), parse_layer(spark, options.target))


def _merge_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a delivery of new and corrected transactions into the transactions table."""
    source = parse_layer(spark, options.source)
    deliveries.transaction_upsert(spark, source, options.home, options.delivery)


def _update_risk(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add newly loaded investments to the stored monthly risk-weighted assets."""
    table = risk_increments.open_monthly_risk(spark, options.home)
    investments_df = read_typed(spark, parse_layer(spark, options.source), INVESTMENTS)
    risk_increments.load_new_investments(table, investments_df)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the history in a layer and the files in HOME/landing/<table>."""
    workspace = StreamWorkspace(spark, options.home, options.interval)
    STREAMS[options.job](spark, parse_layer(spark, options.source), workspace)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a mart, report, audit, model or tracing view."""
    report = catalogue.get_all_reports()[options.name]
    report_kwargs = catalogue.parse_options(report, dict(options.option))
    report_df = report(spark, parse_layer(spark, options.source), **report_kwargs)
    _write_or_show(report_df.where(options.where), options.target, options.name)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL over Parquet and database layers, and the catalog."""
    for name, layer in options.layer:
        register_sql_views(parse_layer(spark, layer), name)
    _write_or_show(spark.sql(options.query), options.target, options.table)


def _write_or_show(df: DataFrame, target: str | None, table: str) -> None:
    if target:
        parse_layer(df.sparkSession, target).replace(table, df)
    else:
        df.show(truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator and value):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "branchledger",
        description=__doc__,
        fromfile_prefix_chars="@",
        formatter_class=formatter,
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    target_kwargs = {
        "metavar": "LAYER",
        "help": "store all rows here instead of showing the first",
    }

    def add_command(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], None],
        layers: Sequence[str] = (),
        folders: Sequence[str] = (),
        with_run_time: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=formatter,
        )
        subparser.set_defaults(run=handler)
        for layer in layers:
            subparser.add_argument(f"--{layer}", required=True, metavar="LAYER")
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if with_run_time:
            subparser.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                default=datetime.now(),
                help="the audit stamp, such as 2024-02-01T00:00 (default: now)",
            )
        return subparser

    refresh = add_command(
        "refresh", _refresh, ["bronze", "silver", "gold"], ["exports", "journal"], True
    )
    refresh.add_argument(
        "--only", choices=["silver", "gold"], help="one stage, outside the journal"
    )
    refresh.add_argument(
        "--with-marts", action="store_true", help="store both marts as tables too"
    )
    refresh.add_argument(
        "--table-name",
        metavar="TABLE=NAME",
        help="in bronze and silver",
        **key_value_kwargs,
    )
    refresh.add_argument(
        "--gold-name", metavar="TABLE=NAME", help="in gold", **key_value_kwargs
    )

    copy = add_command("copy-raw", _copy_raw, ["source", "target"], with_run_time=True)
    copy.add_argument("tables", nargs="+", metavar="TABLE")

    add_command("split-raw", _split_raw, ["source", "target"], with_run_time=True)

    query = add_command("copy-query", _copy_query, ["target"], with_run_time=True)
    query.add_argument(
        "--schema", required=True, help="the schema that the query reads"
    )
    query.add_argument("--table", required=True, help="the table to replace")
    query.add_argument("query")

    add_command("load-roster", _load_roster, ["target"], ["files"])

    merge = add_command("merge-delivery", _merge_delivery, ["source"], ["home"])
    merge.add_argument("--delivery", default=DELIVERY.name, metavar="TABLE")

    add_command("update-risk", _update_risk, ["source"], ["home"])

    stream = add_command("stream", _stream, ["source"], ["home"])
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--interval", help="keep running, with a batch this often: '1 minute'"
    )

    report = add_command("report", _report, ["source"])
    report.epilog = catalogue.describe_reports()
    report.add_argument("name", choices=catalogue.get_all_reports(), metavar="NAME")
    report.add_argument(
        "--option", metavar="NAME=VALUE", help="as listed below", **key_value_kwargs
    )
    report.add_argument(
        "--where", default="true", metavar="SQL", help="keep only these rows"
    )
    report.add_argument("--target", **target_kwargs)

    sql = add_command("sql", _sql)
    sql.add_argument(
        "--layer",
        metavar="NAME=LAYER",
        help="tables become NAME.TABLE",
        **key_value_kwargs,
    )
    sql.add_argument("--target", **target_kwargs)
    sql.add_argument(
        "--table", default="query_result", help="the name of the stored result"
    )
    sql.add_argument("query")
    return parser
