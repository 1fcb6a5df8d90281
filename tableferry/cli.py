"""Command-line interface to load sources from the control table, maintain tables and run jobs."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tableferry.catalog.relational_ledger import RelationalLedger
from tableferry.catalog.warehouse import LEDGER_TABLE, Warehouse
from tableferry.errors import LoadError
from tableferry.jobs.registry import JOBS
from tableferry.operators.compaction import compact
from tableferry.operators.configured import SourceReader, LoadStatus, load_sources
from tableferry.operators.history import expire_partitions
from tableferry.operators.partitions import repair
from tableferry.operators.publish import rollback_load
from tableferry.plans.control import DEFAULT_SOURCE, SOURCE_URL
from tableferry.plans.spec import MAX_FILES, Policy, Run
from tableferry.session import build_session
from tableferry.sources.extracts import read_extract
from tableferry.sources.jdbc import N_RANGES, JdbcTable
from tableferry.sources.mysql import MySqlReader

log = logging.getLogger(__name__)

# Read the password from the environment, since CLI arguments are visible in process listings.
PASSWORD_ENV_VAR = "TABLEFERRY_CONTROL_PASSWORD"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "ledger_mirror", None) and not args.control_url:
        parser.error("--ledger-mirror needs --control-url")
    if getattr(args, "keep_previous", False) and (args.keep_history or args.in_place):
        parser.error("--keep-previous goes with neither --keep-history nor --in-place")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)

    # Disable Hive support for jobs to keep their sandbox tables out of the metastore.
    spark = SparkSession.getActiveSession() or build_session(
        f"tableferry {args.command}", hive=args.command != "job"
    )
    try:
        args.run(spark, args)
    except LoadError as error:
        log.error("%s", error)
        return 1
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    jdbc_table = JdbcTable(
        args.control_url,
        args.control,
        args.control_user,
        os.environ.get(PASSWORD_ENV_VAR),
    )
    control_df = (
        jdbc_table.read(spark) if args.control_url else spark.table(args.control)
    )
    mirror = args.ledger_mirror and RelationalLedger(
        replace(jdbc_table, table=args.ledger_mirror)
    )
    report_df = load_sources(
        Warehouse(spark, ledger=args.ledger, ledger_mirror=mirror),
        _ensure_control_id(control_df),
        args.names,
        _build_source_reader(spark, args),
        Run(args.run_date, args.run_name) if args.run_name else Run(args.run_date),
        Policy(
            args.max_files or None, args.keep_history, args.in_place, args.keep_previous
        ),
        args.workers,
    )
    report_df.show(len(args.names), truncate=False)
    if n_not_loaded := report_df.filter(
        col("status") != LoadStatus.LOADED.value
    ).count():
        raise LoadError(f"{n_not_loaded} of the sources were not loaded")


def _ensure_control_id(control_df: DataFrame) -> DataFrame:
    """Add `control_id` if it is missing, treating read order as insertion order."""
    if "control_id" in map(str.lower, control_df.columns):
        return control_df
    return control_df.withColumn("control_id", monotonically_increasing_id())


def _build_source_reader(spark: SparkSession, args: argparse.Namespace) -> SourceReader:
    if args.extracts:
        return lambda row: read_extract(spark, args.extracts, row.source_table)
    options = dict(args.jdbc_option)
    reader = MySqlReader(
        spark, args.ranges, args.native_types, options, args.source_url
    )
    return (
        partial(reader.at_one_moment, log_name=args.change_log)
        if args.change_log
        else reader
    )


def _undo(spark: SparkSession, args: argparse.Namespace) -> None:
    target = Warehouse(spark, ledger=args.ledger).target(args.source, args.table)
    rollback_load(target, Run(args.run_date, args.run_name))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    log.info(
        "compacted %d partitions",
        compact(Warehouse(spark).table(args.table), args.max_files),
    )


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    expire_partitions(
        Warehouse(spark).table(args.table),
        args.date_column,
        args.run_date,
        args.keep_days,
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    repair(Warehouse(spark).table(args.table)).groupBy("action").count().show()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = JOBS[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _parse_option(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableferry", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument("table", help="a catalog table, as database.table")
    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )

    cmd = commands.add_parser(
        "load", parents=[date_args], help="load sources by their names"
    )
    cmd.set_defaults(run=_load)
    _add_load_arguments(cmd)

    cmd = commands.add_parser(
        "undo", parents=[table_args, date_args], help="undo the latest load"
    )
    cmd.set_defaults(run=_undo)
    cmd.add_argument(
        "--source", required=True, help="that load's source, as database.table"
    )
    cmd.add_argument("--run-name", required=True, help="that load's run")
    cmd.add_argument(
        "--ledger", default=LEDGER_TABLE, help="the ledger's catalog table"
    )

    cmd = commands.add_parser(
        "compact", parents=[table_args], help="rewrite crowded partitions"
    )
    cmd.set_defaults(run=_compact)
    cmd.add_argument("--max-files", type=int, default=MAX_FILES, help="per partition")

    cmd = commands.add_parser(
        "expire", parents=[table_args, date_args], help="drop old load dates"
    )
    cmd.set_defaults(run=_expire)
    cmd.add_argument("--date-column", required=True, help="the load-date column")
    cmd.add_argument(
        "--keep-days", type=int, required=True, help="the run date included"
    )

    cmd = commands.add_parser(
        "repair", parents=[table_args], help="match the catalog to storage"
    )
    cmd.set_defaults(run=_repair)

    job_summaries = (
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    cmd = commands.add_parser(
        "job",
        help="run a ready-made job on a folder of extracts",
        epilog="\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    cmd.set_defaults(run=_run_job)
    cmd.add_argument("name", choices=JOBS, metavar="name", help="one of the jobs below")
    cmd.add_argument("data_dir", help="the folder with one NAME.parquet per table")
    cmd.add_argument(
        "--output", help="a new folder for the result; default: print a preview"
    )
    return parser


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("names", nargs="*", default=[DEFAULT_SOURCE], help=f"default: {DEFAULT_SOURCE}")
    add("--run-name", help="give the same name and date again to restart a run")
    add("--workers", type=int, default=4, help="sources that are loaded at a time")

    add = parser.add_argument_group("control table and ledger").add_argument
    add(
        "--control",
        required=True,
        help="the control table, in the catalog or at --control-url",
    )
    add("--control-url", help="the JDBC address of the control table's database")
    add(
        "--control-user",
        help=f"its user; the password is taken from ${PASSWORD_ENV_VAR}",
    )
    add("--ledger", default=LEDGER_TABLE, help="the ledger's catalog table")
    add(
        "--ledger-mirror", help="a table at --control-url that gets the ledger rows too"
    )

    add = parser.add_argument_group("sources").add_argument
    add("--ranges", type=int, default=N_RANGES, help="connections per source")
    add(
        "--change-log",
        metavar="NAME",
        help="copy one moment by this log; %%s is the source",
    )
    add(
        "--native-types",
        action="store_true",
        help="keep zero dates, long times and the like",
    )
    add(
        "--source-url", default=SOURCE_URL, help="their address, from host and database"
    )
    add(
        "--jdbc-option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    add(
        "--extracts",
        metavar="FOLDER",
        help="read NAME.parquet there instead of the databases",
    )

    add = parser.add_argument_group("targets").add_argument
    add(
        "--max-files",
        type=int,
        default=MAX_FILES,
        help="per partition; 0 lets its size decide",
    )
    add(
        "--keep-history",
        action="store_true",
        help="replace only the run date's partitions",
    )
    add(
        "--in-place",
        action="store_true",
        help="clear a table before reloading it, to save room",
    )
    add(
        "--keep-previous",
        action="store_true",
        help="keep the replaced table, for `undo`",
    )
