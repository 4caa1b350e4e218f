"""CLI for ``python -m shopmirror``: ``run``, ``merge``, ``job``, ``list`` and ``obsolete``."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopmirror import catalog
from shopmirror.errors import ConfigurationError, ShopMirrorError
from shopmirror.plans.ingest.full_run import RunSettings, run_shop
from shopmirror.plans.sync.merges import merge_table
from shopmirror.session import build_session
from shopmirror.shop import PRIMARY_KEYS
from shopmirror.sources.jdbc import (
    POSTGRESQL_DRIVER,
    ROWS_PER_TASK,
    Database,
    JdbcTables,
)
from shopmirror.sources.tables import Source
from shopmirror.storage.results import RESULT_FORMATS
from shopmirror.storage.snapshots import RETAINED_VERSIONS, Snapshot, SnapshotStore

PASSWORD_ENV_VAR = "SHOPMIRROR_DB_PASSWORD"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shopmirror").setLevel(logging.INFO)
    try:
        options.command(options)
    except ShopMirrorError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in catalog.discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_shop(options: argparse.Namespace) -> None:
    spark = build_session()
    settings = RunSettings(
        result_format=options.format,
        cancelled_status=options.cancelled_status,
        shipped_status=options.shipped_status,
        year=options.year,
        office_code=options.office,
    )
    _show(run_shop(spark, _source(spark, options), options.output, settings))


def _merge(options: argparse.Namespace) -> None:
    spark = build_session()
    changes = merge_table(
        spark,
        _source(spark, options),
        options.name,
        options.key,
        options.snapshot,
        delete_missing=not options.keep_missing,
        max_deletes=options.max_deletes,
        allow_added_columns=options.allow_added_columns,
    )
    _show(changes.groupBy("change_type").count().orderBy("change_type"))


def _list_obsolete(options: argparse.Namespace) -> None:
    for path in SnapshotStore(build_session(), options.root).obsolete_paths(
        options.keep
    ):
        print(path)


def _run_job(options: argparse.Namespace) -> None:
    job = catalog.discover_jobs().get(options.name)
    if job is None:
        raise ConfigurationError(
            f"There is no job {options.name!r}; see the 'list' command"
        )
    parameters = {name: _parse_job_param(job, name, text) for name, text in options.set}
    spark = build_session()
    result = job(spark, _source(spark, options), **parameters)
    _show(Snapshot(spark, options.save).replace(result) if options.save else result)


def _parse_job_param(job: catalog.Job, name: str, text: str) -> object:
    """Parse a command-line job parameter according to the type of its default value."""
    defaults = job.__kwdefaults__ or {}
    if name not in defaults:
        raise ConfigurationError(
            f"{job.__name__} takes {sorted(defaults)}, not {name!r}"
        )
    default = defaults[name]
    if isinstance(default, tuple):
        return text.split(",")
    if isinstance(default, bool):
        if text.lower() not in ("true", "false"):
            raise ConfigurationError(f"{name} is true or false, not {text!r}")
        return text.lower() == "true"
    return type(default)(text) if isinstance(default, int | float) else text


def _source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.folder:
        return options.folder
    if options.snapshots:
        return SnapshotStore(spark, options.snapshots)
    password = os.environ.get(PASSWORD_ENV_VAR)
    database = Database(
        options.jdbc_url, options.jdbc_driver, options.jdbc_user, password
    )
    return JdbcTables(
        spark,
        database,
        names=dict(options.table),
        split_by=PRIMARY_KEYS
        | {table: columns.split(",") for table, columns in options.split_by},
        bounds={table: bounds.split(",") for table, bounds in options.bounds},
        rows_per_task=options.rows_per_task,
        max_tasks=options.max_tasks,
    )


def _show(df: DataFrame) -> None:
    df.show(n=25, truncate=50)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_source_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="read <folder>/<table>.parquet")
    source.add_argument(
        "--snapshots", metavar="ROOT", help="read the snapshots of an earlier run"
    )
    source.add_argument(
        "--jdbc-url", help=f"read a database; the password is ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument("--jdbc-driver", default=POSTGRESQL_DRIVER, metavar="CLASS")
    parser.add_argument("--jdbc-user")
    for flag, metavar, help_text in (
        (
            "--table",
            "OURS=THEIRS",
            "a table's name in the database, such as shop_orders=orders",
        ),
        (
            "--split-by",
            "TABLE=COLUMN,...",
            "the columns that divide a table among tasks",
        ),
        (
            "--bounds",
            "TABLE=END,...",
            "where to divide it, which spares the database a sort",
        ),
    ):
        parser.add_argument(
            flag,
            type=_assignment,
            action="append",
            default=[],
            metavar=metavar,
            help=help_text,
        )
    parser.add_argument("--rows-per-task", type=int, default=ROWS_PER_TASK, metavar="N")
    parser.add_argument(
        "--max-tasks", type=int, metavar="N", help="per table; no limit by default"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopmirror")
    commands = parser.add_subparsers(required=True)
    parents = [_build_source_parser()]
    defaults = RunSettings()

    run = commands.add_parser(
        "run", parents=parents, help="refresh all snapshots and reports"
    )
    run.add_argument("--output", required=True, metavar="ROOT")
    run.add_argument("--format", choices=RESULT_FORMATS, default=defaults.result_format)
    run.add_argument("--cancelled-status", default=defaults.cancelled_status)
    run.add_argument("--shipped-status", default=defaults.shipped_status)
    run.add_argument("--year", type=int, default=defaults.year)
    run.add_argument("--office", default=defaults.office_code)
    run.set_defaults(command=_run_shop)

    merge = commands.add_parser(
        "merge", parents=parents, help="merge any table into its snapshot"
    )
    merge.add_argument("name", metavar="TABLE")
    merge.add_argument("--key", required=True, action="append", metavar="COLUMN")
    merge.add_argument("--snapshot", required=True, metavar="PATH")
    merge.add_argument("--keep-missing", action="store_true", help="delete no row")
    merge.add_argument("--max-deletes", type=int, metavar="N")
    merge.add_argument("--allow-added-columns", action="store_true")
    merge.set_defaults(command=_merge)

    obsolete = commands.add_parser(
        "obsolete", help="list the old files under a root of snapshots"
    )
    obsolete.add_argument("root")
    obsolete.add_argument(
        "--keep", type=int, default=RETAINED_VERSIONS, metavar="VERSIONS"
    )
    obsolete.set_defaults(command=_list_obsolete)

    job = commands.add_parser(
        "job", parents=parents, help="run one job and show its first rows"
    )
    job.add_argument("name")
    job.add_argument(
        "--set", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )
    job.add_argument(
        "--save", metavar="PATH", help="keep the whole result as a snapshot"
    )
    job.set_defaults(command=_run_job)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
