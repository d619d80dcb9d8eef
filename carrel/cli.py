"""Warehouse jobs and reports for a lending library.

Each command runs one job and can be scheduled or started manually. The exit code is 1 if the job rejects
its input (for example, on schema drift) and 0 if it succeeds.
"""

from __future__ import annotations

import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carrel.errors import JobError
from carrel.functions.fees import register_penalty_fee
from carrel.functions.masks import ANALYST_ROLE, MASKS
from carrel.jobs import (
    access,
    build,
    fees,
    loading,
    replication,
    review_store,
    run_log,
    upkeep,
)
from carrel.model import LOANS, PAYMENT_REQUESTS, TABLES
from carrel.operators.changes import CHANGE_TYPE
from carrel.plans import profiles
from carrel.queries.index import all_queries
from carrel.runtime.paths import exists
from carrel.runtime.session import build_session
from carrel.sources import landing
from carrel.sources.jdbc import JdbcDatabase
from carrel.sources.tables import ParquetFolder, Source, relational_tables
from carrel.sources.warehouse import Warehouse
from carrel.streaming import loans, payments, reviews
from carrel.streaming.feeds import read_feed
from carrel.synth.library import StandInLibrary
from carrel.synth.reviews import generate_review_batches

ENVIRONMENTS = ("dev", "main")

OPTIONS = {
    "--environment": dict(
        choices=ENVIRONMENTS,
        default="dev",
        help="read the source named by $CARREL_SOURCE_<ENVIRONMENT>",
    ),
    "--source": dict(
        help="a JDBC URL or a folder of <table>.parquet, instead of the environment's"
    ),
    "--table": dict(choices=list(TABLES), help="only this table"),
    "--verify-only": dict(action="store_true", help="report drift and write nothing"),
    "--accept-new-columns": dict(
        action="store_true", help="add drifted columns instead of stopping"
    ),
    "--strict": dict(
        action="store_true", help="fail on bad input instead of setting it aside"
    ),
    "--strict-types": dict(
        action="store_true",
        help="fail on a value that does not convert, instead of nulling it",
    ),
    "--audit": dict(
        action="store_true", help="end by checking the flat table against the raw one"
    ),
    "--grant": dict(
        nargs="+",
        action="append",
        metavar=("ROLE", "TABLE"),
        help=f"replace all grants; repeat for each role, with '{access.ALL_TABLES}' for all tables",
    ),
    "--full-reload": dict(
        action="store_true", help="load all files again, replacing the raw table"
    ),
    "--landing": dict(required=True, help="the folder of review export files"),
    "--feed": dict(required=True, help="the folder that receives Parquet files"),
    "--requests": dict(required=True, help="payment requests, as Parquet"),
    "--output": dict(required=True, help="the folder to write to"),
    "--today": dict(type=date.fromisoformat, default=date.today(), help="the run date"),
    "--scheduled-time": dict(
        type=datetime.fromisoformat, help="the time, in UTC, that the run was due"
    ),
    "--run-id": dict(
        required=True, help="give the same id again to continue a stopped run"
    ),
    "--seed": dict(type=int, default=0),
    "--units": dict(
        type=int, default=1, help="the size, in libraries of 80 books and 400 loans"
    ),
    "--months": dict(
        type=date.fromisoformat,
        nargs="+",
        required=True,
        help="a day in each batch's month",
    ),
    "--step": dict(
        action="append", default=[], help="only steps of this name; may be repeated"
    ),
    "--rows": dict(type=int, default=60, help="how many rows to print"),
    "--bind": dict(
        nargs=2, metavar=("COLUMN", "MASK"), help=f"MASK is one of {', '.join(MASKS)}"
    ),
    "--unbind": dict(metavar="COLUMN"),
    "--role": dict(
        help="let plain table names mean the raw tables as this role sees them"
    ),
    "table_name": dict(type=str.lower, choices=list(TABLES)),
    "column": dict(),
    "characters": dict(type=int),
    "comment": dict(help="the column's new description"),
    "penalty_id": dict(type=int),
    "statement": dict(),
}

Command = Callable[[Warehouse, Namespace], DataFrame | str | None]
COMMANDS: dict[Command, tuple[str, ...]] = {}


def register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a CLI subcommand of the same name that accepts the given ``OPTIONS`` keys."""

    def decorator(func: Command) -> Command:
        COMMANDS[func] = options
        return func

    return decorator


def _open_source(spark: SparkSession, args: Namespace) -> Source:
    env_var = f"CARREL_SOURCE_{args.environment.upper()}"
    location = args.source or os.environ.get(env_var)
    if not location:
        raise JobError(f"Give --source or set {env_var}")
    if location.startswith("jdbc:"):
        return JdbcDatabase(spark, location)
    return ParquetFolder(spark, location, as_found=True)


def _format_load_summary(counts: dict[str, loading.LoadCounts]) -> str:
    return "\n".join(
        f"{table}: {count.loaded} loaded, {count.rejected} quarantined"
        for table, count in counts.items()
    )


def _read_payment_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(PAYMENT_REQUESTS.schema).parquet(args.requests)


@register_command(
    "--environment", "--source", "--table", "--verify-only", "--accept-new-columns"
)
def replicate(warehouse: Warehouse, args: Namespace) -> DataFrame | str:
    """Replicate the lending tables into the raw layer, failing on schema drift."""
    source = _open_source(warehouse.spark, args)
    tables = args.table and [args.table]
    if args.verify_only:
        return replication.drift_report(source, warehouse.raw, tables)
    if args.accept_new_columns:
        for drift in replication.verify(source, warehouse.raw, tables):
            drift.repair()
    return "\n".join(
        f"{load.table}: {load.rows} rows"
        for load in replication.replicate(source, warehouse.raw, tables)
    )


@register_command("table_name", "--environment", "--source")
def merge_table(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Merge a source snapshot into one raw table by key, and count the changes by type."""
    spec = TABLES[args.table_name]
    snapshot_df = _open_source(warehouse.spark, args).read(args.table_name)
    changes_df = replication.merge_snapshot(
        snapshot_df, replication.raw_table(warehouse.raw, spec.name), spec.key
    )
    return changes_df.groupBy(CHANGE_TYPE).count()


@register_command("--environment", "--source")
def audit_raw(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compare the contents of the raw tables with the source tables."""
    source = _open_source(warehouse.spark, args)
    return profiles.compare_copies(source, warehouse.raw, relational_tables(source))


@register_command("--environment", "--source", "--strict")
def validated_load(warehouse: Warehouse, args: Namespace) -> str:
    """Load the lending layer, quarantining rows that violate the declared constraints."""
    source = _open_source(warehouse.spark, args)
    return _format_load_summary(
        loading.validated_load(
            source, warehouse.lending, warehouse.quarantine, strict=args.strict
        )
    )


@register_command("--environment", "--source", "--run-id", "--strict")
def validated_append(warehouse: Warehouse, args: Namespace) -> str:
    """Append the source tables to the lending layer, validating new rows against existing ones."""
    source = _open_source(warehouse.spark, args)
    layers = (warehouse.lending, warehouse.quarantine)
    source_dfs = {table: source.read(table) for table in TABLES if source.has(table)}
    return _format_load_summary(
        loading.validated_append(source_dfs, *layers, args.run_id, strict=args.strict)
    )


@register_command("--environment", "--source", "--landing", "--run-id")
def build_warehouse(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Replicate, ingest, flatten, publish and validate row counts."""
    return build.build(
        warehouse, _open_source(warehouse.spark, args), args.landing, args.run_id
    )


@register_command("--landing")
def list_landing(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the newest files in a landing folder."""
    return landing.list_files(warehouse.spark, args.landing).orderBy(
        "modified_at", "file_name", ascending=False
    )


@register_command("--landing", "--strict", "--full-reload")
def ingest_reviews(warehouse: Warehouse, args: Namespace) -> str:
    """Load new review files into the raw table."""
    store = review_store.ReviewStore(warehouse)
    report = store.load_folder(
        args.landing, strict=args.strict, full_reload=args.full_reload
    )
    return f"{report.files} new files, {report.broken_files} broken, {report.entries} entries loaded"


@register_command(
    "--landing", "--strict", "--strict-types", "--audit", "--scheduled-time"
)
def refresh_reviews(warehouse: Warehouse, args: Namespace) -> None:
    """Load new review files, then rebuild the flattened table. Intended to run hourly."""
    validation_options = {
        "strict": args.strict,
        "strict_types": args.strict_types,
        "audit": args.audit,
    }
    reviews.ingest_then_refresh(
        warehouse, args.landing, args.scheduled_time, **validation_options
    )


@register_command("--strict")
def audit_reviews(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Reconcile the flattened review table against the raw documents."""
    return (
        review_store.ReviewStore(warehouse)
        .audit(strict=args.strict)
        .orderBy("in_sync", "export_batch_id")
    )


@register_command()
def review_inventory(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Describe the raw and flattened review tables."""
    return review_store.ReviewStore(warehouse).inventory()


@register_command("--landing")
def merge_reviews(warehouse: Warehouse, args: Namespace) -> str:
    """Upsert a batch of review files into the current reviews table."""
    upserted_count = review_store.merge_current_reviews(
        warehouse, landing.read_all_files(warehouse.spark, args.landing)
    )
    return f"{upserted_count} reviews inserted or updated"


@register_command("--output")
def export_reviews(warehouse: Warehouse, args: Namespace) -> str:
    """Export the current reviews as JSON files by batch, and print the output path."""
    return review_store.export_reviews(
        warehouse.reviews.read(review_store.CURRENT_REVIEWS_TABLE), args.output
    )


@register_command("--landing")
def stream_reviews(warehouse: Warehouse, args: Namespace) -> None:
    """Append flattened rows from new review files, and update the book ratings."""
    reviews.flatten_landing_folder(warehouse, args.landing)
    reviews.track_book_ratings(
        warehouse, landing.stream_files(warehouse.spark, args.landing)
    )


@register_command("--feed")
def stream_payments(warehouse: Warehouse, args: Namespace) -> None:
    """Settle new payment requests, and update the hourly counts."""
    layer = warehouse.lending
    stream_df = read_feed(warehouse.spark, args.feed, PAYMENT_REQUESTS)
    payments.settle_payment_stream(layer, stream_df)
    payments.count_hourly_requests(layer, stream_df, layer.read("penalties"))


@register_command("--feed")
def stream_loans(warehouse: Warehouse, args: Namespace) -> None:
    """Validate new loans, loading valid rows and quarantining the rest."""
    layer = warehouse.lending
    stream_df = read_feed(warehouse.spark, args.feed, LOANS)
    loans.validate_loan_stream(
        warehouse, stream_df, layer.read("copies"), layer.read("users")
    )


@register_command("--today")
def issue_penalties(warehouse: Warehouse, args: Namespace) -> str:
    """Issue a penalty for every late return that does not already have one."""
    return f"{len(fees.issue_penalties(warehouse.lending, warehouse.lending.read('loans'), args.today))} issued"


@register_command("--requests", "--strict")
def settle(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Settle penalties from a table of payment requests."""
    outcomes_df = fees.settle(
        warehouse.lending,
        _read_payment_requests(warehouse.spark, args),
        strict=args.strict,
    )
    return outcomes_df.groupBy("outcome").count()


@register_command("penalty_id", "--today")
def pay(warehouse: Warehouse, args: Namespace) -> str:
    """Pay one penalty."""
    return fees.pay_penalty(warehouse.lending, args.penalty_id, args.today).message


@register_command("--requests", "--today")
def close_month(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Settle the month's payment requests, issue missing penalties and reconcile."""
    close_job = fees.MonthEndClose(warehouse, args.today)
    close_job.run(
        warehouse.lending.read("loans"), _read_payment_requests(warehouse.spark, args)
    )
    return close_job.summary()


@register_command("table_name", "column", "characters", "comment")
def set_length_limit(warehouse: Warehouse, args: Namespace) -> None:
    """Set or increase the maximum length of a column in a lending table."""
    loading.set_length_limit(
        warehouse.lending.table(args.table_name),
        args.column,
        args.characters,
        args.comment,
    )


@register_command("--seed")
def backfill_phones(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill missing user phone numbers with synthetic values."""
    upkeep.backfill_phones(warehouse.lending.table("users"), args.seed)


@register_command()
def sync_copy_status(warehouse: Warehouse, args: Namespace) -> str:
    """Update the status of each book copy to match the open loans."""
    return f"{upkeep.sync_copy_status(warehouse.lending.table('copies'), warehouse.lending.read('loans'))} corrected"


@register_command("table_name", "--bind", "--unbind")
def masks(warehouse: Warehouse, args: Namespace) -> str:
    """Apply any requested binding changes, then list a table's column masks."""
    bindings = access.MaskBindings(warehouse)
    if args.bind:
        bindings.bind(args.table_name, *args.bind)
    if args.unbind:
        bindings.unbind(args.table_name, args.unbind)
    return "\n".join(
        f"{column}: {mask}"
        for column, mask in sorted(bindings.of_table(args.table_name).items())
    )


@register_command("--grant")
def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish each role's masked dataset and the analyst's loan extract."""
    access.publish(
        warehouse, grants=args.grant and {role: tables for role, *tables in args.grant}
    )
    analyst_view = access.get_role_view(warehouse, ANALYST_ROLE)
    if all(map(analyst_view.has, access.LOAN_EXTRACT_SOURCES)):
        access.publish_loan_extract(
            analyst_view, warehouse.layer(ANALYST_ROLE).table(access.LOAN_EXTRACT)
        )


@register_command()
def inventory(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Describe the raw tables."""
    return profiles.inventory(warehouse.raw).orderBy("table_name", "position")


@register_command()
def superseded(warehouse: Warehouse, args: Namespace) -> str:
    """List the paths of superseded table snapshots that can be expired."""
    return "\n".join(warehouse.superseded_snapshots())


@register_command("--step")
def runs(warehouse: Warehouse, args: Namespace) -> DataFrame | str:
    """Show the latest steps in the run log."""
    log_table = warehouse.operations.table(run_log.RUN_LOG_TABLE)
    return (
        run_log.get_latest_runs(log_table.read(), args.rows, args.step)
        if log_table.exists()
        else "Nothing has run yet"
    )


@register_command("statement", "--role")
def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement, such as a suggested schema drift fix. The statement can call penalty_fee()."""
    register_penalty_fee(warehouse.spark)
    if args.role:
        access.create_role_views(warehouse, args.role)
    return warehouse.spark.sql(args.statement)


@register_command("--units", "--seed", "--today")
def synth_library(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Populate the 'stand_in' layer with synthetic library data."""
    return StandInLibrary(warehouse.layer("stand_in"), args.seed, args.today).write_all(
        args.units
    )


@register_command("--months", "--seed", "--output")
def synth_reviews(warehouse: Warehouse, args: Namespace) -> str:
    """Generate synthetic review exports for the books in the 'stand_in' layer, and print the output path."""
    books_df = warehouse.layer("stand_in").read("books")
    return review_store.export_reviews(
        generate_review_batches(books_df, args.months, args.seed), args.output
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="carrel", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for func, options in COMMANDS.items():
        job_parser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        job_parser.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        job_parser.add_argument(
            "--name", default="library", help="the prefix of the warehouse's databases"
        )
        for option in (*options, "--rows"):
            job_parser.add_argument(option, **OPTIONS[option])
        job_parser.set_defaults(job=func)

    query_command_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of <table>.parquet."
    )
    query_subparsers = query_command_parser.add_subparsers(
        metavar="QUERY", required=True
    )
    for name, func in all_queries().items():
        query_parser = query_subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        query_parser.add_argument("data_dir")
        query_parser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        query_parser.add_argument("--rows", **OPTIONS["--rows"])
        query_parser.set_defaults(query=func)
    return parser


def _run_command(args: Namespace, spark: SparkSession) -> DataFrame | str | None:
    for input_path in filter(
        None, map(vars(args).get, ("landing", "feed", "requests", "data_dir"))
    ):
        if not exists(spark, input_path):
            raise JobError(f"There is nothing at {input_path}")
    if "job" in args:
        return args.job(Warehouse(spark, args.warehouse, args.name), args)
    result_df = args.query(spark, args.data_dir)
    return result_df.write.parquet(args.output) if args.output else result_df


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Warehouse commands register their tables in the metastore."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carrel").setLevel(logging.INFO)
    try:
        result = _run_command(args, spark or build_session(metastore="job" in args))
    except JobError as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result:
        print(result)
    return 0
