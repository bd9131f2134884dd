"""Build, check and maintain a clickstream warehouse, and run reports on it.

The exit status is 1 if a check on the data fails, if the warehouse or a listed file is missing, or
if a command that only reads meets a table in the middle of a change.
"""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from eventmart import schemas
from eventmart.catalog import DETAIL_REPORTS, QUERIES
from eventmart.errors import CheckFailed, UnfinishedChange
from eventmart.plans import build, compaction, erasure, expiry, ingest, late
from eventmart.plans.incremental import IncrementalLoader
from eventmart.plans.policies import ErrorPolicy, stage_files
from eventmart.plans.warehouse import LAYERS, ORC_LAYOUT, PARQUET_LAYOUT, Warehouse
from eventmart.quality import validation
from eventmart.reports import spending
from eventmart.session import create_local_session
from eventmart.sources.landing import LandingFolder
from eventmart.sources.records import cast_with_defects, filter_well_formed
from eventmart.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

LAYOUTS = {"parquet": PARQUET_LAYOUT, "orc": ORC_LAYOUT}
_TARGETS_HELP = "CSV file with the columns check_name, dt and expected"


def _open_warehouse(
    spark: SparkSession, args: Namespace, may_be_new: bool = False
) -> Warehouse:
    """The warehouse in the layout that was asked for, or else in the one found under the root."""
    layouts = [LAYOUTS[args.layout]] if args.layout else LAYOUTS.values()
    candidates = [Warehouse(spark, args.root, args.name, layout) for layout in layouts]
    found = [warehouse for warehouse in candidates if warehouse.stored_layers()]
    if not (found or may_be_new):
        raise FileNotFoundError(f"no warehouse named {args.name} in {args.root}")
    return (found or candidates)[0].attach(as_writer=args.run not in _READ_COMMANDS)


def _read_targets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schemas.CHECK_TARGETS, header=True, mode="FAILFAST")


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the databases and tables that are missing."""
    _open_warehouse(spark, args, may_be_new=True).setup()


def load(spark: SparkSession, args: Namespace) -> None:
    """Take the landed CSV files through all five tables."""
    expected = _read_targets(spark, args.expect) if args.expect else None
    landing = LandingFolder(spark, args.landing)
    build.run(
        _open_warehouse(spark, args, may_be_new=True),
        landing,
        args.files,
        args.reset,
        expected,
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Add the files that have landed since the last update to all five tables."""
    loader = IncrementalLoader(_open_warehouse(spark, args, may_be_new=True))
    loader.run(LandingFolder(spark, args.landing))


def stage(spark: SparkSession, args: Namespace) -> None:
    """Stage the landed files under an error policy, and account for each. An abort fails."""
    warehouse = _open_warehouse(spark, args, may_be_new=True)
    outcome = stage_files(
        warehouse, LandingFolder(spark, args.landing), args.files, args.on_error
    )
    _write_or_show(outcome.files.orderBy("accepted", "file_name"), args)
    outcome.raise_if_aborted()
    if args.build:
        build.build_layers(warehouse.setup(), warehouse.staging.read())


def strict(spark: SparkSession, args: Namespace) -> None:
    """Stage only the files without a malformed record, and fail if any is refused."""
    warehouse = _open_warehouse(spark, args, may_be_new=True)
    lines = LandingFolder(spark, args.landing).numbered_lines(args.files)
    verdicts = ingest.load_strictly(ingest.strict_staging(warehouse), lines, args.files)
    _write_or_show(verdicts.orderBy("accepted", "file_name"), args)
    if refused := verdicts.filter("NOT accepted").count():
        raise CheckFailed(f"{refused} files were refused")


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Store the malformed records of the landed files with their places and reasons."""
    table = ingest.quarantine_table(_open_warehouse(spark, args, may_be_new=True))
    ingest.quarantine(table, LandingFolder(spark, args.landing).numbered_lines())
    _write_or_show(table.read().orderBy("file_name", "line_no"), args)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Complete the changes of a job that was stopped. No job may be writing meanwhile."""
    _open_warehouse(spark, args)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Move the detail of the days before a cutoff to the cold table."""
    expiry.archive_expired_partitions(_open_warehouse(spark, args), args.cutoff)


def add(spark: SparkSession, args: Namespace) -> None:
    """Add CSV files of late events to their stored days, leaving out retries."""
    records = LandingFolder(spark, args.landing).records()
    late.backfill_late_events(
        _open_warehouse(spark, args), filter_well_formed(cast_with_defects(records))
    )


def reset(spark: SparkSession, args: Namespace) -> None:
    """Empty the five tables and keep their definitions."""
    print(*_open_warehouse(spark, args, may_be_new=True).reset(args.dry_run), sep="\n")


def teardown(spark: SparkSession, args: Namespace) -> None:
    """Drop the databases with their tables."""
    print(
        *_open_warehouse(spark, args, may_be_new=True).teardown(args.dry_run), sep="\n"
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Compare the stored layers with expected figures."""
    outcome = validation.validate(
        _open_warehouse(spark, args), _read_targets(spark, args.expect)
    )
    _write_or_show(outcome.checks.orderBy("passed", "check_name", "dt"), args)
    if not outcome.ok:
        raise CheckFailed(str(outcome))


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """List the days on which a layer no longer follows from the one below it."""
    days = validation.reconcile_layers(_open_warehouse(spark, args))
    stale = materialize(days.dropna(subset="stale_layer"))
    _write_or_show(stale.orderBy("dt"), args)
    if count := stale.count():
        raise CheckFailed(f"the layers disagree on {count} days")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files in each day of a layer."""
    compaction.compact(
        _open_warehouse(spark, args).tables[args.layer], args.megabytes << 20
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the users who asked to be erased from every layer."""
    profiles = spark.read.schema(schemas.USER_PROFILES).parquet(args.profiles)
    _write_or_show(
        erasure.erase_users(_open_warehouse(spark, args), profiles).orderBy("dt"), args
    )


def rank(spark: SparkSession, args: Namespace) -> None:
    """Rank the users of one day by spend."""
    _write_or_show(
        spending.spending_rank(_open_warehouse(spark, args).dws.read(), args.day), args
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the stored detail layer."""
    _write_or_show(
        DETAIL_REPORTS[args.report](_open_warehouse(spark, args).dwd.read(args.days)),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement with the warehouse's tables in the catalog."""
    _write_or_show(_open_warehouse(spark, args).spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet datasets."""
    run = QUERIES[args.query]
    options = {"model_dir": args.model_dir} if args.model_dir else {}
    if not options.keys() <= signature(run).parameters.keys():
        raise SystemExit(f"{args.query} has no model to save")
    _write_or_show(run(spark, args.data_dir, **options), args)


_READ_COMMANDS = (validate, reconcile, rank, report, sql)


def _format_descriptions(functions: dict[str, Callable]) -> str:
    lines = (
        f"  {name}: {f.__doc__.splitlines()[0]}"
        for name, f in sorted(functions.items())
    )
    return "\n".join(lines)


def _shared_options() -> tuple[ArgumentParser, ArgumentParser, ArgumentParser]:
    """The options that name a warehouse, that direct a result, and that ask for a preview."""
    place, output, preview = (ArgumentParser(add_help=False) for _ in range(3))
    place.add_argument("root", help="folder of the warehouse")
    place.add_argument(
        "--name", default="shop", help="prefix of its databases (default: shop)"
    )
    place.add_argument(
        "--layout", choices=LAYOUTS, help="default: as stored, or else parquet"
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument("--rows", type=int, default=50, help="rows to print otherwise")
    preview.add_argument("--dry-run", action="store_true", help="only list the actions")
    return place, output, preview


def _add_loading_commands(
    command: Callable, place: ArgumentParser, output: ArgumentParser
) -> None:
    landing = ArgumentParser(add_help=False)
    files = ArgumentParser(add_help=False)
    landing.add_argument("landing", help="folder of the CSV files")
    files.add_argument(
        "--files", nargs="+", metavar="NAME", help="load only these files"
    )
    loading = command(load, place, landing, files)
    loading.add_argument("--reset", action="store_true", help="empty the tables first")
    loading.add_argument("--expect", help=_TARGETS_HELP)
    command(update, place, landing)
    command(add, place, landing)
    staging = command(stage, place, landing, files, output)
    staging.add_argument(
        "--on-error",
        choices=[policy.value for policy in ErrorPolicy],
        default=ErrorPolicy.CONTINUE.value,
        help="leave out a malformed record (the default), its file, or all files",
    )
    staging.add_argument(
        "--build", action="store_true", help="then build the four layers"
    )
    command(strict, place, landing, files, output)
    command(quarantine, place, landing, output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="eventmart", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    place, output, preview = _shared_options()

    def command(
        run: Callable, *options: ArgumentParser, menu: str | None = None
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__,
            parents=options,
            help=run.__doc__,
            description=run.__doc__,
            epilog=menu,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        return added

    command(setup, place)
    _add_loading_commands(command, place, output)
    command(recover, place)
    command(expire, place).add_argument(
        "cutoff", type=date.fromisoformat, help="as yyyy-MM-dd"
    )
    command(reset, place, preview)
    command(teardown, place, preview)
    command(validate, place, output).add_argument("expect", help=_TARGETS_HELP)
    command(reconcile, place, output)
    compacting = command(compact, place)
    compacting.add_argument("layer", choices=LAYERS[1:])
    compacting.add_argument(
        "--megabytes", type=int, default=compaction.TARGET_FILE_BYTES >> 20
    )
    command(erase, place, output).add_argument(
        "profiles", help="Parquet dataset of user profiles"
    )
    command(rank, place, output).add_argument("day", help="as yyyy-MM-dd")
    reporting = command(
        report, place, output, menu=_format_descriptions(DETAIL_REPORTS)
    )
    reporting.add_argument("report", choices=DETAIL_REPORTS, metavar="report")
    reporting.add_argument(
        "--days", nargs="+", metavar="DAY", help="read only these days"
    )
    command(sql, place, output).add_argument("statement")
    querying = command(query, output, menu=_format_descriptions(QUERIES))
    querying.add_argument("query", choices=QUERIES, metavar="query")
    querying.add_argument(
        "data_dir", help="folder with one <name>.parquet for each dataset"
    )
    querying.add_argument(
        "--model-dir", help="new folder for a model and its held-out measures"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("eventmart").setLevel(logging.INFO)
    if args.local:
        spark = create_local_session(args.local)
    else:
        spark = SparkSession.builder.appName("eventmart").getOrCreate()
    try:
        with scratch_scope():
            args.run(spark, args)
    except (CheckFailed, FileNotFoundError, UnfinishedChange) as failure:
        log.error("%s", failure)
        return 1
    return 0
