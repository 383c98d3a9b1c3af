"""The command line. Exit code 0 is success, 1 a failed sign-off and 2 a missing or bad input."""

import logging
import re
import sys
from argparse import SUPPRESS, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from inspect import signature

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from levymill import layouts, storage
from levymill.errors import InputError, ReproductionError
from levymill.jobs import archive, folder_runs, loads, publish
from levymill.jobs.fact_store import FactStore, RateCorrection
from levymill.jobs.refresh import refresh
from levymill.jobs.releases import Releases
from levymill.jobs.tax_run import run_tax
from levymill.jobs.workbook_run import run_workbooks
from levymill.plans.books import Books
from levymill.queries import get_named_queries
from levymill.reports.sign_off import SIGN_OFF_QUARTER
from levymill.reports.summaries import tax_owed
from levymill.session import start_session
from levymill.settings import Settings
from levymill.sinks.results import write_table
from levymill.sources.import_folder import (
    CALCULATOR_FILE,
    ORDER_FILE,
    read_import_folder,
)
from levymill.sources.imports import import_manifest
from levymill.sources.source_folder import SourceFolder, read_workbooks
from levymill.streaming import feeds, totals
from levymill.streaming.copy_guard import deduplicate_file_stream
from levymill.streaming.fact import append_to_fact
from levymill.streaming.order_files import compute_tax_for_new_files

EXIT_CHECKS_FAILED = 1
EXIT_BAD_INPUT = 2
# A result that is stored as well is shown only this far.
PREVIEW_ROWS = 300

FEED_JOBS = {
    "fact": (layouts.ORDERS, append_to_fact),
    "period-summary": (layouts.ORDERS, totals.update_period_summary),
    "exception-queue": (layouts.ORDERS, totals.update_exception_queue),
    "coverage-alerts": (layouts.ORDERS, totals.update_coverage_alerts),
    "device-days": (layouts.DEVICE_EXPORTS, totals.update_device_days),
}


class Commands:
    """One method per command. Each returns what to show, and its docstring is its help."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args
        self.exit_code = 0
        self.settings = read_settings(spark, args.params) if args.params else Settings()
        self.source = args.src or self.settings.imports_folder
        if not self.source:
            raise InputError(
                "name the source with --src, or in the file given to --params"
            )
        self.sources = [self.source, *args.also]
        inputs = SourceFolder(spark, self.sources, splittable_csv=args.splittable_csv)
        self.books = Books(inputs, self.settings)

    def owed(self) -> DataFrame:
        """Show the tax owed to each jurisdiction (the default)."""
        self.books.tables.require(*layouts.RUN_INPUTS.values())
        owed = tax_owed(self.books.filing_fact, self.books.lookups.jurisdiction_names)
        out = self.args.out
        stored = (
            write_table(owed, out, "tax_owed") if out else storage.materialize(owed)
        )
        return stored.orderBy("jurisdiction_code")

    def run(self) -> DataFrame:
        """Tax every paid line, and export the fact and its summary as CSV."""
        args = self.args
        return run_tax(
            self.spark, self.sources, args.out, self.settings, args.splittable_csv
        )

    def return_from_exports(self) -> DataFrame:
        """Go from a folder of order exports to the exported and archived return."""
        return folder_runs.return_from_exports(
            self.spark, self.sources, self.args.out, self.settings
        )

    def vendor_signoff(self) -> DataFrame:
        """Tax a folder of vendor exports; the exit code is 1 if too few rows are covered."""
        summary, passed = folder_runs.sign_off_vendor_folder(
            self.spark, self.sources, self.args.out, self.settings
        )
        self.exit_code = 0 if passed else EXIT_CHECKS_FAILED
        return summary

    def release(self) -> DataFrame:
        """Freeze the vendor's quarters as known at sign-off, and explain today's difference."""
        releases = Releases(self.spark, self.args.out, self.args.tag)
        self.books.tables.require(*folder_runs.VENDOR_INPUTS)
        releases.freeze(self.books, self.args.quarters)
        return write_table(
            releases.explain(self.books), self.args.out, "release_differences"
        )

    def workbooks(self) -> DataFrame:
        """Tax each self-contained calculator workbook under the source folder."""
        files = read_import_folder(self.spark, self.source, CALCULATOR_FILE)
        return run_workbooks(files, self.args.out)

    def policy_map(self) -> DataFrame:
        """Clean the policy sheet of the source's workbooks into the taxability map."""
        return loads.load_policy_files(
            read_workbooks(self.spark, self.source), self.args.out
        )

    def load(self) -> DataFrame:
        """Load an import folder's orders, vendor exports and policy workbooks into tables."""
        spark = self.spark
        folder = self.args.imports
        out = self.args.out
        loads.load_device_exports(
            spark, folder, self.books.tables[layouts.COLUMN_MAP], out
        )
        loads.load_orders(spark, folder, out)
        loads.load_policy_workbooks(spark, folder, out)
        manifest = import_manifest(read_import_folder(spark, folder))
        stored = write_table(manifest, out, "import_manifest")
        return stored.groupBy("file_kind", "file_status").count()

    def refresh(self) -> DataFrame:
        """Rebuild the eight published tables, resuming a refresh that stopped."""
        return refresh(self.spark, self.sources, self.args.out, self.settings)

    def file_return(self) -> DataFrame:
        """Export the return's figures and its form lines, one CSV per filing period."""
        publish.publish_form_lines(self.books, self.args.out)
        return publish.publish_return(self.books, self.args.out)

    def accept(self) -> DataFrame:
        """Run the sign-off checklist; the exit code is 1 if any check fails."""
        report, passed = publish.publish_acceptance(
            self.books, self.args.out, self.args.quarter
        )
        self.exit_code = 0 if passed else EXIT_CHECKS_FAILED
        return report

    def archive(self) -> DataFrame:
        """Archive the fact by quarter, with the lookups that it was built from."""
        args = self.args
        archived = archive.archive_quarters(
            self.books, args.out, args.tag, args.quarters
        )
        return archive.archive_totals(archived)

    def store(self) -> DataFrame:
        """Store the filing fact by period, ready for corrections."""
        stored = FactStore(self.spark, self.args.out).store(self.books)
        return stored.groupBy("filing_period").count()

    def restate(self) -> DataFrame:
        """Apply a back-dated rate to the stored fact."""
        correction = RateCorrection(
            *[getattr(self.args, name) for name in RateCorrection._fields]
        )
        store = FactStore(self.spark, self.args.out)
        return store.restate_rates(self.books.tables[layouts.RATES], correction)

    def retax(self) -> DataFrame:
        """Re-tax the stored lines whose missing class the catalog supplies."""
        fact = FactStore(self.spark, self.args.out).repair_classes(self.books.lookups)
        return fact.groupBy("is_repaired").count()

    def watch(self) -> DataFrame:
        """Tax and archive the order files that are new in an import folder."""
        args = self.args
        files = feeds.read_file_stream(
            self.spark, args.imports, ORDER_FILE, args.out, args.files_per_batch
        )
        return compute_tax_for_new_files(
            files, self.books.lookups, args.out, args.hold_back_copies
        )

    def guard(self) -> DataFrame:
        """Admit the order files that are new under the source folder, holding back copies."""
        args = self.args
        files = feeds.read_file_stream(
            self.spark, self.source, ORDER_FILE, args.out, args.files_per_batch
        )
        return deduplicate_file_stream(files, args.out)

    def stream(self) -> DataFrame:
        """Bring a table up to date with the Parquet files that are new in a landing folder."""
        layout, job = FEED_JOBS[self.args.job]
        feed = feeds.read_parquet_stream(
            self.spark, self.args.landing, layout, self.args.files_per_batch
        )
        return job(feed, self.books.lookups, self.args.out)

    def query(self) -> DataFrame:
        """Store the result of a named query over a source folder of Parquet tables."""
        query = get_named_queries()[self.args.name]
        out = self.args.out
        companions = {"out": out} if "out" in signature(query).parameters else {}
        return write_table(query(self.spark, self.source, **companions), out, "result")


def read_settings(spark: SparkSession, path: str) -> Settings:
    """The settings in a JSON parameter file."""
    if not storage.exists(spark, path):
        raise InputError(f"missing parameter file: {path}")
    return Settings.from_json(storage.read_text(spark, path))


def _add_source_options(parser: ArgumentParser) -> None:
    """Add the options that may stand before the command or after it."""
    parser.add_argument(
        "--src", default=SUPPRESS, help="folder of inputs, or one workbook"
    )
    parser.add_argument("--params", default=SUPPRESS, help="JSON parameter file")
    parser.add_argument(
        "--also",
        action="append",
        default=SUPPRESS,
        help="folder for inputs that the source lacks",
    )
    parser.add_argument(
        "--splittable-csv",
        action="store_true",
        default=SUPPRESS,
        help="no quoted cell holds a line break, so many tasks may share one file",
    )


def _rate(text: str) -> Decimal:
    if not re.fullmatch(r"-?0?\.\d{1,6}", text):
        raise ArgumentTypeError(
            "a rate is a fraction of up to six places, such as 0.0025"
        )
    return Decimal(text)


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(
        prog="levymill", description="Sales-tax jobs on Apache Spark."
    )
    _add_source_options(parser)
    parser.set_defaults(command=Commands.owed, src=None, params=None, out=None)
    parser.set_defaults(also=[], splittable_csv=False)
    subparsers = parser.add_subparsers(title="commands", metavar="COMMAND")

    def add(
        command: Callable[[Commands], DataFrame], streams: bool = False
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        sub.set_defaults(command=command)
        _add_source_options(sub)
        sub.add_argument(
            "--out", required=command is not Commands.owed, help="folder for results"
        )
        if streams:
            sub.add_argument(
                "--files-per-batch", type=int, help="default: all that are new"
            )
        return sub

    for command in (
        Commands.owed,
        Commands.run,
        Commands.return_from_exports,
        Commands.vendor_signoff,
        Commands.workbooks,
        Commands.policy_map,
        Commands.refresh,
        Commands.file_return,
        Commands.store,
        Commands.retax,
    ):
        add(command)
    add(Commands.load).add_argument("imports", help="the import folder")
    add(Commands.accept).add_argument("--quarter", default=SIGN_OFF_QUARTER)
    add(Commands.query).add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME"
    )
    add(Commands.guard, streams=True)

    watch = add(Commands.watch, streams=True)
    watch.add_argument("imports", help="the import folder")
    watch.add_argument(
        "--hold-back-copies", action="store_true", help="tax each content once"
    )

    stream = add(Commands.stream, streams=True)
    stream.add_argument("job", choices=FEED_JOBS)
    stream.add_argument("landing", help="the folder in which the feed's files land")

    for keeping in map(add, (Commands.archive, Commands.release)):
        keeping.add_argument(
            "--tag", required=True, help="version tag to store with the quarters"
        )
        keeping.add_argument(
            "--quarters", nargs="+", help="only these, such as 2025_Q4"
        )

    restate = add(Commands.restate)
    readers = (str, str, _rate, date.fromisoformat, date.fromisoformat)
    for name, reader in zip(RateCorrection._fields, readers, strict=True):
        restate.add_argument(name, type=reader)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("levymill").setLevel(logging.INFO)
    try:
        commands = Commands(SparkSession.getActiveSession() or start_session(), args)
        result = args.command(commands)
        result.show(PREVIEW_ROWS if args.out else result.count(), truncate=False)
    except ReproductionError as error:
        print(error, file=sys.stderr)
        return EXIT_CHECKS_FAILED
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        print(error.getMessageParameters()["errorMessage"], file=sys.stderr)
        return EXIT_BAD_INPUT
    except InputError as error:
        print(*error.problems, sep="\n", file=sys.stderr)
        return EXIT_BAD_INPUT
    return commands.exit_code
