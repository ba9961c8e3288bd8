"""Command-line interface. Each command handler takes the Spark session and the parsed arguments."""

from __future__ import annotations

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfmark.analyses import ANALYSES
from shelfmark.errors import ShelfmarkError
from shelfmark.plans import (
    bridges,
    cards,
    changes,
    convert,
    database,
    extracts,
    fields,
    merging,
    serving,
    updates,
)
from shelfmark.plans.audit import audit_delivery
from shelfmark.plans.compaction import compact_years
from shelfmark.plans.preflight import preflight
from shelfmark.plans.quarantine import quarantine
from shelfmark.plans.status import job_status, latest_runs
from shelfmark.reports import overview, search
from shelfmark.session import build_session
from shelfmark.sources.catalog import Database
from shelfmark.sources.csv import write_csv
from shelfmark.sources.filesystem import join_path
from shelfmark.sources.parquet import write_parquet
from shelfmark.sources.registry import WORKS
from shelfmark.sources.releases import list_superseded_folders
from shelfmark.sources.run_log import FAILED, RunLog
from shelfmark.sources.schemas import WORKS_SCHEMA, merge_schemas
from shelfmark.sources.snapshot import read_numbered_lines, read_snapshot_lines
from shelfmark.sources.tables import read_path, read_table
from shelfmark.sources.versioned import VersionedTable
from shelfmark.streaming import counts
from shelfmark.streaming.arrivals import read_works_stream, watch_mirror
from shelfmark.streaming.citations import stream_new_citations
from shelfmark.streaming.convert import iter_batch_reports, convert_arrivals
from shelfmark.streaming.current import CurrentTable, upsert_current_works
from shelfmark.streaming.evolving import stream_to_database

log = logging.getLogger("shelfmark")

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | None]

_ARGUMENTS: dict[str, dict] = {
    "snapshot": {"help": "folder with one folder of gzipped JSON lines per entity"},
    "tables": {"help": "folder of the Parquet tables"},
    "input": {"help": "folder to read"},
    "output": {"help": "folder to write"},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "one of those listed below",
    },
    "statement": {"help": "Spark SQL"},
    "table": {"help": "name of the table in the database"},
    "text": {"help": "what to look for"},
    "year": {"type": int},
    "--database": {
        "default": database.DEFAULT_DATABASE,
        "help": "default: %(default)s",
    },
    "--works": {"help": "take the works from this folder, such as a merged one"},
    "--entity": {"action": "append", "help": "convert only this one; may be repeated"},
    "--fields": {"choices": ["inferred", "declared", "pinned"], "default": "inferred"},
    "--pinned-root": {"help": "earlier conversion to take the fields from"},
    "--on-corrupt": {"choices": ["keep", "quarantine", "fail"], "default": "keep"},
    "--quarantine-root": {"help": "where corrupt lines are set aside"},
    "--open-object": {
        "action": "append",
        "default": [],
        "help": "path of an object whose keys are data, to store as a map; may be repeated",
    },
    "--timeout-hours": {
        "type": float,
        "default": 24,
        "help": "a longer run counts as dead",
    },
    "--match": {"choices": ["exact", "any-case", "ranked"], "default": "exact"},
    "--batch-files": {"type": int, "help": "most files to take per batch"},
    "--every": {"help": 'keep running and look this often, e.g. "5 minutes"'},
}
_CONVERSION = (
    "--fields",
    "--pinned-root",
    "--on-corrupt",
    "--quarantine-root",
    "--open-object",
)
_STREAM = ("input", "output", "--batch-files", "--every")
_COMMANDS: dict[str, tuple[CommandHandler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 1 if it or any entity conversion failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(f"shelfmark {args.command}", settings=dict(args.conf))
        result = args.run(spark, args)
        if result is not None and args.save:
            (write_csv if args.csv else write_parquet)(result, args.save)
        elif result is not None:
            result.show(args.show, truncate=80)
    except (ShelfmarkError, AnalysisException, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return int(args.some_failed)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfmark", description="Scholarly metadata on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="store the whole result instead"
    )
    parser.add_argument(
        "--csv", action="store_true", help="store it as CSV, not as Parquet"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, some_failed=False)
        if "analysis" in arguments:
            subparser.formatter_class = RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{key:27}{job.__doc__}" for key, job in ANALYSES.items()
            )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def _register_command(
    name: str, *arguments: str
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("preflight", "snapshot")
def _cmd_preflight(spark, args):
    """Summarize the contents of each entity folder in a snapshot."""
    return preflight(spark, args.snapshot)


@_register_command("load", "snapshot", "tables", "--database", *_CONVERSION)
def _cmd_load(spark, args):
    """Convert, register and flatten an initial snapshot."""
    sizes = database.load_snapshot(
        spark,
        args.snapshot,
        args.tables,
        args.database,
        _build_conversion_options(args),
    )
    args.some_failed = _has_failed_run(spark, args)
    return sizes.orderBy("table_name")


@_register_command("refresh", "snapshot", "tables", "--database", *_CONVERSION)
def _cmd_refresh(spark, args):
    """Fully refresh an existing database from a new snapshot."""
    _open_database(spark, args)
    options = _build_conversion_options(args)
    sizes = database.refresh_database(
        spark, args.snapshot, args.tables, args.database, options
    )
    args.some_failed = _has_failed_run(spark, args)
    return sizes.orderBy(sizes.columns)


@_register_command("convert", "snapshot", "tables", "--entity", *_CONVERSION)
def _cmd_convert(spark, args):
    """Convert entities to Parquet."""
    results = convert.convert_entities(
        spark, args.snapshot, args.tables, args.entity, _build_conversion_options(args)
    )
    args.some_failed = not all(result.succeeded for result in results)
    return convert.conversion_report(spark, results)


@_register_command("resume", "snapshot", "tables", "--timeout-hours", *_CONVERSION)
def _cmd_resume(spark, args):
    """Resume an interrupted load by converting the remaining entities."""
    results = convert.resume_conversion(
        spark,
        args.snapshot,
        args.tables,
        options=_build_conversion_options(args),
        run_log=_open_run_log(spark, args),
    )
    args.some_failed = _has_failed_run(spark, args)
    return results


@_register_command("status", "tables", "--timeout-hours")
def _cmd_status(spark, args):
    """Show the latest conversion run for each entity."""
    return job_status(_open_run_log(spark, args).read())


@_register_command("register", "tables", "--database")
def _cmd_register(spark, args):
    """Register the converted folders as tables and discover their partitions."""
    return database.register_tables(spark, args.tables, args.database)


@_register_command("attach", "tables", "table", "input", "--database")
def _cmd_attach(spark, args):
    """Set a table's location to another folder, such as merged or compacted output."""
    database.attach_table(
        _open_database(spark, args), args.tables, args.table, args.input
    )


@_register_command("add-year", "tables", "year", "input", "--database")
def _cmd_add_year(spark, args):
    """Manually add a year partition to the works table."""
    return database.add_year_partition(
        _open_database(spark, args), args.year, args.input, args.tables
    )


@_register_command("flatten", "tables", "--database", "--works")
def _cmd_flatten(spark, args):
    """Build the six bridge tables."""
    works = read_path(spark, args.works) if args.works else _read_works(spark, args)
    return bridges.build_bridges(works, Database(spark, args.database), args.tables)


@_register_command("sql", "tables", "statement", "output", "--database")
def _cmd_sql(spark, args):
    """Run a SQL statement against the database and save the result."""
    _open_database(spark, args)
    result = serving.run_statement(spark, args.statement, args.database, args.output)
    return serving.cast_to_strings(result).orderBy(1)


@_register_command("analyse", "analysis", "tables")
def _cmd_analyse(spark, args):
    """Run a report, a graph analysis or a model."""
    return ANALYSES[args.analysis](spark, args.tables)


@_register_command("search", "tables", "text", "--match")
def _cmd_search(spark, args):
    """Search works by title."""
    if args.match == "ranked":
        return search.ranked_title_search(_read_works(spark, args), args.text.split())
    search_fn = (
        search.title_search if args.match == "exact" else search.title_search_any_case
    )
    return search_fn(_read_works(spark, args), args.text)


@_register_command("year", "tables", "year")
def _cmd_year(spark, args):
    """List the works published in a given year."""
    return overview.works_of_year(_read_works(spark, args), args.year)


@_register_command("quarantine", "snapshot", "output")
def _cmd_quarantine(spark, args):
    """Quarantine the corrupt lines in a snapshot."""
    return quarantine(read_snapshot_lines(spark, args.snapshot), args.output)


@_register_command("audit", "snapshot")
def _cmd_audit(spark, args):
    """Count the corrupt, misplaced and current records in each snapshot folder."""
    return audit_delivery(read_snapshot_lines(spark, args.snapshot)).orderBy(1, 2)


@_register_command("fields", "snapshot")
def _cmd_fields(spark, args):
    """List every field in a snapshot with its type and how often it is populated."""
    return fields.profile_snapshot_fields(
        read_snapshot_lines(spark, args.snapshot)
    ).orderBy(1, 2)


@_register_command("drift", "snapshot", "tables")
def _cmd_drift(spark, args):
    """Report schema drift in a snapshot: added fields, dropped fields and type changes."""
    stored_schemas = fields.read_stored_schemas(spark, args.tables)
    return fields.detect_schema_drift(
        read_snapshot_lines(spark, args.snapshot), stored_schemas
    ).orderBy(1, 2)


@_register_command("diff", "snapshot", "tables")
def _cmd_diff(spark, args):
    """List the works that a snapshot adds, removes or changes."""
    return changes.snapshot_diff(
        _read_works(spark, args), _read_snapshot_work_lines(spark, args)
    )


@_register_command("diff-entities", "snapshot", "tables")
def _cmd_diff_entities(spark, args):
    """List the authors and lookup entities that a snapshot adds, removes or changes."""
    stored_entities = changes.read_referenced_entities(spark, args.tables)
    return changes.entity_changes(
        stored_entities, read_snapshot_lines(spark, args.snapshot)
    )


@_register_command("merge", "snapshot", "tables", "--database", "--open-object")
def _cmd_merge(spark, args):
    """Merge a delivery into every table by id, evolve the schemas and rebuild the bridge tables."""
    merge_actions = merging.merge_delivery(
        spark, args.snapshot, args.tables, args.database, args.open_object
    )
    return merge_actions.groupBy("entity", "action").count().orderBy(1, 2)


@_register_command("apply-merged-ids", "tables", "output")
def _cmd_apply_merged_ids(spark, args):
    """Retire the ids listed in the merged_ids table and remap references to them."""
    return merging.run_apply_merged_ids(spark, args.tables, args.output)


@_register_command("upsert", "snapshot", "tables", "output")
def _cmd_upsert(spark, args):
    """Upsert incoming works into a current works table, initialized from the loaded works."""
    table = VersionedTable(spark, args.output)
    return updates.upsert_works(
        table, _read_snapshot_work_lines(spark, args), _read_works(spark, args)
    )


@_register_command("update-citations", "snapshot", "tables", "output")
def _cmd_update_citations(spark, args):
    """Incrementally update a citation edge table from new and updated works."""
    table = CurrentTable(spark, args.output)
    return updates.update_citation_edges(
        table, _read_works(spark, args), _read_snapshot_work_lines(spark, args)
    )


@_register_command("latest", "tables", "output")
def _cmd_latest(spark, args):
    """Write the latest version of each work."""
    return updates.run_latest_versions(spark, args.tables, args.output)


@_register_command("compact", "input", "output")
def _cmd_compact(spark, args):
    """Write a compacted copy of the works, with fewer and larger files."""
    return compact_years(spark, args.input, args.output)


@_register_command("extract", "tables", "output")
def _cmd_extract(spark, args):
    """Write one self-contained extract per subject domain."""
    return extracts.run_extract_domains(spark, args.tables, args.output)


@_register_command("cards", "tables", "output")
def _cmd_cards(spark, args):
    """Write one display-ready record per work."""
    return cards.run_work_cards(spark, args.tables, args.output)


@_register_command("export-authorships", "tables", "output")
def _cmd_export_authorships(spark, args):
    """Export authorships as CSV."""
    return serving.run_export_authorships(spark, args.tables, args.output)


@_register_command("superseded", "input")
def _cmd_superseded(spark, args):
    """List the superseded folders of a refreshed database or merged table without deleting them."""
    table = VersionedTable(spark, args.input)
    for folder in table.unused_folders() + list_superseded_folders(spark, args.input):
        print(folder)


@_register_command("stream-convert", *_STREAM, "--pinned-root")
def _cmd_stream_convert(spark, args):
    """Convert works files as they arrive, using the declared schema plus any pinned fields."""
    pinned_schema = (
        read_table(spark, args.pinned_root, WORKS.name).schema
        if args.pinned_root
        else None
    )
    schema = merge_schemas(WORKS_SCHEMA, pinned_schema)
    with _open_mirror_stream(spark, args) as lines:
        reports = iter_batch_reports(
            convert_arrivals(lines, args.output, args.every, schema)
        )
        log.info(
            "works: %d records converted", sum(report.records for report in reports)
        )


@_register_command("stream-database", *_STREAM, "--database", "--open-object")
def _cmd_stream_database(spark, args):
    """Stream an entire mirror into one table per entity, with schema evolution."""
    db = Database(spark, args.database)
    with _open_mirror_stream(spark, args) as lines:
        stream_to_database(
            lines, args.output, db, args.every, args.open_object
        ).awaitTermination()


@_register_command("stream-current", *_STREAM)
def _cmd_stream_current(spark, args):
    """Upsert incoming Parquet files into a current works table."""
    upsert_current_works(
        _read_works_stream(spark, args), args.output, args.every
    ).awaitTermination()


@_register_command("current", "input")
def _cmd_current(spark, args):
    """Read the table maintained by stream-current."""
    return CurrentTable(spark, args.input).read()


@_register_command("stream-citations", *_STREAM)
def _cmd_stream_citations(spark, args):
    """Append each citation once, when it is first seen."""
    stream_new_citations(
        _read_works_stream(spark, args), args.output, args.every
    ).awaitTermination()


@_register_command("stream-hourly", *_STREAM)
def _cmd_stream_hourly(spark, args):
    """Maintain hourly counts of work versions."""
    counts.count_hourly_updates(
        _read_works_stream(spark, args), args.output, args.every
    ).awaitTermination()


@_register_command("stream-fields", "tables", *_STREAM)
def _cmd_stream_fields(spark, args):
    """Maintain counts of current works by field and year."""
    works = _read_works_stream(spark, args)
    topics = read_table(spark, args.tables, "topics")
    counts.count_works_by_field(
        works, topics, args.output, args.every
    ).awaitTermination()


def _build_conversion_options(args: Namespace) -> convert.ConversionOptions:
    return convert.ConversionOptions(
        args.fields,
        args.pinned_root,
        args.on_corrupt,
        args.quarantine_root,
        (*args.open_object,),
    )


def _open_database(spark: SparkSession, args: Namespace) -> Database:
    return database.open_database(spark, args.tables, args.database)


def _open_mirror_stream(
    spark: SparkSession, args: Namespace
) -> AbstractContextManager[DataFrame]:
    copies_path = join_path(args.output, "_revealed", "files")
    return watch_mirror(spark, args.input, copies_path, args.batch_files)


def _open_run_log(spark: SparkSession, args: Namespace) -> RunLog:
    return RunLog.under(spark, args.tables, timedelta(hours=args.timeout_hours))


def _has_failed_run(spark: SparkSession, args: Namespace) -> bool:
    runs = latest_runs(RunLog.under(spark, args.tables).read())
    return not runs.filter(runs["state"] == FAILED).isEmpty()


def _read_works(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.tables, WORKS.name)


def _read_snapshot_work_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_numbered_lines(spark, join_path(args.snapshot, WORKS.name))


def _read_works_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_works_stream(spark, args.input, args.batch_files)
