"""Run the library's jobs and named queries from the command line."""

import argparse
import datetime
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyworks.catalog import get_named_queries
from tallyworks.jobs.census_analysis import analyse_register
from tallyworks.jobs.census_distribution import repartition_and_aggregate
from tallyworks.jobs.census_release import SUPPRESSION_THRESHOLD, publish_release
from tallyworks.jobs.census_revisions import (
    apply_revisions,
    compact_store,
    create_store,
)
from tallyworks.jobs.census_storage import replace_districts
from tallyworks.jobs.census_validation import validate_delivery
from tallyworks.jobs.daily_totals import merge_log_files
from tallyworks.jobs.log_export import export_log_files
from tallyworks.jobs.log_ingest import ingest_log, ingest_log_files, ingest_outcomes
from tallyworks.jobs.log_retention import (
    TARGET_FILE_BYTES,
    archive_requests,
    maintain_archive,
)
from tallyworks.jobs.register_load import load_register
from tallyworks.jobs.traffic_reports import write_traffic_reports
from tallyworks.operators.cleaning import trim_strings
from tallyworks.operators.profiling import materialize_and_profile
from tallyworks.plans.census.register import (
    load_census,
    read_register,
    read_register_lines,
)
from tallyworks.plans.census.totals import population_totals
from tallyworks.plans.weblog.parsing import timed_requests
from tallyworks.session import ROCKSDB_STATE_SETTINGS, build_session
from tallyworks.sources.delimited import Dialect, read_delimited
from tallyworks.sources.files import read_log_files, read_log_stream, write_parquet
from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import ACCESS_LOG, CENSUS_REVISIONS
from tallyworks.streaming.alerts import raise_error_alerts
from tallyworks.streaming.counters import (
    track_daily_errors,
    track_top_hosts,
    track_traffic_windows,
)
from tallyworks.streaming.ingest import ingest_stream
from tallyworks.streaming.revisions import initialise_totals, track_revisions
from tallyworks.streaming.server_logs import follow_servers, read_server_traffic
from tallyworks.streaming.sessions import compact_sessions, track_sessions

LOG_STREAM_JOBS = {
    "ingest": ingest_stream,
    "daily-errors": track_daily_errors,
    "top-hosts": track_top_hosts,
    "traffic-windows": track_traffic_windows,
    "sessions": track_sessions,
    "error-alerts": raise_error_alerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        args.run(
            build_session(
                args.master, ROCKSDB_STATE_SETTINGS if args.state_on_disk else None
            ),
            args,
        )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    result = get_named_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=False)


def _write_traffic_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the nine traffic reports for a directory of log files."""
    for name, report in write_traffic_reports(
        spark, args.input_dir, args.output_dir
    ).items():
        print(name)
        report.show(args.rows, truncate=False)


def _export_log(spark: SparkSession, args: Namespace) -> None:
    """Export a directory of log files as CSV, parsing malformed lines leniently."""
    export_log_files(spark, args.input_dir, args.output_dir).show(
        args.rows, truncate=False
    )


def _ingest_log(spark: SparkSession, args: Namespace) -> None:
    """Ingest the access log table or raw text logs into a date-partitioned table, quarantining invalid lines."""
    if args.text:
        ingest_log_files(spark, args.input_dir, args.output_dir)
    else:
        ingest_log(ACCESS_LOG.load(spark, args.input_dir), args.output_dir)
    ingest_outcomes(spark, args.output_dir).groupBy("outcome").sum("n_lines").show()


def _merge_daily_totals(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge new log files into the stored daily totals."""
    print(
        f"Loaded {merge_log_files(read_log_files(spark, args.input_dir), args.store)} new files"
    )


def _archive_log(spark: SparkSession, args: Namespace) -> None:
    """Append timestamped requests from a directory of log files to a date-partitioned archive."""
    archive_requests(timed_requests(read_log_files(spark, args.input_dir)), args.store)


def _maintain_archive(spark: SparkSession, args: Namespace) -> None:
    """Replace an archive's expired date partitions with summaries and compact small files in the rest."""
    maintain_archive(
        spark, args.store, str(args.first_kept_day), args.file_bytes
    ).orderBy("date").show(args.rows)


def _profile_csv(spark: SparkSession, args: Namespace) -> None:
    """Infer the schema of a directory of delimited files and profile every column."""
    dialect = Dialect(sep=args.sep, empty_value="", encoding=args.encoding)
    df = read_delimited(spark, args.input_dir, dialect=dialect)
    materialize_and_profile(df, "typed").orderBy("position").show(
        len(df.columns), truncate=False
    )


def _load_register(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of register files into one typed table, regardless of their column order."""
    loaded_df = load_register(
        spark, args.input_dir, args.output_dir, Dialect(encoding=args.encoding)
    )
    print(f"Stored {loaded_df.count()} rows")


def _compute_population_totals(spark: SparkSession, args: Namespace) -> None:
    """Compute population totals by area from the census in a data directory."""
    census = load_census(spark, args.data_dir)
    (repartition_and_aggregate if args.cache else population_totals)(census).show(
        args.rows, truncate=False
    )


def _release_census(spark: SparkSession, args: Namespace) -> None:
    """Publish resident counts by section, nationality and age band, suppressing small counts."""
    publish_release(
        load_census(spark, args.data_dir), args.output_dir, args.threshold
    ).groupBy("status").count().show()


def _analyse_register(spark: SparkSession, args: Namespace) -> None:
    """Write the standard analyses and a partitioned table for a directory of register files."""
    totals = analyse_register(
        spark, args.input_dir, args.output_dir, Dialect(encoding=args.encoding)
    )
    totals.show(args.rows, truncate=False)


def _validate_register(spark: SparkSession, args: Namespace) -> None:
    """Validate a directory of register files, splitting the lines into passed and quarantined tables."""
    validate_delivery(
        read_register_lines(spark, args.input_dir, args.encoding), args.output_dir
    ).show()


def _replace_districts(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the given district partitions of a census table from a directory of register files."""
    delivery = trim_strings(read_register(spark, args.input_dir, args.encoding))
    replace_districts(delivery, args.table_dir, args.districts)


def _apply_revisions(spark: SparkSession, args: Namespace) -> None:
    """Merge a data directory's revisions into a census store, initialised from that directory's census if needed."""
    create_store(load_census(spark, args.data_dir), args.store)
    apply_revisions(CENSUS_REVISIONS.load(spark, args.data_dir), args.store)


def _stream_log(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on Parquet or text log files as they arrive in a directory."""
    lines = (read_log_stream if args.text else ACCESS_LOG.watch)(
        spark, args.inbox, args.batch_bytes
    )
    LOG_STREAM_JOBS[args.job](lines, args.output_dir, args.every).awaitTermination()


def _stream_server_logs(spark: SparkSession, args: Namespace) -> None:
    """Stream text logs from per-server directories, quarantine invalid lines and report traffic."""
    follow_servers(
        spark, args.inbox, args.output_dir, args.every, args.batch_bytes
    ).awaitTermination()
    read_server_traffic(spark, args.output_dir).orderBy(
        "server", "outcome", "date"
    ).show(args.rows)


def _stream_revisions(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the census and its totals from a stream of Parquet revision files."""
    initialise_totals(load_census(spark, args.data_dir), args.output_dir)
    track_revisions(
        CENSUS_REVISIONS.watch(spark, args.inbox), args.output_dir, args.every
    ).awaitTermination()


def _compact_store(spark: SparkSession, args: Namespace) -> None:
    """Compact a census or session store's appended changes into its base table. Stop its streaming job first."""
    compact_store(spark, args.store)
    compact_sessions(spark, args.store)


def _list_superseded_paths(spark: SparkSession, args: Namespace) -> None:
    """List the paths in a store that its latest snapshot no longer references. Nothing is deleted."""
    for path in Snapshot(spark, args.store).superseded_paths():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of a result to print"
    )
    parser.add_argument(
        "--state-on-disk",
        action="store_true",
        help="keep a new stream job's state in RocksDB",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    arg_specs = {
        "name": {"choices": list(get_named_queries()), "metavar": "name"},
        "job": {"choices": list(LOG_STREAM_JOBS)},
        "districts": {"nargs": "+"},
        "--output": {
            "help": "write the result as Parquet to this new folder instead of printing it"
        },
        "--encoding": {"default": "UTF-8", "choices": ["UTF-8", "ISO-8859-1"]},
        "--every": {
            "help": "keep running with this trigger interval, such as '1 minute'"
        },
        "--batch-bytes": {
            "type": int,
            "help": "work off a backlog in batches of about this size",
        },
        "--text": {
            "action": "store_true",
            "help": "read raw text logs instead of the collector's Parquet",
        },
        "--cache": {
            "action": "store_true",
            "help": "distribute by area and cache first, and show the partitions",
        },
        "--sep": {"default": ";", "help": "the character between fields"},
        "--threshold": {
            "type": int,
            "default": SUPPRESSION_THRESHOLD,
            "help": "the smallest count, other than 0, to show",
        },
        "first_kept_day": {"type": datetime.date.fromisoformat},
        "--file-bytes": {
            "type": int,
            "default": TARGET_FILE_BYTES,
            "help": "the size to merge files to",
        },
    }

    def add_command(
        command: str,
        handler: Callable[[SparkSession, Namespace], None],
        *arg_names: str,
    ) -> None:
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs.get(name, {}))

    add_command("query", _run_query, "name", "data_dir", "--output")
    add_command("traffic-reports", _write_traffic_reports, "input_dir", "output_dir")
    add_command("export-log", _export_log, "input_dir", "output_dir")
    add_command("ingest-log", _ingest_log, "input_dir", "output_dir", "--text")
    add_command("merge-daily-totals", _merge_daily_totals, "input_dir", "store")
    add_command("archive-log", _archive_log, "input_dir", "store")
    add_command(
        "maintain-archive", _maintain_archive, "store", "first_kept_day", "--file-bytes"
    )
    add_command("profile-csv", _profile_csv, "input_dir", "--sep", "--encoding")
    add_command(
        "load-register", _load_register, "input_dir", "output_dir", "--encoding"
    )
    add_command("population-totals", _compute_population_totals, "data_dir", "--cache")
    add_command(
        "release-census", _release_census, "data_dir", "output_dir", "--threshold"
    )
    add_command(
        "analyse-register", _analyse_register, "input_dir", "output_dir", "--encoding"
    )
    add_command(
        "validate-register", _validate_register, "input_dir", "output_dir", "--encoding"
    )
    add_command(
        "replace-districts",
        _replace_districts,
        "input_dir",
        "table_dir",
        "districts",
        "--encoding",
    )
    add_command("apply-revisions", _apply_revisions, "data_dir", "store")
    add_command(
        "stream-log",
        _stream_log,
        "job",
        "inbox",
        "output_dir",
        "--every",
        "--batch-bytes",
        "--text",
    )
    add_command(
        "follow-servers",
        _stream_server_logs,
        "inbox",
        "output_dir",
        "--every",
        "--batch-bytes",
    )
    add_command(
        "stream-revisions",
        _stream_revisions,
        "data_dir",
        "inbox",
        "output_dir",
        "--every",
    )
    add_command("compact", _compact_store, "store")
    add_command("superseded", _list_superseded_paths, "store")
    return parser
