"""The command line: `python -m cellarsync <command> ...`."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cellarsync.errors import CellarSyncError, VerificationFailed
from cellarsync.functions.encoders import DEFAULT_ENCODER, Encoder
from cellarsync.operators.audit import find_discrepancies
from cellarsync.operators.embedding import embed_text
from cellarsync.operators.filters import filters_column
from cellarsync.plans import ingest, maintenance
from cellarsync.plans.edit import edit_and_sync
from cellarsync.plans.single_table import SearchableTable
from cellarsync.plans.sync import IndexSync, poll, require_bookmark
from cellarsync.queries.catalog import QUERIES
from cellarsync.schemas import INPUT_SCHEMAS, KEY, VERSION_COLUMNS, WINE_COLUMNS
from cellarsync.session import create_session, create_small_df
from cellarsync.sources.csv_files import read_csv_records
from cellarsync.sources.files import Folder
from cellarsync.sources.inputs import read_as
from cellarsync.sources.keyed_table import KeyedTable
from cellarsync.sources.models import read_sentence_model
from cellarsync.sources.postings import has_postings, search_postings, write_postings
from cellarsync.sources.vector_index import VectorIndex
from cellarsync.sources.versioned import Version
from cellarsync.sources.write_log import WriteLog
from cellarsync.streaming import jobs
from cellarsync.streaming.arrivals import MAX_BATCH_BYTES, read_file_stream
from cellarsync.streaming.runner import Stream

Args = argparse.Namespace

_SHOWN_ROWS = 50
_LOCATIONS = {
    "input": "a CSV file or a folder of them; a path ending in .parquet holds one row per record",
    "table": "the keyed table, or a folder with wine_writes.parquet and commit_timeline.parquet",
    "index": "the vector index",
    "target": "where to write the table that holds its own vectors",
    "log": "a folder with wine_writes.parquet and the folder commit_timeline.parquet",
    "writes": "a folder in which Parquet files of writes arrive",
    "timeline": "the commit timeline of those writes",
    "progress": "a folder in which the stream keeps its progress",
    "data": "a folder with the input tables, each as <name>.parquet",
}


def run_ingest(spark: SparkSession, args: Args) -> None:
    """Load a CSV review export into the keyed table."""
    if args.input.rstrip("/").endswith(".parquet"):
        records = read_as(spark, args.input, "review_csv")
    else:
        records = read_csv_records(spark, args.input)
    table = _open_keyed_table(spark, args)
    if args.merge:
        print(
            f"committed {ingest.merge_export(records, table).count()} new or changed wines"
        )
    else:
        report = ingest.load_export(records, table)
        print(
            f"read {report.records_read} records, dropped {report.records_dropped}, "
            f"superseded {report.records_superseded}; the table has {report.rows_kept} wines"
        )
    if args.quarantine:
        print(
            f"set aside {ingest.quarantine_rejects(records, args.quarantine).count()} records"
        )


def run_build(spark: SparkSession, args: Args) -> None:
    """Embed every description, write a fresh index and save the first bookmark."""
    sync = IndexSync(_table(spark, args), args.index, _load_encoder(spark, args))
    report = sync.build(approximate=not args.exact)
    print(
        f"embedded {report.rows_embedded} descriptions; the index has {report.index_rows} entries; "
        f"bookmark {report.bookmark}"
    )


def run_edit(spark: SparkSession, args: Args) -> None:
    """Commit corrected descriptions, sync them and confirm them by search."""
    if args.edits:
        edits = read_as(spark, args.edits, "wine_edits")
    else:
        wine_id, description = args.set
        edit = (1, int(wine_id), description, args.probe)
        edits = create_small_df(spark, [edit], INPUT_SCHEMAS["wine_edits"])
    sync = IndexSync(
        _open_keyed_table(spark, args), args.index, _load_encoder(spark, args)
    )
    report = edit_and_sync(sync, edits)
    _write_or_show(
        report.wines.orderBy(report.wines.healthy.asc_nulls_last(), KEY), args.output
    )
    if not report.confirmed:
        raise VerificationFailed(
            "not every edit was confirmed, so they all stay pending"
        )
    print(f"bookmark {sync.table.bookmark()}")


def run_sync(spark: SparkSession, args: Args) -> None:
    """Carry the changes since the bookmark into the index, once or on an interval."""
    sync = IndexSync(_table(spark, args), args.index, _load_encoder(spark, args))
    while True:
        started = time.monotonic()
        batch = sync.run(reuse_vectors=args.reuse_vectors, by_search=args.by_search)
        seconds = time.monotonic() - started
        print(
            f"synced {batch.size} wines in {seconds:.2f} s; bookmark {batch.next_bookmark}"
        )
        if args.every is None:
            return
        time.sleep(max(0, args.every - seconds))


def run_follow(spark: SparkSession, args: Args) -> None:
    """Sync as commits arrive on a log's timeline, sharing the bookmark with `sync` and `poll`."""
    log = WriteLog.open(spark, args.log)
    commits = read_file_stream(
        spark, log.timeline_path, INPUT_SCHEMAS["commit_timeline"]
    )
    job = jobs.sync_commits(IndexSync(log, args.index, _load_encoder(spark, args)))
    _run_stream(Stream(commits, job, args.progress), args.every)


def run_stream(spark: SparkSession, args: Args) -> None:
    """Keep an index in step with writes that arrive in any order, without a bookmark."""
    log = WriteLog(spark, args.writes, args.timeline)
    writes = read_file_stream(
        spark, args.writes, INPUT_SCHEMAS["wine_writes"], args.max_batch_bytes
    )
    job = jobs.sync_index(log.commits, args.index, _load_encoder(spark, args))
    job = jobs.with_cell_retraining(job, args.index)
    job = jobs.with_open_commit_buffering(job, log.timeline, f"{args.progress}/held")
    _run_stream(Stream(writes, job, args.progress), args.every)


def run_poll(spark: SparkSession, args: Args) -> None:
    """Tell whether the index is in sync. A missing bookmark is an error."""
    table = _table(spark, args)
    require_bookmark(table)
    bookmark, pending_rows, status = poll(table).first()
    print(f"{status}: {pending_rows} wines changed after bookmark {bookmark}")


def run_search(spark: SparkSession, args: Args) -> None:
    """Find the wines whose descriptions are closest to a text."""
    index = VectorIndex.open(spark, args.index)
    encoder = _load_encoder(spark, args)
    index.require_encoder(encoder)
    filters = (args.country, args.variety, args.min_points, args.max_price)
    probe = create_small_df(
        spark, [(1, args.text, None, *filters)], INPUT_SCHEMAS["search_probes"]
    )
    vector = embed_text("query_text", encoder).alias("vector")
    query = probe.select("probe_id", vector, filters_column())
    if all(value is None for value in filters):
        query = query.drop("filters")
    if args.effort is None and has_postings(index):
        hits = search_postings(index, query, args.k, WINE_COLUMNS)
    else:
        hits = index.search(query, args.k, WINE_COLUMNS, effort=args.effort)
    _show(hits.drop("probe_id").orderBy("hit_rank"), args.k)


def run_lookup(spark: SparkSession, args: Args) -> None:
    """Show the current version of one wine, or what the index holds for it."""
    if args.table:
        _show(_table(spark, args).lookup(args.wine_id).select(*VERSION_COLUMNS))
    else:
        entries = VectorIndex.open(spark, args.index).entries
        _show(entries.filter(entries[KEY] == args.wine_id).drop("vector"))


def run_log(spark: SparkSession, args: Args) -> None:
    """List the commits, newest first."""
    _write_or_show(
        _table(spark, args).timeline().orderBy("commit_time", ascending=False),
        args.output,
    )


def run_rewind(spark: SparkSession, args: Args) -> None:
    """Set the bookmark to an earlier stamp, so that the next sync replays from there."""
    _table(spark, args).save_bookmark(args.stamp)
    print(f"bookmark {args.stamp}")


def run_audit(spark: SparkSession, args: Args) -> None:
    """Compare the index with the table as of the bookmark. Any finding is an error."""
    table = _table(spark, args)
    entries = VectorIndex.open(spark, args.index).entries
    found = find_discrepancies(entries, table.snapshot(require_bookmark(table)))
    if counts := sorted(found.groupBy("finding").count().collect()):
        raise VerificationFailed(
            ", ".join(f"{count} {finding}" for finding, count in counts)
        )
    print("the index matches the table at its bookmark")


def run_reembed(spark: SparkSession, args: Args) -> None:
    """Move the index to another encoder."""
    index = maintenance.reembed(
        VectorIndex.open(spark, args.index), _load_encoder(spark, args)
    )
    print(f"embedded {index.entries.count()} entries again")


def run_retrain(spark: SparkSession, args: Args) -> None:
    """Learn the index's cells anew from the vectors that it holds."""
    index = maintenance.retrain(VectorIndex.open(spark, args.index))
    print(f"learnt {index.n_cells} cells")


def run_invert(spark: SparkSession, args: Args) -> None:
    """Store the hashed vectors by position too, so that a text search reads few of their values."""
    write_postings(VectorIndex.open(spark, args.index))


def run_compact(spark: SparkSession, args: Args) -> None:
    """Fold the patches of the table or the index into its data files."""
    stored = (
        _open_keyed_table(spark, args)
        if args.table
        else VectorIndex.open(spark, args.index)
    )
    waiting = Version.latest(spark, stored.path).patch_rows
    stored.compact()
    print(f"folded {waiting} patch rows")


def run_migrate(spark: SparkSession, args: Args) -> None:
    """Write one table with the fields and the vectors, which needs no index and no sync."""
    merged = SearchableTable(spark, args.target, _load_encoder(spark, args))
    merged.migrate(_table(spark, args).snapshot(), VectorIndex.open(spark, args.index))
    _show(merged.table.snapshot().groupBy("vector_source").count())


def run_queries(spark: SparkSession, args: Args) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def run_query(spark: SparkSession, args: Args) -> None:
    """Run a ready-made query on a data folder, and show or store its result."""
    query = QUERIES[args.name]
    signature = inspect.signature(query)
    try:
        pairs = (setting.split("=", 1) for setting in args.settings)
        settings = {
            name: signature.parameters[name].annotation(value) for name, value in pairs
        }
        signature.bind(spark, args.data, **settings)
    except (KeyError, TypeError, ValueError) as error:
        known = ", ".join(list(signature.parameters)[2:]) or "no parameters"
        raise CellarSyncError(f"{args.name} takes {known}") from error
    _write_or_show(query(spark, args.data, **settings), args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cellarsync", description="Keep a vector index in step."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log what each step has done"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *locations: str, embeds: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for location in locations:
            options.add_argument(
                f"--{location}", required=True, help=_LOCATIONS[location]
            )
        if embeds:
            options.add_argument(
                "--model", help="a folder with model.onnx and tokenizer.json"
            )
        return options

    options = command(run_ingest, "input", "table")
    options.add_argument(
        "--merge", action="store_true", help="commit only what differs"
    )
    options.add_argument(
        "--quarantine", help="where to store the records that are left out"
    )

    options = command(run_build, "table", "index", embeds=True)
    options.add_argument(
        "--exact", action="store_true", help="learn no cells; search everything"
    )

    options = command(run_edit, "table", "index", embeds=True)
    given = options.add_mutually_exclusive_group(required=True)
    given.add_argument("--edits", help="a Parquet table of edits")
    given.add_argument(
        "--set", nargs=2, metavar=("WINE_ID", "DESCRIPTION"), help="a single edit"
    )
    options.add_argument(
        "--probe", help="a search that should find the single edit first"
    )
    _add_output_arg(options)

    options = command(run_sync, "table", "index", embeds=True)
    options.add_argument(
        "--reuse-vectors", action="store_true", help="embed only changed text"
    )
    options.add_argument(
        "--by-search", action="store_true", help="verify by a search per wine"
    )
    options.add_argument(
        "--every", type=int, metavar="SECONDS", help="repeat until stopped"
    )

    options = command(run_follow, "log", "index", "progress", embeds=True)
    options.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep polling until stopped"
    )

    options = command(
        run_stream, "writes", "timeline", "index", "progress", embeds=True
    )
    options.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep polling until stopped"
    )
    options.add_argument("--max-batch-bytes", type=int, default=MAX_BATCH_BYTES)

    options = command(run_search, "index", embeds=True)
    options.add_argument("text")
    options.add_argument("-k", type=int, default=10, help="how many wines to return")
    options.add_argument("--effort", type=int, help="how many cells to read")
    options.add_argument("--country")
    options.add_argument("--variety")
    options.add_argument("--min-points", type=float)
    options.add_argument("--max-price", type=float)

    command(run_poll, "table")
    options = command(run_lookup)
    _add_table_or_index_args(options)
    options.add_argument("wine_id", type=int)
    _add_output_arg(command(run_log, "table"))
    command(run_rewind, "table").add_argument("stamp")
    command(run_audit, "table", "index")
    command(run_reembed, "index", embeds=True)
    command(run_retrain, "index")
    command(run_invert, "index")

    _add_table_or_index_args(command(run_compact))
    command(run_migrate, "table", "index", "target", embeds=True)

    command(run_queries)
    options = command(run_query, "data")
    options.add_argument("name", choices=QUERIES, metavar="NAME")
    options.add_argument(
        "settings", nargs="*", metavar="PARAMETER=VALUE", help="such as k=3"
    )
    _add_output_arg(options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if args.verbose:
        logging.getLogger("cellarsync").setLevel(logging.INFO)
    try:
        args.run(create_session(args.master), args)
    except CellarSyncError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _add_table_or_index_args(options: argparse.ArgumentParser) -> None:
    given = options.add_mutually_exclusive_group(required=True)
    given.add_argument("--table", help="the keyed table")
    given.add_argument("--index", help=_LOCATIONS["index"])


def _add_output_arg(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )


def _run_stream(stream: Stream, every: int | None) -> None:
    if every is None:
        stream.drain()
    else:
        stream.poll_every(f"{every} seconds").awaitTermination()


def _table(spark: SparkSession, args: Args) -> KeyedTable | WriteLog:
    if Folder(spark, args.table).exists("commit_timeline.parquet"):
        return WriteLog.open(spark, args.table)
    return KeyedTable(spark, args.table)


def _open_keyed_table(spark: SparkSession, args: Args) -> KeyedTable:
    table = _table(spark, args)
    if not isinstance(table, KeyedTable):
        raise CellarSyncError(
            f"{args.table} is a log that others write; this needs a keyed table"
        )
    return table


def _load_encoder(spark: SparkSession, args: Args) -> Encoder:
    return read_sentence_model(spark, args.model) if args.model else DEFAULT_ENCODER


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _show(rows: DataFrame, limit: int = _SHOWN_ROWS) -> None:
    rows.show(limit, truncate=80)
