"""Command-line interface. Run ``python -m tracklore <command> --help`` for usage."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tracklore.catalog import all_queries
from tracklore.models.route_costs import learn_weights_from_trips
from tracklore.navigation.accounts import erase_accounts, exclude_erased
from tracklore.navigation.enrichment import run_enrichment
from tracklore.navigation.feedback import run_feedback
from tracklore.navigation.lookups import read_trip_breadcrumbs, store_breadcrumbs
from tracklore.navigation.post_trip import run_post_trip
from tracklore.plans.layers import LAYERS, refresh_layers, run_layer
from tracklore.plans.warehouse import delete_trips
from tracklore.quality.loading import load_app_tables
from tracklore.roads.generation import generate_routes
from tracklore.roads.guidance import run_step_guidance
from tracklore.roads.onboarding import run_onboarding
from tracklore.roads.preference_lines import run_geometry_update
from tracklore.roads.road_map import build_road_lines
from tracklore.schemas import (
    GPS_TRACES,
    MAP_RESPONSES,
    ROAD_NETWORK,
    STEP_FEEDBACK,
    TRIPS,
)
from tracklore.session import build_session
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore
from tracklore.sources.tables import read_table
from tracklore.streaming import breadcrumbs, learning, progress, sessions
from tracklore.streaming.bronze import ingest_tracks
from tracklore.streaming.erasure import DERIVED_TABLES
from tracklore.streaming.sink import read_stream, run_available_now

# Maps each stream name to its job and the source tables whose landing directories it reads.
STREAMS = {
    "breadcrumbs": (breadcrumbs.land, [GPS_TRACES]),
    "progress": (progress.track_progress, [GPS_TRACES]),
    "arrivals": (breadcrumbs.detect_arrivals, [GPS_TRACES]),
    "area-speeds": (breadcrumbs.track_area_speeds, [GPS_TRACES]),
    "sessions": (sessions.track_sessions, [GPS_TRACES]),
    "post-trip": (learning.learn_from_trips, [TRIPS]),
    "feedback": (learning.learn_from_feedback, [STEP_FEEDBACK]),
    "reviews": (learning.match_reviews, [TRIPS, STEP_FEEDBACK]),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tracklore").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tracklore", description="GPS track layers and navigation analytics."
    )
    parser.add_argument(
        "--master",
        help="Spark master, where spark-submit or the defaults do not set one",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, uses_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if uses_store:
            subparser.add_argument(
                "--store", required=True, help="root folder of the stored tables"
            )
            subparser.add_argument(
                "--seed", help="folder of exported tables to start from"
            )
        return subparser

    layer_parser = add_command("layer", _layer)
    refresh_parser = add_command("refresh", _refresh)
    layer_parser.add_argument("name", choices=[*LAYERS, "all"])
    for job_parser in (layer_parser, refresh_parser):
        job_parser.add_argument(
            "--raw",
            required=job_parser is refresh_parser,
            help="root folder of the raw logs",
        )
        job_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on malformed rows instead of setting them aside",
        )

    add_command("load", _load).add_argument(
        "--export", required=True, help="folder of the app's exported tables"
    )
    batch_time_parsers = [
        add_command("post-trip", _post_trip),
        add_command("feedback", _feedback),
        add_command("onboard", _onboard),
    ]
    for job_parser in (
        *batch_time_parsers,
        add_command("add-breadcrumbs", _add_breadcrumbs),
    ):
        job_parser.add_argument(
            "--batch",
            required=True,
            help="Parquet file or folder with the batch's rows",
        )
    for job_parser in batch_time_parsers:
        job_parser.add_argument(
            "--batch-time",
            type=_parse_timestamp,
            default=datetime.now(UTC),
            help="ISO time; default now",
        )

    fetch_parser = add_command("fetch-breadcrumbs", _fetch_breadcrumbs)
    fetch_parser.add_argument(
        "--trips",
        required=True,
        help="Parquet rows with the trips' id, and best their created_at",
    )
    fetch_parser.add_argument(
        "--out", required=True, help="new Parquet folder for the breadcrumbs"
    )
    for flag in ("--since", "--until"):
        fetch_parser.add_argument(
            flag, type=_parse_timestamp, help="ISO time, included"
        )

    add_command("erase", _erase).add_argument(
        "--ids", required=True, help="Parquet rows with the accounts' id"
    )
    delete_parser = add_command("delete-tracks", _delete_tracks)
    delete_parser.add_argument(
        "--ids", required=True, help="Parquet rows with the trips' id"
    )
    add_command("route", _route)
    add_command("enrich", _enrich)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=["bronze", *STREAMS])
    stream_parser.add_argument(
        "--source",
        required=True,
        help="the raw logs, or a folder with one subfolder per table",
    )
    stream_parser.add_argument(
        "--every", help="keep running with this pause, such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    query_parser = add_command("query", _query, uses_store=False)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("--data", required=True, help="folder of exported tables")
    query_parser.add_argument(
        "--out",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    add_command("list", _list, uses_store=False)
    return parser


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _open_store(options: argparse.Namespace) -> TableStore:
    store = TableStore(_get_session(options), options.store, options.seed)
    store.recover()
    return store


def _layer(options: argparse.Namespace) -> None:
    """Build the bronze, silver or gold layer, or all three."""
    store = _open_store(options)
    for name in LAYERS if options.name == "all" else [options.name]:
        report_df = run_layer(name, store, options.raw, options.strict)
        if name == "bronze":
            store.save("last_ingest_report", report_df).show()


def _refresh(options: argparse.Namespace) -> None:
    """Refresh all layers with late-arriving tracks and diaries."""
    refresh_layers(_open_store(options), options.raw, options.strict)


def _load(options: argparse.Namespace) -> None:
    """Load the app's exported tables, enforcing all constraints and quarantining invalid rows."""
    store = _open_store(options)
    outcomes_df = load_app_tables(
        store, partial(read_table, store.spark, options.export)
    )
    outcomes_df.groupBy("table_name").pivot("outcome").count().show()


def _onboard(options: argparse.Namespace) -> None:
    """Learn initial road preferences from a batch of directions API responses."""
    store = _open_store(options)
    run_onboarding(
        store,
        store.spark.read.schema(MAP_RESPONSES.ddl).parquet(options.batch),
        options.batch_time,
    )


def _add_breadcrumbs(options: argparse.Namespace) -> None:
    """Store a batch of breadcrumbs by trip."""
    store = _open_store(options)
    batch_df = store.spark.read.schema(GPS_TRACES.ddl).parquet(options.batch)
    with store.change() as change:
        store_breadcrumbs(change, exclude_erased(change, batch_df))


def _fetch_breadcrumbs(options: argparse.Namespace) -> None:
    """Export the stored breadcrumbs for the given trips to Parquet."""
    store = TableStore(_get_session(options), options.store, options.seed)
    trips_df = store.spark.read.parquet(options.trips)
    read_trip_breadcrumbs(store, trips_df, options.since, options.until).write.parquet(
        options.out
    )


def _post_trip(options: argparse.Namespace) -> None:
    """Update places, routes and preferences from a batch of finished trips."""
    store = _open_store(options)
    run_post_trip(
        store,
        store.spark.read.schema(TRIPS.ddl).parquet(options.batch),
        options.batch_time,
    )


def _feedback(options: argparse.Namespace) -> None:
    """Update preferences and route profiles from a batch of step feedback."""
    store = _open_store(options)
    run_feedback(
        store,
        store.spark.read.schema(STEP_FEEDBACK.ddl).parquet(options.batch),
        options.batch_time,
    )


def _erase(options: argparse.Namespace) -> None:
    """Erase accounts, cascading to dependent rows in the app and streaming tables."""
    store = _open_store(options)
    affected_df = erase_accounts(
        store, store.spark.read.parquet(options.ids).select("id"), DERIVED_TABLES
    )
    affected_df.groupBy("table_name", "action").count().show()


def _delete_tracks(options: argparse.Namespace) -> None:
    """Delete warehouse trips and their points."""
    store = _open_store(options)
    delete_trips(store, store.spark.read.parquet(options.ids).select("id"))


def _route(options: argparse.Namespace) -> None:
    """Learn each user's routing weights, and store new route steps and guidance for all open trips."""
    store = _open_store(options)
    road_lines_df = materialize(build_road_lines(store.read(ROAD_NETWORK)))
    generate_routes(
        store,
        road_lines_df,
        learn_weights_from_trips(store, road_lines_df),
        datetime.now(UTC),
    )
    run_step_guidance(store)


def _enrich(options: argparse.Namespace) -> None:
    """Populate trip links and scores, step guidance, and segment preference geometries."""
    store = _open_store(options)
    run_enrichment(store)
    run_step_guidance(store)
    run_geometry_update(store, datetime.now(UTC))


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job, either once on the available data or continuously."""
    store = _open_store(options)
    writer = _build_stream_writer(options, store)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _build_stream_writer(
    options: argparse.Namespace, store: TableStore
) -> DataStreamWriter:
    if options.name == "bronze":
        return ingest_tracks(store, options.source, options.files_per_batch)
    job, tables = STREAMS[options.name]
    landing_dirs = {table: f"{options.source}/{table.name}" for table in tables}
    return job(
        *(
            read_stream(
                store.spark, landing_dirs[table], table, options.files_per_batch
            )
            for table in tables
        ),
        store,
    )


def _query(options: argparse.Namespace) -> None:
    """Run one query on exported tables."""
    result_df = all_queries()[options.name](_get_session(options), options.data)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show()


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")
