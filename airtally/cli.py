"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import (
    archives,
    incremental,
    ingest,
    loading,
    lookups,
    popularity,
    retention,
    serving,
    summaries,
    trips,
)
from airtally.queries.catalog import run_query
from airtally.schema import SERVING_TABLES, RawLayout
from airtally.session import build_session
from airtally.streaming import boards, chain, inspection, live_tables, loaders, updates
from airtally.streaming import ingest as topic_ingest
from airtally.streaming.runner import AVAILABLE_NOW, Pace, RunningJob

Job = Callable[..., DataFrame | RunningJob]

JOBS: Sequence[Job] = (
    archives.archive_manifest,
    archives.unpack_csv_archives,
    archives.clean_archives,
    archives.archives_to_route_table,
    ingest.load_flight_table,
    ingest.normalize_csv,
    ingest.raw_file_quality,
    ingest.publish_flight_messages,
    incremental.update_carrier_delays,
    summaries.top_airports,
    summaries.top_airports_from_counts,
    summaries.rank_airports,
    summaries.rank_saved_counts,
    summaries.top_carriers,
    summaries.origin_carrier_departure_delay,
    summaries.route_departure_delay,
    summaries.route_arrival_delay,
    summaries.best_flights_of_year,
    lookups.top_carriers_from,
    lookups.top_destinations_from,
    lookups.lookup_route_delay,
    lookups.lookup_requested_route_delays,
    lookups.lookup_best_flight,
    lookups.lookup_requested_best_flights,
    popularity.airport_popularity_test,
    popularity.popularity_test_from_list,
    trips.save_catalogue,
    trips.answer_leg_requests,
    trips.answer_trip_requests,
    trips.all_two_leg_trips,
    serving.serve_top_carriers_from,
    serving.serve_top_destinations_from,
    serving.serve_route_arrival_delay,
    serving.serve_best_trips,
    serving.upsert_best_flights,
    serving.refresh_serving_tables,
    serving.export_table,
    serving.push_table,
    serving.replace_external_rankings,
    retention.list_superseded_versions,
    loading.load_saved_results,
    loading.bulk_load_exports,
    topic_ingest.stream_ingest,
    topic_ingest.stream_drop_resent_messages,
    boards.stream_top_airports,
    boards.stream_top_carriers,
    boards.stream_top_carriers_per_origin,
    boards.stream_top_destinations_per_origin,
    boards.stream_route_arrival_delay,
    boards.stream_best_flights,
    updates.stream_route_delay_updates,
    updates.stream_best_flight_updates,
    loaders.stream_load_updates,
    loaders.stream_load_snapshots,
    chain.stream_files_to_rankings,
    chain.stream_files_to_destination_rankings,
    chain.stream_files_to_route_delays,
    chain.stream_files_to_best_flights,
    live_tables.stream_daily_airport_delays,
    live_tables.stream_backfilled_route_delays,
    live_tables.stream_sliding_airport_traffic,
    live_tables.stream_requested_trips,
    inspection.stream_peek,
    inspection.stream_word_count,
    run_query,
)

# Help text is keyed by parameter name, which has the same meaning in every job.
OPTION_HELP = {
    "archives": "folder of zip archives, or a .parquet table of delivered files",
    "before": "count only the flights dated before this day, as 2008-01-01",
    "catalogue": "folder of the saved best-flight catalogue",
    "checkpoint": "shared folder from which the stream resumes",
    "connector": "Spark data source name of the external store",
    "counts": "folder of saved airport counts",
    "data": "standard data folder",
    "day": "date, as 2008-03-04",
    "days": "length of the window",
    "echo": "also print each batch's entry",
    "encoding": "character encoding of the members",
    "exports": "folder for the CSV exports",
    "flights": "typed flight table",
    "folder": "an output folder, or the folder of one keyed table",
    "halves": "AM, PM or both",
    "hours": "how long a superseded version must have been out of use",
    "k": "entries per ranking",
    "keep_ties": "keep all airports that share a count",
    "label": "a stored topic takes each label once; by default it follows from the table's files",
    "landing": "folder that receives the CSV files",
    "layout": 'positions of the nine fields, as {"positions": {"origin": 11, ...}, "width": 41}',
    "means": "folder in which the means are saved",
    "name": "name of the query",
    "optional": "value columns that a message may leave empty",
    "options": "options of the connector, in which {table} stands for the table's name",
    "origins": "airport codes",
    "output": "folder for the job's output",
    "raw": "folder of raw CSV files, or a .parquet table of their lines",
    "rejected": "folder for the invalid lines",
    "replace": "replace the external table instead of appending to it",
    "report": "folder for the report",
    "requests": "table of requests",
    "results": "where result topics go: a folder, or kafka://host:port",
    "route": "directed route, as CMI-ORD",
    "routes": "directed routes, each as CMI-ORD",
    "rule": "am_pm for a morning and then an afternoon flight, or any",
    "runs": "separate commits over which new files are loaded",
    "sample_size": "messages to keep per batch and topic",
    "saved": "text output of a summary job",
    "source": "what to read: a folder, a .parquet table or, for a topic, kafka://host:port/topic",
    "table": f"one of {', '.join(SERVING_TABLES)}",
    "tables": "folder that holds the keyed tables",
    "topic": "topic to publish to: a folder, or kafka://host:port/topic",
    "topic_folder": "folder that holds the stored topics",
    "topics": "topics to inspect; all if none are given",
    "trips": "trips, each as CMI-ORD-LAX@2008-03-04",
    "year": "four-digit year",
    "years": "years to include; all if none are given",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named in ``argv``, awaiting termination if it is a streaming job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airtally").setLevel(
        "WARNING" if options.pop("quiet") else "INFO"
    )
    job = options.pop("job")
    rows_to_show = options.pop("show")
    if "every" in options:
        options["pace"] = Pace(
            **{name: options.pop(name) for name in vars(AVAILABLE_NOW)}
        )
    job_output = job(spark or build_session(), **options)
    result_df = job_output.wait() if isinstance(job_output, RunningJob) else job_output
    if rows_to_show:
        result_df.show(rows_to_show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "airtally", description="Airline on-time analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=0, metavar="N", help="print N result rows"
        )
        subparser.add_argument(
            "--quiet", action="store_true", help="do not log each batch's result"
        )
    return parser


class _KeyValuePairs(argparse.Action):
    """Parse ``KEY=VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes KEY=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Pace:
        parser.add_argument(
            "--every", help="keep running, with a batch this often: '5 seconds'"
        )
        parser.add_argument(
            "--max-bytes", type=int, default=AVAILABLE_NOW.max_bytes, help="per batch"
        )
        parser.add_argument(
            "--max-messages",
            type=int,
            default=AVAILABLE_NOW.max_messages,
            help="per batch, from Kafka",
        )
        return
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=is_required,
        default=None if is_required else parameter.default,
        help=OPTION_HELP.get(parameter.name),
        **_argparse_options(parameter.annotation),
    )


def _argparse_options(annotation: type) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, types.UnionType):
        return _argparse_options(typing.get_args(annotation)[0])
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is RawLayout:
        return {"type": lambda text: RawLayout(**json.loads(text)), "metavar": "JSON"}
    if typing.get_origin(annotation) is Mapping:
        return {"action": _KeyValuePairs, "nargs": "*", "metavar": "KEY=VALUE"}
    if typing.get_origin(annotation) is Sequence:
        (element_type,) = typing.get_args(annotation)
        return {**_argparse_options(element_type), "nargs": "*"}
    return {
        "type": (
            date.fromisoformat
            if annotation is date
            else getattr(annotation, "parse", annotation)
        )
    }
