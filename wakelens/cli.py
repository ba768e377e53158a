"""Command-line interface: ``python -m wakelens <command> ...``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from wakelens.kernels.corners import RING_PATTERNS, Detector
from wakelens.kernels.pixels import Noise
from wakelens.operators.images import colour_images, grey_images
from wakelens.operators.legs import MAX_SPEED_KMH, classify_supplied_legs
from wakelens.plans.image_files import (
    FILTERS,
    annotate_collection,
    export_rasters,
    filter_collection,
    report_failures,
    resume_filters,
)
from wakelens.plans.image_tables import KeypointIndex, store_rasters
from wakelens.plans.ingest import PositionWarehouse
from wakelens.plans.routes import find_longest_route, upsert_file_winners
from wakelens.plans.track_store import DailyDistanceTotals
from wakelens.queries.catalogue import QUERIES
from wakelens.session import build_session
from wakelens.sources.ais_csv import FeedWatch
from wakelens.sources.folders import FolderWatch, build_folder_inventory
from wakelens.sources.listing import list_folder
from wakelens.sources.storage import Folder
from wakelens.streaming.feed import HourlyTraffic, PositionFeed
from wakelens.streaming.images import ImageBinarisationJob, KeypointMonitorJob
from wakelens.streaming.job import StreamJob
from wakelens.streaming.tracks import (
    LatestPositions,
    OverspeedAlerts,
    ReportingSessions,
    VesselTotals,
)

log = logging.getLogger(__name__)

Options = argparse.Namespace

_POLL_INTERVAL_S = 10
_MAX_FAILURES_SHOWN = 20

FEED_JOBS = {
    "positions": PositionFeed,
    "totals": VesselTotals,
    "alerts": OverspeedAlerts,
    "latest": LatestPositions,
    "traffic": HourlyTraffic,
    "sessions": ReportingSessions,
}


def longest_route(spark: SparkSession, options: Options) -> None:
    """Print the vessel that travelled furthest in the given AIS CSV files."""
    top_vessels = find_longest_route(
        spark, options.paths, options.top, options.max_speed, options.strict
    ).collect()
    for mmsi, total_km in top_vessels:
        print(f"Vessel {mmsi or 'without an identifier'} travelled {total_km:.3f} km")
    if not top_vessels:
        print("No result: the files hold no valid report")


def file_winners(spark: SparkSession, options: Options) -> None:
    """Upsert the vessel with the longest route in each CSV file into a table."""
    _save_or_show(
        upsert_file_winners(spark, options.paths, options.store, options.max_speed),
        options,
    )


def ingest(spark: SparkSession, options: Options) -> None:
    """Load CSV files into a position table and quarantine invalid records."""
    warehouse = PositionWarehouse(spark, options.store)
    warehouse.load(options.paths)
    _save_or_show(warehouse.summary(), options)


def daily_totals(spark: SparkSession, options: Options) -> None:
    """Merge new batches from a Parquet table of reports into the stored vessel totals."""
    job = DailyDistanceTotals(spark, options.store, options.max_speed)
    job.apply(spark.read.parquet(options.table))
    _save_or_show(job.totals.read(), options)


def measure_legs(spark: SparkSession, options: Options) -> None:
    """Compute distances for the legs in a Parquet table and classify each leg."""
    _save_or_show(
        classify_supplied_legs(
            spark.read.parquet(options.table), options.max_speed, options.strict
        ),
        options,
    )


def inventory(spark: SparkSession, options: Options) -> None:
    """List a folder and flag files whose content does not match their extension."""
    _save_or_show(build_folder_inventory(list_folder(spark, options.folder)), options)


def load_images(spark: SparkSession, options: Options) -> None:
    """Decode a folder's images into a new Parquet table of rasters."""
    decode = grey_images if options.grey else colour_images
    _report_results(
        store_rasters(decode(list_folder(spark, options.folder)), options.store),
        options,
    )


def filter_images(spark: SparkSession, options: Options) -> None:
    """Write binarised, blurred and noisy copies of a folder's images."""
    images = list_folder(spark, options.folder)
    noise = Noise(options.noise_fraction, options.seed)
    run_filters = resume_filters if options.resume else filter_collection
    _report_results(
        run_filters(images, options.output_root, options.only, noise), options
    )


def annotate(spark: SparkSession, options: Options) -> None:
    """Write copies of a folder's images with their keypoints circled."""
    if Folder(options.folder).location == Folder(options.output_root).location:
        raise ValueError(
            "the copies would replace the originals; choose another output folder"
        )
    detector = Detector(options.threshold, not options.no_suppression, options.pattern)
    images = list_folder(spark, options.folder)
    _report_results(
        annotate_collection(images, options.output_root, detector, not options.crisp),
        options,
    )


def export(spark: SparkSession, options: Options) -> None:
    """Write a Parquet table of rasters as image files."""
    _report_results(
        export_rasters(spark.read.parquet(options.table), options.output_root), options
    )


def index_keypoints(spark: SparkSession, options: Options) -> None:
    """Update the stored keypoint table from a Parquet table of rasters."""
    index = KeypointIndex(spark, options.store)
    index.apply(spark.read.parquet(options.table))
    _save_or_show(index.summary(), options)


def watch_feed(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the CSV files that land in a folder."""
    _run_streaming_job(FEED_JOBS[options.job](spark, options.store), FeedWatch, options)


def watch_images(spark: SparkSession, options: Options) -> None:
    """Write a binarised copy of each image that lands in a folder."""
    _run_streaming_job(
        ImageBinarisationJob(spark, options.store, options.output_root),
        FolderWatch,
        options,
    )


def watch_camera(spark: SparkSession, options: Options) -> None:
    """Count unreadable files, blank frames and keypoints per hour as images land in a folder."""
    _run_streaming_job(KeypointMonitorJob(spark, options.store), FolderWatch, options)


def query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    _save_or_show(QUERIES[options.name](spark, options.data_dir), options)


_ARGUMENTS = {
    "paths": {"nargs": "+", "help": "CSV files, folders or globs"},
    "folder": {"help": "a flat folder"},
    "table": {"help": "a Parquet table"},
    "output_root": {"help": "the folder that receives the image files"},
    "job": {"choices": FEED_JOBS},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder that holds the tables"},
    "--store": {
        "required": True,
        "help": "the folder in which the job keeps its tables between runs",
    },
    "--save": {"help": "write the whole result to this new Parquet folder"},
    "--top": {"type": int, "default": 1, "help": "how many vessels to name"},
    "--max-speed": {
        "type": float,
        "default": MAX_SPEED_KMH,
        "help": "faster legs count 0 km (default %(default)s)",
    },
    "--strict": {"action": "store_true", "help": "fail on unusable or reversed times"},
    "--grey": {"action": "store_true", "help": "store one channel instead of three"},
    "--only": {
        "nargs": "+",
        "choices": FILTERS,
        "default": FILTERS,
        "help": "the filters to run",
    },
    "--resume": {"action": "store_true", "help": "leave finished outputs untouched"},
    "--noise-fraction": {
        "type": float,
        "default": Noise.fraction,
        "help": "specks per black pixel",
    },
    "--seed": {"type": int, "default": Noise.seed, "help": "seed of the noise"},
    "--threshold": {
        "type": int,
        "default": Detector.threshold,
        "help": "contrast that a corner must exceed",
    },
    "--no-suppression": {
        "action": "store_true",
        "help": "mark all corners, not only the locally strongest",
    },
    "--pattern": {
        "choices": RING_PATTERNS,
        "default": Detector.pattern,
        "help": "arc length and ring size",
    },
    "--crisp": {"action": "store_true", "help": "draw circles without smoothing"},
    "--once": {
        "action": "store_true",
        "help": "stop when all that has landed is processed",
    },
}

_COMMANDS: dict[Callable[[SparkSession, Options], None], str] = {
    longest_route: "paths --top --max-speed --strict",
    file_winners: "paths --store --max-speed --save",
    ingest: "paths --store --save",
    daily_totals: "table --store --max-speed --save",
    measure_legs: "table --max-speed --strict --save",
    inventory: "folder --save",
    load_images: "folder --store --grey --save",
    filter_images: "folder output_root --only --resume --noise-fraction --seed --save",
    annotate: "folder output_root --threshold --no-suppression --pattern --crisp --save",
    export: "table output_root --save",
    index_keypoints: "table --store --save",
    watch_feed: "job folder --store --once --save",
    watch_images: "folder output_root --store --once --save",
    watch_camera: "folder --store --once --save",
    query: "name data_dir --save",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="wakelens",
        description="Spark jobs for vessel tracks and image collections.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("wakelens").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (
        AnalysisException,
        SparkRuntimeException,
        FileNotFoundError,
        ValueError,
    ) as error:
        print(f"wakelens: {error}", file=sys.stderr)
        return 1
    return 0


def _run_streaming_job(
    job: StreamJob, watcher_cls: type[FolderWatch], options: Options
) -> None:
    watcher = watcher_cls(job.spark, options.folder, job.folder.uri("watch"))
    watcher.poll()
    if options.once:
        _save_or_show(job.catch_up(watcher.stream()), options)
        return
    streaming_query = job.start(
        watcher.stream(), processingTime=f"{_POLL_INTERVAL_S} seconds"
    )
    while not streaming_query.awaitTermination(_POLL_INTERVAL_S):
        watcher.poll()


def _save_or_show(df: DataFrame, options: Options) -> None:
    if options.save:
        df.write.parquet(Folder(options.save).location)
    else:
        df.show(truncate=80)


def _report_results(manifest: DataFrame, options: Options) -> None:
    """Write the manifest and failure report where configured, log the first few failures and print the counts."""
    if options.save:
        manifest.write.parquet(Folder(options.save).location)
    if "output_root" in options:
        report_failures(manifest, options.output_root)
    for name, error in (
        manifest.select("file_name", "error")
        .dropna()
        .orderBy("file_name")
        .take(_MAX_FAILURES_SHOWN)
    ):
        log.warning("skipped %s: %s", name, error)
    n_succeeded, n_skipped = manifest.selectExpr(
        "count_if(error IS NULL)", "count(error)"
    ).first()
    print(f"{n_succeeded} results, {n_skipped} skipped")
