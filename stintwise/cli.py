"""Lap-timing analytics on Spark."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stintwise import audits, models, plans, reports, streaming
from stintwise.operators.calendar import MissingScheduleError
from stintwise.options import CleanAirOptions, SeasonOptions, parse_rounds
from stintwise.plans import importing
from stintwise.plans.archive import LapArchive
from stintwise.plans.pages import import_downloads
from stintwise.plans.rebuild import rebuild_from_exports, rebuild_from_folder
from stintwise.plans.refresh import refresh_seasons
from stintwise.plans.season import RACES_PER_SAVE, SeasonRun
from stintwise.plans.syncing import sync_downloads
from stintwise.plans.upkeep import BUCKET_BYTES, compact_tables, storage_report
from stintwise.session import build_session
from stintwise.sinks.tables import save_table
from stintwise.sources.export_files import UNITS_PER_MILLISECOND
from stintwise.sources.schemas import TABLE_SCHEMAS
from stintwise.sources.tables import read_table
from stintwise.streaming import features, feed_health, ingest, live_timing
from stintwise.streaming.runtime import StreamTarget, read_feed
from stintwise.streaming.season import stream_season_results

MAX_DISPLAY_ROWS = 200
JOBS = {
    name: getattr(pkg, name)
    for pkg in (plans, audits, reports, streaming, models)
    for name in pkg.__all__
}
IMPORTS = {
    "laps": importing.import_laps,
    "schedules": importing.import_schedules,
    "pages": importing.import_pages,
    "page-downloads": import_downloads,
    "race-lists": importing.import_race_lists,
    "season-files": importing.import_season_files,
}
# Each entry holds the job function, its streaming source table, and any static tables it also reads.
LIVE_JOBS = {
    "clean-air-features": (
        features.follow_clean_air_features,
        "timing_laps",
        "lap_exports",
    ),
    "pace-only-features": (features.follow_pace_only_features, "lap_pages"),
    "current-laps": (ingest.stream_current_laps, "timing_laps"),
    "lap-corrections": (
        ingest.follow_lap_corrections,
        "lap_corrections",
        "timing_laps",
    ),
    "standings": (live_timing.stream_standings, "timing_laps"),
    "gaps": (live_timing.stream_gaps, "timing_laps"),
    "rolling-pace": (live_timing.follow_rolling_pace, "timing_laps"),
    "feed-delay": (feed_health.follow_feed_delay, "timing_laps"),
    "delivery-bursts": (feed_health.stream_delivery_bursts, "timing_laps"),
}


def main(argv: Sequence[str] | None = None) -> None:
    request = build_parser().parse_args(argv)
    if request.command is None:
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        request.command(SparkSession.getActiveSession() or build_session(), request)
    except MissingScheduleError as error:
        raise SystemExit(f"stintwise: {error}") from None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stintwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, summary: str, *dir_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(command=handler)
        option_help = {
            "--data": "folder of input tables",
            "--output": "folder to write to",
        }
        for option in dir_options:
            command.add_argument(option, required=True, help=option_help[option])
        return command

    add_command("jobs", None, "list the jobs")

    run = add_command(
        "run",
        _run_job,
        "run one job and save its result as Parquet",
        "--data",
        "--output",
    )
    run.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from `stintwise jobs`"
    )

    season = add_command(
        "season",
        _run_seasons,
        "compute, store and export whole seasons",
        "--data",
        "--output",
    )
    _add_season_options(season)
    season.add_argument(
        "--races-per-save",
        type=int,
        default=RACES_PER_SAVE,
        help="the most that a stop can cost",
    )
    mode = season.add_mutually_exclusive_group()
    mode.add_argument(
        "--resume",
        action="store_true",
        help="keep the races that an earlier start has saved",
    )
    mode.add_argument(
        "--refresh",
        action="store_true",
        help="compute only what has changed, and report on each race",
    )
    season.add_argument(
        "--require",
        type=int,
        nargs=2,
        action="append",
        default=[],
        metavar=("SERIES", "YEAR"),
        help="fail unless this season has a schedule",
    )

    rebuild = add_command(
        "rebuild",
        _rebuild,
        "rebuild the comparison from saved season files",
        "--output",
    )
    source = rebuild.add_mutually_exclusive_group()
    source.add_argument(
        "--data",
        help="read the table feature_files in this folder instead of the output's seasons",
    )
    source.add_argument(
        "--files",
        help="read <dataset>/<year>.csv in this folder instead of the output's seasons",
    )

    follow = add_command(
        "follow",
        _follow,
        "keep a table current while files arrive",
        "--data",
        "--output",
    )
    follow.add_argument("job", choices=LIVE_JOBS)
    follow.add_argument("inbox", help="folder in which Parquet files arrive")
    follow.add_argument(
        "--repeats-within",
        type=lambda text: None if text == "never" else text,
        default=StreamTarget.repeats_within,
        help="how long after a row the feed may deliver it again, or 'never'; %(default)s if left out",
    )

    live = add_command(
        "follow-season",
        _follow_season,
        "keep the season results current",
        "--data",
        "--output",
    )
    live.add_argument(
        "lap_inbox", help="folder in which Parquet files of timing laps arrive"
    )
    live.add_argument(
        "page_inbox", help="folder in which Parquet files of lap pages arrive"
    )
    _add_season_options(live)
    for command in (follow, live):
        command.add_argument(
            "--interval", help="such as '30 seconds'; if left out, catch up and end"
        )
        command.add_argument("--files-per-batch", type=int, default=1000)

    import_cmd = add_command(
        "import", _import, "bring downloaded files into the input tables", "--data"
    )
    import_cmd.add_argument("kind", choices=IMPORTS)
    import_cmd.add_argument("source", help="folder of the files")

    sync = add_command(
        "sync", _sync, "keep the input tables in step with a download folder", "--data"
    )
    sync.add_argument(
        "source", help="folder with schedules, laps, pages and race-lists"
    )
    for command in (import_cmd, sync):
        command.add_argument(
            "--duration-unit",
            choices=UNITS_PER_MILLISECOND,
            help="for lap files that state no unit",
        )

    correct = add_command(
        "correct",
        _apply_corrections,
        "apply a load of corrections to the lap archive",
        "--data",
        "--output",
    )
    correct.add_argument(
        "load", help="Parquet file or folder in the shape of lap_corrections"
    )

    compact = add_command(
        "compact",
        _compact,
        "merge the files of stored tables, and list the folders they outgrew",
    )
    compact.add_argument(
        "folder", help="one table's folder, or a whole data or output folder"
    )
    compact.add_argument(
        "--years", type=int, nargs="+", help="leave all other years alone"
    )
    compact.add_argument(
        "--bucket-bytes",
        type=int,
        default=BUCKET_BYTES,
        help="add buckets once they outgrow this",
    )

    storage = add_command(
        "storage", _report_storage, "show what a stored table takes up, year by year"
    )
    storage.add_argument("table", help="the table's folder")
    return parser


def _add_season_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--first-year", type=int, default=SeasonOptions.first_year)
    parser.add_argument("--last-year", type=int, default=SeasonOptions.last_year)
    parser.add_argument(
        "--rounds",
        type=parse_rounds,
        default=(),
        help="such as 1,2,3; all rounds if left out",
    )
    parser.add_argument(
        "--clean-gap-s", type=float, default=CleanAirOptions.clean_gap_s
    )
    parser.add_argument(
        "--keep-first-lap",
        action="store_true",
        help="do not trim each stint's first valid lap",
    )
    parser.add_argument(
        "--drop-last-lap", action="store_true", help="trim each stint's last valid lap"
    )
    parser.add_argument(
        "--skip-pace-only", action="store_true", help="leave the pace-only feed unread"
    )


def _season_options(request: argparse.Namespace) -> SeasonOptions:
    clean_air = CleanAirOptions(
        request.clean_gap_s, not request.keep_first_lap, request.drop_last_lap
    )
    return SeasonOptions(
        request.first_year,
        request.last_year,
        request.rounds,
        request.skip_pace_only,
        clean_air,
    )


def _run_job(spark: SparkSession, request: argparse.Namespace) -> None:
    job = JOBS[request.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, request.data, output_dir=request.output)
        if accepts_output_dir
        else job(spark, request.data)
    )
    save_table(result, request.output, f"{request.job}.parquet")


def _run_seasons(spark: SparkSession, request: argparse.Namespace) -> None:
    options = _season_options(request)
    required_seasons = [(series_id, year) for series_id, year in request.require]
    data_dir = request.data
    output_dir = request.output
    races_per_save = request.races_per_save
    if request.refresh:
        report = refresh_seasons(
            SeasonRun(spark, data_dir, options, required_seasons, races_per_save),
            output_dir,
        )
        save_table(report, output_dir, "refresh_report")
    else:
        plans.season_features(
            spark,
            data_dir,
            output_dir,
            options,
            request.resume,
            required_seasons,
            races_per_save,
        )


def _rebuild(spark: SparkSession, request: argparse.Namespace) -> None:
    if request.files:
        rebuild_from_folder(spark, request.files, request.output)
    elif request.data:
        plans.rebuild_comparison(spark, request.data, request.output)
    else:
        rebuild_from_exports(spark, request.output)


def _follow(spark: SparkSession, request: argparse.Namespace) -> None:
    job, source_table, *static_tables = LIVE_JOBS[request.job]
    stream = read_feed(spark, request.inbox, source_table, request.files_per_batch)
    static_dfs = [read_table(spark, request.data, table) for table in static_tables]
    job(
        stream,
        StreamTarget(request.output, request.interval, request.repeats_within),
        *static_dfs,
    ).finish()


def _follow_season(spark: SparkSession, request: argparse.Namespace) -> None:
    laps = read_feed(spark, request.lap_inbox, "timing_laps", request.files_per_batch)
    pages = read_feed(spark, request.page_inbox, "lap_pages", request.files_per_batch)
    run = SeasonRun(spark, request.data, _season_options(request))
    stream_season_results(
        laps, pages, StreamTarget(request.output, request.interval), run
    ).finish()


def _import(spark: SparkSession, request: argparse.Namespace) -> None:
    importing.create_missing_tables(spark, request.data)
    options = {"duration_unit": request.duration_unit} if request.kind == "laps" else {}
    quarantined = IMPORTS[request.kind](spark, request.data, request.source, **options)
    if quarantined is not None:
        print(f"files quarantined: {quarantined.count()}")


def _sync(spark: SparkSession, request: argparse.Namespace) -> None:
    report = sync_downloads(spark, request.data, request.source, request.duration_unit)
    outcomes = report.selectExpr("kind", "action", "fault IS NOT NULL AS quarantined")
    outcomes.groupBy(*outcomes.columns).count().orderBy(*outcomes.columns).show(
        MAX_DISPLAY_ROWS
    )


def _apply_corrections(spark: SparkSession, request: argparse.Namespace) -> None:
    archive = LapArchive(spark, request.output)
    if not archive.table.exists():
        archive.set_laps(read_table(spark, request.data, "timing_laps"))
    archive.add_corrections(
        spark.read.schema(TABLE_SCHEMAS["lap_corrections"]).parquet(request.load)
    )


def _compact(spark: SparkSession, request: argparse.Namespace) -> None:
    for folder in compact_tables(
        spark, request.folder, request.years, request.bucket_bytes
    ):
        print(folder)


def _report_storage(spark: SparkSession, request: argparse.Namespace) -> None:
    storage_report(spark, request.table).drop("written_n").orderBy("year").show(
        MAX_DISPLAY_ROWS
    )
