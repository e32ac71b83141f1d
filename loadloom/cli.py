"""Command-line interface: ``python -m loadloom COMMAND --help``.

Each command is a function whose parameters define its options; those without a default are
required. Some parameters are injected and expand to a group of options: ``run`` to the output
directory and run id, ``courier`` to the delivery options, and ``settings`` and ``tree_settings``
to the hyperparameters of the two learners.
"""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadloom.catalog import get_reports
from loadloom.models.boosting import BoostingSettings
from loadloom.models.histogram_trees import TreeSettings
from loadloom.models.scoring import Models
from loadloom.operators import messages
from loadloom.operators.dashboard import ROWS_PER_REQUEST
from loadloom.operators.training_table import build_training_table
from loadloom.plans import (
    archive,
    packages,
    point_in_time,
    predictions,
    promotion,
    stress_copies,
    training,
)
from loadloom.plans.archive import SEED_HOURS
from loadloom.plans.feature_table import FeatureTable
from loadloom.session import MAX_TRIGGER_BYTES, session_builder
from loadloom.sources.compaction import MAX_FILE_ROWS
from loadloom.sources.csv import CSV_TABLES, read_table_csv
from loadloom.sources.csv_log import CsvLog
from loadloom.sources.folders import Folder, Marker, Run
from loadloom.sources.receivers import (
    LIVE_TIMEOUT,
    Courier,
    DeliveryError,
    FolderReceiver,
    HttpReceiver,
)
from loadloom.sources.state_archive import StateArchive
from loadloom.sources.tables import (
    SCHEMAS,
    normalize_prediction_log,
    stream_parquet,
    table_folder,
)
from loadloom.sources.topics import FolderTopic, in_offset_order, open_topic
from loadloom.streaming import (
    cleaning,
    closing,
    feed,
    histories,
    scoring,
    services,
    summaries,
)
from loadloom.streaming.runtime import LIVE_TRIGGER_SECONDS, Service, await_queries

logger = logging.getLogger(__name__)

_READINGS_HELP = "readings: a path ending in .parquet, or headed CSV"
_OPTIONS = {
    "name": {
        "help": "which report to run",
        "choices": sorted(get_reports()),
        "metavar": "NAME",
    },
    "data": {"help": "folder of input tables, one NAME.parquet each"},
    "csv": {"help": "a headed CSV file, or a folder of them"},
    "table": {"help": "which input table the CSV holds", "choices": CSV_TABLES},
    "readings": {"help": _READINGS_HELP},
    "seed": {"help": f"history to start from, skipped if absent; {_READINGS_HELP}"},
    "warmup": {"help": f"the week after the archive; {_READINGS_HELP}"},
    "files": {"help": "Parquet table of backfill files: file_id, file_name, content"},
    "topic": {"help": "kafka://HOST:PORT/NAME, or a folder that stands in for a topic"},
    "models": {"help": "folder with global_model.parquet and the residual models"},
    "base_models": {"help": "model folder whose global model the new trees correct"},
    "package_dir": {"help": "folder of the package with encoder and global model"},
    "earlier": {"help": f"the archive that the lags reach back into; {_READINGS_HELP}"},
    "by_state": {"help": "folder of the archive that is arranged by state"},
    "requests": {"help": f"the states and times to score, as {_READINGS_HELP}"},
    "buckets": {
        "help": "parts of the arranged archive; by default from its size",
        "type": int,
    },
    "idle_hours": {
        "help": "hours of silence after which a history expires",
        "type": float,
    },
    "lateness_hours": {
        "help": "hours that an hour stays open after its end",
        "type": float,
    },
    "states": {"help": "folder with state_names.parquet and state_regions.parquet"},
    "log": {"help": "Parquet prediction log to follow instead of the run's own"},
    "receiver": {
        "help": "http(s) URL of the dashboard, or a folder that stands in for it"
    },
    "output": {"help": "folder to write to"},
    "run_id": {"help": "names the outputs and checkpoints; the same id resumes them"},
    "origin": {"help": "name of this delivery of readings"},
    "history_hours": {"help": "times that go into the seed", "type": int},
    "start_index": {"help": "number of the first time to stream, from 0", "type": int},
    "seed_only": {"help": "write no streaming source", "action": "store_true"},
    "by_hour": {"help": "partition by hour within each date", "action": "store_true"},
    "single_file": {"help": "write one file, through one task", "action": "store_true"},
    "latest": {
        "help": "skip what the topic holds at the first start",
        "action": "store_true",
    },
    "demand": {
        "help": "the topic holds spot readings of demand",
        "action": "store_true",
    },
    "max_offsets": {"help": "most messages per poll", "type": int},
    "max_file_rows": {"help": "most rows in a merged file", "type": int},
    "max_hours": {"help": "stop after this many batches", "type": int},
    "every": {"help": "keep running and poll every so many seconds", "type": float},
    "pause": {"help": "seconds between two sends", "type": float},
    "batch_size": {"help": "most rows per request", "type": int},
    "senders": {
        "help": "tasks that send side by side if there is no pause",
        "type": int,
    },
    "attempts": {"help": "tries at a request before a delivery fails", "type": int},
    "timeout": {"help": "seconds to wait for the dashboard's answer", "type": float},
    "max_trees": {"help": "most boosted trees", "type": int},
    "max_leaves": {"help": "most leaves per tree", "type": int},
    "min_leaf_rows": {"help": "fewest train rows in a leaf", "type": int},
    "learning_rate": {"help": "weight of each further tree", "type": float},
    "feature_share": {"help": "share of the inputs tried at each split", "type": float},
    "random_seed": {"help": "seed of the learner", "type": int},
    "patience": {
        "help": "trees to try before the held-out error may end the fit",
        "type": int,
    },
    "min_gain": {
        "help": "share of the error that so many trees must cut",
        "type": float,
    },
    "held_out_share": {
        "help": "latest share of the train rows that judges the fit",
        "type": float,
    },
    "spike_pct": {
        "help": "error in percent beyond which a row pulls no harder",
        "type": float,
    },
}


def _load_readings(spark: SparkSession, path: str) -> DataFrame:
    is_parquet = path.rstrip("/").endswith(".parquet")
    return spark.read.parquet(path) if is_parquet else read_table_csv(spark, path)


def _load_seed_readings(spark: SparkSession, path: str | None) -> DataFrame | None:
    return (
        _load_readings(spark, path) if path and Folder(spark, path).exists() else None
    )


def _subscribe(
    run: Run,
    topic: str,
    job_name: str,
    latest=False,
    max_offsets=None,
    in_any_order=True,
) -> DataFrame:
    start_marker = Marker(run.checkpoint(f"{job_name}_start")) if latest else None
    return open_topic(topic, run, max_offsets).subscribe(start_marker, in_any_order)


def _run(spark, output, run_id=Run.run_id):
    return Run(Folder(spark, output), run_id)


def _courier(
    spark,
    receiver,
    pause=feed.LIVE_PAUSE,
    senders=None,
    attempts=Courier.attempts,
    timeout=LIVE_TIMEOUT,
):
    if receiver.startswith(("http://", "https://")):
        return Courier(HttpReceiver(receiver, timeout), pause, senders, attempts)
    return Courier(FolderReceiver(Folder(spark, receiver)), pause, senders, attempts)


def _settings(
    max_trees=BoostingSettings.max_trees,
    max_leaves=BoostingSettings.max_leaves,
    learning_rate=BoostingSettings.learning_rate,
    feature_share=BoostingSettings.feature_share,
    random_seed=BoostingSettings.seed,
    min_gain=BoostingSettings.min_gain,
    patience=BoostingSettings.patience,
    held_out_share=BoostingSettings.held_out_share,
    spike_pct=BoostingSettings.spike_pct,
):
    common_params = (max_trees, max_leaves, learning_rate, feature_share, random_seed)
    return BoostingSettings(
        *common_params, min_gain, patience, held_out_share, spike_pct
    )


def _tree_settings(
    max_trees=TreeSettings.max_trees,
    max_leaves=TreeSettings.max_leaves,
    learning_rate=TreeSettings.learning_rate,
    feature_share=TreeSettings.feature_share,
    random_seed=TreeSettings.seed,
    min_leaf_rows=TreeSettings.min_leaf_rows,
    patience=TreeSettings.patience,
):
    common_params = (max_trees, max_leaves, learning_rate, feature_share, random_seed)
    return TreeSettings(*common_params, min_leaf_rows, patience)


# Injected parameters, each built by a factory function that declares its own options.
_DEPENDENCY_FACTORIES = {
    "spark": lambda: session_builder().getOrCreate(),
    "run": _run,
    "courier": _courier,
    "settings": _settings,
    "tree_settings": _tree_settings,
}


def report(spark, name, data, output=None):
    """Run a report on a data directory and print it or write it to a new Parquet dataset."""
    report_df = get_reports()[name](spark, data)
    if output:
        report_df.write.parquet(output)
    else:
        report_df.printSchema()
        report_df.show(truncate=False)


def import_csv(spark, csv, table, data):
    """Import CSV with a header row as a table in a data directory."""
    read_table_csv(spark, csv, table).write.parquet(
        table_folder(spark, data, table).path
    )


def split(
    run, readings, history_hours=SEED_HOURS, start_index=SEED_HOURS, seed_only=False
):
    """Split an archive into a history seed and a streaming source."""
    readings_df = _load_readings(run.spark, readings)
    archive.split_archive(readings_df, run, history_hours, start_index, seed_only)


def replay(run, readings, topic, max_hours=None, pause=LIVE_TRIGGER_SECONDS):
    """Publish readings to a topic, one batch per timestamp."""
    sent = archive.replay(
        _load_readings(run.spark, readings), open_topic(topic, run), max_hours, pause
    )
    run.report("replay", str(sent))


def store(run, readings, by_hour=False):
    """Store readings as Parquet, partitioned by date."""
    archive.store_by_date(_load_readings(run.spark, readings), run, by_hour)


def backfill(run, readings, files):
    """Ingest backfill files and merge them into a keyed table of the readings."""
    files_df = run.spark.read.schema(SCHEMAS["csv_files"]).parquet(files)
    changes = archive.ingest_files(files_df, run)
    archive.merge_backfill(_load_readings(run.spark, readings), changes, run)


def add_features(run, readings, origin):
    """Add readings to the run's feature table."""
    FeatureTable(run).add(_load_readings(run.spark, readings), origin)


def stress(run, readings):
    """Write a copy of the readings with injected outliers and missing values."""
    stress_copies.write_stress_copy(_load_readings(run.spark, readings), run)


def repair(run, readings):
    """Write a complete hourly series per state, imputing missing hours and values."""
    archive.repair_archive(_load_readings(run.spark, readings), run)


def train(spark, readings, models, settings):
    """Train the global model and the per-state residual models, and save them with a report."""
    training.train_models(_load_readings(spark, readings), models, settings)


def train_trees(spark, readings, base_models, models, tree_settings):
    """Fit per-state boosted trees on top of a global model and save those that reduce the error."""
    training_df = build_training_table(_load_readings(spark, readings))
    base_bundle = Models.load(spark, base_models)
    training.publish_state_trees(
        training_df, base_bundle.global_model, models, tree_settings
    )


def package(spark, readings, package_dir, settings):
    """Fit the state encoder and the global model, and save them as one pipeline model."""
    packages.save_package(_load_readings(spark, readings), package_dir, settings)


def score_package(spark, readings, earlier, package_dir, output):
    """Score readings with a packaged model and write them with their feature vectors to Parquet."""
    readings_df = _load_readings(spark, readings)
    history_df = _load_readings(spark, earlier)
    packages.score_with_package(readings_df, history_df, package_dir).write.parquet(
        output
    )


def arrange(spark, readings, by_state, buckets=None):
    """Store an archive bucketed by state and ordered by time for point-in-time lookups."""
    StateArchive.create(
        _load_readings(spark, readings), Folder(spark, by_state), buckets
    )


def answer(spark, by_state, requests, models, output):
    """Score point-in-time requests against the bucketed archive and write a new Parquet dataset."""
    state_archive = StateArchive(Folder(spark, by_state))
    requests_df = _load_readings(spark, requests)
    point_in_time.score_requests(
        state_archive, requests_df, Models.load(spark, models)
    ).write.parquet(output)


def retrain(run, readings, warmup, topic, models, settings):
    """Retrain on all readings to date and promote the new models if they perform better."""
    streamed_df = cleaning.catch_up(_subscribe(run, topic, "messages"), run, "messages")
    history_dfs = (_load_readings(run.spark, path) for path in (readings, warmup))
    promotion.retrain(
        promotion.extended_archive(*history_dfs, streamed_df), models, run, settings
    )


def watch(run, topic, demand=False, latest=False, every=None):
    """Print the messages of a topic as typed columns."""
    decode = messages.spot_readings if demand else messages.typed_readings
    await_queries(
        cleaning.start_console(
            decode(_subscribe(run, topic, "console", latest)), run, every
        )
    )


def clean(run, topic, latest=False, max_offsets=None, every=None):
    """Clean the load topic into a partitioned table and quarantine invalid messages."""
    if max_offsets and isinstance(open_topic(topic, run), FolderTopic):
        raise ValueError(
            f"a folder is cleaned file by file; bound that with {MAX_TRIGGER_BYTES}"
        )
    stream_df = _subscribe(run, topic, "clean", latest, max_offsets)
    await_queries(cleaning.start_cleaning(stream_df, run, every))


def compact(run, max_file_rows=MAX_FILE_ROWS):
    """Compact the small files of the run's clean table and list the superseded files."""
    cleaning.compact(run, max_file_rows)


def summarise(run, topic, max_offsets=None, every=None):
    """Upsert the current readings and maintain the hourly summary of the load topic."""
    stream_df = _subscribe(run, topic, "summaries", max_offsets=max_offsets)
    await_queries(
        summaries.start_upserts(stream_df, run, every, max_offsets),
        summaries.start_hourly_summary(stream_df, run, every, max_offsets),
    )


def close_hours(
    run, topic, lateness_hours=closing.LATENESS_HOURS, max_offsets=None, every=None
):
    """Publish each state's hourly load once its window closes, and quarantine late readings."""
    await_queries(
        closing.start_hourly_aggregation(
            open_topic(topic, run), run, lateness_hours, every, max_offsets
        )
    )


def keep_histories(
    run,
    topic,
    seed=None,
    idle_hours=histories.IDLE_TIMEOUT_HOURS,
    max_offsets=None,
    every=None,
):
    """Track the recent loads of active states and expire the histories of idle states."""
    source = open_topic(topic, run)
    seed_df = _load_seed_readings(run.spark, seed)
    if query := histories.start_history_tracking(
        source, seed_df, run, idle_hours, every, max_offsets
    ):
        await_queries(query)


def score_batch(run, models, topic=None):
    """Score the run's clean table. If a topic is given, clean it into the table first."""
    stream_df = _subscribe(run, topic, "clean") if topic else None
    predictions.score_clean_table(run, Models.load(run.spark, models), stream_df)


def export(run, single_file=False):
    """Export the run's batch predictions as CSV for a reporting tool."""
    predictions.export_scored(predictions.read_prediction_table(run), run, single_file)


def score_stream(run, topic, models, seed=None, max_offsets=None, every=None):
    """Score each message of the load topic into the run's prediction log."""
    bundle = Models.load(run.spark, models)
    seed_df = _load_seed_readings(run.spark, seed)
    stream = in_offset_order(
        open_topic(topic, run), run.checkpoint("prediction_log"), max_offsets
    )
    await_queries(
        scoring.start_scoring(stream, seed_df, bundle, run, every, max_offsets)
    )


def errors(run):
    """Report hourly means and per-state errors for the run's stored predictions."""
    predictions.write_error_report(run)


def score_and_report(run, topic, models, seed=None):
    """Clean the load topic, score it in batch and online, export it and report the errors."""
    stream_df = _subscribe(run, topic, "scoring", in_any_order=False)
    bundle = Models.load(run.spark, models)
    seed_df = _load_seed_readings(run.spark, seed)
    predictions.score_and_report(stream_df, seed_df, bundle, run)


def _stream_scored_log(run: Run, log: str | None) -> DataFrame:
    if log is None:
        return scoring.follow_log(run)
    return normalize_prediction_log(
        stream_parquet(Folder(run.spark, log), run.spark.read.parquet(log).schema)
    )


def monitor(run, log=None, every=None):
    """Track the errors and the batch means of a prediction log."""
    scored_df = _stream_scored_log(run, log)
    await_queries(
        summaries.start_running_errors(scored_df, run, every),
        summaries.start_count_batches(scored_df, run, every=every),
    )


def dashboard(run, states, courier, log=None, batch_size=ROWS_PER_REQUEST, every=None):
    """Push the new rows of a prediction log to the dashboard."""
    state_lookup = feed.read_directory(run.spark, states)
    start_query = partial(
        feed.start_feed,
        _stream_scored_log(run, log),
        state_lookup,
        courier,
        run,
        batch_size,
        every,
    )
    if every is None:
        await_queries(start_query())
    else:
        Service("feed", start_query, run).run_forever(every)


def tail(run, csv, states, courier, batch_size=ROWS_PER_REQUEST, every=None):
    """Tail an externally written CSV prediction log and push new rows to the dashboard."""
    state_lookup = feed.read_directory(run.spark, states)

    def poll() -> None:
        feed.poll_and_push(
            CsvLog(Folder(run.spark, csv)), state_lookup, courier, run, batch_size
        )

    if every is None:
        return poll()
    while True:
        try:
            poll()
        except DeliveryError as error:
            logger.warning("%s; the next poll tries again", error)
        time.sleep(every)


def run_all(run, readings, models, states, courier):
    """Split, replay, score and deliver an archive, running the stages sequentially."""
    services.run_stages(
        _load_readings(run.spark, readings),
        Models.load(run.spark, models),
        feed.read_directory(run.spark, states),
        courier,
        run,
    )


def live(
    run, readings, topic, models, states, courier, seed=None, every=LIVE_TRIGGER_SECONDS
):
    """Replay one hour at a time while cleaning, scoring and the dashboard feed run concurrently."""
    services.run_live(
        _load_readings(run.spark, readings),
        _load_seed_readings(run.spark, seed),
        Models.load(run.spark, models),
        feed.read_directory(run.spark, states),
        open_topic(topic, run),
        courier,
        run,
        every,
    )


COMMANDS = (
    report,
    import_csv,
    split,
    replay,
    store,
    backfill,
    add_features,
    stress,
    repair,
    train,
    train_trees,
    package,
    score_package,
    arrange,
    answer,
    retrain,
    watch,
    clean,
    compact,
    summarise,
    close_hours,
    keep_histories,
    score_batch,
    export,
    score_stream,
    errors,
    score_and_report,
    monitor,
    dashboard,
    tail,
    run_all,
    live,
)


def _get_option_defaults(func: Callable) -> dict:
    """Map a function's options, including those of its dependencies, to their defaults."""
    defaults = {}
    for name, parameter in inspect.signature(func).parameters.items():
        defaults |= (
            _get_option_defaults(_DEPENDENCY_FACTORIES[name])
            if name in _DEPENDENCY_FACTORIES
            else {name: parameter.default}
        )
    return defaults


def _call_with_dependencies(func: Callable, options: dict):
    param_names = inspect.signature(func).parameters
    return func(
        *(
            (
                _call_with_dependencies(_DEPENDENCY_FACTORIES[name], options)
                if name in _DEPENDENCY_FACTORIES
                else options[name]
            )
            for name in param_names
        )
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadloom")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option, default in _get_option_defaults(command).items():
            is_required = default is inspect.Parameter.empty
            kwargs = {"required": True} if is_required else {"default": default}
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **_OPTIONS[option], **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadloom").setLevel(logging.INFO)
    _call_with_dependencies(options["command"], options)
