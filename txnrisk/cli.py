"""Command-line interface with one subcommand per job, each run against a workspace directory."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from txnrisk.models.tuning import SEARCH_METRICS, SearchGrid
from txnrisk.plans import prepare, publish, score, train, update
from txnrisk.plans.profile import profile_workspace
from txnrisk.plans.restore import restore_workspace
from txnrisk.plans.status import build_inventory
from txnrisk.session import build_session
from txnrisk.settings import Settings
from txnrisk.sources.snapshot import Snapshot
from txnrisk.sources.tables import overwrite_table
from txnrisk.sources.topics import Topic, open_topic
from txnrisk.sources.workspace import Workspace
from txnrisk.streaming import monitors
from txnrisk.streaming.ingest import drain_topic
from txnrisk.streaming.retrain import drain_and_update, periodic_updates
from txnrisk.streaming.serve import ScoringService, as_requests

Options = argparse.Namespace

# CLI options that override the config key of the same name.
_SETTING_NAMES = (
    "n_trees",
    "balance_features",
    "metric",
    "test_share",
    "stream_share",
    "seed",
    "parallel_fits",
)
_TOPIC_SUMMARIES = {
    "totals": monitors.received_totals,
    "arrivals": monitors.arrivals,
    "money": monitors.money_profile,
}


def _print_report(report: DataFrame) -> None:
    """Print a report in full, with the latest run, version, batch or window first."""
    sorted_df = report.orderBy(*map(desc, report.columns[:2]))
    sorted_df.show(report.count(), truncate=False)


def _load_settings(options: Options) -> Settings:
    def get_overrides(names: Sequence[str]) -> dict:
        return {
            name: vars(options)[name]
            for name in names
            if vars(options)[name] is not None
        }

    config = (
        json.loads(options.config.read_text(encoding="utf-8")) if options.config else {}
    )
    default_grid = {
        name: values
        for name, values in SearchGrid().settings.items()
        if name not in config
    }
    grid = config.get("grid", default_grid) | get_overrides(("max_depth", "pos_weight"))
    return Settings.from_config(config | get_overrides(_SETTING_NAMES) | {"grid": grid})


def _open_topic(workspace: Workspace, options: Options) -> Topic:
    return open_topic(workspace.spark, options.topic, dict(options.kafka_option))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _read_extract(workspace: Workspace, options: Options) -> DataFrame:
    return prepare.read_extract(workspace, options.extract, options.format)


def _load_csv(workspace: Workspace, options: Options) -> None:
    """Load newly delivered CSV files and report on their headers."""
    csv_store = prepare.get_csv_store(workspace)
    csv_store.load_files(options.files)
    _print_report(csv_store.files.read())


def _validate(workspace: Workspace, options: Options) -> None:
    """Validate an extract and quarantine invalid rows."""
    _print_report(
        prepare.validate_extract(workspace, _read_extract(workspace, options))
    )


def _prepare(workspace: Workspace, options: Options) -> None:
    """Split an extract into the train, test and stream sets."""
    prepare.prepare_sets(
        workspace, _read_extract(workspace, options), _load_settings(options)
    )


def _train(workspace: Workspace, options: Options) -> None:
    """Train the initial model, preparing the data splits if they do not exist."""
    train.train_initial(
        workspace, options.extract, options.format, _load_settings(options)
    )


def _publish(workspace: Workspace, options: Options) -> None:
    """Publish stratified batches of the stream set to a topic."""
    topic = _open_topic(workspace, options)
    name = options.name or f"publication-{workspace.publications.read().count() + 1}"
    result = publish.publish_from_pool(workspace, topic, name, options.sizes)
    print(f"{name}: {result.n_rows} transactions, {result.n_frauds} frauds")
    if result.n_nulled:
        print(f"{result.n_nulled} of them had infinite money, which was sent as null")


def _ingest(workspace: Workspace, options: Options) -> None:
    """Stage a topic's new messages as pending batches."""
    print(f"staged {drain_topic(workspace, _open_topic(workspace, options))} rows")


def _update(workspace: Workspace, options: Options) -> None:
    """Retrain with the pending batches, and promote the new model if it is better."""
    job = update.replay_backlog if options.batch_by_batch else update.update_model
    job(workspace, _load_settings(options))


def _retrain(workspace: Workspace, options: Options) -> None:
    """Ingest new messages and update the model, once or at an interval."""
    topic = _open_topic(workspace, options)
    if options.every:
        for run_id in periodic_updates(
            workspace, topic, options.every, _load_settings(options)
        ):
            print(
                "nothing new" if run_id is None else f"finished run {run_id}",
                flush=True,
            )
    else:
        drain_and_update(workspace, topic, _load_settings(options))


def _score(workspace: Workspace, options: Options) -> None:
    """Score an extract with the current model and write to the workspace's scores table."""
    scores = score.score_extract(
        workspace.registry, _read_extract(workspace, options), workspace.root
    )
    _print_report(scores.groupBy("predicted", "unseen_type").count())


def _explain(workspace: Workspace, options: Options) -> None:
    """Write per-feature explanations of an extract's scores to the workspace."""
    extract = _read_extract(workspace, options)
    explanations = score.explain_extract(workspace.registry, extract, workspace.root)
    _print_report(explanations.groupBy("top_feature").count())


def _serve(workspace: Workspace, options: Options) -> None:
    """Serve JSON scoring requests from a topic, once or at an interval."""
    requests = as_requests(_open_topic(workspace, options).stream())
    service = ScoringService(
        workspace.spark,
        workspace.registry,
        workspace.path("serving"),
        options.as_received,
    )
    service.run(requests, options.every).awaitTermination()


def _monitor(workspace: Workspace, options: Options) -> None:
    """Update a streaming summary of a topic, once or at an interval."""
    messages = _open_topic(workspace, options).stream()
    path = workspace.path(f"monitors/{options.summary}")
    interval = options.every
    if options.summary in _TOPIC_SUMMARIES:
        monitor = monitors.monitor(
            _TOPIC_SUMMARIES[options.summary](messages), path, interval
        )
    else:
        summarize, stream = {
            "quality": (monitors.daily_quality, messages),
            "requests": (monitors.request_traffic, as_requests(messages)),
        }[options.summary]
        monitor = monitors.monitor_model(
            summarize, stream, workspace.registry, path, interval
        )
    monitor.query.awaitTermination()
    _print_report(monitor.report())


def _profile(workspace: Workspace, _: Options) -> None:
    """Compare the staged batches with the training set and write reports to the workspace."""
    for name, report in profile_workspace(workspace).items():
        print(name)
        _print_report(overwrite_table(report, workspace.path(f"reports/{name}")))


def _backtest(workspace: Workspace, _: Options) -> None:
    """Evaluate every model version on the test set."""
    _print_report(score.backtest(workspace.registry, workspace.sets.read("test")))


def _status(workspace: Workspace, _: Options) -> None:
    """List the stored models, batches and runs."""
    _print_report(build_inventory(workspace))
    runs = workspace.run_log.runs()
    _print_report(
        runs.select(
            "run_id", "status", "train_rows", "precision", "recall", "f1", "champion_f1"
        )
    )
    print(f"pending batches: {list(workspace.staging.backlog().pending)}")


def _restore(workspace: Workspace, options: Options) -> None:
    """Initialize a workspace from the exported tables of a running system."""
    restore_workspace(workspace, Snapshot(workspace.spark, options.snapshot))


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    """Build parent parsers for the options shared by several commands."""
    extract, topic, interval, model = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    extract.add_argument(
        "extract",
        nargs="?",
        help="a Parquet table or CSV files; by default what load-csv stored",
    )
    extract.add_argument("--format", choices=prepare.EXTRACT_FORMATS, default="parquet")
    topic.add_argument("topic", help="kafka://host:port/name, or a folder")
    topic.add_argument(
        "--kafka-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    interval.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )

    model.add_argument(
        "--config", type=Path, help="a JSON file of settings; options override it"
    )
    model.add_argument("--trees", type=int, dest="n_trees")
    model.add_argument("--depths", type=int, nargs="+", dest="max_depth")
    model.add_argument("--fraud-weights", type=float, nargs="+", dest="pos_weight")
    model.add_argument("--balance-features", action="store_true", default=None)
    model.add_argument("--metric", choices=SEARCH_METRICS)
    model.add_argument("--test-share", type=float)
    model.add_argument("--stream-share", type=float)
    model.add_argument("--seed", type=int)
    model.add_argument("--parallel-fits", type=int)
    return {"extract": extract, "topic": topic, "every": interval, "model": model}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Fraud detection on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable, *option_groups: str
    ) -> argparse.ArgumentParser:
        parents = [parent_parsers[group] for group in option_groups]
        command = commands.add_parser(name, help=handler.__doc__, parents=parents)
        command.add_argument(
            "-w", "--workspace", required=True, help="the folder of all state"
        )
        command.set_defaults(run=handler)
        return command

    add_command("load-csv", _load_csv).add_argument(
        "files", nargs="+", help="CSV files or their folders"
    )
    add_command("validate", _validate, "extract")
    add_command("prepare", _prepare, "extract", "model")
    add_command("train", _train, "extract", "model")
    publish_parser = add_command("publish", _publish, "topic")
    publish_parser.add_argument(
        "--sizes", type=int, nargs="+", default=publish.BATCH_SIZES
    )
    publish_parser.add_argument(
        "--name", help="a name that was published before sends nothing"
    )
    add_command("ingest", _ingest, "topic")
    add_command("update", _update, "model").add_argument(
        "--batch-by-batch",
        action="store_true",
        help="one run per batch, without a search",
    )
    add_command("retrain", _retrain, "topic", "every", "model")
    add_command("score", _score, "extract")
    add_command("explain", _explain, "extract")
    add_command("serve", _serve, "topic", "every").add_argument(
        "--as-received",
        action="store_true",
        help="use the version in service at receipt",
    )
    add_command("monitor", _monitor, "topic", "every").add_argument(
        "summary", choices=("totals", "arrivals", "money", "quality", "requests")
    )
    add_command("profile", _profile)
    add_command("backtest", _backtest)
    add_command("status", _status)
    add_command("restore", _restore).add_argument(
        "snapshot", help="a folder of exported tables"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a command. By default, parse ``sys.argv`` and build a Spark session."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    options.run(Workspace(spark or build_session(), options.workspace), options)
