"""Initial training job: tune, train and deploy the first model from a raw extract."""

from txnrisk.operators.training_sets import build_training_set
from txnrisk.plans.prepare import prepare_sets, read_extract
from txnrisk.plans.runs import commit_run, finish_interrupted_run, tune_challenger
from txnrisk.settings import Settings
from txnrisk.sources.workspace import Workspace

FIRST_RUN = 1


def train_initial(
    workspace: Workspace,
    extract_path: str | None = None,
    extract_format: str = "parquet",
    settings: Settings = Settings(),
) -> None:
    """Prepare the splits, tune and fit a model, log its metrics and register the first version.

    Work completed by a previous attempt is reused: no extract is needed if the splits exist, and
    training is skipped if a model is already deployed. The split is random even though the time
    step is a feature, so the logged metrics are optimistic;
    ``models.experiments.compare_holdouts`` measures this bias.
    """
    if not workspace.sets.exists():
        prepare_sets(
            workspace, read_extract(workspace, extract_path, extract_format), settings
        )
    finish_interrupted_run(workspace)
    if workspace.registry.history():
        return

    train = build_training_set(workspace.sets.read("train"))
    test = workspace.sets.read("test")
    challenger = tune_challenger(
        train, test, settings.initial_sample_share, settings, FIRST_RUN
    )
    n_stream_rows = workspace.sets.read("stream").count()
    commit_run(workspace, FIRST_RUN, challenger.noting(stream_rows=n_stream_rows))
