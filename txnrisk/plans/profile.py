"""Profile a workspace's staged batches against its training set."""

from pyspark.sql import DataFrame

from txnrisk.operators import profiling
from txnrisk.sources.workspace import Workspace


def profile_workspace(workspace: Workspace) -> dict[str, DataFrame]:
    """Return data drift reports, keyed by name, comparing streamed rows with the training set.

    ``statistics`` covers only batches consumed by updates. The other reports include pending
    batches, so an anomalous batch can be detected before it is used for training.
    """
    train = workspace.sets.read("train")
    staged = workspace.staging.read()
    consumed_rows = workspace.staging.read(workspace.staging.backlog().used)
    return {
        "statistics": profiling.compare_profiles(
            {"train": train, "streamed": consumed_rows}
        ),
        "types": profiling.category_distribution({"train": train, "streamed": staged}),
        "drift": profiling.compute_money_drift(train, staged),
        "batches": profiling.compute_batch_shifts(staged, train),
    }
