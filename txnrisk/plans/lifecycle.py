"""End-to-end pipeline, from a raw extract to served scoring requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from txnrisk.plans.publish import BATCH_SIZES, publish_from_pool
from txnrisk.plans.train import train_initial
from txnrisk.settings import Settings
from txnrisk.sources.topics import Topic
from txnrisk.sources.workspace import Workspace
from txnrisk.streaming.retrain import drain_and_update
from txnrisk.streaming.serve import ScoringService


def run_lifecycle(
    workspace: Workspace,
    extract_path: str,
    topic: Topic,
    requests: DataFrame,
    extract_format: str = "parquet",
    batch_sizes: Sequence[int] = BATCH_SIZES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the prepare, train, publish, ingest and update stages, then serve ``requests``.

    The stages share only the workspace and the topic, and each skips work it has already
    completed. Returns the logged runs, with each model's served request count in ``answered``.
    """
    train_initial(workspace, extract_path, extract_format, settings)
    publish_from_pool(workspace, topic, "first", batch_sizes)
    drain_and_update(workspace, topic, settings)
    service = ScoringService(
        workspace.spark, workspace.registry, workspace.path("serving")
    )
    service.run(requests)

    response_counts = (
        service.answers.read()
        .groupBy("version")
        .agg(count("*").alias("answered"))
        .join(workspace.registry.versions.read(), "version")
        .select("run_id", "answered")
    )
    return (
        workspace.run_log.runs()
        .join(response_counts, "run_id", "left")
        .fillna({"answered": 0})
    )
