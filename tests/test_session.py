from types import SimpleNamespace

import pytest

from txnrisk import session


def test_scratch_paths_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first, second = (session.new_scratch_path(spark, "work") for _ in range(2))
    assert first != second and first.startswith(f"{checkpoint_dir}/")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_directory():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_run_in_parallel_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "fraud team")

    def tag_with_owner(item):
        return item, sc.getLocalProperty("owner")

    try:
        results = session.run_in_parallel(spark, tag_with_owner, "ab", at_once=2)
        assert list(results) == [("a", "fraud team"), ("b", "fraud team")]
    finally:
        sc.setLocalProperty("owner", None)
