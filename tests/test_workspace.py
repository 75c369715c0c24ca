from types import SimpleNamespace

import pytest

from heliolog.session import run_concurrently
from heliolog.sinks.database import configured_database
from heliolog.workspace import CHECKPOINT_DIR, materialize, shared_root


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert all(spark.conf.get(CHECKPOINT_DIR) in path for path in df.inputFiles())


@pytest.mark.parametrize("resource", [shared_root, configured_database])
def test_unconfigured_shared_resource_raises_on_cluster(resource):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors"):
        resource(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_one_failed_action_does_not_stop_the_others(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
