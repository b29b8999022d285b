"""Tests for shared storage and job resilience to the loss of executor state."""

from unittest.mock import Mock

import numpy as np
import pytest
from sidewise.session import (
    map_concurrently,
    overridden,
    new_scratch_path,
    get_shared_folder,
)
from tests.support import stop


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_overridden_settings_are_restored_after_an_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    with pytest.raises(RuntimeError), overridden(spark, settings):
        stop()
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_concurrent_jobs_preserve_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "r")
    results = map_concurrently(
        spark, lambda n: sc.getLocalProperty("team") * n, [3, 1, 2]
    )
    sc.setLocalProperty("team", None)
    assert results == ["rrr", "r", "rr"]
