"""Tests that scratch directories are created under the session's shared checkpoint directory."""

from unittest import mock

import pytest

from footfall.errors import SettingsError
from footfall.scratch import CHECKPOINT_DIR_KEY, create_scratch_dir


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "trial")
    second_dir = create_scratch_dir(spark, "trial")

    assert first_dir != second_dir
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in first_dir


def test_cluster_without_checkpoint_dir_raises_settings_error():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None

    with pytest.raises(SettingsError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(cluster_session, "trial")
