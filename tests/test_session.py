from unittest import mock

import pytest

from hourlake.session import get_shared_dir, using_settings, filter_unset_settings


def fake_session(master: str, setting: str | None, in_use: str | None) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = setting
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = in_use
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session("yarn", setting=None, in_use=None))


def test_local_session_defaults_to_temp_dir():
    with mock.patch("tempfile.mkdtemp", return_value="/scratch"):
        assert (
            get_shared_dir(fake_session("local[2]", setting=None, in_use=None))
            == "/scratch"
        )


@pytest.mark.parametrize(
    "in_use, is_redirected",
    [(None, True), ("file:/old/1", True), ("hdfs://nn/shared/1", False)],
)
def test_checkpoints_use_configured_dir(in_use, is_redirected):
    session = fake_session("yarn", "hdfs:///shared/", in_use)

    assert get_shared_dir(session) == "hdfs:///shared"
    assert session.sparkContext.setCheckpointDir.called == is_redirected


def test_settings_are_restored_after_error(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    settings = {configured_key: "77", unset_key: "5"}

    with pytest.raises(ZeroDivisionError), using_settings(spark, settings):
        raise ZeroDivisionError

    assert spark.conf.get(configured_key) == "4"
    assert filter_unset_settings(spark, settings) == {unset_key: "5"}
